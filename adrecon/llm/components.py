"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (a, b), with the
    smallest node that can be reached from it.

    Every round hands each node the smallest label among its neighbours and
    then that label's own label, so labels travel far in few rounds.  Rounds
    stop when no label changes.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = staged(
            labels.join(near, labels["node"] == near["a"])
            .select("node", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        )
        heads = lower.select(F.col("node").alias("head"), F.col("next").alias("head_next"))
        moved = staged(
            lower.join(heads, lower["next"] == heads["head"]).select("node", F.col("head_next").alias("component"), "old")
        )
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels

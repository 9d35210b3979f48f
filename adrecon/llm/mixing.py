"""Mix sources of documents to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order.  A document's
virtual finish time is the number of words its source has served by its end,
divided by the source's weight.  Serving documents by finish time keeps the
sources in proportion at every point of the mix; the mix ends when the budget
is spent.  A source that runs out starts again, up to ``MAX_PASSES`` times, and
then leaves its share to the others.

The end is found by sorting all passes by finish time over the whole cluster:
totals of whole blocks tell which block spends the last of the budget, and only
that block is summed up row by row.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrecon.llm.running import running_total
from adrecon.llm.staging import staged

MAX_PASSES = 2
PASSES_PER_BLOCK = 500_000


def targets(totals: Mapping[str | None, int], weights: Mapping[str | None, float], budget: float) -> dict:
    """Words each source should give: the budget by weight, no source above
    ``MAX_PASSES`` times its size, what that leaves over dealt out again."""
    limits = {source: MAX_PASSES * size for source, size in totals.items()}
    given, left = {}, min(budget, sum(limits.values()))
    open_weight = sum(weights[source] for source in limits)
    for source in sorted(limits, key=lambda s: (limits[s] / weights[s], s is None, s or "")):
        given[source] = min(limits[source], left * weights[source] / open_weight)
        left -= given[source]
        open_weight -= weights[source]
    return given


def _finish(turn: int | Column) -> Column:
    """Virtual finish time of a document in its source's given pass, from 0."""
    return (turn * F.col("source_size") + F.col("start") + F.col("size")) / F.col("weight")


def _end_of_mix(queued: DataFrame, budget: float) -> float:
    """Finish time of the first pass of a document that the budget cannot pay
    for, or infinity."""
    turns = F.explode(F.array(*[_finish(turn) for turn in range(MAX_PASSES)]))
    passes = queued.where("size > 0").select("size", turns.alias("finish"))
    blocks = 1 + MAX_PASSES * queued.count() // PASSES_PER_BLOCK
    ordered = staged(passes.repartitionByRange(blocks, "finish", "size").withColumn("block", F.spark_partition_id()))
    spent = 0
    # One row per block.
    for block, total in ordered.groupBy("block").agg(F.sum("size")).orderBy("block").collect():
        if spent + total > budget:
            so_far = Window.partitionBy("block").orderBy("finish", "size").rowsBetween(Window.unboundedPreceding, 0)
            within = ordered.where(F.col("block") == block).withColumn("spent", F.sum("size").over(so_far))
            return within.where(F.col("spent") + spent > budget).agg(F.min("finish")).first()[0]
        spent += total
    return math.inf


def schedule(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget_share: float,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """One row per document: key, source, size, source_size, target, start
    (words its source serves before it in one pass) and passes (how often the
    mix takes it).

    ``weights`` is the recipe of the mix, with one positive entry for every
    source of ``docs``, null included.  The budget is ``budget_share`` times
    all sizes.  What a source gives differs from its target by about one
    document.  The order depends on the key and size alone, so reruns agree;
    repeated rows are separate documents.
    """
    spark = docs.sparkSession
    sized = staged(docs.select(F.col(key), F.col(source).alias("source"), size.cast("long").alias("size")))
    totals = {row[0]: row[1] for row in sized.groupBy("source").agg(F.sum("size")).collect()}
    budget = budget_share * sum(totals.values())
    given = targets(totals, weights, budget)
    recipe = spark.createDataFrame(
        [(name, totals[name], float(given[name]), float(weights[name])) for name in totals],
        "recipe_source string, source_size long, target double, weight double",
    )
    queued = running_total(sized, "source", [key, "size"], F.col("size"), "start")
    # One row per source of the recipe.
    queued = queued.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("recipe_source"))).drop("recipe_source")
    queued = staged(queued)
    end = F.lit(_end_of_mix(queued, budget))
    taken = [(_finish(turn) < end).cast("int") for turn in range(MAX_PASSES)]
    return queued.withColumn("passes", sum(taken[1:], taken[0]))


def mixed_order(scheduled: DataFrame) -> DataFrame:
    """One row per document and pass that the mix takes, sorted over the whole
    cluster by ``finish``, the virtual finish time."""
    repeats = scheduled.where(F.col("passes") > 0).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
    return repeats.withColumn("finish", _finish(F.col("turn"))).orderBy("finish")

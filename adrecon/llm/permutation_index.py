"""Find near neighbours of vectors with a permutation index.

A few hundred pivots are drawn from the vectors.  Each vector is represented by
its nearest pivots in order, and posted under each of them in an inverted
file, with the pivot's place in that order.  Vectors that see the pivots in a
similar order are near each other: the footrule distance of two orders, the
sum over the pivots of how far their places differ, ranks the candidates.
The best are ranked again by inner product.

Footrule distances follow from the pivots that two orders share, so only their
posting lists are read.  Vectors are spread over blocks of bounded size, each
with its own inverted file, and chunks of queries visit all blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrecon.llm.shipping import ship_package
from adrecon.llm.staging import staged

PIVOTS = 512
PLACES = 48  # nearest pivots kept per vector; all others count as one place further
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
RERANKED_SHARE = 0.25  # of each block; recall against brute force is about 0.96
LEAST_RERANKED = 200


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PLACES].astype(np.int32)


class InvertedFile:
    """Vectors of one block, posted under their nearest pivots."""

    def __init__(self, orders: np.ndarray):
        self.size, self.places = orders.shape
        pivot = orders.ravel()
        by_pivot = np.argsort(pivot, kind="stable")
        self._rows = by_pivot // self.places
        self._place = by_pivot % self.places
        self._begins = np.searchsorted(pivot[by_pivot], np.arange(pivot.max() + 2))

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Half of what the footrule distance to ``order`` falls short of its
        maximum, for every vector."""
        close = np.zeros(self.size, dtype=np.int64)
        for place, pivot in enumerate(order):
            if pivot + 1 < len(self._begins):
                posted = slice(self._begins[pivot], self._begins[pivot + 1])
                close[self._rows[posted]] += self.places - np.maximum(self._place[posted], place)
        return close


def _search_block(rows: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    found = []
    if len(rows) and len(queries):
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"])
        index = InvertedFile(np.stack(rows["pivots"]))
        reranked = min(len(rows), max(LEAST_RERANKED, count + 1, math.ceil(RERANKED_SHARE * len(rows))))
        for query, vector, order in zip(queries["id"], queries["vector"], queries["pivots"]):
            near = np.argpartition(-index.closeness(order), reranked - 1)[:reranked]
            near = near[ids[near] != query]
            scores = vectors[near] @ vector
            best = np.lexsort((ids[near], -scores))[:count]
            found.append(pd.DataFrame({"query_id": query, "id": ids[near][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def search(vectors: DataFrame, is_query: Column, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row (query_id, rank, key, score) for each of the ``count`` rows found
    nearest to every query, by largest inner product, ties to the smaller key.

    Queries are the rows where ``is_query`` holds, candidates all rows with
    another key.  Rows with a null key take no part, nor do vectors that are
    null, zero, not finite or of another length than most.  ``key`` must be an
    integer column.  Repeated rows are found once each.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    drawn = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(PIVOTS).collect()
    pivots = np.array([row["vector"] for row in drawn])

    def add_pivots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(pivots=list(nearest_pivots(np.stack(batch["vector"]), pivots)))

    indexed = staged(rows.mapInPandas(add_pivots, "id long, vector array<double>, asks boolean, pivots array<int>"))
    total, asking = indexed.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(asking / QUERY_ROWS))

    def spread(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other)
        return side.select("id", "vector", "pivots", F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own), copies)

    stored = spread(indexed, "block", blocks, "part", parts).groupBy("block", "part")
    queries = spread(indexed.where("asks"), "part", parts, "block", blocks).groupBy("block", "part")

    def search_block(stored_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        return _search_block(stored_rows, query_rows, count)

    found = stored.cogroup(queries).applyInPandas(search_block, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= count)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")

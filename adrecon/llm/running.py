"""Running totals within groups of any size, without gathering a group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
BLOCKS_PER_LEVEL = 1000


def _block_offsets(sums: DataFrame, key: str, blocks: int) -> DataFrame:
    """``before``: total of the key's earlier blocks, for each block."""
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    if blocks <= BLOCKS_PER_LEVEL:
        before = F.coalesce(F.sum("total").over(earlier.partitionBy(key)), F.lit(0))
        return sums.select(key, "block", before.alias("before"))
    sums = sums.withColumn("upper", F.expr("block div {0}".format(BLOCKS_PER_LEVEL)))
    upper = _block_offsets(
        sums.groupBy(key, F.col("upper").alias("block")).agg(F.sum("total").alias("total")),
        key,
        math.ceil(blocks / BLOCKS_PER_LEVEL),
    ).select(F.col(key).alias("upper_key"), F.col("block").alias("upper_block"), F.col("before").alias("upper_before"))
    within = F.coalesce(F.sum("total").over(earlier.partitionBy(key, "upper")), F.lit(0))
    same = F.col(key).eqNullSafe(F.col("upper_key")) & (F.col("upper") == F.col("upper_block"))
    return (
        sums.select(key, "block", "upper", within.alias("within"))
        .join(upper, same)
        .select(key, "block", (F.col("within") + F.col("upper_before")).alias("before"))
    )


def running_total(rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows of the same ``key``
    that come earlier in a shuffled order fixed by the ``order`` columns.

    A hot key is cut into blocks of about ``BLOCK_ROWS`` rows; only the block
    totals are summed up across blocks, in levels, so no task holds a whole
    key.  Rows equal in all ``order`` columns are told apart arbitrarily.
    ``rows`` is read several times and should be materialised.
    """
    largest = rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, math.ceil(largest / BLOCK_ROWS))
    shuffled = rows.withColumn("running_hash", F.xxhash64(*order))
    shuffled = shuffled.withColumn("running_block", F.pmod(F.col("running_hash"), F.lit(blocks)))
    shuffled = shuffled.withColumn("running_value", value)
    sums = shuffled.groupBy(key, F.col("running_block").alias("block")).agg(F.sum("running_value").alias("total"))
    offsets = _block_offsets(sums, key, blocks).withColumnRenamed(key, "offset_key")
    earlier = (
        Window.partitionBy(key, "running_block")
        .orderBy("running_hash", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same = F.col(key).eqNullSafe(F.col("offset_key")) & (F.col("running_block") == F.col("block"))
    within = F.coalesce(F.sum("running_value").over(earlier), F.lit(0))
    return (
        shuffled.withColumn("running_within", within)
        .join(offsets, same)
        .withColumn(name, F.col("running_within") + F.col("before"))
        .select(*rows.columns, name)
    )

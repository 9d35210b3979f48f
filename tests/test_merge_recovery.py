"""A merge interrupted while swapping partitions is finished from its staged
rows on retry, not recomputed from the damaged table."""

import os

from conftest import bag
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adrecon.sinks import tables
from adrecon.storage import new_run_dir

SCHEMA = StructType(
    [StructField("part", StringType()), StructField("key", LongType()), StructField("value", LongType())]
)


def rows(df):
    return bag(tuple(r) for r in df.collect())


def test_interrupted_swap_is_finished_from_staging(spark):
    run = new_run_dir(spark, "t-merge")
    path, staging = os.path.join(run, "table"), os.path.join(run, "staging")
    start = spark.createDataFrame([("A", 1, 10), ("A", 2, 20), ("B", 3, 30)], SCHEMA)
    tables.append(start, path, ["part"])
    update = spark.createDataFrame([("A", 1, 11)], SCHEMA)
    # What a first attempt had staged completely before it failed mid-swap.
    merged = spark.createDataFrame([("A", 1, 11), ("A", 2, 20)], SCHEMA)
    merged.write.parquet(os.path.join(staging, "attempt-x-first"))
    # The failed swap left partition A with only part of its rows.
    tables.replace_partitions(spark.createDataFrame([("A", 1, 11)], SCHEMA), path, ["part"])
    tables.merge_by_key(spark, update, path, SCHEMA, ["part", "key"], ["part"], staging=staging)
    want = bag([("A", 1, 11), ("A", 2, 20), ("B", 3, 30)])
    assert rows(tables.read_table(spark, path, SCHEMA)) == want
    assert tables.complete_attempt(spark, staging).endswith("attempt-x-first")


def test_merge_without_interruption(spark):
    run = new_run_dir(spark, "t-merge-plain")
    path, staging = os.path.join(run, "table"), os.path.join(run, "staging")
    tables.append(spark.createDataFrame([("A", 1, 10), ("A", 2, 20), ("B", 3, 30)], SCHEMA), path, ["part"])
    update = spark.createDataFrame([("A", 2, 21), ("C", 4, 40)], SCHEMA)
    for _ in range(2):
        tables.merge_by_key(spark, update, path, SCHEMA, ["part", "key"], ["part"], staging=staging)
    want = bag([("A", 1, 10), ("A", 2, 21), ("B", 3, 30), ("C", 4, 40)])
    assert rows(tables.read_table(spark, path, SCHEMA)) == want
    assert tables.complete_attempt(spark, staging) is None


def test_merge_empties_a_partition_that_lost_its_rows(spark):
    path = os.path.join(new_run_dir(spark, "t-merge-empty"), "table")
    tables.append(spark.createDataFrame([("A", 1, 10), ("B", 3, 30)], SCHEMA), path, ["part"])
    gone = spark.createDataFrame([("B", 3, 0), ("Z", 9, 0)], SCHEMA)
    nothing = spark.createDataFrame([], SCHEMA)
    tables.merge_by_key(spark, nothing, path, SCHEMA, ["part", "key"], ["part"], delete_keys=gone)
    assert rows(spark.read.parquet(path).select(*SCHEMA.fieldNames())) == bag([("A", 1, 10)])

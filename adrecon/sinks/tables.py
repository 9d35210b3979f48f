"""Stored tables as partitioned Parquet folders.

* ``append``: add rows; a repeated append stores them twice.
* ``replace_partitions``: for each partition value present in the batch,
  the table afterwards holds exactly the batch's rows; other partitions are
  untouched.  Reruns are idempotent.  Spark's dynamic partition overwrite
  does this per partition folder, so nothing outside the batch is rewritten.
* ``merge_by_key``: replace the rows of some keys inside their partitions
  (an upsert).  Only the partitions holding updated keys are read, merged and
  rewritten; the merged rows are first written to a staging folder beside
  the table, so a partition is never overwritten while it is being read.
* ``empty_partition``: leave a partition without rows, for every reader.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrecon.storage import checkpoint_root, join_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table folder exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the table at ``path`` with its declared schema, columns in
    schema order; an empty frame when the table does not exist yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with the rows of a partition brought together before a write, so
    that it gets few files; a partition too large for one task is split."""
    return df.hint("rebalance", *partition_by)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``."""
    if partition_by:
        by_partition(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions present in ``df``; leave all others."""
    (
        by_partition(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partition(spark: SparkSession, path: str, schema: StructType, partition: dict) -> None:
    """Replace one partition, given by its columns' values, by an empty one.

    Dynamic overwrites only touch partitions that get rows, so the partition's
    own folder is overwritten.  Partitions that do not exist stay absent.
    """
    folder = path
    for column, value in partition.items():
        folder = join_path(folder, "{0}={1}".format(column, "__HIVE_DEFAULT_PARTITION__" if value is None else value))
    if table_exists(spark, folder):
        rest = StructType([field for field in schema.fields if field.name not in partition])
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(folder)


def load_table(df: DataFrame, target: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the table at ``target``: ``mode='append'`` adds rows,
    ``'replace_partitions'`` replaces the partitions present in ``df``."""
    if mode == "append":
        append(df, target, partition_by)
    elif mode == "replace_partitions":
        if not partition_by:
            raise ValueError("replace_partitions needs partition columns")
        replace_partitions(df, target, partition_by)
    else:
        raise ValueError("mode must be 'append' or 'replace_partitions'")


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    schema: StructType,
    keys: list[str],
    partition_by: list[str],
    delete_keys: DataFrame | None = None,
    staging: str | None = None,
    tag: str = "",
) -> None:
    """Upsert: stored rows whose ``keys`` appear in ``updates`` (or in
    ``delete_keys``) are replaced by the update rows.

    Each key must lie within one partition value (the partition columns are
    part of, or determined by, the key).

    The merged partitions are first written completely to a staging folder,
    then swapped in.  Pass a ``staging`` folder that is stable across retries
    of the same update (for a stream, one per batch id): a retry after a
    failure during the swap then reuses the complete staged rows instead of
    re-reading partitions the failed swap may already have emptied.  ``tag``
    is recorded in the staged folder's name (see ``complete_attempt``).
    """
    replaced = updates.select(*keys) if delete_keys is None else delete_keys.select(*keys)
    replaced = replaced.unionByName(updates.select(*keys))
    # The touched partition values are few (at most one per partition of the
    # table), so they come back as a list and prune the scan statically.
    touched = [tuple(r) for r in replaced.select(*partition_by).distinct().collect()]
    if staging:
        interrupted = complete_attempt(spark, staging)
        if interrupted is not None:
            swap_in(spark, interrupted, path, schema, partition_by)
            _empty_others(spark, spark.read.schema(schema).parquet(interrupted), path, schema, partition_by, touched)
            return
    if not touched:
        return
    stored = read_table(spark, path, schema).filter(in_partitions(partition_by, touched))
    merged = updates.select(*schema.fieldNames())
    if stored.isEmpty():
        # Nothing but the updates belongs there, so a retry can start over.
        replace_partitions(merged, path, partition_by)
        return
    same = [stored[k].eqNullSafe(replaced[k]) for k in keys]
    kept = stored.join(replaced, same, "left_anti")
    root = staging or join_path(checkpoint_root(spark), "staging")
    staged = join_path(root, "attempt-{0}-{1}".format(tag, uuid.uuid4().hex))
    kept.unionByName(merged).write.mode("errorifexists").parquet(staged)
    swap_in(spark, staged, path, schema, partition_by)
    _empty_others(spark, spark.read.schema(schema).parquet(staged), path, schema, partition_by, touched)
    # Once swapped in, the table itself is consistent again: a retry can
    # recompute from it, so the staged copy made by this call can go.
    _remove(spark, staged)


def swap_in(spark: SparkSession, staged: str, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Replace the table's partitions with the staged merged partitions."""
    replace_partitions(spark.read.schema(schema).parquet(staged), path, partition_by)


def _empty_others(spark, rows, path, schema, partition_by, touched):
    """Empty the touched partitions that ``rows`` has nothing for."""
    present = {tuple(r) for r in rows.select(*partition_by).distinct().collect()}
    for value in set(touched) - present:
        empty_partition(spark, path, schema, dict(zip(partition_by, value)))


def complete_attempt(spark: SparkSession, staging: str) -> str | None:
    """A fully written attempt folder under ``staging``, if any; its name is
    ``attempt-<tag>-<id>``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(staging)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    for status in fs.listStatus(root):
        attempt = status.getPath()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            return attempt.toString()
    return None


def in_partitions(partition_by: list[str], values: list[tuple]) -> Column:
    """Whether a row lies in one of the partitions with these values."""
    if not values:
        return F.lit(False)
    if len(partition_by) == 1:
        present = [v[0] for v in values if v[0] is not None]
        cond = F.col(partition_by[0]).isin(*present)
        if len(present) < len(values):
            cond = cond | F.col(partition_by[0]).isNull()
        return cond
    cond = None
    for value in values:
        term = None
        for column, v in zip(partition_by, value):
            c = F.col(column).isNull() if v is None else (F.col(column) == F.lit(v))
            term = c if term is None else term & c
        cond = term if cond is None else cond | term
    return cond


def stage(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh staging folder and return it read back,
    with the folder; later uses read storage instead of recomputing ``df``.
    Pass the folder to ``unstage`` when done."""
    spark = df.sparkSession
    staging = join_path(checkpoint_root(spark), "staging-" + uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(staging)
    return spark.read.schema(df.schema).parquet(staging), staging


def unstage(spark: SparkSession, staging: str) -> None:
    """Remove a folder made by ``stage``."""
    _remove(spark, staging)


def _remove(spark: SparkSession, staging: str) -> None:
    """Delete a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(staging)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

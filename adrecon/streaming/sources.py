"""Streaming sources over folders of Parquet tables."""

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrecon.sources.landed import DELIVERY_REPORT


def table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table folder (or a single Parquet file) as a stream of its
    rows; files are taken oldest first, each exactly once per checkpoint."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_stream_path(path))


def _as_stream_path(path: str) -> str:
    # The file source lists folders; a single file is named by a glob that
    # matches only itself.
    if path.endswith(".parquet") and not _glob.has_magic(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def raw_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw files landing in ``folder`` as a stream of ``(file_id, path,
    kind, landed_at, content)`` rows, one per file read whole; the file's
    path is its id and every file counts as a delivery report."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The keyword, not an option: text() passes its own default otherwise.
    raw = reader.text(folder, wholetext=True)
    return raw.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.lit(DELIVERY_REPORT).alias("kind"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )

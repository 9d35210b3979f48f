"""Default run parameters of the jobs and the table reader they share."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Client whose plan is costed, and the first plan month in scope.
CLIENT = "ACME"
SINCE = date(2023, 7, 1)
# One plan month, for the single-month extract.
MONTH = date(2024, 7, 1)
# Extract date stamped on the plan (the day after the last delivery date).
AS_OF = date(2026, 1, 1)
# Delivery dates recomputed by the backfill job.
BACKFILL_FROM = date(2025, 1, 1)
BACKFILL_TO = date(2025, 3, 31)
# Load-time high-water mark the incremental cost job starts from.
HIGH_WATER_MARK = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Times of the two daily cost reports whose difference is explained.
EARLIER_REPORT = datetime(2025, 1, 15, tzinfo=timezone.utc)
LATER_REPORT = datetime(2025, 3, 15, tzinfo=timezone.utc)
# Date ranges that distinct placements are asked for: a month, a quarter, a year.
RANGES = [
    (date(2024, 7, 1), date(2024, 7, 31)),
    (date(2024, 7, 1), date(2024, 9, 30)),
    (date(2024, 1, 1), date(2024, 12, 31)),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet("{0}/{1}.parquet".format(tables_dir.rstrip("/"), name))

"""Tables of landed delivery reports.

* ``load_reports``: the report table has the typed rows of all reports,
  partitioned by the UTC day that each landed.  A report replaces what the
  table has of it, and nothing else.
* ``load_current_delivery``: the current delivery table, partitioned by
  delivery date, has only what no later report of the same folder restates.

Batch jobs and streams load the same table in the same way.  Reports may be
offered again, by either, and in any order.  Only one job may load a table at a
time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.sinks import tables
from adrecon.sources import landed

REPORT_KEY = [landed.LANDING_DAY, "file_id"]
# A report restates the rows that earlier ones of its folder have for the same
# date and placement.  Rows without either have the file in their key instead.
CURRENT_KEY = ["date", "folder", "placement_id", "own_file"]


def load_reports(files: DataFrame, target: str, staging: str | None = None) -> None:
    """Parse raw delivery reports into the report table at ``target``.

    ``staging`` is a folder for the rewritten days that is the same when this
    load is retried (see ``tables.merge_by_key``).
    """
    days = landed.with_landing_day(files)
    rows, folder = tables.stage(landed.parse_delivery_reports(days, keep=(landed.LANDING_DAY,)))
    tables.merge_by_key(files.sparkSession, rows, target, rows.schema, REPORT_KEY, [landed.LANDING_DAY], staging=staging)
    tables.unstage(files.sparkSession, folder)


def newest_rows(rows: DataFrame) -> DataFrame:
    """For each key, all rows of the report that landed last; of reports that
    landed together the one with the greatest id.  The newest report per key is
    an aggregate joined back, so no task holds a hot key."""
    version = F.struct("landed_at", "file_id")
    newest = rows.groupBy(*CURRENT_KEY).agg(F.max(version).alias("newest"))
    newest = newest.select(*[F.col(name).alias("_" + name) for name in CURRENT_KEY], "newest")
    same = version == F.col("newest")
    for name in CURRENT_KEY:
        same = same & F.col(name).eqNullSafe(F.col("_" + name))
    return rows.join(newest, same, "left_semi")


def load_current_delivery(files: DataFrame, target: str, staging: str | None = None) -> None:
    """Bring the current delivery table at ``target`` up to date with raw
    delivery reports.  Only the dates that these have rows for are read and
    rewritten.  ``staging`` is as in ``load_reports``."""
    spark = files.sparkSession
    place = files.withColumn("folder", F.regexp_extract("path", "(?s)^(.*)/", 1))
    parsed = landed.parse_delivery_reports(place, keep=("folder", "landed_at"))
    unkeyed = F.col("date").isNull() | F.col("placement_id").isNull()
    parsed = parsed.withColumn("own_file", F.when(unkeyed, F.col("file_id")))
    offered, folder = tables.stage(parsed)
    dates = [row["date"] for row in offered.select("date").distinct().collect()]
    stored = tables.read_table(spark, target, offered.schema).filter(tables.in_partitions(["date"], [(day,) for day in dates]))
    touched = offered.select(*CURRENT_KEY).distinct()
    same = [stored[name].eqNullSafe(touched[name]) for name in CURRENT_KEY]
    # A report that is offered again must not count twice.
    earlier = stored.join(touched, same, "left_semi").join(offered.select("file_id").distinct(), "file_id", "left_anti")
    current, current_folder = tables.stage(newest_rows(offered.unionByName(earlier)))
    tables.merge_by_key(spark, current, target, offered.schema, CURRENT_KEY, ["date"], staging=staging)
    tables.unstage(spark, current_folder)
    tables.unstage(spark, folder)

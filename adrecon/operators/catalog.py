"""Catalog lookups: which report file a request wants, and file freshness.

The catalog is small and fixed, requests grow.  Each catalog listing is first
reduced to one row per lookup key (first profile per account, last report per
profile and name, first file per report and end date), so every join with the
requests is an equi-join against a table with unique keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrecon.functions import parse_date, report_file_name
from adrecon.operators.joins import left_join_skipping_nulls

AVAILABLE = "REPORT_AVAILABLE"
PROCESSING = "PROCESSING"


def _order(tie: str):
    # Listing order; the id breaks ties between pages numbered alike.
    return F.struct("page_no", "pos", tie)


def resolve_report_files(
    requests: DataFrame, profiles: DataFrame, reports: DataFrame, files: DataFrame
) -> DataFrame:
    """For each request (account_id, report_name, end_date): the first
    profile of the account, the last report of that profile with the name,
    and the first file of that report whose end date is the requested one.

    A miss leaves that column and the later ones NULL.  ``ready`` tells
    whether the file is available; ``file_name`` is the local name to save
    it under.
    """
    first_profile = profiles.filter(F.col("account_id").isNotNull()).groupBy(
        F.col("account_id").alias("_p_account")
    ).agg(F.min_by("profile_id", _order("profile_id")).alias("profile_id"))
    last_report = reports.filter(F.col("name").isNotNull()).groupBy(
        F.col("profile_id").alias("_r_profile"), F.col("name").alias("_r_name")
    ).agg(F.max_by("report_id", _order("report_id")).alias("report_id"))
    first_file = files.filter(F.col("_end_text").isNotNull()).groupBy(
        F.col("report_id").alias("_f_report"), F.col("_end_text").alias("_f_end")
    ).agg(
        F.min_by(F.struct("file_id", "status", "file_name", "format"), _order("file_id")).alias("_file")
    )
    base = requests.select(
        "request_id",
        "account_id",
        "report_name",
        F.date_format("end_date", "yyyy-MM-dd").alias("_end_text"),
    )
    with_profile = left_join_skipping_nulls(base, first_profile, [("account_id", "_p_account")])
    with_report = left_join_skipping_nulls(
        with_profile, last_report, [("profile_id", "_r_profile"), ("report_name", "_r_name")]
    )
    with_file = left_join_skipping_nulls(
        with_report, first_file, [("report_id", "_f_report"), ("_end_text", "_f_end")]
    )
    return with_file.select(
        "request_id",
        "profile_id",
        "report_id",
        F.col("_file.file_id").alias("file_id"),
        F.col("_file.status").alias("file_status"),
        F.when(
            F.col("_file").isNotNull(), F.coalesce(F.col("_file.status") == AVAILABLE, F.lit(False))
        ).alias("ready"),
        F.when(
            F.col("_file").isNotNull(),
            report_file_name(F.col("_file.file_id"), F.col("_file.file_name"), F.col("_file.format")),
        ).alias("file_name"),
    )


def report_file_freshness(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed report: file count, counts by status and the newest end
    date among available files.  Reports without files get zeros."""
    status = F.col("status")
    stats = files.groupBy(F.col("report_id").alias("_s_report")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(status == AVAILABLE).alias("available"),
        F.count_if(status == PROCESSING).alias("processing"),
        F.count_if(status.isNull() | ~status.isin(AVAILABLE, PROCESSING)).alias("failed"),
        F.max(F.when(status == AVAILABLE, F.col("end_date"))).alias("latest_available_end"),
    )
    joined = left_join_skipping_nulls(reports, stats, [("report_id", "_s_report")])
    return joined.select(
        "profile_id",
        "report_id",
        "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "available", "processing", "failed")],
        "latest_available_end",
    )


DAILY_REPORT = r"(?s)^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def missing_reports(delivery: DataFrame, reports: DataFrame, files: DataFrame) -> DataFrame:
    """Days whose daily report was never loaded, with the available catalog
    files that can fill them; one row with NULL ids where there is none.

    A loaded file's name tells its report and day.  Gaps lie between a report's
    consecutive loaded days, so no calendar is joined: each gap is spelled out
    from its borders.
    """
    loaded = delivery.select("source_file").distinct().select(
        F.regexp_extract("source_file", DAILY_REPORT, 1).alias("report_name"),
        parse_date(F.regexp_extract("source_file", DAILY_REPORT, 2)).alias("day"),
    )
    loaded = loaded.filter(F.col("day").isNotNull()).distinct()
    next_day = F.lead("day").over(Window.partitionBy("report_name").orderBy("day"))
    gaps = loaded.withColumn("next_day", next_day).filter(F.datediff("next_day", "day") > 1)
    missing = gaps.select(
        "report_name", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("end_date")
    )
    available = files.filter(F.col("status") == AVAILABLE).select("report_id", "file_id", "end_date")
    names = reports.select("report_id", F.col("name").alias("report_name")).distinct()
    fillers = available.join(names, "report_id").select("report_name", "end_date", "report_id", "file_id").distinct()
    return missing.join(fillers, ["report_name", "end_date"], "left")

"""Jobs that write stored tables: ingest, reload, exports, backfill and
incremental refresh.

Library functions take DataFrames and target paths; the functions of
``(spark, tables_dir)`` at the end run them over a folder of tables, writing
to a fresh folder under the session's checkpoint folder, and return what the
job wrote, read back from storage.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adrecon.functions import month_label, utc_date
from adrecon.operators import costing, delivery as dlv, plan as plan_ops
from adrecon.plans import costing as costing_jobs
from adrecon.plans import files as file_jobs
from adrecon.plans.defaults import (
    AS_OF,
    BACKFILL_FROM,
    BACKFILL_TO,
    CLIENT,
    HIGH_WATER_MARK,
    MONTH,
    SINCE,
    read,
)
from adrecon.schemas import COST_MATCH, DELIVERY, PLAN, REPORT_ROWS, REPORT_VERDICTS
from adrecon.sinks import csv as csv_sink
from adrecon.sinks import tables
from adrecon.sinks.reports import load_reports
from adrecon.sources import landed
from adrecon.sources.tables import read_planning_view, read_stored_table
from adrecon.storage import join_path, new_run_dir

PLAN_PARTITION = ["month"]
DELIVERY_PARTITION = ["date"]
REPORT_PARTITION = [landed.LANDING_DAY]
COST_DATE_PARTITION = ["del_date"]
COST_MONTH_PARTITION = ["del_month"]


def _slug(text: str) -> str:
    return "".join(c if c.isalnum() else "_" for c in text).strip("_") or "client"


# --- library jobs ---------------------------------------------------------


def export_plan(plan: DataFrame, folder: str, client: str, month: date, as_of: date, period: bool = False) -> str:
    """Write a plan extract as CSV named for client, month (or first month of
    an open period) and extract date; returns the path written."""
    label = month.strftime("%Y-%m") + ("_on" if period else "")
    name = "plan_{0}_{1}_{2}".format(_slug(client), label, as_of.isoformat())
    path = join_path(folder, name)
    csv_sink.export_csv(plan, path)
    return path


def reload_plan(plan: DataFrame, target: str) -> None:
    """Replace the months present in ``plan`` in the client's plan table
    (partitioned by month label); other months keep their rows."""
    tables.replace_partitions(plan.select(*PLAN.fieldNames()), target, PLAN_PARTITION)


def daily_cost(delivery: DataFrame, stored_plan: DataFrame, folder: str, as_of: date) -> str:
    """The daily cost job: price all delivery against the stored plan (every
    snapshot together) and export a CSV named for the day before ``as_of``;
    returns the path written."""
    result = costing.cost_match_from_plan(delivery, stored_plan.select(*PLAN.fieldNames()), "all")
    path = join_path(folder, "cost_match_{0}".format((as_of - timedelta(days=1)).isoformat()))
    csv_sink.export_csv(result, path)
    return path


def report_cost(
    spark: SparkSession,
    landed_files: DataFrame,
    placements: DataFrame,
    delivery_target: str,
    folder: str,
    client: str,
    since: date,
    as_of: date,
) -> str:
    """From landed raw reports to priced cost: load every delivery report
    into the report table at ``delivery_target``, price that table against
    the client's plan and export a CSV named for the day before ``as_of``;
    returns the path written.

    Rows whose date or placement did not parse stay, as unplanned delivery.
    """
    load_reports(landed.landed_of_kind(landed_files, landed.DELIVERY_REPORT), delivery_target)
    delivery = tables.read_table(spark, delivery_target, REPORT_ROWS)
    result = costing.cost_match(delivery, placements, client, since, as_of)
    path = join_path(folder, "report_cost_{0}".format((as_of - timedelta(days=1)).isoformat()))
    csv_sink.export_csv(result, path)
    return path


def backfill_cost(
    delivery: DataFrame,
    placements: DataFrame,
    target: str,
    client: str,
    since: date,
    as_of: date,
    from_date: date,
    to_date: date,
) -> None:
    """Recompute the cost match for delivery dates in [from_date, to_date]
    and replace those dates in the cost table (partitioned by date).

    The date filter reaches the delivery scan; child counts still span the
    whole plan.  A stored date that has lost all its delivery ends up empty.
    """
    spark = delivery.sparkSession
    in_range = F.lit(from_date), F.lit(to_date)
    delivered = delivery.filter(F.col("date").between(*in_range))
    rows, staging = tables.stage(costing.cost_match(delivered, placements, client, since, as_of))
    stored = tables.read_table(spark, target, COST_MATCH).filter(F.col("del_date").between(*in_range))
    emptied = stored.select("del_date").distinct().join(rows.select("del_date").distinct(), "del_date", "left_anti")
    # At most one row per date of the range.
    emptied_dates = [row["del_date"] for row in emptied.collect()]
    tables.replace_partitions(rows, target, COST_DATE_PARTITION)
    for day in emptied_dates:
        tables.empty_partition(spark, target, COST_MATCH, {"del_date": day})
    tables.unstage(spark, staging)


def refresh_cost_incrementally(
    spark: SparkSession,
    delivery: DataFrame,
    placements: DataFrame,
    target: str,
    client: str,
    since: date,
    as_of: date,
) -> datetime | None:
    """Bring the cost table at ``target`` up to date with delivery loaded
    after its stored high-water mark.

    Touched keys are the (placement, month) pairs of the new rows; only they
    are recomputed, over all their delivery, and merged into the table
    (partitioned by month).  The new mark is the newest load time seen and
    is stored after the merge, so a rerun with the same mark recomputes the
    same keys to the same rows.  The merged partitions are staged under the
    starting mark: if a run died while swapping them in, the next run first
    finishes that swap, stores the mark it had reached and goes on from
    there.  Returns the new mark.

    Load time and the months touched both filter the delivery scan.
    """
    mark_path = join_path(target, "_high_water_mark")
    data_path = join_path(target, "rows")
    mark_us = read_mark_micros(spark, mark_path)
    staging = join_path(target, "_merge_staging", "from-{0}".format("start" if mark_us is None else mark_us))
    interrupted = tables.complete_attempt(spark, staging)
    if interrupted is not None:
        tables.swap_in(spark, interrupted, data_path, COST_MATCH, COST_MONTH_PARTITION)
        mark_us = int(interrupted.rstrip("/").rsplit("/", 1)[1].split("-")[1])
        write_mark_micros(spark, mark_path, mark_us)
        staging = join_path(target, "_merge_staging", "from-{0}".format(mark_us))
    new_rows = delivery
    if mark_us is not None:
        new_rows = delivery.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(mark_us)))
    newest_us, first_day, last_day = new_rows.agg(
        F.max(F.unix_micros("loaded_at")), F.trunc(F.min("date"), "month"), F.last_day(F.max("date"))
    ).first()
    if newest_us is None:
        return read_mark(spark, mark_path)
    touched = new_rows.select(
        F.col("placement_id").alias("del_placement_id"), month_label("date").alias("del_month")
    ).distinct()
    keys = touched.select(
        F.col("del_placement_id").alias("placement_id"), F.col("del_month").alias("_month")
    )
    touched_delivery = (
        delivery.filter(F.col("date").between(F.lit(first_day), F.lit(last_day)))
        .withColumn("_month", month_label("date"))
        .join(keys, ["placement_id", "_month"], "left_semi")
        .drop("_month")
    )
    recomputed, staged = tables.stage(costing.cost_match(touched_delivery, placements, client, since, as_of))
    tables.merge_by_key(
        spark,
        recomputed,
        data_path,
        COST_MATCH,
        ["del_placement_id", "del_month"],
        COST_MONTH_PARTITION,
        delete_keys=touched,
        staging=staging,
        tag=str(newest_us),
    )
    tables.unstage(spark, staged)
    write_mark_micros(spark, mark_path, newest_us)
    return read_mark(spark, mark_path)


def read_mark_micros(spark: SparkSession, path: str) -> int | None:
    """The stored high-water mark in microseconds since the epoch, or None
    before the first run."""
    if not tables.table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(F.unix_micros("mark"))).first()[0]


def read_mark(spark: SparkSession, path: str) -> datetime | None:
    """The stored high-water mark, or None before the first run."""
    if not tables.table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("mark")).first()[0]


def write_mark(spark: SparkSession, path: str, mark: datetime) -> None:
    """Store a high-water mark.  Marks are appended and the greatest one
    counts, so storing a mark never deletes anything and is idempotent."""
    spark.createDataFrame([(mark,)], "mark timestamp").coalesce(1).write.mode("append").parquet(path)


def write_mark_micros(spark: SparkSession, path: str, micros: int) -> None:
    """``write_mark`` for a mark given in microseconds since the epoch."""
    mark = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("mark"))
    mark.coalesce(1).write.mode("append").parquet(path)


def quarantine_delivery(delivery: DataFrame, clean_target: str, quarantine_target: str) -> DataFrame:
    """Tag each row with the first rule it breaks; append clean rows to the
    delivery table and quarantined rows, with their reason, to the
    quarantine table (both partitioned by date).  Returns the tagged rows."""
    tagged = dlv.tag_quarantine(delivery)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    tables.append(clean, clean_target, DELIVERY_PARTITION)
    tables.append(tagged.filter(F.col("reason").isNotNull()), quarantine_target, DELIVERY_PARTITION)
    return tagged


def validate_report_files(files: DataFrame, verdict_target: str, quarantine_target: str) -> None:
    """Check landed reports before loading: store one verdict per file, and
    copy files failing any check, with their verdict, to a quarantine table.
    Both tables are partitioned by landing day and replace the days in
    ``files``, so pass all reports of each day."""
    days = landed.with_landing_day(files)
    verdicts = landed.validate_reports(days, keep=(landed.LANDING_DAY,))
    tables.replace_partitions(verdicts, verdict_target, REPORT_PARTITION)
    kept = [c for c in days.columns if c != "file_id"]
    failed = ~(F.col("header_ok") & F.col("total_ok") & F.col("totals_match"))
    bad_files = landed.validate_reports(days, keep=kept).filter(failed)
    tables.replace_partitions(bad_files, quarantine_target, REPORT_PARTITION)


def daily_refresh_run(
    spark: SparkSession,
    landed_files: DataFrame,
    placements: DataFrame,
    delivery_target: str,
    plan_target: str,
    client: str,
    since: date,
    as_of: date,
) -> DataFrame:
    """The daily run: ingest the delivery reports landed on ``as_of`` (UTC)
    into the report table and reload the client's plan months.  Both steps
    are idempotent for one ``as_of``; any failure raises.  Returns the
    day's ingested rows, read back from the table."""
    day_files = landed.landed_of_kind(landed_files, landed.DELIVERY_REPORT).filter(
        utc_date("landed_at") == F.lit(as_of)
    )
    load_reports(day_files, delivery_target)
    reload_plan(plan_ops.build_plan(placements, client, as_of, since=since), plan_target)
    stored = tables.read_table(spark, delivery_target, REPORT_ROWS)
    return stored.join(day_files.select("file_id"), "file_id", "left_semi")


# --- runs over a folder of tables -----------------------------------------


def report_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed delivery report; the report table read back."""
    target = join_path(new_run_dir(spark, "report-ingest"), "delivery_reports")
    files = landed.landed_of_kind(read(spark, tables_dir, "landed_files"), landed.DELIVERY_REPORT)
    load_reports(files, target)
    return tables.read_table(spark, target, REPORT_ROWS)


def plan_extract_month(
    spark: SparkSession, tables_dir: str, client=CLIENT, month=MONTH, as_of=AS_OF
) -> DataFrame:
    """The client's plan for one month, exported as CSV; the export read
    back."""
    flat = plan_ops.build_plan(read(spark, tables_dir, "placements"), client, as_of, month=month)
    path = export_plan(flat, new_run_dir(spark, "plan-extract"), client, month, as_of)
    return csv_sink.read_csv(spark, path, PLAN)


def plan_extract_period(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF
) -> DataFrame:
    """The client's plan from ``since`` on, exported as CSV; the export read
    back.  Fails when package rows of one month disagree on their terms."""
    flat = costing_jobs.flat_plan(spark, tables_dir, client, since, as_of)
    path = export_plan(flat, new_run_dir(spark, "plan-extract"), client, since, as_of, period=True)
    return csv_sink.read_csv(spark, path, PLAN)


def plan_reload(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Reload the client's plan months into a plan table; the rows written,
    read back."""
    target = join_path(new_run_dir(spark, "plan-reload"), "plan")
    flat = costing_jobs.flat_plan(spark, tables_dir, client, since, as_of)
    reload_plan(flat, target)
    return tables.read_table(spark, target, PLAN)


def cost_csv_export(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Export the cost match as CSV; the files read back."""
    path = join_path(new_run_dir(spark, "cost-export"), "cost_match")
    csv_sink.export_csv(costing_jobs.cost_match(spark, tables_dir, client, since, as_of), path)
    return csv_sink.read_csv(spark, path, COST_MATCH)


def delivery_load_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all delivery to an empty date-partitioned table; read back."""
    target = join_path(new_run_dir(spark, "delivery-append"), "delivery")
    tables.append(read(spark, tables_dir, "delivery"), target, DELIVERY_PARTITION)
    return tables.read_table(spark, target, DELIVERY)


def delivery_replace_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all delivery twice with date-partition replacement; read back."""
    target = join_path(new_run_dir(spark, "delivery-replace"), "delivery")
    for _ in range(2):
        tables.replace_partitions(read(spark, tables_dir, "delivery"), target, DELIVERY_PARTITION)
    return tables.read_table(spark, target, DELIVERY)


def daily_cost_match(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The daily cost job against the stored plan from plan exports; the
    exported CSV read back."""
    path = daily_cost(
        read(spark, tables_dir, "delivery"),
        file_jobs.stored_plan(spark, tables_dir),
        new_run_dir(spark, "daily-cost"),
        as_of,
    )
    return csv_sink.read_csv(spark, path, COST_MATCH)


def report_cost_match(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Landed raw reports loaded and priced against the client's plan; the
    exported CSV read back."""
    run = new_run_dir(spark, "report-cost")
    path = report_cost(
        spark,
        read(spark, tables_dir, "landed_files"),
        read(spark, tables_dir, "placements"),
        join_path(run, "delivery_reports"),
        run,
        client,
        since,
        as_of,
    )
    return csv_sink.read_csv(spark, path, COST_MATCH)


def latest_landing_day(landed_files: DataFrame) -> date | None:
    """UTC day of the most recent landed delivery report."""
    reports = landed.landed_of_kind(landed_files, landed.DELIVERY_REPORT)
    return reports.agg(F.max(utc_date("landed_at"))).first()[0]


def daily_refresh(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of: date | None = None
) -> DataFrame:
    """The daily run for ``as_of`` (by default the latest landing day)."""
    landed_files = read(spark, tables_dir, "landed_files")
    if as_of is None:
        as_of = latest_landing_day(landed_files) or AS_OF
    run = new_run_dir(spark, "daily-refresh")
    return daily_refresh_run(
        spark,
        landed_files,
        read(spark, tables_dir, "placements"),
        join_path(run, "delivery_reports"),
        join_path(run, "plan"),
        client,
        since,
        as_of,
    )


def cost_match_backfill(
    spark: SparkSession,
    tables_dir: str,
    client=CLIENT,
    since=SINCE,
    as_of=AS_OF,
    from_date=BACKFILL_FROM,
    to_date=BACKFILL_TO,
) -> DataFrame:
    """Backfill a date range of the cost table; the stored rows read back."""
    target = join_path(new_run_dir(spark, "cost-backfill"), "cost_match")
    backfill_cost(
        read(spark, tables_dir, "delivery"),
        read(spark, tables_dir, "placements"),
        target,
        client,
        since,
        as_of,
        from_date,
        to_date,
    )
    return tables.read_table(spark, target, COST_MATCH)


def cost_match_incremental(
    spark: SparkSession,
    tables_dir: str,
    client=CLIENT,
    since=SINCE,
    as_of=AS_OF,
    high_water_mark: datetime = HIGH_WATER_MARK,
) -> DataFrame:
    """Build the cost table from delivery loaded up to ``high_water_mark``,
    then refresh it incrementally with everything loaded later; the table
    read back."""
    target = join_path(new_run_dir(spark, "cost-incremental"), "cost_match")
    delivery = read(spark, tables_dir, "delivery")
    placements = read(spark, tables_dir, "placements")
    loaded_then = delivery.filter(F.col("loaded_at") <= F.lit(high_water_mark))
    refresh_cost_incrementally(spark, loaded_then, placements, target, client, since, as_of)
    write_mark(spark, join_path(target, "_high_water_mark"), high_water_mark)
    refresh_cost_incrementally(spark, delivery, placements, target, client, since, as_of)
    return tables.read_table(spark, join_path(target, "rows"), COST_MATCH)


def delivery_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split delivery into clean and quarantined tables; every row with its
    reason (NULL when clean), read back from the two tables."""
    run = new_run_dir(spark, "quarantine")
    clean, held = join_path(run, "delivery"), join_path(run, "quarantine")
    quarantine_delivery(read(spark, tables_dir, "delivery"), clean, held)
    schema_q = StructType(DELIVERY.fields + [StructField("reason", StringType())])
    clean_rows = tables.read_table(spark, clean, DELIVERY).withColumn("reason", F.lit(None).cast("string"))
    return clean_rows.unionByName(tables.read_table(spark, held, schema_q))


def report_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of every landed delivery report, stored with failing files
    quarantined; the verdict table read back."""
    run = new_run_dir(spark, "report-validation")
    files = landed.landed_of_kind(read(spark, tables_dir, "landed_files"), landed.DELIVERY_REPORT)
    verdicts = join_path(run, "verdicts")
    validate_report_files(files, verdicts, join_path(run, "quarantined_files"))
    return tables.read_table(spark, verdicts, REPORT_VERDICTS)


def planning_view_scan(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE) -> DataFrame:
    """The scoped planning view, read from its Parquet copy with the scope
    conditions pushed into the scan."""
    return read_planning_view(spark, "{0}/placements.parquet".format(tables_dir.rstrip("/")), client, since)


def stored_delivery_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored delivery table, read from its Parquet copy."""
    return read_stored_table(spark, "{0}/delivery.parquet".format(tables_dir.rstrip("/")), DELIVERY)

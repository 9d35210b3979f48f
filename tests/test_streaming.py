"""Streaming jobs: sources fed in several chunks, runs stopped and restarted
on one checkpoint, and the final tables compared with batch results."""

import os

import brute
import pyspark.sql.functions as F
from pyspark.sql import Window
from conftest import assert_same_rows, bag

from adrecon.operators.alerts import ALERTS
from adrecon.plans import billing_sql, costing_sql, streams_sql
from adrecon.plans import costing as costing_jobs
from adrecon.schemas import COST_MATCH, DELIVERY, LANDED_FILES, REPORT_ROWS, REPORT_VERDICTS
from adrecon.sinks import tables
from adrecon.sinks.reports import load_reports
from adrecon.sources.landed import DELIVERY_REPORT, landed_of_kind
from adrecon.storage import new_run_dir
from adrecon.streaming import reports as report_streams
from adrecon.streaming import totals
from adrecon.streaming.alerts import budget_alert_stream
from adrecon.streaming.sources import table_stream


def rows(df):
    return bag(tuple(r) for r in df.collect())


def chunks(df, column, n):
    """Split rows into ``n`` groups by the order of ``column``."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(column)))
    return [ranked.filter(F.col("_chunk") == i + 1).drop("_chunk") for i in range(n)]


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_report_ingest_exactly_once_across_restarts(spark, odd):
    run = new_run_dir(spark, "t-report-stream")
    source, target, ckpt = (os.path.join(run, p) for p in ("landing", "reports", "ckpt"))
    landed = spark.read.parquet(odd + "/landed_files.parquet")
    parts = chunks(landed, "landed_at", 3)
    for i, part in enumerate(parts):
        land(part, source)
        stream = table_stream(spark, source, LANDED_FILES, 1)
        report_streams.ingest_report_stream(stream, target, ckpt).awaitTermination()
    stream = table_stream(spark, source, LANDED_FILES, 1)
    report_streams.ingest_report_stream(stream, target, ckpt).awaitTermination()
    got = tables.read_table(spark, target, REPORT_ROWS)
    assert rows(got) == bag(brute.report_rows(odd))


def test_stream_and_batch_load_one_table(spark, odd):
    run = new_run_dir(spark, "t-shared-table")
    source, target, ckpt = (os.path.join(run, p) for p in ("landing", "reports", "ckpt"))
    parts = chunks(spark.read.parquet(odd + "/landed_files.parquet"), "landed_at", 3)
    for part in (parts[0], parts[2]):
        land(part, source)
        stream = table_stream(spark, source, LANDED_FILES, 1)
        report_streams.ingest_report_stream(stream, target, ckpt).awaitTermination()
        # The batch job brings new files and offers old ones again.
        load_reports(landed_of_kind(parts[1].union(part), DELIVERY_REPORT), target)
    assert rows(tables.read_table(spark, target, REPORT_ROWS)) == bag(brute.report_rows(odd))


def test_budget_alerts_do_not_depend_on_batches(spark, odd):
    run = new_run_dir(spark, "t-alerts")
    source, target, ckpt = (os.path.join(run, p) for p in ("landing", "alerts", "ckpt"))
    enriched = costing_jobs.plan_enrich(spark, odd)
    delivery = spark.read.parquet(odd + "/delivery.parquet")
    # Cut by a hash, so that loads are torn apart and arrive out of order.
    for i in range(3):
        land(delivery.filter(F.pmod(F.xxhash64(*delivery.columns), F.lit(3)) == i), source)
        budget_alert_stream(table_stream(spark, source, DELIVERY, 1), enriched, target, ckpt).awaitTermination()
    assert_same_rows(tables.read_table(spark, target, ALERTS), billing_sql.STREAMING_BUDGET_ALERTS_SQL, odd)


def test_report_validation_one_verdict_per_file(spark, odd):
    run = new_run_dir(spark, "t-verdict-stream")
    source, target, ckpt = (os.path.join(run, p) for p in ("landing", "verdicts", "ckpt"))
    landed = spark.read.parquet(odd + "/landed_files.parquet")
    for part in chunks(landed, "landed_at", 2):
        land(part, source)
        for _ in range(2):
            stream = table_stream(spark, source, LANDED_FILES, 1)
            report_streams.validate_report_stream(stream, target, ckpt).awaitTermination()
    got = spark.read.schema(REPORT_VERDICTS).parquet(target)
    assert rows(got) == bag(brute.verdicts(odd))


def _delivery_chunks(spark, folder, source, n=3):
    delivery = spark.read.parquet(folder + "/delivery.parquet")
    return chunks(delivery, "loaded_at", n)


def test_daily_totals_and_late_audit_survive_restarts(spark, odd):
    run = new_run_dir(spark, "t-totals-stream")
    source = os.path.join(run, "landing")
    t_target, t_ckpt = os.path.join(run, "totals"), os.path.join(run, "totals-ckpt")
    a_target, a_ckpt = os.path.join(run, "audit"), os.path.join(run, "audit-ckpt")
    for part in _delivery_chunks(spark, odd, source):
        land(part, source)
        totals.daily_totals_stream(table_stream(spark, source, DELIVERY, 1), t_target, t_ckpt).awaitTermination()
        totals.late_row_audit_stream(table_stream(spark, source, DELIVERY, 1), a_target, a_ckpt).awaitTermination()
    totals.daily_totals_stream(table_stream(spark, source, DELIVERY, 1), t_target, t_ckpt).awaitTermination()
    assert_same_rows(
        tables.read_table(spark, t_target, totals.DAILY_TOTALS), streams_sql.STREAMING_DELIVERY_DAILY_TOTALS_SQL, odd
    )
    assert_same_rows(
        tables.read_table(spark, a_target, totals.LATE_ROWS), streams_sql.STREAMING_LATE_ROW_AUDIT_SQL, odd
    )


def test_cost_match_stream_equals_batch(spark, sf001):
    run = new_run_dir(spark, "t-cost-stream")
    source, target, ckpt = (os.path.join(run, p) for p in ("landing", "cost", "ckpt"))
    enriched = costing_jobs.plan_enrich(spark, sf001)
    for part in _delivery_chunks(spark, sf001, source, 3):
        land(part, source)
        stream = table_stream(spark, source, DELIVERY, 1)
        totals.cost_match_stream(stream, enriched, target, ckpt).awaitTermination()
    assert_same_rows(tables.read_table(spark, target, COST_MATCH), costing_sql.COST_MATCH_SQL, sf001)


def test_streamed_tables_get_one_file_per_small_partition(spark):
    run = new_run_dir(spark, "t-stream-files")
    source, target, ckpt = (os.path.join(run, p) for p in ("landing", "totals", "ckpt"))
    days = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int"))
    placed = spark.range(300).select(days.alias("date"), F.col("id").alias("placement_id"), F.lit(1).cast("bigint").alias("impressions"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in DELIVERY.fields if f.name not in placed.columns]
    for _ in range(2):
        land(placed.select("*", *missing).select(*DELIVERY.fieldNames()), source)
        totals.daily_totals_stream(table_stream(spark, source, DELIVERY), target, ckpt).awaitTermination()
        written = [name for _, _, names in os.walk(target) for name in names if name.endswith(".parquet")]
        assert len(written) == 3
    stored = tables.read_table(spark, target, totals.DAILY_TOTALS)
    assert stored.agg(F.count("*"), F.sum("impressions")).first() == (300, 600)

"""Streaming jobs run over a folder of tables: each streams its source
table to the end (an available-now trigger), then returns the stored
result read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.operators.alerts import ALERTS
from adrecon.plans import costing as costing_jobs
from adrecon.plans.defaults import AS_OF, CLIENT, SINCE, read
from adrecon.schemas import COST_MATCH, DELIVERY, LANDED_FILES, REPORT_ROWS, REPORT_VERDICTS
from adrecon.sinks import tables
from adrecon.sinks.reports import load_current_delivery
from adrecon.sources import landed
from adrecon.storage import join_path, new_run_dir
from adrecon.streaming import reports as report_streams
from adrecon.streaming import totals
from adrecon.streaming.alerts import budget_alert_stream
from adrecon.streaming.sources import table_stream


def _source(tables_dir: str, name: str) -> str:
    return "{0}/{1}.parquet".format(tables_dir.rstrip("/"), name)


def _run(spark, name):
    run = new_run_dir(spark, name)
    return join_path(run, "table"), join_path(run, "checkpoint")


def incremental_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed files through report ingest; the report table."""
    target, checkpoint = _run(spark, "report-stream")
    stream = table_stream(spark, _source(tables_dir, "landed_files"), LANDED_FILES)
    report_streams.ingest_report_stream(stream, target, checkpoint).awaitTermination()
    return tables.read_table(spark, target, REPORT_ROWS)


def current_delivery_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery without restated rows: reports up to the middle landing time
    loaded in one batch, then all of them offered again by a stream."""
    target, checkpoint = _run(spark, "current-delivery")
    files = landed.landed_of_kind(read(spark, tables_dir, "landed_files"), landed.DELIVERY_REPORT)
    first, last = files.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    if first is not None:
        load_current_delivery(files.filter(F.unix_micros("landed_at") <= (first + last) // 2), target)
    stream = table_stream(spark, _source(tables_dir, "landed_files"), LANDED_FILES)
    report_streams.ingest_report_stream(stream, target, checkpoint, load=load_current_delivery).awaitTermination()
    return tables.read_table(spark, target, REPORT_ROWS)


def streaming_report_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed files through report validation; the verdict table."""
    target, checkpoint = _run(spark, "verdict-stream")
    stream = table_stream(spark, _source(tables_dir, "landed_files"), LANDED_FILES)
    report_streams.validate_report_stream(stream, target, checkpoint).awaitTermination()
    return spark.read.schema(REPORT_VERDICTS).parquet(target)


def streaming_delivery_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream delivery into per placement-day totals; the totals table."""
    target, checkpoint = _run(spark, "daily-totals-stream")
    stream = table_stream(spark, _source(tables_dir, "delivery"), DELIVERY)
    totals.daily_totals_stream(stream, target, checkpoint).awaitTermination()
    return tables.read_table(spark, target, totals.DAILY_TOTALS)


def streaming_late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream delivery into the per load-day late-row audit."""
    target, checkpoint = _run(spark, "late-audit-stream")
    stream = table_stream(spark, _source(tables_dir, "delivery"), DELIVERY)
    totals.late_row_audit_stream(stream, target, checkpoint).awaitTermination()
    return tables.read_table(spark, target, totals.LATE_ROWS)


def streaming_cost_match(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF
) -> DataFrame:
    """Stream delivery into the cost table against the static plan."""
    target, checkpoint = _run(spark, "cost-stream")
    enriched = costing_jobs.plan_enrich(spark, tables_dir, client, since, as_of, "all")
    stream = table_stream(spark, _source(tables_dir, "delivery"), DELIVERY)
    totals.cost_match_stream(stream, enriched, target, checkpoint).awaitTermination()
    return tables.read_table(spark, target, COST_MATCH)


def streaming_budget_alerts(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF
) -> DataFrame:
    """Stream delivery into budget alerts; the alert table."""
    target, checkpoint = _run(spark, "budget-alerts")
    enriched = costing_jobs.plan_enrich(spark, tables_dir, client, since, as_of, "all")
    stream = table_stream(spark, _source(tables_dir, "delivery"), DELIVERY)
    budget_alert_stream(stream, enriched, target, checkpoint).awaitTermination()
    return tables.read_table(spark, target, ALERTS)

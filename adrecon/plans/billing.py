"""Billing, budget and recovery jobs over a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrecon.operators import billing, catalog, costing, linkage, plan, summaries
from adrecon.plans import files as file_jobs
from adrecon.plans.defaults import AS_OF, CLIENT, RANGES, SINCE, read
from adrecon.schemas import PLAN
from adrecon.sinks import tables
from adrecon.sources import landed
from adrecon.storage import join_path, new_run_dir


def late_cost_adjustments(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Changes of each placement-month's cost since it was first billed."""
    return billing.late_cost_adjustments(
        read(spark, tables_dir, "delivery"), read(spark, tables_dir, "placements"), client, since, as_of
    )


def invoice_reconciliation(spark: SparkSession, tables_dir: str, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Cost of delivery against invoices, per client, month and publisher."""
    return billing.reconcile_invoices(
        read(spark, tables_dir, "delivery"),
        read(spark, tables_dir, "placements"),
        read(spark, tables_dir, "publisher_invoices"),
        since,
        as_of,
    )


def delivery_client_split(spark: SparkSession, tables_dir: str, since=SINCE) -> DataFrame:
    """Delivery per client whose plan covers it, and what no plan covers."""
    return billing.split_by_client(read(spark, tables_dir, "delivery"), read(spark, tables_dir, "placements"), since)


def flat_fee_daily_charges(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE) -> DataFrame:
    """Monthly flat fees as daily charges that add up to them."""
    return billing.daily_fee_charges(plan.scope_placements(read(spark, tables_dir, "placements"), client, since=since))


def cost_match_plan_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's delivery priced by the plan as it stood on that day."""
    stored = landed.parse_plan_exports(read(spark, tables_dir, "plan_exports")).select(*PLAN.fieldNames())
    return costing.cost_match_in_force(read(spark, tables_dir, "delivery"), stored)


def missing_report_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without their daily report, and the files that can fill them."""
    return catalog.missing_reports(
        read(spark, tables_dir, "delivery"),
        file_jobs.catalog_reports_flatten(spark, tables_dir),
        file_jobs.catalog_files_flatten(spark, tables_dir),
    )


def placement_link_suggestions(spark: SparkSession, tables_dir: str, since=SINCE) -> DataFrame:
    """Unplanned ad-server placements for plan rows without one, by name."""
    return linkage.suggest_links(read(spark, tables_dir, "delivery"), read(spark, tables_dir, "placements"), since)


def distinct_placements_by_range(
    spark: SparkSession, tables_dir: str, ranges: list[tuple[date, date]] = RANGES
) -> DataFrame:
    """Distinct placements per site for some date ranges, from daily summaries
    stored first."""
    target = join_path(new_run_dir(spark, "daily-summaries"), "summaries")
    tables.replace_partitions(summaries.summarise_days(read(spark, tables_dir, "delivery")), target, ["date"])
    stored = tables.read_table(spark, target, summaries.SUMMARIES)
    return summaries.distinct_placements(stored, spark.createDataFrame(ranges, "from_date date, to_date date"))

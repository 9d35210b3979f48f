"""Jobs over landed raw files and the saved report catalog."""

from pyspark.sql import DataFrame, SparkSession

from adrecon.operators import catalog as cat
from adrecon.operators import plan as plan_ops
from adrecon.plans.defaults import read
from adrecon.sources import catalog as pages
from adrecon.sources import landed
from adrecon.schemas import PLAN


def _reports(spark, tables_dir):
    return landed.landed_of_kind(read(spark, tables_dir, "landed_files"), landed.DELIVERY_REPORT)


def _plan_files(spark, tables_dir):
    return landed.landed_of_kind(read(spark, tables_dir, "landed_files"), landed.PLAN_EXPORT)


def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed delivery rows of every landed delivery report."""
    return landed.parse_delivery_reports(_reports(spark, tables_dir))


def report_read_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows of landed reports kept by their leading date."""
    return landed.parse_reports_by_content(_reports(spark, tables_dir))


def plan_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed plan rows of every landed plan export."""
    return landed.parse_plan_exports(_plan_files(spark, tables_dir))


def stored_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored plan: rows of every landed plan export, all snapshots."""
    return plan_csv_read(spark, tables_dir).select(*PLAN.fieldNames())


def plan_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's rows of its newest plan snapshot."""
    return plan_ops.latest_snapshot(stored_plan(spark, tables_dir))


def plan_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of each placement-month's planned terms."""
    return plan_ops.change_history(stored_plan(spark, tables_dir))


def report_file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope and total checks of every landed delivery report."""
    return landed.validate_reports(_reports(spark, tables_dir))


def catalog_profiles_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles in listing order."""
    return pages.flatten_profiles(spark, read(spark, tables_dir, "profile_pages"))


def catalog_reports_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of each profile in listing order."""
    return pages.flatten_reports(spark, read(spark, tables_dir, "report_pages"))


def _files(spark, tables_dir):
    return pages.flatten_files(spark, read(spark, tables_dir, "file_pages"))


def catalog_files_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of each report in listing order."""
    return _files(spark, tables_dir).drop("_end_text")


def catalog_page_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every saved catalog page in its listing."""
    return pages.page_order(
        spark,
        read(spark, tables_dir, "profile_pages"),
        read(spark, tables_dir, "report_pages"),
        read(spark, tables_dir, "file_pages"),
    )


def report_file_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report file each request wants, and its local name."""
    profiles = read(spark, tables_dir, "profile_pages")
    reports = read(spark, tables_dir, "report_pages")
    files = read(spark, tables_dir, "file_pages")
    numbers = pages.page_numbers(spark, profiles=profiles, reports=reports, files=files)
    return cat.resolve_report_files(
        read(spark, tables_dir, "report_requests"),
        pages.flatten_profiles(spark, profiles, numbers),
        pages.flatten_reports(spark, reports, numbers),
        pages.flatten_files(spark, files, numbers),
    )


def report_file_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed report: file counts by status and newest available date."""
    reports = read(spark, tables_dir, "report_pages")
    files = read(spark, tables_dir, "file_pages")
    numbers = pages.page_numbers(spark, reports=reports, files=files)
    return cat.report_file_freshness(
        pages.flatten_reports(spark, reports, numbers),
        pages.flatten_files(spark, files, numbers).drop("_end_text"),
    )

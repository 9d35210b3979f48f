"""Physical plans of the read-only jobs: no Python evaluation, no cartesian
products or nested-loop joins, and no window over the whole data."""

import re

import pytest

from adrecon.plans import billing, costing, files, reports

JOBS = [
    (module, name)
    for module, names in (
        (costing, [
            "plan_scope_period", "package_split", "package_inherit", "flat_plan", "child_count",
            "plan_enrich", "delivery_rollup", "delivery_plan_match", "cost_match",
            "cost_match_monthly_children", "unpriced_rows", "orphan_children", "duplicate_parents",
        ]),
        (reports, [
            "placement_month_cost", "pacing_report", "budget_overrun", "unplanned_delivery",
            "undelivered_plan", "cost_by_publisher_month", "client_month_invoice",
            "package_cost_rollup", "media_cost_variance", "rate_mismatch",
            "cost_structure_mismatch", "flat_fee_accrual_check", "top_placements_by_cost",
            "delivery_dedupe", "delivery_latest_file", "delivery_validation",
            "campaign_daily_kpis", "late_delivery_report", "placement_name_history",
            "rolling_7day_delivery", "delivery_flight_islands", "daily_impression_anomalies",
            "approx_distinct_placements", "approx_impression_quantiles",
            "month_end_delivery_forecast", "cost_method_inference",
        ]),
        (files, [
            "report_rows", "report_read_by_content", "plan_csv_read", "plan_latest_snapshot",
            "plan_change_history", "report_file_verdicts", "catalog_files_flatten",
            "report_file_resolve",
        ]),
    )
    for name in names
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_shape(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    for window in re.findall(r"Window \[.*", plan):
        # A window without a partition spec runs in one task.
        assert "], [" in window and not re.search(r"\], \[\], \[", window), (name, window)


@pytest.fixture
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_scope_filters_reach_the_scan(spark, sf001, full_metadata):
    plan = physical_plan(costing.plan_scope_period(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for cond in ("EqualTo(client_name,ACME)", "EqualTo(media_name,Interactive)", "GreaterThanOrEqual(plan_month,"):
        assert cond in pushed


def test_cost_match_reads_only_needed_delivery_columns(spark, sf001, full_metadata):
    plan = physical_plan(costing.cost_match(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    delivery = [s for s in schemas if "impressions" in s and "loaded_at" not in s]
    assert delivery and all("site" not in s and "source_file" not in s for s in delivery)


def test_repeats_are_looked_for_after_bringing_rows_together(spark, sf001):
    plan = physical_plan(reports.delivery_dedupe(spark, sf001))
    assert "HashAggregate" in plan[: plan.index("Exchange")]
    assert "HashAggregate" not in plan[plan.index("Exchange") :]


def test_newest_reports_are_found_without_sorting_delivery(spark, sf001):
    plan = physical_plan(reports.delivery_latest_file(spark, sf001))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortAggregate", "")


def test_words_are_weighed_without_the_rest_of_the_placement(spark, sf001):
    plan = physical_plan(billing.placement_link_suggestions(spark, sf001))
    exploded = re.findall(r"Generate explode\(.*", plan)
    assert exploded and not any("months" in step for step in exploded)

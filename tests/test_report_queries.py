"""Report, quality and time-series jobs against their reference SQL."""

import pytest
from conftest import assert_same_rows

from adrecon.plans import reports as jobs
from adrecon.plans import reports_sql as sql

CASES = [
    ("placement_month_cost", sql.PLACEMENT_MONTH_COST_SQL),
    ("pacing_report", sql.PACING_REPORT_SQL),
    ("budget_overrun", sql.BUDGET_OVERRUN_SQL),
    ("unplanned_delivery", sql.UNPLANNED_DELIVERY_SQL),
    ("undelivered_plan", sql.UNDELIVERED_PLAN_SQL),
    ("cost_by_publisher_month", sql.COST_BY_PUBLISHER_MONTH_SQL),
    ("client_month_invoice", sql.CLIENT_MONTH_INVOICE_SQL),
    ("package_cost_rollup", sql.PACKAGE_COST_ROLLUP_SQL),
    ("media_cost_variance", sql.MEDIA_COST_VARIANCE_SQL),
    ("rate_mismatch", sql.RATE_MISMATCH_SQL),
    ("cost_structure_mismatch", sql.COST_STRUCTURE_MISMATCH_SQL),
    ("flat_fee_accrual_check", sql.FLAT_FEE_ACCRUAL_CHECK_SQL),
    ("top_placements_by_cost", sql.TOP_PLACEMENTS_BY_COST_SQL),
    ("delivery_dedupe", sql.DELIVERY_DEDUPE_SQL),
    ("delivery_latest_file", sql.DELIVERY_LATEST_FILE_SQL),
    ("delivery_validation", sql.DELIVERY_VALIDATION_SQL),
    ("campaign_daily_kpis", sql.CAMPAIGN_DAILY_KPIS_SQL),
    ("late_delivery_report", sql.LATE_DELIVERY_REPORT_SQL),
    ("placement_name_history", sql.PLACEMENT_NAME_HISTORY_SQL),
    ("rolling_7day_delivery", sql.ROLLING_7DAY_DELIVERY_SQL),
    ("delivery_flight_islands", sql.DELIVERY_FLIGHT_ISLANDS_SQL),
    ("daily_impression_anomalies", sql.DAILY_IMPRESSION_ANOMALIES_SQL),
    ("campaign_month_cost", sql.CAMPAIGN_MONTH_COST_SQL),
    ("plan_delivery_coverage", sql.PLAN_DELIVERY_COVERAGE_SQL),
    ("package_child_split", sql.PACKAGE_CHILD_SPLIT_SQL),
    ("placement_day_cost", sql.PLACEMENT_DAY_COST_SQL),
    ("approx_distinct_placements", sql.APPROX_DISTINCT_PLACEMENTS_SQL),
    ("approx_top_campaigns", sql.APPROX_TOP_CAMPAIGNS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), reference, tables_dir)

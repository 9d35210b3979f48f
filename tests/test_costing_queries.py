"""Plan and costing jobs against their reference SQL on the sample tables."""

import pytest
from conftest import assert_same_rows

from adrecon.plans import costing as jobs
from adrecon.plans import costing_sql as sql

CASES = [
    ("plan_scope_month", sql.PLAN_SCOPE_MONTH_SQL),
    ("plan_scope_period", sql.PLAN_SCOPE_PERIOD_SQL),
    ("package_split", sql.PACKAGE_SPLIT_SQL),
    ("package_inherit", sql.PACKAGE_INHERIT_SQL),
    ("flat_plan", sql.PLAN_EXTRACT_PERIOD_SQL),
    ("child_count", sql.CHILD_COUNT_SQL),
    ("child_count_monthly", sql.CHILD_COUNT_MONTHLY_SQL),
    ("plan_enrich", sql.PLAN_ENRICH_SQL),
    ("delivery_rollup", sql.DELIVERY_ROLLUP_SQL),
    ("campaign_exclude", sql.CAMPAIGN_EXCLUDE_SQL),
    ("delivery_plan_match", sql.DELIVERY_PLAN_MATCH_SQL),
    ("cost_match", sql.COST_MATCH_SQL),
    ("cost_match_monthly_children", sql.COST_MATCH_MONTHLY_CHILDREN_SQL),
    ("delivered_cost", sql.DELIVERED_COST_SQL),
    ("unpriced_rows", sql.UNPRICED_ROWS_SQL),
    ("orphan_children", sql.ORPHAN_CHILDREN_SQL),
    ("duplicate_parents", sql.DUPLICATE_PARENTS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), reference, tables_dir)

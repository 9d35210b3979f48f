"""The same rows when joins cannot broadcast and adaptive execution splits
skewed partitions, as on a large cluster with a hot placement."""

import pytest
from conftest import assert_same_rows

from adrecon.plans import costing, costing_sql, reports, reports_sql

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.fixture
def no_broadcast(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,reference", [
    (costing.cost_match, costing_sql.COST_MATCH_SQL),
    (costing.cost_match_monthly_children, costing_sql.COST_MATCH_MONTHLY_CHILDREN_SQL),
    (reports.delivery_latest_file, reports_sql.DELIVERY_LATEST_FILE_SQL),
    (reports.undelivered_plan, reports_sql.UNDELIVERED_PLAN_SQL),
    (reports.pacing_report, reports_sql.PACING_REPORT_SQL),
], ids=["cost_match", "monthly_children", "latest_file", "undelivered", "pacing"])
def test_sort_merge_and_skew_splits(spark, odd, no_broadcast, job, reference):
    df = job(spark, odd)
    assert_same_rows(df, reference, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan

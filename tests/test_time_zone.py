"""Results do not depend on the session time zone: load days are UTC days
and month labels come from dates."""

import pytest
from conftest import assert_same_rows

from adrecon.plans import costing, costing_sql, reports, reports_sql


@pytest.fixture
def pacific(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def test_late_delivery_in_another_zone(spark, odd, pacific):
    assert_same_rows(reports.late_delivery_report(spark, odd), reports_sql.LATE_DELIVERY_REPORT_SQL, odd)


def test_cost_match_in_another_zone(spark, sf001, pacific):
    assert_same_rows(costing.cost_match(spark, sf001), costing_sql.COST_MATCH_SQL, sf001)

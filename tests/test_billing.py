"""Billing, budget and recovery jobs against their reference SQL, and what must
hold whatever the tables contain."""

from datetime import date

import pytest
import pyspark.sql.functions as F
from conftest import assert_same_rows

from adrecon.operators import billing, linkage, summaries
from adrecon.plans import billing as jobs
from adrecon.plans import billing_sql as sql
from adrecon.plans import costing, streams

CASES = [
    (jobs.late_cost_adjustments, sql.LATE_COST_ADJUSTMENTS_SQL),
    (jobs.invoice_reconciliation, sql.INVOICE_RECONCILIATION_SQL),
    (jobs.delivery_client_split, sql.DELIVERY_CLIENT_SPLIT_SQL),
    (jobs.flat_fee_daily_charges, sql.FLAT_FEE_DAILY_CHARGES_SQL),
    (jobs.cost_match_plan_in_force, sql.COST_MATCH_PLAN_IN_FORCE_SQL),
    (jobs.missing_report_recovery, sql.MISSING_REPORT_RECOVERY_SQL),
    (streams.streaming_budget_alerts, sql.STREAMING_BUDGET_ALERTS_SQL),
    (streams.current_delivery_table, sql.CURRENT_DELIVERY_TABLE_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), reference, tables_dir)


def test_adjustments_add_up(spark, sf01):
    found = jobs.late_cost_adjustments(spark, sf01).agg(F.sum("adjustment")).first()[0]
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    placements = spark.read.parquet(sf01 + "/placements.parquet")
    args = (placements, "ACME", date(2023, 7, 1), date(2026, 1, 1))
    total = F.sum("delivered_cost")
    now = costing.costing.cost_match(delivery, *args).agg(total).first()[0]
    then = costing.costing.cost_match(delivery.filter(billing.loaded_on_time()), *args).agg(total).first()[0]
    assert found == now - then


def test_hidden_links_are_found(spark, sf01):
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    placements = spark.read.parquet(sf01 + "/placements.parquet")
    findable, suggested, right = linkage.measure_links(delivery, placements, date(2023, 7, 1))
    assert findable >= 20
    assert right >= 0.8 * findable
    assert right >= 0.95 * suggested


def test_names_above_the_threshold_are_all_compared(spark):
    """Invented names of few common words, so that any pair may be similar."""
    plans = [("C", "Interactive", date(2024, 1, 1), " ".join("ab cd ef gh".split()[: 1 + i % 4]) + " w%d" % (i % 5), i) for i in range(12)]
    served = [(100 + i, " ".join("gh ef cd ab".split()[: 1 + i % 4]) + " w%d" % (i % 3), date(2024, 1, 5), 10) for i in range(12)]
    placements = spark.createDataFrame(plans, "client_name string, media_name string, plan_month date, placement string, placement_key long")
    placements = placements.selectExpr("*", "'x' campaign", "'Child' package_type", "cast(null as bigint) adserver_placement_id")
    delivery = spark.createDataFrame(served, "placement_id long, placement string, date date, impressions long").selectExpr("*", "'x' campaign")
    loose = {row["placement_key"]: row["similarity"] for row in linkage.suggest_links(delivery, placements, date(2024, 1, 1), 0.01).collect()}
    strict = {row["placement_key"]: row["similarity"] for row in linkage.suggest_links(delivery, placements, date(2024, 1, 1), 0.7).collect()}
    assert strict == {key: value for key, value in loose.items() if value >= 0.7} and strict


def test_distinct_placements_of_merged_days(spark, sf01):
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    ranges = [(date(2024, 1, 1), date(2024, 12, 31)), (date(2024, 7, 1), date(2024, 7, 3)), (date(1999, 1, 1), date(1999, 2, 1))]
    asked = spark.createDataFrame(ranges + ranges[:1], "from_date date, to_date date")
    found = summaries.distinct_placements(summaries.summarise_days(delivery.union(delivery)), asked).collect()
    exact = {}
    for first, last in ranges:
        days = delivery.filter(F.col("date").between(first, last)).groupBy("site")
        for row in days.agg(F.count("*").alias("n"), F.count_distinct("placement_id").alias("d")).collect():
            exact[first, last, row["site"]] = 2 * row["n"], row["d"]
    assert len(found) == len(exact)
    for row in found:
        rows, distinct = exact[row["from_date"], row["to_date"], row["site"]]
        assert row["rows"] == rows
        assert abs(row["placements_est"] - distinct) <= max(2, 0.1 * distinct)

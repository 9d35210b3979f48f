"""Jobs that write stored tables: contents, replacement and reruns."""

import os
from datetime import date, datetime, timezone

import brute
import pyspark.sql.functions as F
import pytest
from conftest import assert_same_rows, bag, duck

from adrecon.operators import plan as plan_ops
from adrecon.plans import costing_sql, files_sql, loads, loads_sql
from adrecon.schemas import COST_MATCH, DELIVERY, PLAN, REPORT_ROWS
from adrecon.sinks import csv, tables
from adrecon.sinks.reports import load_reports
from adrecon.sources.tables import same_text
from adrecon.storage import new_run_dir


def rows(df):
    return bag(tuple(r) for r in df.collect())


CASES = [
    ("plan_extract_month", loads_sql.PLAN_EXTRACT_MONTH_EXPORT_SQL),
    ("plan_extract_period", loads_sql.PLAN_EXTRACT_PERIOD_EXPORT_SQL),
    ("plan_reload", loads_sql.PLAN_RELOAD_SQL),
    ("cost_csv_export", loads_sql.COST_CSV_EXPORT_SQL),
    ("delivery_load_append", loads_sql.DELIVERY_LOAD_APPEND_SQL),
    ("delivery_replace_partitions", loads_sql.DELIVERY_REPLACE_PARTITIONS_SQL),
    ("cost_match_backfill", loads_sql.COST_MATCH_BACKFILL_SQL),
    ("cost_match_incremental", loads_sql.COST_MATCH_INCREMENTAL_SQL),
    ("delivery_quarantine", loads_sql.DELIVERY_QUARANTINE_TABLES_SQL),
    ("planning_view_scan", loads_sql.PLANNING_VIEW_SCAN_SQL),
    ("stored_delivery_scan", loads_sql.STORED_DELIVERY_SCAN_SQL),
    ("report_cost_match", files_sql.REPORT_COST_MATCH_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, reference):
    assert_same_rows(getattr(loads, name)(spark, odd), reference, odd)


def test_report_ingest_is_idempotent(spark, odd):
    target = os.path.join(new_run_dir(spark, "t-ingest"), "reports")
    files = spark.read.parquet(odd + "/landed_files.parquet").filter(F.col("kind") == "delivery_report")
    load_reports(files, target)
    load_reports(files, target)
    assert rows(tables.read_table(spark, target, REPORT_ROWS)) == bag(brute.report_rows(odd))


def test_plan_reload_replaces_only_written_months(spark, sf01):
    placements = spark.read.parquet(sf01 + "/placements.parquet")
    target = os.path.join(new_run_dir(spark, "t-reload"), "plan")
    old = plan_ops.build_plan(placements, "ACME", date(2025, 1, 1), since=date(2023, 7, 1))
    loads.reload_plan(old, target)
    new = plan_ops.build_plan(placements, "ACME", date(2026, 1, 1), since=date(2025, 1, 1))
    loads.reload_plan(new, target)
    loads.reload_plan(new, target)
    stored = tables.read_table(spark, target, PLAN)
    new_months = {r[0] for r in new.select("month").distinct().collect()}
    expect = old.filter(~F.col("month").isin(*new_months)).unionByName(new)
    assert rows(stored) == rows(expect)
    assert stored.filter(F.col("month").isin(*new_months)).filter(
        F.col("snapshot_date") != date(2026, 1, 1)
    ).count() == 0


def test_append_twice_doubles_and_replace_is_idempotent(spark, sf001):
    delivery = spark.read.parquet(sf001 + "/delivery.parquet")
    run = new_run_dir(spark, "t-delivery")
    appended, replaced = os.path.join(run, "a"), os.path.join(run, "r")
    tables.append(delivery, appended, ["date"])
    tables.append(delivery, appended, ["date"])
    assert rows(tables.read_table(spark, appended, DELIVERY)) == rows(delivery.unionByName(delivery))
    tables.replace_partitions(delivery, replaced, ["date"])
    day = delivery.agg(F.min("date")).first()[0]
    one_day = delivery.filter(F.col("date") == day).limit(1)
    tables.replace_partitions(one_day, replaced, ["date"])
    tables.replace_partitions(one_day, replaced, ["date"])
    expect = delivery.filter(F.col("date") != day).unionByName(one_day)
    assert rows(tables.read_table(spark, replaced, DELIVERY)) == rows(expect)


def test_daily_cost_match_against_stored_plan(spark, odd):
    got = loads.daily_cost_match(spark, odd)
    con = duck(odd)
    con.execute(
        "CREATE TABLE stored_plan (file_id BIGINT, snapshot_date DATE, month VARCHAR, "
        "publisher VARCHAR, product VARCHAR, campaign VARCHAR, placement VARCHAR, "
        "placement_number VARCHAR, cost_method VARCHAR, package_type VARCHAR, package_id BIGINT, "
        "adserver_placement_id BIGINT, planned_cost DECIMAL(18,4), planned_impressions BIGINT, "
        "placement_rate DECIMAL(18,4))"
    )
    con.executemany("INSERT INTO stored_plan VALUES (" + ",".join("?" * 15) + ")", brute.plan_rows(odd))
    sql = costing_sql.COST_MATCH_SQL.replace(
        costing_sql.PLAN_PERIOD_CTES, "plan AS (SELECT * EXCLUDE (file_id) FROM stored_plan)"
    )
    assert rows(got) == bag(con.execute(sql).fetchall())


def test_daily_refresh_rerun_adds_nothing(spark, odd):
    landed = spark.read.parquet(odd + "/landed_files.parquet")
    placements = spark.read.parquet(odd + "/placements.parquet")
    day = loads.latest_landing_day(landed)
    run = new_run_dir(spark, "t-refresh")
    dtarget, ptarget = os.path.join(run, "d"), os.path.join(run, "p")
    first = rows(loads.daily_refresh_run(spark, landed, placements, dtarget, ptarget, "ACME", date(2023, 7, 1), day))
    loads.daily_refresh_run(spark, landed, placements, dtarget, ptarget, "ACME", date(2023, 7, 1), day)
    ids = {
        f["file_id"] for f in brute.table(odd, "landed_files")
        if f["kind"] == "delivery_report" and f["landed_at"].astimezone(timezone.utc).date() == day
    }
    want = bag(r for r in brute.report_rows(odd) if r[0] in ids)
    assert first == want
    assert rows(tables.read_table(spark, dtarget, REPORT_ROWS)) == want
    plan = plan_ops.build_plan(placements, "ACME", day, since=date(2023, 7, 1))
    assert rows(tables.read_table(spark, ptarget, PLAN)) == rows(plan)


def test_backfill_rerun_and_other_dates(spark, sf01):
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    placements = spark.read.parquet(sf01 + "/placements.parquet")
    target = os.path.join(new_run_dir(spark, "t-backfill"), "cost")
    args = ("ACME", date(2023, 7, 1), date(2026, 1, 1))
    loads.backfill_cost(delivery, placements, target, *args, date(2023, 1, 1), date(2026, 12, 31))
    loads.backfill_cost(delivery, placements, target, *args, date(2024, 3, 1), date(2024, 3, 31))
    loads.backfill_cost(delivery, placements, target, *args, date(2024, 3, 1), date(2024, 3, 31))
    assert_same_rows(tables.read_table(spark, target, COST_MATCH), costing_sql.COST_MATCH_SQL, sf01)


def test_backfill_empties_dates_that_lost_their_delivery(spark, sf001):
    delivery = spark.read.parquet(sf001 + "/delivery.parquet")
    placements = spark.read.parquet(sf001 + "/placements.parquet")
    target = os.path.join(new_run_dir(spark, "t-withdrawn"), "cost")
    args = (placements, target, "ACME", date(2023, 7, 1), date(2026, 1, 1), date(2024, 3, 1), date(2024, 3, 31))
    loads.backfill_cost(delivery, *args)
    before = spark.read.parquet(target).select(*COST_MATCH.fieldNames())
    day = before.agg(F.min("del_date")).first()[0]
    expect = rows(before.filter(F.col("del_date") != day))
    assert expect
    for _ in range(2):
        loads.backfill_cost(delivery.filter(F.col("date") != day), *args)
        assert rows(spark.read.parquet(target).select(*COST_MATCH.fieldNames())) == expect
    loads.backfill_cost(delivery, *args)
    assert spark.read.parquet(target).select(*COST_MATCH.fieldNames()).filter(F.col("del_date") == day).count() > 0


def test_report_cost_follows_reports_that_land_later(spark, odd):
    landed_files = spark.read.parquet(odd + "/landed_files.parquet")
    placements = spark.read.parquet(odd + "/placements.parquet")
    run = new_run_dir(spark, "t-report-cost")
    args = (placements, os.path.join(run, "reports"))
    terms = ("ACME", date(2023, 7, 1), date(2026, 1, 1))
    first_half = landed_files.filter(F.col("file_id") % 2 == 0)
    loads.report_cost(spark, first_half, *args, os.path.join(run, "first"), *terms)
    path = loads.report_cost(spark, landed_files, *args, os.path.join(run, "second"), *terms)
    assert path.endswith("2025-12-31")
    assert_same_rows(csv.read_csv(spark, path, COST_MATCH), files_sql.REPORT_COST_MATCH_SQL, odd)


def test_text_scope_is_exact_whatever_the_source_compares(spark):
    names = spark.createDataFrame([("ACME",), ("acme",), ("ACME ",), (None,)], "client_name string")
    assert names.filter(same_text("client_name", "ACME")).collect() == [("ACME",)]


def test_incremental_rerun_is_idempotent(spark, sf01):
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    placements = spark.read.parquet(sf01 + "/placements.parquet")
    target = os.path.join(new_run_dir(spark, "t-incremental"), "cost")
    args = ("ACME", date(2023, 7, 1), date(2026, 1, 1))
    mark = datetime(2024, 6, 1, tzinfo=timezone.utc)
    loads.refresh_cost_incrementally(spark, delivery.filter(F.col("loaded_at") <= F.lit(mark)), placements, target, *args)
    loads.write_mark(spark, os.path.join(target, "_high_water_mark"), mark)
    loads.refresh_cost_incrementally(spark, delivery, placements, target, *args)
    loads.refresh_cost_incrementally(spark, delivery, placements, target, *args)
    stored = tables.read_table(spark, os.path.join(target, "rows"), COST_MATCH)
    assert_same_rows(stored, costing_sql.COST_MATCH_SQL, sf01)


def test_report_validation_matches_brute(spark, odd):
    assert rows(loads.report_file_validation(spark, odd)) == bag(brute.verdicts(odd))


def test_planning_view_filters_reach_the_scan(spark, sf01):
    plan = loads.planning_view_scan(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "client_name" in plan and "plan_month" in plan

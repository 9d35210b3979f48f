"""Jobs that follow revised plans against their reference SQL, and a cost table
that stays right when a run stops or exports come in another order."""

import os

import pytest
from conftest import assert_same_rows, bag
from pyspark.sql import functions as F

from adrecon.plans import revisions as jobs
from adrecon.plans import revisions_sql as sql
from adrecon.sources import landed
from adrecon.storage import new_run_dir


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_bridge_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = jobs.cost_change_bridge(spark, tables_dir)
    assert_same_rows(found, sql.COST_CHANGE_BRIDGE_SQL, tables_dir)
    effects = found.agg(F.count_if(F.col("delivery_effect") != 0), F.count_if(F.col("plan_effect") != 0)).first()
    assert min(effects) > 0


def test_cost_table_follows_all_exports(spark, sf001):
    assert_same_rows(jobs.cost_match_replan(spark, sf001), sql.COST_MATCH_REPLAN_SQL, sf001)


def files_below(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stopped_late_and_repeated_exports(spark, request, folder, monkeypatch):
    tables_dir = request.getfixturevalue(folder)
    delivery = spark.read.parquet(tables_dir + "/delivery.parquet")
    exports = spark.read.parquet(tables_dir + "/plan_exports.parquet")
    rows = landed.parse_plan_exports(exports)
    odd_files, even_files = rows.filter("file_id % 2 = 1"), rows.filter("file_id % 2 = 0")
    target = new_run_dir(spark, "t-revisions")
    jobs.reprice_revisions(spark, delivery, odd_files, target)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    # Stopped after the new plan was stored and before any cost was replaced.
    with monkeypatch.context() as patched:
        patched.setattr(jobs.tables, "merge_by_key", stop)
        with pytest.raises(RuntimeError):
            jobs.reprice_revisions(spark, delivery, even_files, target)
    # The next call brings other exports, which change nothing themselves.
    jobs.reprice_revisions(spark, delivery, odd_files, target)
    assert_same_rows(jobs.read_repriced(spark, target), sql.COST_MATCH_REPLAN_SQL, tables_dir)
    before = files_below(target)
    jobs.reprice_revisions(spark, delivery, even_files, target)
    assert files_below(target) == before


def test_only_revised_months_are_written_again(spark, sf001):
    delivery = spark.read.parquet(sf001 + "/delivery.parquet")
    plan = jobs.revisions.current_plan(landed.parse_plan_exports(spark.read.parquet(sf001 + "/plan_exports.parquet")))
    target = new_run_dir(spark, "t-revised-months")
    jobs.reprice_revisions(spark, delivery, plan, target)
    before = files_below(os.path.join(target, "rows"))
    matched = jobs.read_repriced(spark, target).filter("plan_placement_rate is not null").first()
    month, placement = matched["del_month"], matched["del_placement_id"]
    dearer = F.when(F.col("adserver_placement_id") == placement, F.col("placement_rate") + 1).otherwise(F.col("placement_rate"))
    revised = plan.filter(F.col("month") == month).withColumn("snapshot_date", F.date_add("snapshot_date", 1))
    revised = revised.withColumn("placement_rate", dearer.cast("decimal(18,4)"))
    kept = bag(tuple(row) for row in jobs.read_repriced(spark, target).filter(F.col("del_placement_id") != placement).collect())
    jobs.reprice_revisions(spark, delivery, revised, target)
    written = files_below(os.path.join(target, "rows")) - before
    assert {os.path.basename(os.path.dirname(path)) for path in written if path.endswith(".parquet")} == {"del_month=" + month}
    assert bag(tuple(row) for row in jobs.read_repriced(spark, target).filter(F.col("del_placement_id") != placement).collect()) == kept

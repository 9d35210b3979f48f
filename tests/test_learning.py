"""Learned estimates: the forecast against a plain-Python version and
against a naive baseline on held-out months; cost method suggestions on
held-out placements."""

import calendar
import statistics
import zlib
from collections import defaultdict
from datetime import datetime

import brute
import pyspark.sql.functions as F
import pytest
from conftest import assert_same_rows

from adrecon.operators import learning
from adrecon.plans import costing, learning_sql, reports


def test_forecast_matches_plain_python(spark, sf01):
    got = {(r["adserver_placement_id"], r["month"]): r for r in reports.month_end_delivery_forecast(spark, sf01).collect()}
    daily = defaultdict(lambda: [0, 0, 0])
    for r in brute.table(sf01, "delivery"):
        c = r["campaign"]
        if c is None or "dart search" in c.lower() or r["placement_id"] is None:
            continue
        d = r["date"]
        key = (r["placement_id"], (d.year, d.month))
        imps = r["impressions"] or 0
        daily[key][1] += imps
        if d.day <= 14:
            daily[key][0] += imps
        daily[key][2] = calendar.monthrange(d.year, d.month)[1]
    by_placement = defaultdict(list)
    for (pid, ym), v in daily.items():
        by_placement[pid].append((ym, v))
    planned = costing.plan_enrich(spark, sf01).select("adserver_placement_id", "month").distinct()
    assert set(got) == {tuple(r) for r in planned.collect()}
    for (pid, label), r in got.items():
        name, year = label.split("-")
        month = int(year), list(calendar.month_abbr).index(name)
        early, total, days = dict(by_placement[pid]).get(month, (0, 0, calendar.monthrange(*month)[1]))
        past = [t - e for ym, (e, t, _) in by_placement[pid] if ym < month]
        expect = round(early + sum(past) / len(past)) if past else round(early * days / 14)
        assert abs(r["forecast_impressions"] - expect) <= 1, (pid, label)
        assert r["actual_impressions"] == total and r["early_impressions"] == early


def test_forecast_beats_calendar_scaling_on_held_out_months(spark, sf01):
    rows = reports.month_end_delivery_forecast(spark, sf01).filter(
        (F.col("method") == "history") & (F.col("early_impressions") > 0) & (F.col("actual_impressions") > 0)
    ).collect()
    assert len(rows) > 50

    def error(forecast):
        return statistics.median(abs(forecast(r) - r["actual_impressions"]) / r["actual_impressions"] for r in rows)

    def by_calendar(r):
        month = datetime.strptime(r["month"], "%b-%Y")
        days = calendar.monthrange(month.year, month.month)[1]
        return r["early_impressions"] * days / learning.FORECAST_CUTOFF_DAY

    assert error(lambda r: r["forecast_impressions"]) < error(by_calendar)


def test_cost_method_suggestions_on_held_out_placements(spark, sf01):
    placements = spark.read.parquet(sf01 + "/placements.parquet")
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    profiles = learning.delivery_profiles(delivery)
    known = [
        (r[0], r[1]) for r in placements.filter(
            F.col("cost_method").isNotNull() & F.col("adserver_placement_id").isNotNull()
        ).select("adserver_placement_id", F.lower(F.rtrim("cost_method"))).distinct().collect()
    ]
    held = {pid for pid, _ in known if zlib.crc32(str(pid).encode()) % 3 == 0}
    train = spark.createDataFrame([(p, m) for p, m in known if p not in held], "adserver_placement_id long, method string")
    model = learning.learn_cost_methods(train, profiles)
    test_rows = placements.filter(F.col("adserver_placement_id").isin(*held)).drop("cost_method")
    predicted = {
        r["adserver_placement_id"]: r["suggested_method"]
        for r in learning.apply_cost_methods(test_rows, profiles, model).collect()
    }
    truth = {p: m for p, m in known if p in held}
    scored = [(predicted.get(p), m) for p, m in truth.items() if predicted.get(p) is not None]
    accuracy = sum(a == b for a, b in scored) / len(scored)
    majority = max(statistics.multimode(m for _, m in truth.items()), key=lambda x: x)
    baseline = sum(m == majority for m in truth.values()) / len(truth)
    assert accuracy > baseline


@pytest.mark.parametrize("name,reference", [
    ("month_end_delivery_forecast", learning_sql.MONTH_END_DELIVERY_FORECAST_SQL),
    ("cost_method_inference", learning_sql.COST_METHOD_INFERENCE_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(reports, name)(spark, tables_dir), reference, tables_dir)

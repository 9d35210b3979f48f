"""Estimates against exact values computed by brute force."""

import math

import pyspark.sql.functions as F

from adrecon.functions import month_label
from adrecon.plans import reports as jobs


def test_distinct_placements_within_error(spark, sf01):
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    exact = {
        (r[0], r[1]): r[2]
        for r in delivery.groupBy("campaign_id", month_label("date"))
        .agg(F.count_distinct("placement_id"))
        .collect()
    }
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_placements(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(0.05 * n, 0), (key, n, est[key])


def test_impression_quantiles_rank_error(spark, odd):
    rows = spark.read.parquet(odd + "/delivery.parquet").select("site", "impressions").collect()
    by_site = {}
    for site, imps in rows:
        if imps is not None:
            by_site.setdefault(site, []).append(imps)
    got = {r["site"]: r for r in jobs.approx_impression_quantiles(spark, odd).collect()}
    assert got.keys() == by_site.keys()
    for site, values in by_site.items():
        values.sort()
        n = len(values)
        r = got[site]
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo = values[max(0, math.floor(target - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
            assert lo <= est <= hi, (site, q, est, lo, hi)


def test_top_campaigns_thresholds(spark, sf01):
    delivery = spark.read.parquet(sf01 + "/delivery.parquet")
    totals = {
        r[0]: r[1] for r in delivery.groupBy("campaign_id").agg(F.sum("impressions")).collect()
    }
    grand = sum(v for v in totals.values() if v is not None)
    got = {r["campaign_id"]: r for r in jobs.approx_top_campaigns(spark, sf01).collect()}
    for cid, total in totals.items():
        if total is not None and total >= 0.01 * grand:
            assert cid in got
    for cid, r in got.items():
        assert totals[cid] >= 0.009 * grand
        assert abs(r["impressions_est"] - totals[cid]) <= 0.001 * grand
        assert abs(r["share"] - r["impressions_est"] / grand) < 1e-12

"""Readers of landed files and saved catalog pages against plain-Python
versions of the same rules."""

from collections import Counter

import brute
import pytest
import pyspark.sql.functions as F
from conftest import bag

from adrecon.plans import files as jobs
from adrecon.sources import landed

FOLDERS = ["sf001", "sf01", "odd"]


def rows(df):
    return bag(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_rows(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(jobs.report_rows(spark, d)) == bag(brute.report_rows(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_rows_by_content(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(jobs.report_read_by_content(spark, d)) == bag(brute.report_rows_by_content(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_plan_csv_read(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(jobs.plan_csv_read(spark, d)) == bag(brute.plan_rows(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_verdicts(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(jobs.report_file_verdicts(spark, d)) == bag(brute.verdicts(d))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_page_order(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(jobs.catalog_page_order(spark, d)) == bag(brute.page_order(d))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_flatten(spark, request, folder):
    d = request.getfixturevalue(folder)
    want_profiles = [
        (no, pos, *(None,) * 3) if it is None else (no, pos, it["profileId"], it["userName"], it["accountId"])
        for _, no, pos, it in brute.flattened(d, "profiles")
    ]
    assert rows(jobs.catalog_profiles_flatten(spark, d)) == bag(want_profiles)
    want_reports = [
        (lid, no, pos, *((None,) * 3 if it is None else (it["id"], it["name"], it["type"])))
        for lid, no, pos, it in brute.flattened(d, "reports")
    ]
    assert rows(jobs.catalog_reports_flatten(spark, d)) == bag(want_reports)

    def files_row(lid, no, pos, it):
        if it is None:
            return (lid, no, pos) + (None,) * 6
        rng = it["dateRange"] or {}
        return (
            lid, no, pos, it["id"], it["fileName"], it["status"], it["format"],
            brute.as_date(rng.get("startDate")), brute.as_date(rng.get("endDate")),
        )

    want_files = [files_row(*r) for r in brute.flattened(d, "files")]
    assert rows(jobs.catalog_files_flatten(spark, d)) == bag(want_files)


def _resolve(d):
    profiles = [r for r in brute.flattened(d, "profiles") if r[3] is not None]
    reports = [r for r in brute.flattened(d, "reports") if r[3] is not None]
    files = [r for r in brute.flattened(d, "files") if r[3] is not None]
    out = []
    for q in brute.table(d, "report_requests"):
        pid = rid = f = None
        cands = sorted((no, pos, it["profileId"]) for _, no, pos, it in profiles if it["accountId"] == q["account_id"])
        if cands:
            pid = cands[0][2]
            reps = sorted(
                (no, pos, it["id"]) for lid, no, pos, it in reports if lid == pid and it["name"] == q["report_name"]
            )
            if reps:
                rid = reps[-1][2]
                if q["end_date"] is not None:
                    end = q["end_date"].isoformat()
                    fl = sorted(
                        ((no, pos, it["id"] or ""), i) for i, (lid, no, pos, it) in enumerate(files)
                        if lid == rid and (it["dateRange"] or {}).get("endDate") == end
                    )
                    if fl:
                        f = files[fl[0][1]][3]
        if f is None:
            out.append((q["request_id"], pid, rid, None, None, None, None))
        else:
            base = f["fileName"] or f["id"]
            name = None if base is None else base + (".csv" if f["format"] == "CSV" else ".xml")
            out.append((q["request_id"], pid, rid, f["id"], f["status"], f["status"] == "REPORT_AVAILABLE", name))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_resolve(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = rows(jobs.report_file_resolve(spark, d))
    assert got == bag(_resolve(d))
    assert sum(got.values()) == len(brute.table(d, "report_requests"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_freshness(spark, request, folder):
    d = request.getfixturevalue(folder)
    files = [r for r in brute.flattened(d, "files")]
    want = []
    for lid, no, pos, it in brute.flattened(d, "reports"):
        rid = None if it is None else it["id"]
        mine = [f for flid, _, _, f in files if flid == rid]
        st = Counter((f or {}).get("status") for f in mine)
        avail = [
            brute.as_date(((f or {}).get("dateRange") or {}).get("endDate"))
            for f in mine if (f or {}).get("status") == "REPORT_AVAILABLE"
        ]
        avail = [a for a in avail if a is not None]
        want.append((
            lid, rid, None if it is None else it["name"], len(mine), st["REPORT_AVAILABLE"],
            st["PROCESSING"], len(mine) - st["REPORT_AVAILABLE"] - st["PROCESSING"],
            max(avail) if avail else None,
        ))
    assert rows(jobs.report_file_freshness(spark, d)) == bag(want)


def test_one_large_report_is_parsed_by_several_tasks(spark):
    # A made-up report: head lines, 20,000 equal-looking days, a total line.
    line = "2024-01-{0:02d},1,Spring,{1},Banner,CPM,1.5,10,5,1,0,0,0.5"
    body = [line.format(i % 28 + 1, i) for i in range(20000)]
    text = "\n".join(["head"] * 11 + ["Date,..."] + body + ["Grand Total:"])
    parsed = landed.parse_delivery_reports(spark.createDataFrame([(1, text)], "file_id long, content string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = parsed.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1 and sum(n for _, n in tasks) == 20000
    assert parsed.agg(F.count_distinct("placement_id")).first()[0] == 20000

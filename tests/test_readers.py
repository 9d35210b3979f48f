"""Path-based readers and loaders: plan export round trip, saved catalog
pages as JSON lines, report folders read both ways."""

import json
import os
from datetime import date

import brute
from conftest import bag

from adrecon.operators import plan as plan_ops
from adrecon.plans import files as file_jobs
from adrecon.plans import loads
from adrecon.schemas import DELIVERY, PLAN
from adrecon.sinks import tables
from adrecon.sources import catalog, landed
from adrecon.storage import new_run_dir


def rows(df):
    return bag(tuple(r) for r in df.collect())


def test_plan_export_round_trip(spark, odd):
    placements = spark.read.parquet(odd + "/placements.parquet")
    flat = plan_ops.build_plan(placements, "ACME", date(2026, 1, 1), since=date(2023, 7, 1))
    path = loads.export_plan(flat, new_run_dir(spark, "t-export"), "ACME", date(2023, 7, 1), date(2026, 1, 1))
    back = landed.read_plan_csv(spark, path).select(*PLAN.fieldNames())
    assert rows(back) == rows(flat)


def test_catalog_json_pages(spark, odd):
    folder = os.path.join(new_run_dir(spark, "t-catalog-json"), "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "pages.json"), "w", encoding="utf-8") as out:
        for page in brute.table(odd, "file_pages"):
            page = dict(page, fetched_at=page["fetched_at"].isoformat())
            out.write(json.dumps(page) + "\n")
    got = catalog.read_catalog(spark, folder, catalog.FILES)
    assert rows(got) == rows(file_jobs.catalog_files_flatten(spark, odd))


def test_report_folder_both_ways(spark, sf001):
    folder = os.path.join(new_run_dir(spark, "t-report-folder"), "landing")
    os.makedirs(folder)
    for f in brute.table(sf001, "landed_files"):
        if f["kind"] == "delivery_report":
            with open(os.path.join(folder, "{0}.csv".format(f["file_id"])), "w", newline="") as out:
                out.write(f["content"])
    whole = landed.read_delivery_report(spark, folder)
    pieces = landed.read_delivery_report(spark, folder, by_content=True)
    assert rows(whole) == rows(pieces)
    assert whole.count() == len(brute.report_rows(sf001))


def test_load_table_modes(spark, sf001):
    delivery = spark.read.parquet(sf001 + "/delivery.parquet")
    target = os.path.join(new_run_dir(spark, "t-load"), "delivery")
    tables.load_table(delivery, target, "replace_partitions", ["date"])
    tables.load_table(delivery, target, "replace_partitions", ["date"])
    assert rows(tables.read_table(spark, target, DELIVERY)) == rows(delivery)

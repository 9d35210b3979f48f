"""Catalog and landed-file jobs against their reference SQL."""

import importlib

import pytest
from conftest import assert_same_rows

from adrecon.plans import files as jobs
from adrecon.plans import files_sql as sql

CASES = [
    ("catalog_profiles_flatten", sql.CATALOG_PROFILES_FLATTEN_SQL),
    ("catalog_reports_flatten", sql.CATALOG_REPORTS_FLATTEN_SQL),
    ("catalog_files_flatten", sql.CATALOG_FILES_FLATTEN_SQL),
    ("catalog_page_order", sql.CATALOG_PAGE_ORDER_SQL),
    ("report_file_resolve", sql.REPORT_FILE_RESOLVE_SQL),
    ("report_file_freshness", sql.REPORT_FILE_FRESHNESS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), reference, tables_dir)


FILE_CASES = [
    ("report_ingest_batch", "loads", sql.REPORT_INGEST_BATCH_SQL),
    ("report_read_by_content", "files", sql.REPORT_READ_BY_CONTENT_SQL),
    ("plan_csv_read", "files", sql.PLAN_CSV_READ_SQL),
    ("plan_latest_snapshot", "files", sql.PLAN_LATEST_SNAPSHOT_SQL),
    ("report_file_validation", "loads", sql.REPORT_FILE_VALIDATION_SQL),
    ("daily_refresh", "loads", sql.DAILY_REFRESH_SQL),
    ("daily_cost_match", "loads", sql.DAILY_COST_MATCH_SQL),
    ("incremental_report_ingest", "streams", sql.INCREMENTAL_REPORT_INGEST_SQL),
    ("streaming_report_validation", "streams", sql.STREAMING_REPORT_VALIDATION_SQL),
    ("plan_change_history", "files", sql.PLAN_CHANGE_HISTORY_SQL),
]


@pytest.mark.parametrize("name,module,reference", FILE_CASES, ids=[c[0] for c in FILE_CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_landed_file_jobs_match_reference_sql(spark, request, folder, name, module, reference):
    tables_dir = request.getfixturevalue(folder)
    job = getattr(importlib.import_module("adrecon.plans." + module), name)
    assert_same_rows(job(spark, tables_dir), reference, tables_dir)

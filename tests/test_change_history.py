"""Plan change history over hand-made snapshots: a change, an unchanged
snapshot, a removal and NULL terms.  All values are made up for the test."""

import csv
import io
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import assert_same_rows

from adrecon.operators import plan
from adrecon.plans import files, files_sql
from adrecon.schemas import PLAN

S1, S2, S3 = date(2024, 1, 10), date(2024, 2, 10), date(2024, 3, 10)


def row(snapshot, number, cost, method="CPM", month="Mar-2024", ad=1):
    return dict(
        snapshot_date=snapshot, month=month, publisher="Pub", product="Prod", campaign="C",
        placement="P", placement_number=number, cost_method=method, package_type="Standalone",
        package_id=None, adserver_placement_id=ad,
        planned_cost=None if cost is None else Decimal(cost), planned_impressions=10,
        placement_rate=Decimal("2"),
    )


def test_versions(spark):
    stored = spark.createDataFrame(
        [
            row(S1, "A", "100"), row(S2, "A", "100"), row(S3, "A", "150"),  # changed at S3
            row(S1, "B", None), row(S2, "B", None), row(S3, "B", None),  # NULL cost, never changes
            row(S1, "C", "50"), row(S2, "C", "50"),  # dropped from the S3 plan
            row(S2, "D", "70"), row(S2, "D", "70"),  # repeated within a snapshot
        ],
        PLAN,
    )
    got = {
        (r["placement_number"], r["valid_from"]): (r["valid_to"], r["is_current"], r["removed"], r["planned_cost"])
        for r in plan.change_history(stored).collect()
    }
    assert got == {
        ("A", S1): (S3, False, False, Decimal("100")),
        ("A", S3): (None, True, False, Decimal("150")),
        ("B", S1): (None, True, False, None),
        ("C", S1): (S3, False, True, Decimal("50")),
        ("D", S2): (S3, False, True, Decimal("70")),
    }


def test_placement_that_disappears_and_returns(spark):
    stored = spark.createDataFrame(
        [
            row(S1, "A", "100"), row(S2, "A", "100"), row(S3, "A", "100"),
            row(S1, "E", "10"), row(S3, "E", "10"),  # back with the same terms
            row(S1, "F", "10"), row(S3, "F", "20"),  # back with others
        ],
        PLAN,
    )
    got = {
        (r["placement_number"], r["valid_from"]): (r["valid_to"], r["is_current"], r["removed"])
        for r in plan.change_history(stored).collect()
    }
    assert got == {
        ("A", S1): (None, True, False),
        ("E", S1): (S2, False, True),
        ("E", S3): (None, True, False),
        ("F", S1): (S2, False, True),
        ("F", S3): (None, True, False),
    }


def test_latest_snapshot_per_month(spark):
    stored = spark.createDataFrame(
        [row(S1, "A", "100"), row(S2, "A", "120"), row(S1, "B", "5", month="Apr-2024"),
         row(None, "C", "1", month="May-2024")],
        PLAN,
    )
    got = sorted((r["month"], r["placement_number"], r["snapshot_date"]) for r in plan.latest_snapshot(stored).collect())
    assert got == [("Apr-2024", "B", S1), ("Mar-2024", "A", S2)]


def test_history_from_plan_exports_matches_reference_sql(spark, tmp_path):
    def export(snapshot, rows):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(["Date", "Month", "Publisher", "Product", "Campaign", "Placement", "Placment_Number",
                         "Cost_Method", "Package_Type", "Package_ID", "Adserver_Placement_ID",
                         "Planned_Cost", "Planned_Impressions", "Placement_Rate"])
        for number, cost, method in rows:  # made-up plan rows
            writer.writerow([snapshot.isoformat(), "Mar-2024", "Pub, Inc.", "Prod", 'Say "hi"', "P",
                             number, method, "Standalone", "", "7.0", cost, "10.0", "2"])
        return out.getvalue()

    contents = [
        export(S1, [("A", "100", "CPM"), ("B", "", "CPM"), ("C", "50", "Flat")]),
        export(S2, [("A", "100", "CPM"), ("B", "", "CPM"), ("C", "50", "Flat"), ("C", "50", "Flat")]),
        export(S3, [("A", "150", "CPM"), ("B", "", None)]),
    ]
    landed = pa.table({
        "file_id": pa.array([1, 2, 3], pa.int64()),
        "path": pa.array(["plan/{0}.csv".format(i) for i in range(3)]),
        "kind": pa.array(["plan_export"] * 3),
        "landed_at": pa.array([datetime(2024, 3, d, tzinfo=timezone.utc) for d in (1, 2, 3)], pa.timestamp("us", tz="UTC")),
        "content": pa.array(contents),
    })
    pq.write_table(landed, str(tmp_path / "landed_files.parquet"))
    history = files.plan_change_history(spark, str(tmp_path))
    assert history.count() == 5
    assert_same_rows(history, files_sql.PLAN_CHANGE_HISTORY_SQL, str(tmp_path))

"""A small hand-worked case that reaches every pricing outcome, package
inheritance with NULL terms, orphans, child counts over all months and per
month, search campaigns, case and blank variants and unplanned delivery.

All placements, names and amounts are made up for the test."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Row

from adrecon.operators import costing, plan
from adrecon.schemas import DELIVERY, PLACEMENTS

PLACEMENT_ROWS = [
    # client, media, month, key, type, package_id, adserver_id, method, cost, imps, rate
    ("ACME", "Interactive", date(2018, 7, 1), 100, "Package", None, None, "Flat", "9300", 900000, "0"),
    ("ACME", "Interactive", date(2018, 7, 1), 101, "Child", 100, 1, "CPM", "1", 1, "9"),
    ("ACME", "Interactive", date(2018, 7, 1), 102, "Child", 100, 2, None, None, None, None),
    ("ACME", "Interactive", date(2018, 7, 1), 103, "Child", 100, None, None, None, None, None),
    ("ACME", "Interactive", date(2018, 9, 1), 100, "Package", None, None, "Flat", "6000", 500000, "0"),
    ("ACME", "Interactive", date(2018, 9, 1), 101, "Child", 100, 1, None, None, None, None),
    ("ACME", "Interactive", date(2018, 7, 1), 200, "Standalone", None, 3, "CPM", "5000", 400000, "12.5"),
    ("ACME", "Interactive", date(2020, 2, 1), 201, "Standalone", None, 4, "Flat", "2900", 0, "0"),
    ("ACME", "Interactive", date(2018, 7, 1), 202, "Standalone", None, 5, "CPM", "0", 0, "10"),
    ("ACME", "Interactive", date(2018, 7, 1), 203, "Standalone", None, 6, "CPC", "700", 0, "0.5"),
    ("ACME", "Interactive", date(2018, 7, 1), 300, "Package", None, None, "CPM", None, None, "4"),
    ("ACME", "Interactive", date(2018, 7, 1), 301, "Child", 300, 7, "Flat", "0", 5, "9"),
    ("ACME", "Interactive", date(2018, 7, 1), 401, "Child", 400, 8, "Flat", "310", 0, "0"),
    ("ACME", "Interactive", date(2018, 7, 1), 204, "Standalone ", None, 11, "flat", "3100", 0, "2"),
    ("ACME", "Interactive", date(2018, 7, 1), 500, None, None, 9, "CPM", "100", 0, "3"),
    ("OTHER", "Interactive", date(2018, 7, 1), 600, "Standalone", None, 3, "CPM", "1", 1, "99"),
    ("ACME", "Print", date(2018, 7, 1), 601, "Standalone", None, 3, "CPM", "1", 1, "99"),
    ("ACME", "interactive", date(2018, 7, 1), 602, "Standalone", None, 3, "CPM", "1", 1, "99"),
    ("ACME", "Interactive", date(2018, 6, 1), 200, "Standalone", None, 3, "CPM", "1", 1, "99"),
]

DELIVERY_ROWS = [
    (date(2018, 7, 10), "Brand", 1, "Flat", 100),
    (date(2018, 9, 10), "Brand", 1, "Flat", 100),
    (date(2018, 7, 10), "Brand", 3, "CPM", 1500),
    (date(2018, 7, 10), "Brand", 3, "CPM", 500),
    (date(2018, 6, 30), "Brand", 3, "CPM", 1000),
    (date(2020, 2, 29), "Brand", 4, "Flat", 100),
    (date(2018, 7, 10), "Brand", 5, "CPM", 1000),
    (date(2018, 7, 10), "Brand", 6, "CPC", 1000),
    (date(2018, 7, 10), "Brand", 7, "CPM", 2500),
    (date(2018, 7, 10), "Brand", 8, "Flat", 100),
    (date(2018, 7, 10), "Brand", 9, "CPM", 1000),
    (date(2018, 7, 10), "Brand", 10, "CPA", 1000),
    (date(2018, 7, 10), "Brand", 11, "cpm ", 3000),
    (date(2018, 7, 11), "US DART Search Q3", 3, "CPM", 1000),
    (date(2018, 7, 12), "dart search", 3, "CPM", 1000),
    (date(2018, 7, 13), None, 3, "CPM", 1000),
    (date(2018, 7, 14), "US DART  Search", 3, "CPM", 1000),
]

# (date, placement_id) -> (cost with children counted over all months,
#                          cost with children counted per month)
EXPECTED = {
    (date(2018, 7, 10), 1): ("75", "100"),  # 9300/31/4 or 9300/31/3
    (date(2018, 9, 10), 1): ("50", "200"),  # 6000/30/4 or 6000/30/1
    (date(2018, 7, 10), 3): ("25", "25"),  # 2000*12.5/1000
    (date(2018, 7, 14), 3): ("12.5", "12.5"),  # two blanks: not a search campaign
    (date(2018, 6, 30), 3): (None, None),  # no plan that month
    (date(2020, 2, 29), 4): ("100", "100"),  # 2900/29, leap year
    (date(2018, 7, 10), 5): ("0", "0"),  # zero budget beats CPM
    (date(2018, 7, 10), 6): (None, None),  # no rule for CPC
    (date(2018, 7, 10), 7): ("10", "10"),  # package's NULL budget replaces 0; CPM at 4
    (date(2018, 7, 10), 8): ("10", "10"),  # orphan keeps its own terms: 310/31/1
    (date(2018, 7, 10), 9): (None, None),  # its plan row had no type
    (date(2018, 7, 10), 10): ("0", "0"),  # CPA needs no plan
    (date(2018, 7, 10), 11): ("6", "6"),  # CPM beats Flat, case and blanks ignored
}


@pytest.fixture(scope="module")
def inputs(spark):
    prow = [
        Row(
            client_name=c, media_name=m, plan_month=mo, publisher="Pub", product="Prod",
            campaign="Camp", placement="Pl{0}".format(k), placement_number="P{0}".format(k),
            cost_method=meth, package_type=t, package_id=pkg, adserver_placement_id=ad,
            placement_key=k, planned_cost=None if cost is None else Decimal(cost),
            planned_impressions=imps, placement_rate=None if rate is None else Decimal(rate),
        )
        for c, m, mo, k, t, pkg, ad, meth, cost, imps, rate in PLACEMENT_ROWS
    ]
    drow = [
        Row(
            date=d, campaign_id=1, campaign=camp, placement_id=pid, placement="Pl",
            site="s", placement_cost_structure=cs, placement_rate=Decimal("1"),
            impressions=imps, viewable_impressions=0, clicks=0, video_plays=0,
            video_completions=0, media_cost=Decimal("0"), source_file="f", loaded_at=None,
        )
        for d, camp, pid, cs, imps in DELIVERY_ROWS
    ]
    return spark.createDataFrame(prow, PLACEMENTS), spark.createDataFrame(drow, DELIVERY)


@pytest.mark.parametrize("scope,index", [("all", 0), ("month", 1)])
def test_golden_costs(inputs, scope, index):
    placements, delivery = inputs
    result = costing.cost_match(delivery, placements, "ACME", date(2018, 7, 1), date(2019, 1, 1), scope)
    got = {(r["del_date"], r["del_placement_id"]): r["delivered_cost"] for r in result.collect()}
    assert len(got) == result.count() == len(EXPECTED)
    want = {k: None if v[index] is None else Decimal(v[index]) for k, v in EXPECTED.items()}
    assert got == want


def test_plan_rows_and_terms(inputs):
    placements, _ = inputs
    flat = plan.build_plan(placements, "ACME", date(2019, 1, 1), since=date(2018, 7, 1))
    rows = {(r["month"], r["placement_number"]): r for r in flat.collect()}
    assert flat.count() == 11
    child = rows[("Sep-2018", "P101")]
    assert (child["cost_method"], child["planned_cost"]) == ("Flat", Decimal("6000"))
    inherited_null = rows[("Jul-2018", "P301")]
    assert inherited_null["planned_cost"] is None and inherited_null["cost_method"] == "CPM"
    orphan = rows[("Jul-2018", "P401")]
    assert orphan["planned_cost"] == Decimal("310")


def test_conflicting_package_rows_fail(spark, inputs):
    placements, _ = inputs
    clash = spark.createDataFrame(
        [placements.filter("placement_key = 100 AND plan_month = '2018-07-01'").first().asDict() | {"planned_cost": Decimal("1")}],
        PLACEMENTS,
    )
    flat = plan.build_plan(placements.unionByName(clash), "ACME", date(2019, 1, 1), since=date(2018, 7, 1))
    with pytest.raises(Exception, match="conflicting package rows"):
        flat.collect()


def test_identical_repeated_packages_count_once(spark, inputs):
    placements, _ = inputs
    again = placements.filter("placement_key IN (100, 300)")
    flat = plan.build_plan(placements.unionByName(again), "ACME", date(2019, 1, 1), since=date(2018, 7, 1))
    assert flat.count() == 11

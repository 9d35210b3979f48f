"""Properties of the costing steps, and a randomized comparison of the whole
cost match with a plain-Python implementation of its rules.

Random placements and delivery rows are made up by the test."""

import calendar
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyspark.sql.functions as F
from conftest import bag
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adrecon.operators import costing, delivery as dlv, plan
from adrecon.plans import costing as jobs
from adrecon.schemas import DELIVERY, PLACEMENTS


def rows(df):
    return bag(tuple(r) for r in df.collect())


def test_rollup_keeps_every_total(spark, odd):
    delivery = spark.read.parquet(odd + "/delivery.parquet")
    daily = dlv.rollup_delivery(delivery)
    for m in dlv.MEASURES:
        assert delivery.agg(F.sum(m)).first()[0] == daily.agg(F.sum(m)).first()[0]


def test_inherit_keeps_row_count(spark, odd):
    scoped = jobs.plan_scope_period(spark, odd)
    packages, others = plan.split_packages(scoped)
    assert plan.inherit_package_terms(others, packages).count() == others.count()


def test_match_keeps_rollup_rows_with_unique_plan_keys(spark, odd):
    daily = jobs.delivery_rollup(spark, odd)
    enriched = jobs.plan_enrich(spark, odd).dropDuplicates(["adserver_placement_id", "month"])
    assert costing.match_plan(daily, enriched).count() == daily.count()


def test_result_does_not_depend_on_partitioning(spark, odd):
    delivery = spark.read.parquet(odd + "/delivery.parquet")
    placements = spark.read.parquet(odd + "/placements.parquet")
    args = ("ACME", date(2023, 7, 1), date(2026, 1, 1))
    a = costing.cost_match(delivery, placements, *args)
    b = costing.cost_match(delivery.repartition(13), placements.repartition(7, "placement_key"), *args)
    assert rows(a) == rows(b)


def test_flat_fee_delivered_daily_sums_to_the_fee(spark):
    fee = Decimal("1000.0000")
    placement = {f.name: None for f in PLACEMENTS.fields} | dict(
        client_name="ACME", media_name="Interactive", plan_month=date(2024, 2, 1),
        package_type="Standalone", cost_method="Flat", adserver_placement_id=7, placement_key=1,
        planned_cost=fee,
    )
    days = [date(2024, 2, d) for d in range(1, 30)]
    deliveries = [
        {f.name: None for f in DELIVERY.fields}
        | dict(date=d, campaign_id=1, campaign="Brand", placement_id=7, placement="P",
               placement_cost_structure="Flat", impressions=10)
        for d in days
    ]
    cost = costing.cost_match(
        spark.createDataFrame(deliveries, DELIVERY),
        spark.createDataFrame([placement], PLACEMENTS),
        "ACME", date(2024, 1, 1), date(2024, 3, 1),
    )
    total = cost.agg(F.sum("delivered_cost")).first()[0]
    assert abs(total - fee) <= Decimal("0.0000005") * len(days)


# --- randomized comparison with a plain-Python cost match ------------------

MONTHS = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
TYPES = ["Package", "Child", "child", "Standalone", "Standalone ", None, "Other"]
METHODS = ["Flat", "flat ", "CPM", "cpm", "CPA", "CPC", None]
STRUCTURES = ["CPM", "cpm ", "Cpa", "Flat", "CPC", None]
CAMPAIGNS = ["Brand", "US DART Search", "dart search x", "DART  Search", None]
MONEY = st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("100.5"), Decimal("3100"), Decimal("7")]))

placement_rows = st.lists(
    st.tuples(
        st.sampled_from(["ACME", "OTHER"]),
        st.sampled_from(["Interactive", "Interactive ", "Print"]),
        st.sampled_from(MONTHS),
        st.integers(1, 6),  # placement key
        st.sampled_from(TYPES),
        st.one_of(st.none(), st.integers(1, 6)),  # package id
        st.one_of(st.none(), st.integers(1, 4)),  # ad-server id
        st.sampled_from(METHODS),
        MONEY,
        st.one_of(st.none(), st.integers(0, 1000)),
        MONEY,
    ),
    max_size=14,
)

delivery_rows = st.lists(
    st.tuples(
        st.sampled_from([date(2024, 1, 5), date(2024, 2, 29), date(2024, 3, 31), date(2023, 12, 1)]),
        st.sampled_from(CAMPAIGNS),
        st.one_of(st.none(), st.integers(1, 4)),
        st.sampled_from(STRUCTURES),
        st.one_of(st.none(), st.integers(0, 5000)),
    ),
    max_size=14,
)


def norm(s):
    return None if s is None else s.rstrip(" ").lower()


def label(d):
    return "{0}-{1}".format(calendar.month_abbr[d.month], d.year)


def half_up(q: Fraction) -> Decimal:
    scaled = q * 10**6
    sign = -1 if scaled < 0 else 1
    n = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return Decimal(sign * n).scaleb(-6).quantize(Decimal("0.000001"))


def python_cost_match(placements, deliveries, child_scope):
    scoped = [p for p in placements if p[0] == "ACME" and p[1] == "Interactive" and p[2] >= MONTHS[0]]
    terms = {}
    for p in scoped:
        if norm(p[4]) == "package":
            terms.setdefault((p[3], p[2]), set()).add((p[7], p[8], p[9], p[10]))
    if any(len(v) > 1 for v in terms.values()):
        return None
    flat = []
    for p in scoped:
        if p[4] is None or norm(p[4]) == "package":
            continue
        method, cost, imps, rate = p[7], p[8], p[9], p[10]
        if (p[5], p[2]) in terms and p[5] is not None:
            method, cost, imps, rate = next(iter(terms[(p[5], p[2])]))
        flat.append(dict(month=label(p[2]), type=p[4], package_id=p[5], ad=p[6],
                         method=method, cost=cost, imps=imps, rate=rate))
    counts = Counter(
        (r["package_id"],) + ((r["month"],) if child_scope == "month" else ())
        for r in flat if r["package_id"] is not None
    )
    enriched = [r | {"child_num": None if r["package_id"] is None else counts[
        (r["package_id"],) + ((r["month"],) if child_scope == "month" else ())]}
        for r in flat if r["ad"] is not None]
    sums = defaultdict(list)
    for d, camp, pid, cs, imps in deliveries:
        if camp is None or "dart search" in camp.lower():
            continue
        sums[(d, camp, pid, cs)].append(imps)
    out = []
    for (d, camp, pid, cs), values in sums.items():
        present = [v for v in values if v is not None]
        imps = sum(present) if present else None
        partners = [e for e in enriched if pid is not None and e["ad"] == pid and e["month"] == label(d)]
        for e in partners or [None]:
            out.append((d, pid, camp, cs, imps, None if e is None else e["ad"], price(d, cs, imps, e)))
    return Counter(out)


def price(d, cs, imps, e):
    days = calendar.monthrange(d.year, d.month)[1]
    planned = None if e is None else e["cost"]
    if planned is not None and planned == 0:
        return Decimal(0).quantize(Decimal("0.000001"))
    if norm(cs) == "cpa":
        return Decimal(0).quantize(Decimal("0.000001"))
    if norm(cs) == "cpm":
        if e is None or imps is None or e["rate"] is None:
            return None
        return half_up(Fraction(imps) * Fraction(e["rate"]) / 1000)
    if e is None:
        return None
    method, ptype = norm(e["method"]), norm(e["type"])
    if method == "flat" and ptype == "child":
        if planned is None or e["child_num"] is None:
            return None
        return half_up(Fraction(planned) / (days * e["child_num"]))
    if method == "flat" and ptype == "standalone":
        return None if planned is None else half_up(Fraction(planned) / days)
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(placement_rows, delivery_rows, st.sampled_from(["all", "month"]))
def test_cost_match_equals_plain_python(spark, placements, deliveries, child_scope):
    expected = python_cost_match(placements, deliveries, child_scope)
    pdf = spark.createDataFrame(
        [
            dict(client_name=c, media_name=m, plan_month=mo, publisher=None, product=None, campaign=None,
                 placement=None, placement_number=None, cost_method=meth, package_type=t, package_id=pkg,
                 adserver_placement_id=ad, placement_key=k, planned_cost=cost,
                 planned_impressions=imps, placement_rate=rate)
            for c, m, mo, k, t, pkg, ad, meth, cost, imps, rate in placements
        ],
        PLACEMENTS,
    )
    ddf = spark.createDataFrame(
        [
            {f.name: None for f in DELIVERY.fields}
            | dict(date=d, campaign_id=1, campaign=camp, placement_id=pid, placement="P",
                   placement_cost_structure=cs, impressions=imps)
            for d, camp, pid, cs, imps in deliveries
        ],
        DELIVERY,
    )
    result = costing.cost_match(ddf, pdf, "ACME", MONTHS[0], date(2024, 6, 1), child_scope).select(
        "del_date", "del_placement_id", "del_campaign", "del_placement_cost_structure",
        "del_impressions", "plan_adserver_placement_id", "delivered_cost",
    )
    if expected is None:
        try:
            result.collect()
        except Exception as exc:
            assert "conflicting package rows" in str(exc)
            return
        # A conflicting package that no row inherits from may go unchecked
        # when the plan is pruned; here every package is checked.
        raise AssertionError("conflicting package rows were accepted")
    assert Counter(tuple(r) for r in result.collect()) == expected

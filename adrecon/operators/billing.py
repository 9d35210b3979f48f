"""What clients are billed: costs that changed after billing, costs against
publishers' invoices, whose delivery is whose, and flat fees by day."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adrecon.functions import days_in_month, delivered_cost, enum_text, month_label, utc_date
from adrecon.operators import costing, plan
from adrecon.operators.delivery import MEASURES, ROLLUP_KEYS, exclude_campaigns, rollup_delivery
from adrecon.operators.joins import left_join_skipping_nulls
from adrecon.schemas import MONEY, SUMMED_MONEY

TOTAL_COST = DecimalType(38, 6)
SMALLEST_CHARGE = Decimal("0.0001")


def loaded_on_time():
    """Whether a delivery row was there for the first run after the end of its
    month: loaded before the second day, in UTC, of the month after."""
    return utc_date("loaded_at") <= F.date_add(F.last_day("date"), 1)


def late_cost_adjustments(
    delivery: DataFrame, placements: DataFrame, client: str, since: date, as_of: date
) -> DataFrame:
    """How each placement-month's cost has changed since it was first billed.

    Both costs come from one scan, roll-up and match: every roll-up row also
    carries the impressions and the number of rows that were loaded on time, and
    is priced with either.  Placement-months without a change are left out.
    """
    on_time = loaded_on_time()
    daily = exclude_campaigns(delivery).groupBy(*ROLLUP_KEYS).agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        F.sum(F.when(on_time, F.col("impressions"))).alias("billed_impressions"),
        F.count_if(on_time).alias("billed_rows"),
    )
    enriched = plan.enrich_plan(plan.build_plan(placements, client, as_of, since=since))
    matched = costing.match_plan(
        daily.withColumn("month", month_label("date")), enriched, keep=("billed_impressions", "billed_rows")
    )
    priced = matched.withColumn("current", delivered_cost())
    priced = priced.withColumn("del_impressions", F.col("billed_impressions")).withColumn("billed", delivered_cost())
    zero = F.lit(0).cast(TOTAL_COST)
    current = F.coalesce(F.sum("current"), zero).cast(TOTAL_COST)
    billed = F.coalesce(F.sum(F.when(F.col("billed_rows") > 0, F.col("billed"))), zero).cast(TOTAL_COST)
    totals = priced.groupBy(F.col("del_placement_id").alias("placement_id"), F.col("del_month").alias("month")).agg(
        billed.alias("billed_cost"), current.alias("current_cost")
    )
    adjustment = (F.col("current_cost") - F.col("billed_cost")).cast(TOTAL_COST)
    return totals.withColumn("adjustment", adjustment).filter(F.col("adjustment") != 0)


def reconcile_invoices(
    delivery: DataFrame, placements: DataFrame, invoices: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Plan-based cost of delivery against invoiced amounts, per client, month
    and publisher.

    The plans of all clients are built and priced together.  Both sides are
    summed up first and then brought together by one more aggregate, in which a
    missing publisher equals a missing publisher.
    """
    clients = ("client_name",)
    enriched = plan.enrich_plan(plan.build_client_plans(placements, as_of, since), within=clients)
    matched = costing.match_plan(rollup_delivery(exclude_campaigns(delivery)), enriched, keep=clients)
    group = ["client_name", "month", "publisher"]
    costs = costing.price(matched.filter(F.col("client_name").isNotNull())).select(
        "client_name",
        F.col("del_month").alias("month"),
        F.col("plan_publisher").alias("publisher"),
        F.col("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
        F.lit(None).cast(MONEY).alias("invoiced_amount"),
    )
    billed = invoices.filter(F.col("invoice_month") >= F.lit(since)).select(
        "client_name",
        month_label("invoice_month").alias("month"),
        "publisher",
        F.lit(None).cast(TOTAL_COST).alias("delivered_cost"),
        F.col("invoiced_amount").cast(MONEY).alias("invoiced_amount"),
    )
    both = costs.unionByName(billed).groupBy(*group).agg(
        F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
        F.sum("invoiced_amount").cast(DecimalType(38, 4)).alias("invoiced_amount"),
    )
    return both.withColumn("difference", (F.col("invoiced_amount") - F.col("delivered_cost")).cast(TOTAL_COST))


def split_by_client(delivery: DataFrame, placements: DataFrame, since: date) -> DataFrame:
    """Delivery per client whose plan covers it, and per month what no plan
    covers (client NULL).

    Delivery is summed up per placement and month before it meets the plans, and
    each plan says once which placement-months it covers, so repeated plan rows
    never multiply delivery.  Rows that several clients cover count for each.
    """
    _, others = plan.split_packages(plan.scope_placements(placements, None, since=since))
    covered = others.filter(F.col("adserver_placement_id").isNotNull()).groupBy(
        F.col("adserver_placement_id").alias("_placement"), month_label("plan_month").alias("_month")
    ).agg(F.collect_set("client_name").alias("_clients"))
    sums = exclude_campaigns(delivery).filter(F.col("date") >= F.lit(since)).groupBy(
        "placement_id", month_label("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("media_cost").alias("media_cost"),
    )
    joined = left_join_skipping_nulls(sums, covered, [("placement_id", "_placement"), ("month", "_month")])
    shared = F.when(F.size("_clients") > 1, F.col("rows")).otherwise(F.lit(0))
    per_client = joined.select("month", "rows", shared.alias("shared_rows"), "impressions", "media_cost", F.explode_outer("_clients").alias("client_name"))
    return per_client.groupBy("client_name", "month").agg(
        F.sum("rows").alias("rows"),
        F.sum("shared_rows").alias("shared_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("media_cost").cast(SUMMED_MONEY).alias("media_cost"),
    )


def daily_fee_charges(scoped: DataFrame) -> DataFrame:
    """Monthly flat fees as daily charges per placement that add up exactly.

    A package's fee is shared by its children of the month, a standalone bears
    its own.  Every charge is an equal part cut to the smallest unit; the units
    left over go to the first charges, in order of date and placement.
    Packages whose rows disagree on their terms make the job fail.
    """
    packages, others = plan.split_packages(scoped)
    terms = plan.package_terms(packages).filter(enum_text("_pkg_cost_method") == "flat")
    children = others.filter(enum_text("package_type") == "child").select("package_id", "plan_month", "placement_key").distinct()
    bearing = Window.partitionBy("package_id", "plan_month")
    shared = children.join(
        terms, (F.col("package_id") == F.col("_pkg_key")) & (F.col("plan_month") == F.col("_pkg_month"))
    ).select(
        "package_id",
        "placement_key",
        "plan_month",
        F.col("_pkg_planned_cost").alias("fee"),
        F.count(F.lit(1)).over(bearing).alias("bearers"),
        (F.row_number().over(bearing.orderBy("placement_key")) - 1).alias("place"),
    )
    alone = others.filter((enum_text("package_type") == "standalone") & (enum_text("cost_method") == "flat"))
    alone = alone.groupBy("placement_key", "plan_month").agg(F.max("planned_cost").alias("fee")).select(
        F.lit(None).cast("bigint").alias("package_id"),
        "placement_key",
        "plan_month",
        "fee",
        F.lit(1).cast("bigint").alias("bearers"),
        F.lit(0).alias("place"),
    )
    fees = shared.unionByName(alone).filter(F.col("fee").isNotNull())
    fees = fees.withColumn("units", (F.col("fee") / F.lit(SMALLEST_CHARGE)).cast("bigint"))
    fees = fees.withColumn("parts", F.col("bearers") * days_in_month("plan_month"))
    days = F.sequence(F.col("plan_month"), F.last_day("plan_month"))
    charges = fees.select("*", F.posexplode(days).alias("day", "date"))
    number = F.col("day") * F.col("bearers") + F.col("place")
    left_over = F.expr("units % parts")
    units = F.expr("units div parts") + F.when(number < F.abs(left_over), F.signum(left_over).cast("bigint")).otherwise(F.lit(0))
    charge = (units.cast("decimal(18,0)") * F.lit(SMALLEST_CHARGE)).cast(MONEY)
    return charges.select("package_id", "placement_key", "plan_month", "date", charge.alias("charge"))

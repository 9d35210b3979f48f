"""Reports over the cost match: billing, pacing, variance and mismatches.

All are grouped aggregates over the priced rows, so each is one partial
aggregate, one shuffle on the report key and a final aggregate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from adrecon.functions import days_in_month, enum_text, month_label
from adrecon.operators.delivery import exclude_campaigns

TOTAL_COST = DecimalType(38, 6)
TOTAL_MONEY = DecimalType(38, 4)


def _matched():
    """True for cost-match rows that found a plan row."""
    return F.col("plan_adserver_placement_id").isNotNull()


def _by_placement_month(df: DataFrame):
    return df.groupBy(
        F.col("del_placement_id").alias("placement_id"), F.col("del_month").alias("month")
    )


def placement_month_cost(costed: DataFrame) -> DataFrame:
    """Priced cost, impressions and priced/unpriced row counts per placement
    and month."""
    return _by_placement_month(costed).agg(
        F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
        F.sum("del_impressions").alias("impressions"),
        F.count("delivered_cost").alias("priced_rows"),
        F.count_if(F.col("delivered_cost").isNull()).alias("unpriced_rows"),
    )


def pacing_report(enriched: DataFrame, delivery: DataFrame) -> DataFrame:
    """Delivered against planned impressions per planned placement-month.

    Delivery is summed per (placement, month) before the join, so the join
    sees one row per key on each side.
    """
    planned = enriched.groupBy("adserver_placement_id", "month").agg(
        F.max("planned_impressions").alias("planned_impressions")
    )
    delivered = (
        exclude_campaigns(delivery)
        .groupBy(F.col("placement_id").alias("_d_id"), month_label("date").alias("_d_month"))
        .agg(F.sum("impressions").alias("_delivered"))
    )
    joined = planned.join(
        delivered,
        (planned["adserver_placement_id"] == delivered["_d_id"])
        & (planned["month"] == delivered["_d_month"]),
        "left",
    )
    delivered_imps = F.coalesce(F.col("_delivered"), F.lit(0)).cast("bigint")
    return joined.select(
        "adserver_placement_id",
        "month",
        "planned_impressions",
        delivered_imps.alias("delivered_impressions"),
        F.when(
            F.col("planned_impressions") != 0,
            delivered_imps.cast("double") / F.col("planned_impressions").cast("double"),
        ).alias("pacing"),
    )


def budget_overrun(costed: DataFrame) -> DataFrame:
    """Standalone placement-months whose priced delivery exceeds plan."""
    rows = costed.filter(
        (enum_text("plan_package_type") == "standalone") & F.col("plan_planned_cost").isNotNull()
    )
    totals = _by_placement_month(rows).agg(
        F.max("plan_planned_cost").alias("planned_cost"),
        F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
    )
    return totals.filter(F.col("delivered_cost") > F.col("planned_cost")).withColumn(
        "overrun", (F.col("delivered_cost") - F.col("planned_cost")).cast(TOTAL_COST)
    )


def unplanned_delivery(costed: DataFrame) -> DataFrame:
    """Delivery matching no plan row, per placement and month."""
    return _by_placement_month(costed.filter(~_matched())).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("del_impressions").alias("impressions"),
        F.sum("del_media_cost").cast(TOTAL_MONEY).alias("media_cost"),
        F.min("del_date").alias("first_date"),
        F.max("del_date").alias("last_date"),
    )


def undelivered_plan(enriched: DataFrame, delivery: DataFrame) -> DataFrame:
    """Plan rows with no delivery row at all for their placement and month.

    Every delivery row counts (search campaigns included).  The delivered
    keys are a distinct aggregate, and the anti-join keeps repeats."""
    delivered = delivery.select(
        F.col("placement_id").alias("_d_id"), month_label("date").alias("_d_month")
    ).distinct()
    return enriched.join(
        delivered,
        (enriched["adserver_placement_id"] == delivered["_d_id"])
        & (enriched["month"] == delivered["_d_month"]),
        "left_anti",
    )


def cost_by_publisher_month(costed: DataFrame) -> DataFrame:
    """Priced cost, impressions and placements per planned publisher and month."""
    return (
        costed.filter(_matched())
        .groupBy(F.col("plan_publisher").alias("publisher"), F.col("del_month").alias("month"))
        .agg(
            F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
            F.sum("del_impressions").alias("impressions"),
            F.count_distinct("del_placement_id").alias("placements"),
        )
    )


def client_month_invoice(costed: DataFrame) -> DataFrame:
    """Monthly billing summary: priced cost, media cost, unpriced delivery."""
    unpriced = F.col("delivered_cost").isNull()
    return costed.groupBy(F.col("del_month").alias("month")).agg(
        F.coalesce(F.sum("delivered_cost"), F.lit(0)).cast(TOTAL_COST).alias("delivered_cost"),
        F.sum("del_media_cost").cast(TOTAL_MONEY).alias("media_cost"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unpriced).alias("unpriced_rows"),
        F.coalesce(F.sum(F.when(unpriced, F.col("del_impressions"))), F.lit(0))
        .cast("bigint")
        .alias("unpriced_impressions"),
    )


def package_cost_rollup(costed: DataFrame, scoped: DataFrame) -> DataFrame:
    """Children's delivered cost per package and month against the package's
    own planned budget.  Fails when package rows of one month disagree on
    the budget."""
    children = (
        costed.filter(F.col("plan_package_id").isNotNull())
        .groupBy(F.col("plan_package_id").alias("package_id"), F.col("del_month").alias("month"))
        .agg(
            F.sum("delivered_cost").cast(TOTAL_COST).alias("children_cost"),
            F.count_distinct("plan_placement_number").alias("children"),
        )
    )
    budgets = (
        scoped.filter(enum_text("package_type") == "package")
        .groupBy(F.col("placement_key").alias("_b_key"), month_label("plan_month").alias("_b_month"))
        .agg(
            F.count_distinct(F.struct("planned_cost")).alias("_budgets"),
            F.first("planned_cost").alias("_b_cost"),
        )
    )
    message = F.concat(F.lit("package rows disagree on the budget of "), F.col("_b_key").cast("string"))
    budgets = budgets.filter(
        F.when(F.col("_budgets") > 1, F.raise_error(message)).otherwise(F.lit(True))
    )
    joined = children.join(
        budgets,
        (children["package_id"] == budgets["_b_key"]) & (children["month"] == budgets["_b_month"]),
        "left",
    )
    return joined.select(
        "package_id", "month", "children_cost", "children", F.col("_b_cost").alias("package_cost")
    )


def media_cost_variance(costed: DataFrame) -> DataFrame:
    """Ad-server media cost against plan-based delivered cost."""
    totals = _by_placement_month(costed).agg(
        F.sum("del_media_cost").cast(TOTAL_MONEY).alias("media_cost"),
        F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
    )
    return totals.withColumn(
        "variance", (F.col("delivered_cost") - F.col("media_cost")).cast(TOTAL_COST)
    )


def rate_mismatch(costed: DataFrame) -> DataFrame:
    """CPM rows whose ad-server rate differs from the planned rate."""
    rows = costed.filter(
        _matched()
        & (enum_text("del_placement_cost_structure") == "cpm")
        & (F.col("del_placement_rate") != F.col("plan_placement_rate"))
    )
    return rows.groupBy(
        F.col("del_placement_id").alias("placement_id"),
        F.col("del_month").alias("month"),
        F.col("del_placement_rate").alias("delivery_rate"),
        F.col("plan_placement_rate").alias("plan_rate"),
    ).agg(F.sum("del_impressions").alias("impressions"))


def cost_structure_mismatch(costed: DataFrame) -> DataFrame:
    """Rows whose ad-server cost structure disagrees with the plan's method."""
    d = enum_text("del_placement_cost_structure")
    p = enum_text("plan_cost_method")
    rows = costed.filter(_matched() & (d != p))
    return rows.groupBy(
        F.col("del_placement_id").alias("placement_id"),
        F.col("del_month").alias("month"),
        d.alias("delivery_structure"),
        p.alias("plan_method"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("del_impressions").alias("impressions"))


def flat_fee_accrual_check(costed: DataFrame) -> DataFrame:
    """How much of each flat standalone placement's monthly fee accrued,
    given fees accrue only on delivered days."""
    rows = costed.filter(
        (enum_text("plan_cost_method") == "flat")
        & (enum_text("plan_package_type") == "standalone")
        & F.col("plan_planned_cost").isNotNull()
    )
    return _by_placement_month(rows).agg(
        F.max("plan_planned_cost").alias("planned_cost"),
        F.sum("delivered_cost").cast(TOTAL_COST).alias("accrued_cost"),
        F.count_distinct("del_date").alias("delivery_days"),
        F.max(days_in_month("del_date")).cast(IntegerType()).alias("days_in_month"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_placements_by_cost(costed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` placements with the highest priced cost in each month.

    Ties go to the lower placement id.  Spark applies the rank limit to each
    partition before the window's shuffle, so only ``k`` rows per month and
    map task cross the network.
    """
    totals = (
        costed.filter(F.col("delivered_cost").isNotNull() & F.col("del_placement_id").isNotNull())
        .groupBy(F.col("del_month").alias("month"), F.col("del_placement_id").alias("placement_id"))
        .agg(F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"))
    )
    order = Window.partitionBy("month").orderBy(F.desc("delivered_cost"), F.asc("placement_id"))
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "month", "rank", "placement_id", "delivered_cost"
    )


def campaign_month_cost(costed: DataFrame) -> DataFrame:
    """Per ad-server campaign and month: priced cost, the ad server's media
    cost, impressions, and rows priced and unpriced, the level at which
    media invoices are usually reconciled."""
    return costed.groupBy(
        F.col("del_campaign_id").alias("campaign_id"), F.col("del_month").alias("month")
    ).agg(
        F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
        F.sum("del_media_cost").cast(TOTAL_MONEY).alias("media_cost"),
        F.sum("del_impressions").alias("impressions"),
        F.count("delivered_cost").alias("priced_rows"),
        F.count_if(F.col("delivered_cost").isNull()).alias("unpriced_rows"),
    )


def plan_delivery_coverage(enriched: DataFrame, costed: DataFrame) -> DataFrame:
    """Per month: how many distinct planned ad-server placements there are,
    how many of them delivered, and how many cost-match rows found a plan
    row.  Months come from both sides."""
    planned = enriched.select("adserver_placement_id", "month").distinct()
    delivered = costed.filter(_matched()).select(
        F.col("del_placement_id").alias("adserver_placement_id"), F.col("del_month").alias("month")
    ).distinct()
    plan_side = (
        planned.join(delivered.withColumn("_delivered", F.lit(True)), ["adserver_placement_id", "month"], "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("planned_placements"),
            F.count_if(F.col("_delivered")).alias("delivered_placements"),
        )
    )
    rows_side = costed.groupBy(F.col("del_month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_matched()).alias("matched_rows")
    )
    joined = plan_side.join(rows_side, "month", "full")
    return joined.select(
        "month",
        F.coalesce("planned_placements", F.lit(0)).alias("planned_placements"),
        F.coalesce("delivered_placements", F.lit(0)).alias("delivered_placements"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"),
    )


def package_child_split(scoped: DataFrame, flat_plan: DataFrame, costed: DataFrame) -> DataFrame:
    """How each flat package-month's fee was billed through its children.

    For every (package, month) with a package row among the ``scoped``
    placements and flat child rows in the plan (without a package row there
    is no package fee: such children keep their own budgets): the
    package's monthly fee (the children's inherited planned cost), the
    package's child count as the pricing rules use it (all months), the
    child rows planned that month, how many of them delivered, the cost
    billed through them, and the part of the fee never billed (children
    without delivery days, or without an ad-server id, never accrue).
    """
    children = flat_plan.filter(
        (enum_text("package_type") == "child")
        & (enum_text("cost_method") == "flat")
        & F.col("package_id").isNotNull()
    )
    counts = flat_plan.filter(F.col("package_id").isNotNull()).groupBy(
        F.col("package_id").alias("_c_pkg")
    ).agg(F.count(F.lit(1)).alias("child_num"))
    planned = children.groupBy("package_id", "month").agg(
        F.max("planned_cost").alias("planned_fee"),
        F.count(F.lit(1)).alias("children_in_month"),
    )
    packages = scoped.filter(enum_text("package_type") == "package").select(
        F.col("placement_key").alias("package_id"), month_label("plan_month").alias("month")
    )
    planned = planned.join(packages, ["package_id", "month"], "left_semi")
    billed = (
        costed.filter(
            (enum_text("plan_package_type") == "child")
            & (enum_text("plan_cost_method") == "flat")
            & F.col("plan_package_id").isNotNull()
        )
        .groupBy(F.col("plan_package_id").alias("_b_pkg"), F.col("del_month").alias("_b_month"))
        .agg(
            F.sum("delivered_cost").cast(TOTAL_COST).alias("billed_cost"),
            F.count_distinct("plan_placement_number").alias("children_delivering"),
        )
    )
    joined = planned.join(counts, planned["package_id"] == counts["_c_pkg"], "left").join(
        billed,
        (planned["package_id"] == billed["_b_pkg"]) & (planned["month"] == billed["_b_month"]),
        "left",
    )
    billed_cost = F.coalesce(F.col("billed_cost"), F.lit(0).cast(TOTAL_COST))
    return joined.select(
        "package_id",
        "month",
        "planned_fee",
        "child_num",
        "children_in_month",
        F.coalesce(F.col("children_delivering"), F.lit(0)).alias("children_delivering"),
        billed_cost.alias("billed_cost"),
        (F.col("planned_fee") - billed_cost).cast(TOTAL_COST).alias("unbilled_cost"),
    )


def placement_day_cost(costed: DataFrame) -> DataFrame:
    """One row per placement and day: priced cost, media cost, impressions
    and clicks summed over the day's cost-match rows (renamed or re-rated
    roll-up rows merged), with counts of priced and unpriced rows."""
    return costed.groupBy(
        F.col("del_placement_id").alias("placement_id"), F.col("del_date").alias("date")
    ).agg(
        F.sum("delivered_cost").cast(TOTAL_COST).alias("delivered_cost"),
        F.sum("del_media_cost").cast(TOTAL_MONEY).alias("media_cost"),
        F.sum("del_impressions").alias("impressions"),
        F.sum("del_clicks").alias("clicks"),
        F.count("delivered_cost").alias("priced_rows"),
        F.count_if(F.col("delivered_cost").isNull()).alias("unpriced_rows"),
    )

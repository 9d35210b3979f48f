"""What revised media plans change: which placement-months have to be priced
again, and how much of a changed cost they explain."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adrecon.functions import delivered_cost, month_label
from adrecon.operators.costing import match_plan
from adrecon.operators.delivery import MEASURES, ROLLUP_KEYS, exclude_campaigns
from adrecon.operators.plan import enrich_plan, latest_snapshot
from adrecon.schemas import PLAN

TOTAL_COST = DecimalType(38, 6)


def current_plan(stored: DataFrame) -> DataFrame:
    """Each month's plan by its newest snapshot, from the rows of any exports
    (14 columns) in any order; repeated rows count once."""
    return latest_snapshot(stored.select(*PLAN.fieldNames()).distinct())


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables of the same columns do not hold equally
    often, NULL equal to NULL."""
    counted = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    return counted.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).filter(F.col("_n") != 0).drop("_n")


def revised_placement_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """The placements and month labels that two plans (14 columns) price
    differently: those whose plan rows or package's child count changed."""
    changed = differing_rows(enrich_plan(before), enrich_plan(after))
    return changed.select(F.col("adserver_placement_id").alias("placement_id"), "month").distinct()


def cost_change_bridge(
    delivery: DataFrame, earlier_plan: DataFrame, later_plan: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """How each placement-month's cost changed between two reports, in two steps:
    delivery loaded in between at the earlier plan, then the later plan.

    All three costs come from one scan, roll-up and match: a roll-up row carries
    the impressions and the number of its rows that the earlier report knew, and
    meets the rows of both plans.  Rows that no plan covers have no cost.
    Placement-months without an effect are left out.
    """
    known = F.col("loaded_at") <= F.lit(earlier)
    daily = exclude_campaigns(delivery.filter(F.col("loaded_at") <= F.lit(later))).groupBy(*ROLLUP_KEYS).agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        F.sum(F.when(known, F.col("impressions"))).alias("known_impressions"),
        F.count_if(known).alias("known_rows"),
    )
    plans = earlier_plan.withColumn("revised", F.lit(False)).unionByName(later_plan.withColumn("revised", F.lit(True)))
    matched = match_plan(
        daily.withColumn("month", month_label("date")),
        enrich_plan(plans, within=("revised",)),
        keep=("known_impressions", "known_rows", "revised"),
    )
    priced = matched.withColumn("cost", delivered_cost())
    priced = priced.withColumn("del_impressions", F.col("known_impressions")).withColumn("known_cost", delivered_cost())

    def total(condition, cost):
        return F.coalesce(F.sum(F.when(condition, F.col(cost))), F.lit(0)).cast(TOTAL_COST)

    costs = priced.groupBy(F.col("del_placement_id").alias("placement_id"), F.col("del_month").alias("month")).agg(
        total(~F.col("revised") & (F.col("known_rows") > 0), "known_cost").alias("old_cost"),
        total(~F.col("revised"), "cost").alias("between_cost"),
        total(F.col("revised"), "cost").alias("new_cost"),
    )
    return costs.select(
        "placement_id",
        "month",
        "old_cost",
        (F.col("between_cost") - F.col("old_cost")).cast(TOTAL_COST).alias("delivery_effect"),
        (F.col("new_cost") - F.col("between_cost")).cast(TOTAL_COST).alias("plan_effect"),
        "new_cost",
    ).filter((F.col("delivery_effect") != 0) | (F.col("plan_effect") != 0))

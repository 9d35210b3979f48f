"""Budget alerts: the load at which a standalone placement's cost first exceeded
its budget for the month.

Delivery arrives in loads (rows with one ``loaded_at``).  What a load adds to each
roll-up row is an *increment*.  Running sums of increments give the roll-up as it
stood after any load, and pricing them gives each load's change in cost, so the
first crossing is found without pricing all delivery once per load.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from adrecon.functions import enum_text, month_label
from adrecon.operators import costing
from adrecon.operators.delivery import MEASURES, ROLLUP_KEYS, exclude_campaigns
from adrecon.schemas import DELIVERY, MONEY

TOTAL_COST = DecimalType(38, 6)

ALERTS = StructType(
    [
        StructField("placement_id", LongType()),
        StructField("month", StringType()),
        StructField("alerted_at", TimestampType()),
        StructField("planned_cost", MONEY),
        StructField("delivered_cost", TOTAL_COST),
    ]
)

_KEY_FIELDS = [field for field in DELIVERY.fields if field.name in ROLLUP_KEYS + ["loaded_at"]]
INCREMENTS = StructType(_KEY_FIELDS + [StructField("month", StringType()), StructField("impressions", LongType())])


def budgeted(enriched: DataFrame) -> DataFrame:
    """The standalone plan rows that have a budget."""
    return enriched.filter((enum_text("package_type") == "standalone") & F.col("planned_cost").isNotNull())


def increments(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """What each load adds to the roll-up rows of budgeted placement-months."""
    keys = plan.select(F.col("adserver_placement_id").alias("_placement"), F.col("month").alias("_month")).distinct()
    rows = exclude_campaigns(delivery).groupBy(*ROLLUP_KEYS, "loaded_at").agg(F.sum("impressions").alias("impressions"))
    rows = rows.withColumn("month", month_label("date"))
    planned = (F.col("placement_id") == F.col("_placement")) & (F.col("month") == F.col("_month"))
    return rows.join(keys, planned, "left_semi").select(*INCREMENTS.fieldNames())


def first_overruns(added: DataFrame, plan: DataFrame) -> DataFrame:
    """One alert per placement-month whose cost exceeded its budget after some
    load: the first such load, with budget and cost as they were then.

    ``added`` holds all increments of the placement-months asked about.  Windows
    run over the loads of one roll-up row, and of one placement-month, after
    aggregation.
    """
    in_order = Window.partitionBy(*ROLLUP_KEYS).orderBy("loaded_at")
    # Several micro-batches may have brought parts of one load.
    loads = added.groupBy(*ROLLUP_KEYS, "month", "loaded_at").agg(F.sum("impressions").alias("impressions"))
    rolled = loads.withColumn("impressions", F.sum("impressions").over(in_order))
    for measure in MEASURES[1:]:
        rolled = rolled.withColumn(measure, F.lit(None).cast("bigint"))
    priced = costing.price(costing.match_plan(rolled, plan, keep=("loaded_at",)))
    row_keys = ["del_" + key for key in ROLLUP_KEYS]
    after = priced.groupBy(*row_keys, "del_month", "loaded_at").agg(
        F.max("plan_planned_cost").alias("budget"),
        F.coalesce(F.sum("delivered_cost"), F.lit(0)).cast(TOTAL_COST).alias("cost"),
        F.count("delivered_cost").alias("priced"),
    )
    before = Window.partitionBy(*row_keys).orderBy("loaded_at")
    changes = after.select(
        F.col("del_placement_id").alias("placement_id"),
        F.col("del_month").alias("month"),
        "loaded_at",
        "budget",
        (F.col("cost") - F.coalesce(F.lag("cost").over(before), F.lit(0))).alias("cost"),
        (F.col("priced") - F.coalesce(F.lag("priced").over(before), F.lit(0))).alias("priced"),
    )
    per_load = changes.groupBy("placement_id", "month", "loaded_at").agg(
        F.max("budget").alias("budget"), F.sum("cost").alias("cost"), F.sum("priced").alias("priced")
    )
    so_far = Window.partitionBy("placement_id", "month").orderBy("loaded_at")
    totals = per_load.select(
        "placement_id",
        "month",
        "loaded_at",
        F.max("budget").over(so_far).alias("planned_cost"),
        F.sum("cost").over(so_far).cast(TOTAL_COST).alias("delivered_cost"),
        F.sum("priced").over(so_far).alias("priced"),
    )
    over = totals.filter((F.col("priced") > 0) & (F.col("delivered_cost") > F.col("planned_cost")))
    first = over.groupBy("placement_id", "month").agg(
        F.min(F.struct("loaded_at", "planned_cost", "delivered_cost")).alias("first")
    )
    return first.select("placement_id", "month", F.col("first.loaded_at").alias("alerted_at"), "first.planned_cost", "first.delivered_cost")

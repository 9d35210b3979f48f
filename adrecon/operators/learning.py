"""Estimates learned from history: month-end delivery forecasts and cost
method suggestions.

Both are grouped aggregates plus windows over short per-key series, so the
learning is as distributed as the rest of the library; no data is pulled
into a single task or into the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrecon.functions import days_in_month, enum_text, month_label
from adrecon.operators.delivery import exclude_campaigns

# Days of a month observed before forecasting its end.
FORECAST_CUTOFF_DAY = 14

# Share of a placement's delivery rows with zero media cost above which it
# looks like a flat-fee placement.
ZERO_COST_SHARE = 0.5


def placement_months(delivery: DataFrame, cutoff_day: int = FORECAST_CUTOFF_DAY) -> DataFrame:
    """Per (placement, month): impressions in the first ``cutoff_day`` days,
    impressions in the whole month, and the month's length."""
    rows = exclude_campaigns(delivery).filter(F.col("placement_id").isNotNull())
    early = F.dayofmonth("date") <= cutoff_day
    return rows.groupBy("placement_id", F.trunc("date", "month").alias("month_start")).agg(
        F.coalesce(F.sum(F.when(early, F.col("impressions"))), F.lit(0)).alias("early_impressions"),
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("month_impressions"),
        F.max(days_in_month("date")).alias("days_in_month"),
    )


def forecast_month_end(
    enriched: DataFrame, delivery: DataFrame, cutoff_day: int = FORECAST_CUTOFF_DAY
) -> DataFrame:
    """Month-end impressions forecast of every planned placement-month,
    delivered or not.

    Forecast = impressions of the first ``cutoff_day`` days + the average
    impressions the placement delivered after day ``cutoff_day`` in its
    earlier months ('history').  Delivery here comes in short, irregular
    flights, and this additive rule tracked month ends better than scaling
    the early days, by calendar or by the placement's early-to-total ratio.
    A placement without earlier months is scaled by calendar days
    ('linear').  Only earlier months feed a forecast, so
    ``actual_impressions`` measures its accuracy.
    """
    planned = enriched.groupBy("adserver_placement_id", "month").agg(
        F.max("planned_impressions").alias("planned_impressions")
    )
    planned = planned.withColumn("_start", F.to_date(F.concat(F.lit("1-"), F.col("month")), "d-MMM-yyyy"))
    months = placement_months(delivery, cutoff_day)
    # Months without delivery join with NULL measures, which averages skip.
    every = months.join(
        planned,
        (months["placement_id"] == planned["adserver_placement_id"])
        & (months["month_start"] == planned["_start"]),
        "full",
    ).withColumn("_id", F.coalesce("placement_id", "adserver_placement_id"))
    every = every.withColumn("_month", F.coalesce("month_start", "_start"))
    history = Window.partitionBy("_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    late = F.col("month_impressions") - F.col("early_impressions")
    learned = every.withColumn("_hist_late", F.avg(late).over(history))
    use_history = F.col("_hist_late").isNotNull()
    early = F.coalesce("early_impressions", F.lit(0))
    linear = early * days_in_month("_month") / F.lit(float(cutoff_day))
    forecast = F.when(use_history, early + F.col("_hist_late")).otherwise(linear)
    joined = learned.filter(F.col("adserver_placement_id").isNotNull()).select(
        "adserver_placement_id",
        "month",
        "planned_impressions",
        early.alias("early_impressions"),
        F.round(forecast).cast("bigint").alias("forecast_impressions"),
        F.when(use_history, F.lit("history")).otherwise(F.lit("linear")).alias("method"),
        F.coalesce("month_impressions", F.lit(0)).alias("actual_impressions"),
    )
    return joined.select(
        "adserver_placement_id",
        "month",
        "planned_impressions",
        "early_impressions",
        "forecast_impressions",
        "method",
        "actual_impressions",
        F.when(
            F.col("planned_impressions") != 0,
            F.col("forecast_impressions").cast("double") / F.col("planned_impressions").cast("double"),
        ).alias("forecast_pacing"),
    )


def delivery_profiles(delivery: DataFrame, zero_cost_share: float = ZERO_COST_SHARE) -> DataFrame:
    """Per ad-server placement: its dominant reported cost structure (most
    rows; ties to the alphabetically first; NULL reads 'unknown') and whether
    its media cost is mostly zero.

    Counts per (placement, structure) are a partial aggregate; the window
    that picks the dominant one sees a handful of rows per placement.
    """
    structure = F.coalesce(enum_text("placement_cost_structure"), F.lit("unknown"))
    per_structure = (
        delivery.filter(F.col("placement_id").isNotNull())
        .groupBy("placement_id", structure.alias("delivery_structure"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("media_cost") == 0).alias("zero"))
    )
    placement = Window.partitionBy("placement_id")
    ranked = per_structure.select(
        "placement_id",
        "delivery_structure",
        F.row_number().over(placement.orderBy(F.desc("n"), F.asc("delivery_structure"))).alias("_rank"),
        ((F.sum("zero").over(placement) / F.sum("n").over(placement)) > zero_cost_share).alias(
            "zero_cost"
        ),
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def learn_cost_methods(labelled: DataFrame, profiles: DataFrame) -> DataFrame:
    """From ``(adserver_placement_id, method)`` pairs with a known method,
    the most common method per delivery pattern (dominant structure,
    zero-cost flag), with its share (confidence) and the pattern's count of
    labelled placements (support)."""
    pairs = labelled.select("adserver_placement_id", enum_text("method").alias("method")).filter(
        F.col("method").isNotNull()
    ).distinct()
    with_pattern = pairs.join(
        profiles, pairs["adserver_placement_id"] == profiles["placement_id"]
    )
    counts = with_pattern.groupBy("delivery_structure", "zero_cost", "method").agg(
        F.count(F.lit(1)).alias("n")
    )
    pattern = Window.partitionBy("delivery_structure", "zero_cost")
    ranked = counts.withColumn("support", F.sum("n").over(pattern)).withColumn(
        "_rank", F.row_number().over(pattern.orderBy(F.desc("n"), F.asc("method")))
    )
    return ranked.filter(F.col("_rank") == 1).select(
        "delivery_structure",
        "zero_cost",
        F.col("method").alias("suggested_method"),
        (F.col("n") / F.col("support")).alias("confidence"),
        "support",
    )


def suggest_cost_methods(placements: DataFrame, delivery: DataFrame) -> DataFrame:
    """Suggested cost method for every placement row without one, learned
    from placements whose method is known and from delivery patterns.

    Rows whose placement has no delivery pattern seen among labelled
    placements get no suggestion (NULL), not a guess.
    """
    profiles = delivery_profiles(delivery)
    labelled = placements.filter(
        F.col("cost_method").isNotNull() & F.col("adserver_placement_id").isNotNull()
    ).select("adserver_placement_id", F.col("cost_method").alias("method"))
    model = learn_cost_methods(labelled, profiles)
    return apply_cost_methods(placements.filter(F.col("cost_method").isNull()), profiles, model)


def apply_cost_methods(rows: DataFrame, profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Attach the learned suggestion to placement rows by their delivery
    pattern."""
    with_profile = rows.join(
        profiles.withColumnRenamed("placement_id", "_p_id"),
        rows["adserver_placement_id"] == F.col("_p_id"),
        "left",
    )
    suggested = with_profile.join(model, ["delivery_structure", "zero_cost"], "left")
    return suggested.select(
        "client_name",
        "plan_month",
        "placement_key",
        "adserver_placement_id",
        "placement",
        "package_type",
        "delivery_structure",
        "zero_cost",
        "suggested_method",
        "confidence",
        "support",
    )

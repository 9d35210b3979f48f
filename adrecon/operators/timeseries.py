"""Per-placement daily series: trailing totals, flights and anomalies.

Each starts from one row per (placement, day), an aggregate that shrinks
delivery by orders of magnitude, so the windows afterwards partition by
placement over at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def daily_impressions(delivery: DataFrame) -> DataFrame:
    """``(placement_id, date, impressions)`` for every day with delivery;
    all-NULL days count 0."""
    return delivery.groupBy("placement_id", "date").agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions")
    )


def _by_day(lower: int, upper: int):
    return (
        Window.partitionBy("placement_id")
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(lower, upper)
    )


def rolling_impressions(delivery: DataFrame, days: int = 7) -> DataFrame:
    """Each placement-day's impressions with the total over the trailing
    ``days`` calendar days (the day included; missing days count 0)."""
    daily = daily_impressions(delivery)
    return daily.select(
        "placement_id",
        "date",
        "impressions",
        F.sum("impressions").over(_by_day(-(days - 1), 0)).alias("impressions_{0}d".format(days)),
    )


def flight_islands(delivery: DataFrame) -> DataFrame:
    """Maximal runs of consecutive delivery days per placement.

    Classic gaps-and-islands: a day's number minus its rank within the
    placement is constant along a run of consecutive days.
    """
    days = delivery.groupBy("placement_id", "date").agg(F.sum("impressions").alias("impressions"))
    rank = F.row_number().over(Window.partitionBy("placement_id").orderBy("date"))
    keyed = days.withColumn("_island", F.unix_date(F.col("date")) - rank)
    return keyed.groupBy("placement_id", "_island").agg(
        F.min("date").alias("flight_start"),
        F.max("date").alias("flight_end"),
        F.count(F.lit(1)).cast(IntegerType()).alias("active_days"),
        F.sum("impressions").alias("impressions"),
    ).drop("_island")


def impression_anomalies(
    delivery: DataFrame, baseline_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Placement-days far from the placement's previous ``baseline_days``.

    The baseline is the days present among d-28 .. d-1: their mean and
    population standard deviation.  A day is flagged with at least
    ``min_days`` baseline days, a positive deviation and
    ``|impressions - mean| > threshold x deviation``.
    """
    daily = daily_impressions(delivery)
    frame = _by_day(-baseline_days, -1)
    stats = daily.select(
        "placement_id",
        "date",
        "impressions",
        F.count("impressions").over(frame).alias("_n"),
        F.avg(F.col("impressions").cast("double")).over(frame).alias("baseline_mean"),
        F.stddev_pop(F.col("impressions").cast("double")).over(frame).alias("baseline_std"),
    )
    z = (F.col("impressions") - F.col("baseline_mean")) / F.col("baseline_std")
    return stats.filter(
        (F.col("_n") >= min_days)
        & (F.col("baseline_std") > 0)
        & (F.abs(F.col("impressions") - F.col("baseline_mean")) > threshold * F.col("baseline_std"))
    ).select("placement_id", "date", "impressions", "baseline_mean", "baseline_std", z.alias("z"))

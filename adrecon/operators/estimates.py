"""Estimated statistics over delivery: distinct counts, quantiles and heavy
hitters.  Sketches merge across partitions, so none needs a full shuffle of
raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.functions import month_label


def approx_distinct_placements(delivery: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct placements per campaign and month.

    By default the count is exact: the distinct (campaign, month, placement)
    triples are deduplicated map-side and shuffled once, and that set is tiny
    next to the delivery rows.  Exactness matters for small campaigns, where
    one HyperLogLog register collision is already a large relative error.
    With ``rsd`` set, HyperLogLog++ with that relative standard deviation is
    used instead, for keys with very many distinct placements.
    """
    month = month_label("date").alias("month")
    if rsd is not None:
        return delivery.groupBy("campaign_id", month).agg(
            F.approx_count_distinct("placement_id", rsd).alias("placements_est")
        )
    triples = delivery.select("campaign_id", month, "placement_id").distinct()
    return triples.groupBy("campaign_id", "month").agg(
        F.count("placement_id").alias("placements_est")
    )


def approx_impression_quantiles(delivery: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of per-row impressions per site;
    the rank error is at most ``n / accuracy``."""
    rows = delivery.filter(F.col("impressions").isNotNull())
    q = F.percentile_approx("impressions", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("site")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "site",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def top_campaigns(delivery: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Campaigns holding at least ``min_share`` of all impressions.

    Per-campaign totals are exact partial aggregates.  The grand total is a
    single number computed by one global aggregate and passed back as a
    literal; no row-level data reaches the driver.
    """
    totals = delivery.groupBy("campaign_id").agg(F.sum("impressions").alias("impressions_est"))
    grand = delivery.agg(F.sum("impressions")).first()[0]
    if not grand:
        return totals.filter(F.lit(False)).withColumn("share", F.lit(None).cast("double"))
    share = F.col("impressions_est").cast("double") / F.lit(float(grand))
    return totals.withColumn("share", share).filter(F.col("share") >= min_share)

"""Delivery side: the daily roll-up, campaign exclusion, de-duplication,
restatement handling and row-level quality rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.functions import enum_text, is_search_campaign, month_label, utc_date

MEASURES = [
    "impressions",
    "viewable_impressions",
    "clicks",
    "video_plays",
    "video_completions",
    "media_cost",
]

ROLLUP_KEYS = [
    "date",
    "campaign_id",
    "campaign",
    "placement_id",
    "placement",
    "placement_cost_structure",
    "placement_rate",
]

COUNT_MEASURES = MEASURES[:-1]

# Cost structures the ad server is known to report.
KNOWN_COST_STRUCTURES = ["cpm", "cpa", "cpc", "flat"]

# Row rules, in the order a quarantined row is tagged by the first it breaks.
RULES = [
    "missing_key",
    "negative_count",
    "viewable_above_impressions",
    "completions_above_plays",
    "unknown_cost_structure",
]


def rollup_delivery(delivery: DataFrame) -> DataFrame:
    """One row per day and distinct placement description with the six
    measures summed.

    Keys compare exactly and NULL forms its own group, so a placement renamed
    or re-rated within a day yields two rows.  Sums skip NULLs; an all-NULL
    group sums to NULL.  The month label depends on the date only, so it is
    added after the aggregate instead of widening the grouping key.
    Partial aggregation runs before the shuffle, so a hot placement costs
    one pre-aggregated row per map task and key.
    """
    sums = [F.sum(m).alias(m) for m in MEASURES]
    daily = delivery.groupBy(*ROLLUP_KEYS).agg(*sums)
    return daily.select("date", month_label("date").alias("month"), *ROLLUP_KEYS[1:], *MEASURES)


def exclude_campaigns(df: DataFrame, campaign: str = "campaign") -> DataFrame:
    """Drop search campaigns (name contains 'dart search' in any case, one
    blank between the words) and rows without a campaign name."""
    return df.filter(F.col(campaign).isNotNull() & ~is_search_campaign(campaign))


def dedupe_delivery(delivery: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column, NULL equal to NULL.

    Equal rows are brought together first: most rows are distinct, so looking for
    repeats in each part of the input would only hold that whole part in memory.
    """
    return delivery.repartition(*delivery.columns).dropDuplicates()


def latest_file_rows(delivery: DataFrame) -> DataFrame:
    """For each (date, placement_id), the rows of the most recently loaded
    report only, so a restated day replaces its earlier versions.

    The newest load time per key is an aggregate (partially combined before
    its shuffle), and rows are kept by a semi-join on (date, placement_id,
    loaded_at).  Unlike a window, no task ever holds a whole hot key.  The join
    hashes the newest load times, so delivery itself is never sorted or spilled.
    """
    newest = delivery.groupBy("date", "placement_id").agg(F.max("loaded_at").alias("loaded_at"))
    kept = delivery.join(newest.hint("shuffle_hash"), ["date", "placement_id", "loaded_at"], "left_semi")
    return kept.select(*delivery.columns)


def _rule_conditions():
    nonneg = [F.col(m) < 0 for m in COUNT_MEASURES]
    structure = enum_text("placement_cost_structure")
    return [
        ("missing_key", F.col("date").isNull() | F.col("placement_id").isNull()),
        ("negative_count", reduce(lambda a, b: a | b, nonneg)),
        ("viewable_above_impressions", F.col("viewable_impressions") > F.col("impressions")),
        ("completions_above_plays", F.col("video_completions") > F.col("video_plays")),
        (
            "unknown_cost_structure",
            F.col("placement_cost_structure").isNull() | ~structure.isin(*KNOWN_COST_STRUCTURES),
        ),
    ]


def first_broken_rule():
    """Name of the first rule a delivery row breaks, or NULL for a clean row.

    A condition on NULL is not true: a NULL count breaks no count rule.
    """
    expr = None
    for name, cond in _rule_conditions():
        hit = F.coalesce(cond, F.lit(False))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr


def validate_delivery(delivery: DataFrame) -> DataFrame:
    """Count of rows breaking each rule; always one row per rule.

    One pass: every rule is a conditional count in a single global aggregate,
    then the five counts are unpivoted.
    """
    counts = delivery.agg(
        *[
            F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
            for name, cond in _rule_conditions()
        ]
    )
    return counts.unpivot([], RULES, "rule", "violating")


def tag_quarantine(delivery: DataFrame) -> DataFrame:
    """Every delivery row with ``reason`` = the first rule it breaks (NULL
    when clean)."""
    return delivery.withColumn("reason", first_broken_rule())


def campaign_daily_kpis(delivery: DataFrame) -> DataFrame:
    """Daily totals and ratios per campaign: click-through, viewability and
    video completion.  A ratio is NULL when its divisor is NULL or 0."""
    sums = ["impressions", "clicks", "viewable_impressions", "video_plays", "video_completions"]
    daily = delivery.groupBy("date", "campaign_id").agg(*[F.sum(m).alias(m) for m in sums])

    def ratio(num, den):
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))

    return daily.select(
        "date",
        "campaign_id",
        *sums,
        ratio("clicks", "impressions").alias("ctr"),
        ratio("viewable_impressions", "impressions").alias("viewability"),
        ratio("video_completions", "video_plays").alias("completion_rate"),
    )


def late_delivery_report(delivery: DataFrame) -> DataFrame:
    """Per loaded report file: rows, date span, load time, rows more than a
    day older than their load date, and the largest lag in days."""
    lag = F.datediff(utc_date("loaded_at"), F.col("date"))
    return delivery.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("loaded_at").alias("loaded_at"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


def placement_name_history(delivery: DataFrame) -> DataFrame:
    """Every name a placement was reported under, with first and last date
    seen, row count, and whether it is a latest name of the placement.

    The latest flag compares with each placement's last date, computed as a
    second small aggregate and joined back on the placement id.
    """
    names = delivery.groupBy("placement_id", "placement").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    last_seen = names.groupBy("placement_id").agg(F.max("last_date").alias("_placement_last"))
    joined = names.join(last_seen, "placement_id", "left")
    return joined.select(
        "placement_id",
        "placement",
        "first_date",
        "last_date",
        "rows",
        F.coalesce(F.col("last_date") == F.col("_placement_last"), F.lit(False)).alias("latest"),
    )

"""Suggest which plan rows without an ad-server id belong to unplanned ad-server
placements, by comparing their names.

A name is a set of words, each weighing more the rarer it is among all names.  Two
names are as similar as the weight of the words that both have, divided by that of
the words that either has.  Only names that share one of their rarest words are
compared: a name's other words weigh too little to make two names similar enough,
so no pair above the threshold is missed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrecon.functions import month_label
from adrecon.operators.plan import scope_placements, split_packages

LEAST_SIMILARITY = 0.75


def name_words(placement: Column, campaign: Column) -> Column:
    """The distinct words of a placement's name, and its campaign as one."""
    words = F.split(F.lower(F.coalesce(placement, F.lit(""))), "[^\\p{L}\\p{N}]+")
    whole = F.concat(F.lit("campaign "), F.lower(F.rtrim(campaign)))
    return F.array_distinct(F.filter(F.array_append(words, whole), lambda word: word.isNotNull() & (word != "")))


def _named(rows: DataFrame, key: str, months: Column, *kept: Column) -> DataFrame:
    """Each distinct name of each placement, with all months of the placement."""
    of = Window.partitionBy(key)
    names = rows.groupBy(key, "placement", "campaign").agg(F.collect_set(months).alias("_months"), *kept)
    words = name_words(F.col("placement"), F.col("campaign"))
    months = F.sort_array(F.array_distinct(F.flatten(F.collect_list("_months").over(of))))
    return names.withColumn("months", months).withColumn("words", words).filter(F.size("words") > 0).drop("_months")


def _weighed(names: DataFrame, weights: DataFrame) -> DataFrame:
    """Each distinct set of words that names have, and as ``weighed`` its words
    with their weights, rarest first."""
    sets = names.select("words").distinct()
    words = sets.select("words", F.explode("words").alias("word")).join(weights, "word")
    rarest_first = F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("order"), "word", "weight")))
    return words.groupBy("words").agg(rarest_first.alias("weighed"))


def _weight(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])


def _telling_words(least: float) -> Column:
    """The rarest words of a name: those after which the rest weighs less than
    ``least`` of the whole, so that similar names must share one of them."""
    words, size = F.col("weighed"), F.size("weighed")

    def needed(word: Column, place: Column) -> Column:
        return _weight(F.slice(words, place + 1, size)) >= least * _weight(words) * (1 - 1e-9)

    return F.transform(F.filter(words, needed), lambda word: word["word"])


def _similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """The pairs of weighed sets of words that are at least ``least`` similar.

    Names only meet once their words are known to be similar, so that what else is
    known of a placement is not repeated for each of its words and candidates.
    """
    left = left.withColumn("telling", F.explode(_telling_words(least)))
    right = right.withColumn("telling", F.explode(_telling_words(least)))
    right = right.select("telling", F.col("words").alias("server_words"), F.col("weighed").alias("server_weighed"))
    both = _weight(F.array_intersect("weighed", "server_weighed"))
    similarity = both / (_weight(F.col("weighed")) + _weight(F.col("server_weighed")) - both)
    scored = left.join(right, "telling").select("words", "server_words", similarity.alias("similarity"))
    return scored.filter(F.col("similarity") >= least).distinct()


def suggest_links(
    delivery: DataFrame, placements: DataFrame, since: date, least: float = LEAST_SIMILARITY
) -> DataFrame:
    """The ad-server placement that most resembles each plan placement without
    an ad-server id, if that also resembles no other plan placement more.

    Only ad-server placements that no plan names are suggested, and only for
    plans of a month in which they delivered, so that accepting a link prices
    delivery.  Returns client, placement_key, placement_id, both names,
    similarity, the number of months and the impressions of the placement.
    """
    _, planned = split_packages(scope_placements(placements, None, since=since))
    linked = planned.select(F.col("adserver_placement_id").alias("placement_id")).filter("placement_id IS NOT NULL").distinct()
    open_plan = planned.filter(F.col("adserver_placement_id").isNull())
    unplanned = delivery.filter(F.col("date") >= F.lit(since)).join(linked, "placement_id", "left_anti")
    plan_names = _named(open_plan, "placement_key", month_label("plan_month"), F.min("client_name").alias("client_name"))
    server_names = _named(unplanned, "placement_id", month_label("date"), F.sum("impressions").alias("impressions"))

    words = plan_names.select("words").union(server_names.select("words")).select(F.explode("words").alias("word"))
    names = F.lit(1 + plan_names.count() + server_names.count())
    weights = words.groupBy("word").agg(F.log(names / F.count(F.lit(1))).alias("weight"))
    similar = _similar_sets(_weighed(plan_names, weights), _weighed(server_names, weights), least)
    server_names = server_names.select(*[F.col(c).alias("server_" + c) for c in server_names.columns])
    pairs = plan_names.join(similar, "words").join(server_names, "server_words")
    scored = pairs.filter(F.arrays_overlap("months", "server_months"))
    best = scored.groupBy("client_name", "placement_key", F.col("server_placement_id").alias("placement_id")).agg(
        F.max(F.struct("similarity", "placement", "server_placement")).alias("best"),
        F.max(F.size(F.array_intersect("months", "server_months"))).cast("bigint").alias("months"),
        F.max("server_impressions").alias("impressions"),
    )
    for_plan = Window.partitionBy("placement_key").orderBy(F.desc("best.similarity"), "placement_id")
    for_server = Window.partitionBy("placement_id").orderBy(F.desc("best.similarity"), "placement_key")
    mutual = best.withColumn("plan_rank", F.row_number().over(for_plan)).withColumn("server_rank", F.row_number().over(for_server))
    return mutual.filter((F.col("plan_rank") == 1) & (F.col("server_rank") == 1)).select(
        "client_name",
        "placement_key",
        "placement_id",
        F.col("best.placement").alias("plan_name"),
        F.col("best.server_placement").alias("adserver_name"),
        F.round("best.similarity", 6).alias("similarity"),
        "months",
        "impressions",
    )


def measure_links(
    delivery: DataFrame, placements: DataFrame, since: date, one_in: int = 5, least: float = LEAST_SIMILARITY
) -> tuple[int, int, int]:
    """How well ``suggest_links`` finds links that are hidden from it.

    Hides the ad-server ids of one in ``one_in`` linked placements and returns
    how many of them could be found (they delivered in a planned month), how many
    links were suggested for them, and how many of those are right.
    """
    hidden = F.col("adserver_placement_id").isNotNull() & (F.pmod(F.xxhash64("adserver_placement_id"), F.lit(one_in)) == 0)
    _, others = split_packages(scope_placements(placements, None, since=since))
    truth = others.filter(hidden).select("placement_key", F.col("adserver_placement_id").alias("true_id"), month_label("plan_month").alias("month"))
    delivered = delivery.select(F.col("placement_id").alias("true_id"), month_label("date").alias("month")).distinct()
    findable = truth.join(delivered, ["true_id", "month"]).select("placement_key", "true_id").distinct()
    masked = placements.withColumn("adserver_placement_id", F.when(~hidden, F.col("adserver_placement_id")))
    found = suggest_links(delivery, masked, since, least).join(truth.select("placement_key", "true_id").distinct(), "placement_key")
    right = F.count_if(F.col("placement_id") == F.col("true_id"))
    suggested, correct = found.agg(F.count_distinct("placement_key"), right).first()
    return findable.select("true_id").distinct().count(), suggested, correct

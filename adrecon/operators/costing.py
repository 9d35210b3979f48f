"""Costing: match the daily delivery roll-up to the plan and price it.

``cost_match`` is the library's central job.  Its plan on Spark:

* delivery is filtered (search and unnamed campaigns) right after the scan,
  then rolled up per day with partial aggregation before the shuffle;
* the plan side scans placements with the client/medium/month filter pushed
  into Parquet, passes package terms down and attaches child counts;
* the roll-up is left-joined to the plan on (placement id, month label).  The
  plan is usually far smaller than delivery, and Spark broadcasts it only
  when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``;
  beyond that the join is a sort-merge join whose skewed partitions adaptive
  execution splits.  Roll-up rows without a placement id skip the exchange.

Aggregating before the join is part of the semantics: a flat fee accrues once
per matched roll-up row.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.functions import delivered_cost, unpriced_reason
from adrecon.operators.delivery import exclude_campaigns, rollup_delivery
from adrecon.operators.joins import left_join_skipping_nulls
from adrecon.operators.plan import build_plan, enrich_plan, snapshots_in_force
from adrecon.schemas import COST_MATCH, DAILY_DELIVERY, ENRICHED_PLAN, PLAN

MATCH_COLUMNS = COST_MATCH.fieldNames()[:-1]


def match_plan(daily: DataFrame, enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair each roll-up row with every plan row of its placement and month.

    Left join: a roll-up row without a partner is kept once with NULL plan
    columns; plan rows without delivery are not output; repeated plan rows
    repeat the roll-up row.  Roll-up columns get a ``del_`` prefix and plan
    columns a ``plan_`` prefix (``child_num`` keeps its name).  ``keep`` names
    more columns of either side that every row carries, under their own names.
    """
    left = daily.select(
        *[F.col(c).alias("del_" + c) for c in DAILY_DELIVERY.fieldNames()],
        *[c for c in keep if c in daily.columns],
    )
    right = enriched.select(
        *[
            F.col(c).alias(c if c == "child_num" else "plan_" + c)
            for c in ENRICHED_PLAN.fieldNames()
        ],
        *[c for c in keep if c in enriched.columns],
    )
    joined = left_join_skipping_nulls(
        left,
        right,
        [("del_placement_id", "plan_adserver_placement_id"), ("del_month", "plan_month")],
    )
    return joined.select(*MATCH_COLUMNS, *keep)


def price(matched: DataFrame) -> DataFrame:
    """Add ``delivered_cost`` by the pricing rules."""
    return matched.withColumn("delivered_cost", delivered_cost())


def cost_match_from_plan(delivery: DataFrame, plan: DataFrame, child_scope: str = "all") -> DataFrame:
    """Price all delivery against an already flattened plan (14 columns)."""
    daily = rollup_delivery(exclude_campaigns(delivery))
    return price(match_plan(daily, enrich_plan(plan, child_scope)))


def cost_match(
    delivery: DataFrame,
    placements: DataFrame,
    client: str,
    since: date,
    as_of: date,
    child_scope: str = "all",
) -> DataFrame:
    """Each day's delivery of each placement priced against the client's
    monthly plan from ``since`` on.  29 columns; unplanned delivery is kept,
    search and unnamed campaigns are dropped.

    ``child_scope='all'`` divides a flat package fee by the package's plan
    rows over all months; ``'month'`` by its rows in the delivery month.
    """
    plan = build_plan(placements, client, as_of, since=since)
    return cost_match_from_plan(delivery, plan, child_scope)


def cost_match_in_force(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Each day's delivery priced by the plan as it stood on that day.

    ``stored`` holds the plan rows of all snapshots (14 columns), in any order
    and with repeats, which count once.  A snapshot changes no earlier day.
    Children are counted within the snapshot in force.  The 29 columns of
    ``cost_match``, then that snapshot's date.
    """
    rows = stored.select(*PLAN.fieldNames()).distinct()
    by_snapshot = ("snapshot_date",)
    enriched = enrich_plan(rows, within=by_snapshot)
    daily = rollup_delivery(exclude_campaigns(delivery))
    in_force = snapshots_in_force(rows, daily).select(F.col("date").alias("_date"), F.col("snapshot_date").alias("_in_force"))
    dated = left_join_skipping_nulls(daily, in_force, [("date", "_date")])
    left = dated.select(*[F.col(c).alias("del_" + c) for c in DAILY_DELIVERY.fieldNames()], "_in_force")
    right = enriched.select(
        *[F.col(c).alias(c if c in ("child_num", *by_snapshot) else "plan_" + c) for c in enriched.columns]
    )
    keys = [("del_placement_id", "plan_adserver_placement_id"), ("del_month", "plan_month"), ("_in_force", "snapshot_date")]
    matched = left_join_skipping_nulls(left, right, keys).select(*MATCH_COLUMNS, "snapshot_date")
    return price(matched).select(*COST_MATCH.fieldNames(), "snapshot_date")


def unpriced_rows(costed: DataFrame) -> DataFrame:
    """Cost-match rows without a delivered cost, with the reason."""
    return costed.filter(F.col("delivered_cost").isNull()).select(
        "del_date",
        "del_placement_id",
        "del_campaign",
        "del_placement_cost_structure",
        "plan_cost_method",
        "plan_package_type",
        unpriced_reason().alias("reason"),
    )


def delivered_cost_rows(costed: DataFrame) -> DataFrame:
    """The roll-up key columns of each cost-match row with its cost."""
    return costed.select(
        "del_date",
        "del_placement_id",
        "del_campaign",
        "del_placement",
        "del_placement_cost_structure",
        "del_placement_rate",
        "plan_cost_method",
        "plan_package_type",
        "delivered_cost",
    )

"""Plan and costing jobs over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from adrecon.operators import costing, delivery as dlv, plan
from adrecon.plans.defaults import AS_OF, CLIENT, MONTH, SINCE, read


def plan_scope_month(spark: SparkSession, tables_dir: str, client=CLIENT, month=MONTH) -> DataFrame:
    """One client's interactive placement rows for one plan month."""
    return plan.scope_placements(read(spark, tables_dir, "placements"), client, month=month)


def plan_scope_period(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE) -> DataFrame:
    """One client's interactive placement rows from a start month on."""
    return plan.scope_placements(read(spark, tables_dir, "placements"), client, since=since)


def package_split(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE) -> DataFrame:
    """Role of each scoped row: 'package' or 'other' (NULL types dropped)."""
    return plan.package_roles(plan_scope_period(spark, tables_dir, client, since))


def package_inherit(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE) -> DataFrame:
    """Non-package scoped rows with their package's terms for the same month."""
    scoped = plan_scope_period(spark, tables_dir, client, since)
    packages, others = plan.split_packages(scoped)
    return plan.inherit_package_terms(others, packages)


def flat_plan(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF
) -> DataFrame:
    """The client's flat plan from ``since`` on (not exported)."""
    return plan.build_plan(read(spark, tables_dir, "placements"), client, as_of, since=since)


def child_count(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Plan rows per package over all months."""
    return plan.count_children(flat_plan(spark, tables_dir, client, since, as_of), "all")


def child_count_monthly(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF
) -> DataFrame:
    """Plan rows per package and month."""
    return plan.count_children(flat_plan(spark, tables_dir, client, since, as_of), "month")


def plan_enrich(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF, child_scope="all"
) -> DataFrame:
    """Deliverable plan rows with their package child counts."""
    flat = flat_plan(spark, tables_dir, client, since, as_of)
    return plan.enrich_plan(flat, child_scope)


def delivery_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery summed per day and placement description."""
    return dlv.rollup_delivery(read(spark, tables_dir, "delivery"))


def campaign_exclude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery without search campaigns and unnamed campaigns."""
    return dlv.exclude_campaigns(read(spark, tables_dir, "delivery"))


def delivery_plan_match(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF, child_scope="all"
) -> DataFrame:
    """Every roll-up row paired with its plan rows, unplanned rows kept."""
    daily = delivery_rollup(spark, tables_dir)
    enriched = plan_enrich(spark, tables_dir, client, since, as_of, child_scope)
    return costing.match_plan(daily, enriched)


def cost_match(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF, child_scope="all"
) -> DataFrame:
    """Each day's delivery priced against the client's monthly plan."""
    return costing.cost_match(
        read(spark, tables_dir, "delivery"),
        read(spark, tables_dir, "placements"),
        client,
        since,
        as_of,
        child_scope,
    )


def cost_match_monthly_children(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF
) -> DataFrame:
    """``cost_match`` dividing package fees among the month's children only."""
    return cost_match(spark, tables_dir, client, since, as_of, child_scope="month")


def delivered_cost(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Each cost-match row's roll-up key and delivered cost."""
    return costing.delivered_cost_rows(cost_match(spark, tables_dir, client, since, as_of))


def unpriced_rows(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Cost-match rows without a cost, and why."""
    return costing.unpriced_rows(cost_match(spark, tables_dir, client, since, as_of))


def orphan_children(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE) -> DataFrame:
    """Child rows whose package has no row in the same month."""
    return plan.orphan_children(plan_scope_period(spark, tables_dir, client, since))


def duplicate_parents(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE) -> DataFrame:
    """Package rows repeated for one package and month."""
    return plan.duplicate_parents(plan_scope_period(spark, tables_dir, client, since))

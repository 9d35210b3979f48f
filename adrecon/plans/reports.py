"""Report, quality and time-series jobs over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from adrecon.operators import delivery as dlv
from adrecon.operators import estimates, learning, reports, timeseries
from adrecon.plans import costing
from adrecon.plans.defaults import AS_OF, CLIENT, SINCE, read


def _costed(spark, tables_dir, client, since, as_of):
    return costing.cost_match(spark, tables_dir, client, since, as_of)


def placement_month_cost(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Priced cost and delivery per placement and month."""
    return reports.placement_month_cost(_costed(spark, tables_dir, client, since, as_of))


def pacing_report(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Delivered against planned impressions per planned placement-month."""
    enriched = costing.plan_enrich(spark, tables_dir, client, since, as_of, "all")
    return reports.pacing_report(enriched, read(spark, tables_dir, "delivery"))


def budget_overrun(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Standalone placement-months priced above their planned cost."""
    return reports.budget_overrun(_costed(spark, tables_dir, client, since, as_of))


def unplanned_delivery(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Delivery with no plan row, per placement and month."""
    return reports.unplanned_delivery(_costed(spark, tables_dir, client, since, as_of))


def undelivered_plan(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Plan rows with no delivery in their month."""
    enriched = costing.plan_enrich(spark, tables_dir, client, since, as_of, "all")
    return reports.undelivered_plan(enriched, read(spark, tables_dir, "delivery"))


def cost_by_publisher_month(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Priced cost per planned publisher and month."""
    return reports.cost_by_publisher_month(_costed(spark, tables_dir, client, since, as_of))


def client_month_invoice(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Monthly billing summary of the client."""
    return reports.client_month_invoice(_costed(spark, tables_dir, client, since, as_of))


def package_cost_rollup(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Children's cost per package and month against the package budget."""
    scoped = costing.plan_scope_period(spark, tables_dir, client, since)
    return reports.package_cost_rollup(_costed(spark, tables_dir, client, since, as_of), scoped)


def media_cost_variance(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Ad-server media cost against delivered cost per placement and month."""
    return reports.media_cost_variance(_costed(spark, tables_dir, client, since, as_of))


def rate_mismatch(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """CPM placement-months whose ad-server rate differs from plan."""
    return reports.rate_mismatch(_costed(spark, tables_dir, client, since, as_of))


def cost_structure_mismatch(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Placement-months whose cost structure disagrees with the plan."""
    return reports.cost_structure_mismatch(_costed(spark, tables_dir, client, since, as_of))


def flat_fee_accrual_check(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Accrued share of each flat standalone placement's monthly fee."""
    return reports.flat_fee_accrual_check(_costed(spark, tables_dir, client, since, as_of))


def top_placements_by_cost(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Ten most costly placements of each month."""
    return reports.top_placements_by_cost(_costed(spark, tables_dir, client, since, as_of))


def delivery_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery with exact repeats removed."""
    return dlv.dedupe_delivery(read(spark, tables_dir, "delivery"))


def delivery_latest_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery keeping only each placement-day's newest report."""
    return dlv.latest_file_rows(read(spark, tables_dir, "delivery"))


def delivery_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each delivery rule."""
    return dlv.validate_delivery(read(spark, tables_dir, "delivery"))


def campaign_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily click-through, viewability and completion per campaign."""
    return dlv.campaign_daily_kpis(read(spark, tables_dir, "delivery"))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each report file's rows arrived."""
    return dlv.late_delivery_report(read(spark, tables_dir, "delivery"))


def placement_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names each placement was reported under."""
    return dlv.placement_name_history(read(spark, tables_dir, "delivery"))


def rolling_7day_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions with a trailing seven-day total."""
    return timeseries.rolling_impressions(read(spark, tables_dir, "delivery"), 7)


def delivery_flight_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous runs of delivery days per placement."""
    return timeseries.flight_islands(read(spark, tables_dir, "delivery"))


def daily_impression_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement-days far from their previous four weeks."""
    return timeseries.impression_anomalies(read(spark, tables_dir, "delivery"))


def approx_distinct_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct placements per campaign and month."""
    return estimates.approx_distinct_placements(read(spark, tables_dir, "delivery"))


def approx_impression_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of row impressions per site."""
    return estimates.approx_impression_quantiles(read(spark, tables_dir, "delivery"))


def approx_top_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with at least one percent of all impressions."""
    return estimates.top_campaigns(read(spark, tables_dir, "delivery"))


def month_end_delivery_forecast(
    spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF
) -> DataFrame:
    """Month-end impressions forecast of each planned placement-month."""
    enriched = costing.plan_enrich(spark, tables_dir, client, since, as_of, "all")
    return learning.forecast_month_end(enriched, read(spark, tables_dir, "delivery"))


def cost_method_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested cost methods for placement rows without one."""
    return learning.suggest_cost_methods(
        read(spark, tables_dir, "placements"), read(spark, tables_dir, "delivery")
    )


def campaign_month_cost(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Priced and media cost per ad-server campaign and month."""
    return reports.campaign_month_cost(_costed(spark, tables_dir, client, since, as_of))


def plan_delivery_coverage(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Planned placements delivered, and delivery rows matched, per month."""
    enriched = costing.plan_enrich(spark, tables_dir, client, since, as_of, "all")
    return reports.plan_delivery_coverage(enriched, _costed(spark, tables_dir, client, since, as_of))


def package_child_split(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Each flat package-month's fee as billed through its children."""
    flat = costing.flat_plan(spark, tables_dir, client, since, as_of)
    scoped = costing.plan_scope_period(spark, tables_dir, client, since)
    return reports.package_child_split(scoped, flat, _costed(spark, tables_dir, client, since, as_of))


def placement_day_cost(spark: SparkSession, tables_dir: str, client=CLIENT, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Priced cost and delivery per placement and day."""
    return reports.placement_day_cost(_costed(spark, tables_dir, client, since, as_of))

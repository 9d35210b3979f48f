"""Reference SQL (DuckDB dialect) for the report, quality and time-series
jobs at their default parameters.  Estimates have no entry: their tests
compare with exact values within the stated error."""

from adrecon.plans.costing_sql import COSTED_WITH, ENRICHED_ALL_CTE, PLAN_PERIOD_CTES, SCOPED_PERIOD_CTE

_PM = "del_placement_id AS placement_id, del_month AS month"
_GROUP_PM = "GROUP BY del_placement_id, del_month"

PLACEMENT_MONTH_COST_SQL = COSTED_WITH + """SELECT {pm},
  CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS delivered_cost,
  CAST(sum(del_impressions) AS BIGINT) AS impressions,
  count(delivered_cost) AS priced_rows,
  count(*) FILTER (WHERE delivered_cost IS NULL) AS unpriced_rows
FROM costed {g}""".format(pm=_PM, g=_GROUP_PM)

PACING_REPORT_SQL = """WITH {plan},
{enriched},
planned AS (SELECT adserver_placement_id, month, max(planned_impressions) AS planned_impressions
            FROM enriched GROUP BY adserver_placement_id, month),
delivered AS (SELECT placement_id, strftime(date, '%b-%Y') AS month, sum(impressions) AS imps
              FROM delivery
              WHERE campaign IS NOT NULL AND NOT contains(lower(campaign), 'dart search')
              GROUP BY placement_id, strftime(date, '%b-%Y'))
SELECT p.adserver_placement_id, p.month, p.planned_impressions,
       CAST(coalesce(d.imps, 0) AS BIGINT) AS delivered_impressions,
       CASE WHEN p.planned_impressions <> 0
            THEN CAST(coalesce(d.imps, 0) AS DOUBLE) / p.planned_impressions END AS pacing
FROM planned p LEFT JOIN delivered d
  ON d.placement_id = p.adserver_placement_id AND d.month = p.month""".format(
    plan=PLAN_PERIOD_CTES, enriched=ENRICHED_ALL_CTE
)

BUDGET_OVERRUN_SQL = COSTED_WITH + """, totals AS (
  SELECT {pm}, max(plan_planned_cost) AS planned_cost,
         CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS delivered_cost
  FROM costed
  WHERE lower(rtrim(plan_package_type)) = 'standalone' AND plan_planned_cost IS NOT NULL
  {g})
SELECT placement_id, month, planned_cost, delivered_cost,
       CAST(delivered_cost - planned_cost AS DECIMAL(38,6)) AS overrun
FROM totals WHERE delivered_cost > planned_cost""".format(pm=_PM, g=_GROUP_PM)

UNPLANNED_DELIVERY_SQL = COSTED_WITH + """SELECT {pm}, count(*) AS rows,
  CAST(sum(del_impressions) AS BIGINT) AS impressions,
  CAST(sum(del_media_cost) AS DECIMAL(38,4)) AS media_cost,
  min(del_date) AS first_date, max(del_date) AS last_date
FROM costed WHERE plan_adserver_placement_id IS NULL {g}""".format(pm=_PM, g=_GROUP_PM)

UNDELIVERED_PLAN_SQL = """WITH {plan},
{enriched}
SELECT * FROM enriched e
WHERE NOT EXISTS (SELECT 1 FROM delivery d
                  WHERE d.placement_id = e.adserver_placement_id
                    AND strftime(d.date, '%b-%Y') = e.month)""".format(
    plan=PLAN_PERIOD_CTES, enriched=ENRICHED_ALL_CTE
)

COST_BY_PUBLISHER_MONTH_SQL = COSTED_WITH + """SELECT plan_publisher AS publisher, del_month AS month,
  CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS delivered_cost,
  CAST(sum(del_impressions) AS BIGINT) AS impressions,
  count(DISTINCT del_placement_id) AS placements
FROM costed WHERE plan_adserver_placement_id IS NOT NULL
GROUP BY plan_publisher, del_month"""

CLIENT_MONTH_INVOICE_SQL = COSTED_WITH + """SELECT del_month AS month,
  CAST(coalesce(sum(delivered_cost), 0) AS DECIMAL(38,6)) AS delivered_cost,
  CAST(sum(del_media_cost) AS DECIMAL(38,4)) AS media_cost,
  count(*) AS rows,
  count(*) FILTER (WHERE delivered_cost IS NULL) AS unpriced_rows,
  CAST(coalesce(sum(del_impressions) FILTER (WHERE delivered_cost IS NULL), 0) AS BIGINT)
    AS unpriced_impressions
FROM costed GROUP BY del_month"""

_BUDGETS_CTE = """budgets AS (
  SELECT placement_key, strftime(plan_month, '%b-%Y') AS month, min(planned_cost) AS planned_cost
  FROM scoped WHERE lower(rtrim(package_type)) = 'package'
  GROUP BY placement_key, plan_month)"""

PACKAGE_COST_ROLLUP_SQL = (
    COSTED_WITH
    + """, {scoped}, {budgets},
children AS (
  SELECT plan_package_id AS package_id, del_month AS month,
         CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS children_cost,
         count(DISTINCT plan_placement_number) AS children
  FROM costed WHERE plan_package_id IS NOT NULL GROUP BY plan_package_id, del_month)
SELECT c.package_id, c.month, c.children_cost, c.children, b.planned_cost AS package_cost
FROM children c LEFT JOIN budgets b ON b.placement_key = c.package_id AND b.month = c.month""".format(
        scoped=SCOPED_PERIOD_CTE.replace("scoped AS", "scoped_budget AS", 1),
        budgets=_BUDGETS_CTE.replace("FROM scoped", "FROM scoped_budget"),
    )
)

MEDIA_COST_VARIANCE_SQL = COSTED_WITH + """, totals AS (
  SELECT {pm}, CAST(sum(del_media_cost) AS DECIMAL(38,4)) AS media_cost,
         CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS delivered_cost
  FROM costed {g})
SELECT *, CAST(delivered_cost - media_cost AS DECIMAL(38,6)) AS variance FROM totals""".format(
    pm=_PM, g=_GROUP_PM
)

RATE_MISMATCH_SQL = COSTED_WITH + """SELECT {pm}, del_placement_rate AS delivery_rate,
  plan_placement_rate AS plan_rate, CAST(sum(del_impressions) AS BIGINT) AS impressions
FROM costed
WHERE plan_adserver_placement_id IS NOT NULL
  AND lower(rtrim(del_placement_cost_structure)) = 'cpm'
  AND del_placement_rate <> plan_placement_rate
GROUP BY del_placement_id, del_month, del_placement_rate, plan_placement_rate""".format(pm=_PM)

COST_STRUCTURE_MISMATCH_SQL = COSTED_WITH + """SELECT {pm},
  lower(rtrim(del_placement_cost_structure)) AS delivery_structure,
  lower(rtrim(plan_cost_method)) AS plan_method,
  count(*) AS rows, CAST(sum(del_impressions) AS BIGINT) AS impressions
FROM costed
WHERE plan_adserver_placement_id IS NOT NULL
  AND lower(rtrim(del_placement_cost_structure)) <> lower(rtrim(plan_cost_method))
GROUP BY ALL""".format(pm=_PM)

FLAT_FEE_ACCRUAL_CHECK_SQL = COSTED_WITH + """SELECT {pm},
  max(plan_planned_cost) AS planned_cost,
  CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS accrued_cost,
  count(DISTINCT del_date) AS delivery_days,
  CAST(max(day(last_day(del_date))) AS INTEGER) AS days_in_month,
  count(*) AS rows
FROM costed
WHERE lower(rtrim(plan_cost_method)) = 'flat' AND lower(rtrim(plan_package_type)) = 'standalone'
  AND plan_planned_cost IS NOT NULL
{g}""".format(pm=_PM, g=_GROUP_PM)

TOP_PLACEMENTS_BY_COST_SQL = COSTED_WITH + """, totals AS (
  SELECT del_month AS month, del_placement_id AS placement_id,
         CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS delivered_cost
  FROM costed WHERE delivered_cost IS NOT NULL AND del_placement_id IS NOT NULL
  GROUP BY del_month, del_placement_id),
ranked AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month
                       ORDER BY delivered_cost DESC, placement_id ASC) AS INTEGER) AS rank,
         placement_id, delivered_cost
  FROM totals)
SELECT * FROM ranked WHERE rank <= 10"""

DELIVERY_DEDUPE_SQL = "SELECT DISTINCT * FROM delivery"

DELIVERY_LATEST_FILE_SQL = """SELECT d.* FROM delivery d
JOIN (SELECT date, placement_id, max(loaded_at) AS t FROM delivery GROUP BY date, placement_id) m
  ON m.date = d.date AND m.placement_id = d.placement_id AND m.t = d.loaded_at"""

_RULES = """
  (date IS NULL OR placement_id IS NULL) AS missing_key,
  (impressions < 0 OR viewable_impressions < 0 OR clicks < 0 OR video_plays < 0
   OR video_completions < 0) AS negative_count,
  (viewable_impressions > impressions) AS viewable_above_impressions,
  (video_completions > video_plays) AS completions_above_plays,
  (placement_cost_structure IS NULL OR lower(rtrim(placement_cost_structure))
     NOT IN ('cpm', 'cpa', 'cpc', 'flat')) AS unknown_cost_structure"""

DELIVERY_VALIDATION_SQL = """WITH flags AS (SELECT {rules} FROM delivery)
SELECT 'missing_key' AS rule, count(*) FILTER (WHERE missing_key) AS violating FROM flags
UNION ALL SELECT 'negative_count', count(*) FILTER (WHERE negative_count) FROM flags
UNION ALL SELECT 'viewable_above_impressions', count(*) FILTER (WHERE viewable_above_impressions) FROM flags
UNION ALL SELECT 'completions_above_plays', count(*) FILTER (WHERE completions_above_plays) FROM flags
UNION ALL SELECT 'unknown_cost_structure', count(*) FILTER (WHERE unknown_cost_structure) FROM flags""".format(
    rules=_RULES
)

DELIVERY_QUARANTINE_SQL = """WITH flags AS (SELECT *, {rules} FROM delivery)
SELECT date, campaign_id, campaign, placement_id, placement, site, placement_cost_structure,
       placement_rate, impressions, viewable_impressions, clicks, video_plays, video_completions,
       media_cost, source_file, loaded_at,
       CASE WHEN missing_key THEN 'missing_key'
            WHEN negative_count THEN 'negative_count'
            WHEN viewable_above_impressions THEN 'viewable_above_impressions'
            WHEN completions_above_plays THEN 'completions_above_plays'
            WHEN unknown_cost_structure THEN 'unknown_cost_structure' END AS reason
FROM flags""".format(rules=_RULES)

CAMPAIGN_DAILY_KPIS_SQL = """WITH t AS (
  SELECT date, campaign_id,
         CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(viewable_impressions) AS BIGINT) AS viewable_impressions,
         CAST(sum(video_plays) AS BIGINT) AS video_plays,
         CAST(sum(video_completions) AS BIGINT) AS video_completions
  FROM delivery GROUP BY date, campaign_id)
SELECT *,
  CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
  CASE WHEN impressions <> 0 THEN CAST(viewable_impressions AS DOUBLE) / impressions END
    AS viewability,
  CASE WHEN video_plays <> 0 THEN CAST(video_completions AS DOUBLE) / video_plays END
    AS completion_rate
FROM t"""

LATE_DELIVERY_REPORT_SQL = """SELECT source_file, count(*) AS rows, min(date) AS first_date,
  max(date) AS last_date, max(loaded_at) AS loaded_at,
  count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - date > 1) AS late_rows,
  CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - date) AS INTEGER) AS max_lag_days
FROM delivery GROUP BY source_file"""

PLACEMENT_NAME_HISTORY_SQL = """WITH n AS (
  SELECT placement_id, placement, min(date) AS first_date, max(date) AS last_date,
         count(*) AS rows
  FROM delivery GROUP BY placement_id, placement)
SELECT *, coalesce(last_date = max(last_date) OVER (PARTITION BY placement_id), false) AS latest
FROM n"""

_DAILY = """daily AS (SELECT placement_id, date, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
                 FROM delivery GROUP BY placement_id, date)"""

ROLLING_7DAY_DELIVERY_SQL = """WITH {daily}
SELECT placement_id, date, impressions,
       CAST(sum(impressions) OVER (PARTITION BY placement_id ORDER BY date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS impressions_7d
FROM daily""".format(daily=_DAILY)

DELIVERY_FLIGHT_ISLANDS_SQL = """WITH days AS (
  SELECT placement_id, date, sum(impressions) AS impressions FROM delivery
  GROUP BY placement_id, date),
keyed AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY placement_id ORDER BY date) AS INTEGER)
    AS island FROM days)
SELECT placement_id, min(date) AS flight_start, max(date) AS flight_end,
       CAST(count(*) AS INTEGER) AS active_days, CAST(sum(impressions) AS BIGINT) AS impressions
FROM keyed GROUP BY placement_id, island"""

DAILY_IMPRESSION_ANOMALIES_SQL = """WITH {daily},
stats AS (
  SELECT placement_id, date, impressions,
    count(impressions) OVER w AS n,
    avg(CAST(impressions AS DOUBLE)) OVER w AS baseline_mean,
    stddev_pop(CAST(impressions AS DOUBLE)) OVER w AS baseline_std
  FROM daily
  WINDOW w AS (PARTITION BY placement_id ORDER BY date
               RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT placement_id, date, impressions, baseline_mean, baseline_std,
       (impressions - baseline_mean) / baseline_std AS z
FROM stats
WHERE n >= 14 AND baseline_std > 0 AND abs(impressions - baseline_mean) > 3 * baseline_std""".format(
    daily=_DAILY
)

CAMPAIGN_MONTH_COST_SQL = COSTED_WITH + """SELECT del_campaign_id AS campaign_id, del_month AS month,
  CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS delivered_cost,
  CAST(sum(del_media_cost) AS DECIMAL(38,4)) AS media_cost,
  CAST(sum(del_impressions) AS BIGINT) AS impressions,
  count(delivered_cost) AS priced_rows,
  count(*) FILTER (WHERE delivered_cost IS NULL) AS unpriced_rows
FROM costed GROUP BY del_campaign_id, del_month"""

PLAN_DELIVERY_COVERAGE_SQL = COSTED_WITH + """,
planned AS (SELECT DISTINCT adserver_placement_id, month FROM enriched),
delivered AS (SELECT DISTINCT del_placement_id AS adserver_placement_id, del_month AS month
              FROM costed WHERE plan_adserver_placement_id IS NOT NULL),
plan_side AS (
  SELECT p.month, count(*) AS planned_placements, count(d.month) AS delivered_placements
  FROM planned p LEFT JOIN delivered d
    ON d.adserver_placement_id = p.adserver_placement_id AND d.month = p.month
  GROUP BY p.month),
rows_side AS (
  SELECT del_month AS month, count(*) AS rows,
         count(*) FILTER (WHERE plan_adserver_placement_id IS NOT NULL) AS matched_rows
  FROM costed GROUP BY del_month)
SELECT coalesce(p.month, r.month) AS month, coalesce(p.planned_placements, 0) AS planned_placements,
       coalesce(p.delivered_placements, 0) AS delivered_placements,
       coalesce(r.rows, 0) AS rows, coalesce(r.matched_rows, 0) AS matched_rows
FROM plan_side p FULL JOIN rows_side r ON r.month = p.month"""

PACKAGE_CHILD_SPLIT_SQL = COSTED_WITH + """,
children AS (
  SELECT package_id, month, max(planned_cost) AS planned_fee, count(*) AS children_in_month
  FROM plan
  WHERE lower(rtrim(package_type)) = 'child' AND lower(rtrim(cost_method)) = 'flat'
    AND EXISTS (SELECT 1 FROM parents WHERE pk = package_id AND strftime(pm, '%b-%Y') = month)
  GROUP BY package_id, month),
package_counts AS (
  SELECT package_id, count(*) AS child_num FROM plan WHERE package_id IS NOT NULL
  GROUP BY package_id),
billed AS (
  SELECT plan_package_id, del_month, CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS billed_cost,
         count(DISTINCT plan_placement_number) AS children_delivering
  FROM costed
  WHERE lower(rtrim(plan_package_type)) = 'child' AND lower(rtrim(plan_cost_method)) = 'flat'
    AND plan_package_id IS NOT NULL
  GROUP BY plan_package_id, del_month)
SELECT c.package_id, c.month, c.planned_fee, k.child_num, c.children_in_month,
       coalesce(b.children_delivering, 0) AS children_delivering,
       CAST(coalesce(b.billed_cost, 0) AS DECIMAL(38,6)) AS billed_cost,
       CAST(c.planned_fee - coalesce(b.billed_cost, 0) AS DECIMAL(38,6)) AS unbilled_cost
FROM children c
LEFT JOIN package_counts k ON k.package_id = c.package_id
LEFT JOIN billed b ON b.plan_package_id = c.package_id AND b.del_month = c.month"""

# Both are computed exactly, so their results can be stated exactly.
APPROX_DISTINCT_PLACEMENTS_SQL = """SELECT campaign_id, strftime(date, '%b-%Y') AS month,
  count(DISTINCT placement_id) AS placements_est
FROM delivery GROUP BY campaign_id, strftime(date, '%b-%Y')"""

APPROX_TOP_CAMPAIGNS_SQL = """WITH totals AS (
  SELECT campaign_id, CAST(sum(impressions) AS BIGINT) AS impressions_est
  FROM delivery GROUP BY campaign_id),
grand AS (SELECT sum(impressions) AS t FROM delivery)
SELECT campaign_id, impressions_est, CAST(impressions_est AS DOUBLE) / CAST(t AS DOUBLE) AS share
FROM totals, grand
WHERE CAST(impressions_est AS DOUBLE) / CAST(t AS DOUBLE) >= 0.01"""

PLACEMENT_DAY_COST_SQL = COSTED_WITH + """SELECT del_placement_id AS placement_id, del_date AS date,
  CAST(sum(delivered_cost) AS DECIMAL(38,6)) AS delivered_cost,
  CAST(sum(del_media_cost) AS DECIMAL(38,4)) AS media_cost,
  CAST(sum(del_impressions) AS BIGINT) AS impressions,
  CAST(sum(del_clicks) AS BIGINT) AS clicks,
  count(delivered_cost) AS priced_rows,
  count(*) FILTER (WHERE delivered_cost IS NULL) AS unpriced_rows
FROM costed GROUP BY del_placement_id, del_date"""

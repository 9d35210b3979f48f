"""Reference SQL (DuckDB dialect) for the forecast and the cost-method
suggestions at their default parameters."""

from adrecon.plans.costing_sql import ENRICHED_ALL_CTE, PLAN_PERIOD_CTES

MONTH_END_DELIVERY_FORECAST_SQL = """WITH {plan},
{enriched},
kept AS (SELECT * FROM delivery
         WHERE campaign IS NOT NULL AND NOT contains(lower(campaign), 'dart search')
           AND placement_id IS NOT NULL),
pm AS (
  SELECT placement_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
         coalesce(sum(impressions) FILTER (WHERE day(date) <= 14), 0) AS early,
         coalesce(sum(impressions), 0) AS total
  FROM kept GROUP BY placement_id, CAST(date_trunc('month', date) AS DATE)),
planned AS (
  SELECT adserver_placement_id, month, CAST(strptime('01-' || month, '%d-%b-%Y') AS DATE) AS planned_start,
         max(planned_impressions) AS planned_impressions
  FROM enriched GROUP BY adserver_placement_id, month),
months AS (
  SELECT coalesce(placement_id, adserver_placement_id) AS placement_id,
         coalesce(month_start, planned_start) AS month_start, coalesce(early, 0) AS early,
         coalesce(total, 0) AS total, total - early AS late,
         adserver_placement_id, month, planned_impressions
  FROM pm FULL JOIN planned ON placement_id = adserver_placement_id AND month_start = planned_start),
hist AS (
  SELECT *, day(last_day(month_start)) AS dim, avg(late) OVER (PARTITION BY placement_id ORDER BY month_start
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hist_late
  FROM months),
forecasts AS (
  SELECT adserver_placement_id, month, planned_impressions, CAST(early AS BIGINT) AS early,
         CAST(round(CASE WHEN hist_late IS NOT NULL THEN early + hist_late
                         ELSE CAST(early * dim AS DOUBLE) / 14.0 END) AS BIGINT) AS forecast,
         CASE WHEN hist_late IS NOT NULL THEN 'history' ELSE 'linear' END AS method,
         CAST(total AS BIGINT) AS total
  FROM hist WHERE adserver_placement_id IS NOT NULL)
SELECT f.adserver_placement_id, f.month, f.planned_impressions, f.early AS early_impressions,
       f.forecast AS forecast_impressions, f.method, f.total AS actual_impressions,
       CASE WHEN f.planned_impressions <> 0
            THEN CAST(f.forecast AS DOUBLE) / f.planned_impressions END AS forecast_pacing
FROM forecasts f""".format(
    plan=PLAN_PERIOD_CTES, enriched=ENRICHED_ALL_CTE
)

COST_METHOD_INFERENCE_SQL = """WITH per_structure AS (
  SELECT placement_id,
         coalesce(lower(rtrim(placement_cost_structure)), 'unknown') AS delivery_structure,
         count(*) AS n, count(*) FILTER (WHERE media_cost = 0) AS zero
  FROM delivery WHERE placement_id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT placement_id, delivery_structure,
         row_number() OVER (PARTITION BY placement_id ORDER BY n DESC, delivery_structure) AS r,
         sum(zero) OVER (PARTITION BY placement_id) / sum(n) OVER (PARTITION BY placement_id) > 0.5
           AS zero_cost
  FROM per_structure),
profiles AS (SELECT placement_id, delivery_structure, zero_cost FROM ranked WHERE r = 1),
pairs AS (
  SELECT DISTINCT adserver_placement_id, lower(rtrim(cost_method)) AS method FROM placements
  WHERE cost_method IS NOT NULL AND adserver_placement_id IS NOT NULL),
counts AS (
  SELECT pr.delivery_structure, pr.zero_cost, pa.method, count(*) AS n
  FROM pairs pa JOIN profiles pr ON pr.placement_id = pa.adserver_placement_id
  GROUP BY ALL),
model AS (
  SELECT delivery_structure, zero_cost, method AS suggested_method,
         n / sum(n) OVER (PARTITION BY delivery_structure, zero_cost) AS confidence,
         sum(n) OVER (PARTITION BY delivery_structure, zero_cost) AS support,
         row_number() OVER (PARTITION BY delivery_structure, zero_cost ORDER BY n DESC, method) AS r
  FROM counts)
SELECT p.client_name, p.plan_month, p.placement_key, p.adserver_placement_id, p.placement,
       p.package_type, pr.delivery_structure, pr.zero_cost, m.suggested_method, m.confidence,
       CAST(m.support AS BIGINT) AS support
FROM placements p
LEFT JOIN profiles pr ON pr.placement_id = p.adserver_placement_id
LEFT JOIN model m ON m.r = 1 AND m.delivery_structure = pr.delivery_structure
                 AND m.zero_cost = pr.zero_cost
WHERE p.cost_method IS NULL"""

"""Reference SQL (DuckDB dialect) for the billing, budget and recovery jobs at
their default parameters, over views named like the tables."""

from adrecon.plans.costing_sql import (
    COST_MATCH_SQL,
    DAILY_COSTED_CTE,
    DELIVERED_COST_EXPR,
    ENRICHED_ALL_CTE,
    PLAN_PERIOD_CTES,
    SCOPED_PERIOD_CTE,
)
from adrecon.plans.defaults import SINCE
from adrecon.plans.files_sql import CATALOG_FILES_FLATTEN_SQL, CATALOG_REPORTS_FLATTEN_SQL, PLAN_ROWS_CTE, REPORT_INGEST_BATCH_SQL

_SINCE = "DATE '{0}'".format(SINCE.isoformat())
_COSTED_CAMPAIGNS = "campaign IS NOT NULL AND NOT contains(lower(campaign), 'dart search')"

# The same cost match over all delivery, and over what was loaded before the second
# day of the month after its own.
LATE_COST_ADJUSTMENTS_SQL = """WITH now AS ({now}),
billed AS (
  WITH delivery AS (SELECT * FROM main.delivery
                    WHERE loaded_at < date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 1 DAY),
  {then}),
sums AS (
  SELECT del_placement_id AS placement_id, del_month AS month, delivered_cost AS now_cost, 0 AS then_cost FROM now
  UNION ALL SELECT del_placement_id, del_month, 0, delivered_cost FROM billed),
totals AS (
  SELECT placement_id, month, CAST(coalesce(sum(then_cost), 0) AS DECIMAL(38,6)) AS billed_cost,
         CAST(coalesce(sum(now_cost), 0) AS DECIMAL(38,6)) AS current_cost
  FROM sums GROUP BY placement_id, month)
SELECT *, current_cost - billed_cost AS adjustment FROM totals WHERE current_cost <> billed_cost""".format(
    now=COST_MATCH_SQL, then=COST_MATCH_SQL.removeprefix("WITH ")
)

_DELIVERY_COLUMNS = [
    "date", "month", "campaign_id", "campaign", "placement_id", "placement",
    "placement_cost_structure", "placement_rate", "impressions", "viewable_impressions",
    "clicks", "video_plays", "video_completions", "media_cost",
]
_PLAN_COLUMNS = [
    "month", "publisher", "product", "campaign", "placement", "placement_number", "cost_method",
    "package_type", "package_id", "adserver_placement_id", "planned_cost", "planned_impressions",
    "placement_rate",
]
_MATCHED = "{0}, {1}, e.child_num".format(
    ", ".join("d.{0} AS del_{0}".format(c) for c in _DELIVERY_COLUMNS),
    ", ".join("e.{0} AS plan_{0}".format(c) for c in _PLAN_COLUMNS),
)

_TERMS = ["cost_method", "planned_cost", "planned_impressions", "placement_rate"]

INVOICE_RECONCILIATION_SQL = """WITH scoped AS (
  SELECT *, strftime(plan_month, '%b-%Y') AS month FROM placements
  WHERE media_name = 'Interactive' AND plan_month >= {since}),
parents AS (
  SELECT DISTINCT client_name, placement_key, plan_month, {terms} FROM scoped
  WHERE lower(rtrim(package_type)) = 'package'),
plan AS (
  SELECT s.* EXCLUDE ({terms}), {inherited}
  FROM scoped s LEFT JOIN parents p
    ON p.client_name = s.client_name AND p.placement_key = s.package_id AND p.plan_month = s.plan_month
  WHERE lower(rtrim(s.package_type)) <> 'package'),
enriched AS (
  SELECT *, CASE WHEN package_id IS NOT NULL THEN count(*) OVER (PARTITION BY client_name, package_id) END
    AS child_num FROM plan),
{daily},
matched AS (
  SELECT e.client_name, {matched} FROM daily d JOIN enriched e
    ON e.adserver_placement_id = d.placement_id AND e.month = d.month),
costs AS (
  SELECT client_name, del_month AS month, plan_publisher AS publisher,
         CAST(sum({cost}) AS DECIMAL(38,6)) AS delivered_cost
  FROM matched GROUP BY ALL),
invoices AS (
  SELECT client_name, strftime(invoice_month, '%b-%Y') AS month, publisher,
         CAST(sum(invoiced_amount) AS DECIMAL(38,4)) AS invoiced_amount
  FROM publisher_invoices WHERE invoice_month >= {since} GROUP BY ALL)
SELECT coalesce(c.client_name, i.client_name) AS client_name, coalesce(c.month, i.month) AS month,
       coalesce(c.publisher, i.publisher) AS publisher, c.delivered_cost, i.invoiced_amount,
       CAST(i.invoiced_amount - c.delivered_cost AS DECIMAL(38,6)) AS difference
FROM costs c FULL JOIN invoices i
  ON c.client_name = i.client_name AND c.month = i.month AND c.publisher IS NOT DISTINCT FROM i.publisher""".format(
    since=_SINCE,
    terms=", ".join(_TERMS),
    inherited=", ".join("CASE WHEN p.placement_key IS NULL THEN s.{0} ELSE p.{0} END AS {0}".format(t) for t in _TERMS),
    daily=DAILY_COSTED_CTE,
    matched=_MATCHED,
    cost=DELIVERED_COST_EXPR,
)

DELIVERY_CLIENT_SPLIT_SQL = """WITH covered AS (
  SELECT DISTINCT client_name, adserver_placement_id AS placement_id, plan_month FROM placements
  WHERE media_name = 'Interactive' AND plan_month >= {since} AND lower(rtrim(package_type)) <> 'package'),
input AS (
  SELECT row_number() OVER () AS id, placement_id, date_trunc('month', date) AS plan_month, impressions, media_cost
  FROM delivery WHERE date >= {since} AND {campaigns}),
owned AS (
  SELECT i.*, c.client_name, count(*) OVER (PARTITION BY i.id) AS clients
  FROM input i LEFT JOIN covered c ON c.placement_id = i.placement_id AND c.plan_month = i.plan_month)
SELECT client_name, strftime(plan_month, '%b-%Y') AS month, count(*) AS rows,
       count(*) FILTER (WHERE clients > 1) AS shared_rows, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(media_cost) AS DECIMAL(28,4)) AS media_cost
FROM owned GROUP BY client_name, plan_month""".format(since=_SINCE, campaigns=_COSTED_CAMPAIGNS)

# Amounts in units of 0.0001, which both engines hold as whole numbers.
FLAT_FEE_DAILY_CHARGES_SQL = """WITH {scoped},
kinds AS (SELECT *, lower(rtrim(package_type)) AS kind, lower(rtrim(cost_method)) AS method FROM scoped),
fees AS (
  SELECT kind, placement_key AS payer, plan_month, CAST(max(planned_cost) * 10000 AS BIGINT) AS units FROM kinds
  WHERE kind IN ('package', 'standalone') AND method = 'flat' GROUP BY ALL HAVING max(planned_cost) IS NOT NULL),
children AS (SELECT DISTINCT package_id, plan_month, placement_key FROM kinds WHERE kind = 'child'),
bearing AS (
  SELECT f.*, c.package_id, c.placement_key FROM fees f JOIN children c
    ON f.kind = 'package' AND c.package_id = f.payer AND c.plan_month = f.plan_month
  UNION ALL SELECT *, NULL, payer FROM fees WHERE kind = 'standalone'),
days AS (
  SELECT *, unnest(generate_series(plan_month, last_day(plan_month), INTERVAL 1 DAY)) AS day FROM bearing),
parts AS (
  SELECT *, count(*) OVER (PARTITION BY kind, payer, plan_month) AS n,
         row_number() OVER (PARTITION BY kind, payer, plan_month ORDER BY day, placement_key) AS i
  FROM days)
SELECT package_id, placement_key, plan_month, CAST(day AS DATE) AS date,
       CAST(sign(units) * (abs(units) // n + CASE WHEN i <= abs(units) % n THEN 1 ELSE 0 END) AS DECIMAL(18,0))
         * CAST(0.0001 AS DECIMAL(5,4)) AS charge
FROM parts""".format(scoped=SCOPED_PERIOD_CTE)

MISSING_REPORT_RECOVERY_SQL = """WITH named AS (
  SELECT DISTINCT regexp_extract(source_file, '^(.+)_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1) AS report_name,
         TRY_CAST(regexp_extract(source_file, '^(.+)_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 2) AS DATE) AS day
  FROM delivery),
spans AS (SELECT report_name, min(day) AS a, max(day) AS b FROM named WHERE day IS NOT NULL GROUP BY report_name),
calendar AS (SELECT report_name, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS end_date FROM spans),
missing AS (
  SELECT * FROM calendar c
  WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.report_name = c.report_name AND n.day = c.end_date)),
fillers AS (
  SELECT DISTINCT r.name, f.end_date, f.report_id, f.file_id
  FROM ({files}) f JOIN ({reports}) r ON r.report_id = f.report_id WHERE f.status = 'REPORT_AVAILABLE')
SELECT m.report_name, m.end_date, f.report_id, f.file_id
FROM missing m LEFT JOIN fillers f ON f.name = m.report_name AND f.end_date = m.end_date""".format(
    files=CATALOG_FILES_FLATTEN_SQL, reports=CATALOG_REPORTS_FLATTEN_SQL
)

COST_MATCH_PLAN_IN_FORCE_SQL = """WITH {rows},
plan AS (SELECT DISTINCT * EXCLUDE (file_id) FROM plan_rows),
enriched AS (
  SELECT *, CASE WHEN package_id IS NOT NULL THEN count(*) OVER (PARTITION BY snapshot_date, package_id) END
    AS child_num FROM plan),
{daily},
in_force AS (
  SELECT d.date, max(p.snapshot_date) AS snapshot FROM (SELECT DISTINCT date, month FROM daily) d
  JOIN (SELECT DISTINCT month, snapshot_date FROM plan) p ON p.month = d.month AND p.snapshot_date <= d.date
  GROUP BY d.date),
matched AS (
  SELECT {matched}, e.snapshot_date FROM daily d LEFT JOIN in_force f ON f.date = d.date
  LEFT JOIN enriched e
    ON e.adserver_placement_id = d.placement_id AND e.month = d.month AND e.snapshot_date = f.snapshot)
SELECT * EXCLUDE (snapshot_date), {cost} AS delivered_cost, snapshot_date FROM matched""".format(
    rows=PLAN_ROWS_CTE.replace("landed_files", "plan_exports"), daily=DAILY_COSTED_CTE, matched=_MATCHED, cost=DELIVERED_COST_EXPR
)

# Each load that has rows of a placement-month, with all that was loaded by then.
STREAMING_BUDGET_ALERTS_SQL = """WITH {plan},
{enriched},
rows AS (SELECT *, strftime(date, '%b-%Y') AS month FROM delivery WHERE {campaigns}),
loads AS (SELECT DISTINCT placement_id, month, loaded_at AS load FROM rows),
daily AS (
  SELECT load, {keys}, {sums}
  FROM loads l JOIN rows r ON r.placement_id = l.placement_id AND r.month = l.month AND r.loaded_at <= l.load
  GROUP BY load, {keys}),
matched AS (
  SELECT d.load, {matched} FROM daily d JOIN enriched e
    ON e.adserver_placement_id = d.placement_id AND e.month = d.month
  WHERE lower(rtrim(e.package_type)) = 'standalone' AND e.planned_cost IS NOT NULL),
totals AS (
  SELECT del_placement_id AS placement_id, del_month AS month, load, max(plan_planned_cost) AS planned_cost,
         CAST(sum({cost}) AS DECIMAL(38,6)) AS delivered_cost
  FROM matched GROUP BY ALL)
SELECT placement_id, month, load AS alerted_at, planned_cost, delivered_cost FROM totals
WHERE delivered_cost > planned_cost
QUALIFY row_number() OVER (PARTITION BY placement_id, month ORDER BY load) = 1""".format(
    plan=PLAN_PERIOD_CTES,
    enriched=ENRICHED_ALL_CTE,
    campaigns=_COSTED_CAMPAIGNS,
    keys=", ".join("r." + c for c in _DELIVERY_COLUMNS[:8]),
    sums=", ".join("sum({0}) AS {0}".format(c) for c in _DELIVERY_COLUMNS[8:]),
    matched=_MATCHED,
    cost=DELIVERED_COST_EXPR,
)

CURRENT_DELIVERY_TABLE_SQL = """WITH parsed AS ({rows}),
placed AS (
  SELECT p.*, f.landed_at, regexp_extract(f.path, '^(.*)/', 1, 's') AS folder
  FROM parsed p JOIN landed_files f ON f.file_id = p.file_id)
SELECT * EXCLUDE (landed_at, folder) FROM placed
QUALIFY date IS NULL OR placement_id IS NULL
  OR rank() OVER (PARTITION BY folder, date, placement_id ORDER BY landed_at DESC, file_id DESC) = 1""".format(
    rows=REPORT_INGEST_BATCH_SQL
)

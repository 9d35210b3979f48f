"""Reference SQL (DuckDB dialect) for the final tables of the streaming
jobs, after every source row has been processed."""

from adrecon.plans.costing_sql import COST_MATCH_SQL

STREAMING_DELIVERY_DAILY_TOTALS_SQL = """SELECT date, placement_id,
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(media_cost) AS DECIMAL(28,4)) AS media_cost, count(*) AS rows
FROM delivery GROUP BY date, placement_id"""

STREAMING_LATE_ROW_AUDIT_SQL = """WITH d AS (
  SELECT date, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day FROM delivery)
SELECT load_day, count(*) AS rows,
       count(*) FILTER (WHERE load_day - date > 7) AS late_rows,
       min(date) FILTER (WHERE load_day - date > 7) AS oldest_date
FROM d GROUP BY load_day"""

STREAMING_COST_MATCH_SQL = COST_MATCH_SQL

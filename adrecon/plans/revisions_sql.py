"""Reference SQL (DuckDB dialect) for the jobs that follow revised plans, at
their default parameters, over views named like the tables."""

from adrecon.plans.costing_sql import DAILY_COSTED_CTE, DELIVERED_COST_EXPR, ENRICHED_ALL_CTE, MATCHED_CTE
from adrecon.plans.defaults import EARLIER_REPORT, LATER_REPORT
from adrecon.plans.files_sql import PLAN_ROWS_CTE

COST_MATCH_REPLAN_SQL = """WITH {rows},
plan AS (
  SELECT DISTINCT * EXCLUDE (file_id) FROM plan_rows p
  WHERE snapshot_date = (SELECT max(n.snapshot_date) FROM plan_rows n WHERE n.month = p.month)),
{enriched},
{daily},
{matched}
SELECT *, {cost} AS delivered_cost FROM matched""".format(
    rows=PLAN_ROWS_CTE.replace("landed_files", "plan_exports"),
    enriched=ENRICHED_ALL_CTE,
    daily=DAILY_COSTED_CTE,
    matched=MATCHED_CTE,
    cost=DELIVERED_COST_EXPR,
)


def _costs(name, loaded, landed):
    """Rows of ``name``: every cost by what was loaded and landed at two times."""
    return """{name} AS (
  WITH delivery AS (SELECT * FROM main.delivery WHERE loaded_at <= TIMESTAMPTZ '{loaded}'),
  plan_exports AS (SELECT * FROM main.plan_exports WHERE landed_at <= TIMESTAMPTZ '{landed}'),
  {match})""".format(
        name=name, loaded=loaded.isoformat(), landed=landed.isoformat(), match=COST_MATCH_REPLAN_SQL.removeprefix("WITH ")
    )


COST_CHANGE_BRIDGE_SQL = """WITH {before},
{between},
{after},
costs AS (
  SELECT del_placement_id AS placement_id, del_month AS month, delivered_cost AS a, 0 AS b, 0 AS c FROM before
  UNION ALL SELECT del_placement_id, del_month, 0, delivered_cost, 0 FROM between_reports
  UNION ALL SELECT del_placement_id, del_month, 0, 0, delivered_cost FROM after),
totals AS (
  SELECT placement_id, month, coalesce(sum(a), 0) AS a, coalesce(sum(b), 0) AS b, coalesce(sum(c), 0) AS c
  FROM costs GROUP BY ALL)
SELECT placement_id, month, a AS old_cost, b - a AS delivery_effect, c - b AS plan_effect, c AS new_cost
FROM totals WHERE a <> b OR b <> c""".format(
    before=_costs("before", EARLIER_REPORT, EARLIER_REPORT),
    between=_costs("between_reports", LATER_REPORT, EARLIER_REPORT),
    after=_costs("after", LATER_REPORT, LATER_REPORT),
)

"""Reference SQL (DuckDB dialect) for the plan and costing jobs at their
default parameters, over views named like the tables.

Each constant states independently what its job returns; the tests run both
and compare the rows.  DuckDB divides decimals as doubles, so money is
rounded here in integer micro-units: half-up division of ``n`` by ``b`` is
``sign(n) * ((2|n| + b) // 2b)``.
"""

from adrecon.plans.defaults import AS_OF, CLIENT, MONTH, SINCE

_CLIENT = "'{0}'".format(CLIENT.replace("'", "''"))
_SINCE = "DATE '{0}'".format(SINCE.isoformat())
_MONTH = "DATE '{0}'".format(MONTH.isoformat())
_AS_OF = "DATE '{0}'".format(AS_OF.isoformat())


def _scoped(cond):
    return (
        "scoped AS (SELECT * FROM placements WHERE client_name = {0} "
        "AND media_name = 'Interactive' AND {1})".format(_CLIENT, cond)
    )


SCOPED_PERIOD_CTE = _scoped("plan_month >= " + _SINCE)
SCOPED_MONTH_CTE = _scoped("plan_month = " + _MONTH)

_TERMS = ["cost_method", "planned_cost", "planned_impressions", "placement_rate"]

PACKAGE_INHERIT_CTE = """parents AS (
  SELECT DISTINCT placement_key AS pk, plan_month AS pm, {parent_terms}
  FROM scoped WHERE lower(rtrim(package_type)) = 'package'),
inherited AS (
  SELECT s.client_name, s.media_name, s.plan_month, s.publisher, s.product, s.campaign,
         s.placement, s.placement_number,
         CASE WHEN p.pk IS NULL THEN s.cost_method ELSE p.p_cost_method END AS cost_method,
         s.package_type, s.package_id, s.adserver_placement_id, s.placement_key,
         CASE WHEN p.pk IS NULL THEN s.planned_cost ELSE p.p_planned_cost END AS planned_cost,
         CASE WHEN p.pk IS NULL THEN s.planned_impressions ELSE p.p_planned_impressions END
           AS planned_impressions,
         CASE WHEN p.pk IS NULL THEN s.placement_rate ELSE p.p_placement_rate END AS placement_rate
  FROM scoped s LEFT JOIN parents p ON p.pk = s.package_id AND p.pm = s.plan_month
  WHERE lower(rtrim(s.package_type)) <> 'package')""".format(
    parent_terms=", ".join("{0} AS p_{0}".format(t) for t in _TERMS)
)

PLAN_CTE = """plan AS (
  SELECT {as_of} AS snapshot_date, strftime(plan_month, '%b-%Y') AS month, publisher, product,
         campaign, placement, placement_number, cost_method, package_type, package_id,
         adserver_placement_id, planned_cost, planned_impressions, placement_rate
  FROM inherited)""".format(as_of=_AS_OF)

PLAN_PERIOD_CTES = ",\n".join([SCOPED_PERIOD_CTE, PACKAGE_INHERIT_CTE, PLAN_CTE])
PLAN_MONTH_CTES = ",\n".join([SCOPED_MONTH_CTE, PACKAGE_INHERIT_CTE, PLAN_CTE])

_PLAN_COLS = (
    "month, publisher, product, campaign, placement, placement_number, cost_method, "
    "package_type, package_id, adserver_placement_id, planned_cost, planned_impressions, "
    "placement_rate"
)


def _enriched_cte(by_month):
    keys = "package_id, month" if by_month else "package_id"
    cond = "c.package_id = p.package_id" + (" AND c.month = p.month" if by_month else "")
    return """counts AS (
  SELECT {keys}, count(*) AS child_num FROM plan WHERE package_id IS NOT NULL GROUP BY {keys}),
enriched AS (
  SELECT {cols}, c.child_num
  FROM plan p LEFT JOIN counts c ON {cond}
  WHERE p.adserver_placement_id IS NOT NULL)""".format(
        keys=keys, cond=cond, cols=", ".join("p." + c for c in _PLAN_COLS.split(", "))
    )


ENRICHED_ALL_CTE = _enriched_cte(False)
ENRICHED_MONTH_CTE = _enriched_cte(True)

_MEASURES = ["impressions", "viewable_impressions", "clicks", "video_plays", "video_completions"]


def _daily_cte(where):
    return """daily AS (
  SELECT date, strftime(date, '%b-%Y') AS month, campaign_id, campaign, placement_id, placement,
         placement_cost_structure, placement_rate, {sums},
         CAST(sum(media_cost) AS DECIMAL(28,4)) AS media_cost
  FROM delivery {where}
  GROUP BY date, campaign_id, campaign, placement_id, placement, placement_cost_structure,
           placement_rate)""".format(
        sums=", ".join("CAST(sum({0}) AS BIGINT) AS {0}".format(m) for m in _MEASURES),
        where=where,
    )


DAILY_ALL_CTE = _daily_cte("")
DAILY_COSTED_CTE = _daily_cte(
    "WHERE campaign IS NOT NULL AND NOT contains(lower(campaign), 'dart search')"
)

_DEL_COLS = [
    "date",
    "month",
    "campaign_id",
    "campaign",
    "placement_id",
    "placement",
    "placement_cost_structure",
    "placement_rate",
] + _MEASURES + ["media_cost"]

MATCHED_CTE = """matched AS (
  SELECT {dcols}, {pcols}, e.child_num
  FROM daily d LEFT JOIN enriched e
    ON e.adserver_placement_id = d.placement_id AND e.month = d.month)""".format(
    dcols=", ".join("d.{0} AS del_{0}".format(c) for c in _DEL_COLS),
    pcols=", ".join("e.{0} AS plan_{0}".format(c) for c in _PLAN_COLS.split(", ")),
)


def _half_up(n, b):
    return (
        "CAST(CAST(sign({n}) * ((2 * abs({n}) + ({b})) // (2 * ({b}))) AS DECIMAL(38,0)) "
        "* CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(28,6))".format(n=n, b=b)
    )


_CENTS4 = "CAST(plan_planned_cost * 10000 AS HUGEINT)"
_DAYS = "CAST(day(last_day(del_date)) AS HUGEINT)"

DELIVERED_COST_EXPR = """CASE
    WHEN plan_planned_cost = 0 THEN CAST(0 AS DECIMAL(28,6))
    WHEN lower(rtrim(del_placement_cost_structure)) = 'cpa' THEN CAST(0 AS DECIMAL(28,6))
    WHEN lower(rtrim(del_placement_cost_structure)) = 'cpm' THEN {cpm}
    WHEN lower(rtrim(plan_cost_method)) = 'flat' AND lower(rtrim(plan_package_type)) = 'child'
      THEN {child}
    WHEN lower(rtrim(plan_cost_method)) = 'flat' AND lower(rtrim(plan_package_type)) = 'standalone'
      THEN {standalone}
  END""".format(
    cpm=_half_up(
        "CAST(del_impressions AS HUGEINT) * CAST(plan_placement_rate * 10000 AS HUGEINT)", "10"
    ),
    child=_half_up(_CENTS4 + " * 100", _DAYS + " * child_num"),
    standalone=_half_up(_CENTS4 + " * 100", _DAYS),
)


def _costed(enriched_cte):
    return "WITH {0},\n{1},\n{2},\n{3},\ncosted AS (SELECT *, {4} AS delivered_cost FROM matched)\n".format(
        PLAN_PERIOD_CTES, enriched_cte, DAILY_COSTED_CTE, MATCHED_CTE, DELIVERED_COST_EXPR
    )


# WITH-prefix defining ``costed``: the cost match at the default parameters.
COSTED_WITH = _costed(ENRICHED_ALL_CTE)

PLACEMENT_COLUMNS = (
    "client_name, media_name, plan_month, publisher, product, campaign, placement, "
    "placement_number, cost_method, package_type, package_id, adserver_placement_id, "
    "placement_key, planned_cost, planned_impressions, placement_rate"
)

PLAN_SCOPE_MONTH_SQL = "WITH {0}\nSELECT * FROM scoped".format(SCOPED_MONTH_CTE)

PLAN_SCOPE_PERIOD_SQL = "WITH {0}\nSELECT * FROM scoped".format(SCOPED_PERIOD_CTE)

PACKAGE_SPLIT_SQL = """WITH {0}
SELECT placement_key, plan_month,
       CASE WHEN lower(rtrim(package_type)) = 'package' THEN 'package' ELSE 'other' END AS role
FROM scoped WHERE package_type IS NOT NULL""".format(SCOPED_PERIOD_CTE)

PACKAGE_INHERIT_SQL = "WITH {0},\n{1}\nSELECT {2} FROM inherited".format(
    SCOPED_PERIOD_CTE, PACKAGE_INHERIT_CTE, PLACEMENT_COLUMNS
)

PLAN_EXTRACT_PERIOD_SQL = "WITH {0}\nSELECT * FROM plan".format(PLAN_PERIOD_CTES)

PLAN_EXTRACT_MONTH_SQL = "WITH {0}\nSELECT * FROM plan".format(PLAN_MONTH_CTES)

CHILD_COUNT_SQL = """WITH {0}
SELECT package_id, count(*) AS child_num FROM plan
WHERE package_id IS NOT NULL GROUP BY package_id""".format(PLAN_PERIOD_CTES)

CHILD_COUNT_MONTHLY_SQL = """WITH {0}
SELECT package_id, month, count(*) AS child_num FROM plan
WHERE package_id IS NOT NULL GROUP BY package_id, month""".format(PLAN_PERIOD_CTES)

PLAN_ENRICH_SQL = "WITH {0},\n{1}\nSELECT * FROM enriched".format(PLAN_PERIOD_CTES, ENRICHED_ALL_CTE)

DELIVERY_ROLLUP_SQL = "WITH {0}\nSELECT * FROM daily".format(DAILY_ALL_CTE)

CAMPAIGN_EXCLUDE_SQL = """SELECT * FROM delivery
WHERE campaign IS NOT NULL AND NOT contains(lower(campaign), 'dart search')"""

DELIVERY_PLAN_MATCH_SQL = "WITH {0},\n{1},\n{2},\n{3}\nSELECT * FROM matched".format(
    PLAN_PERIOD_CTES, ENRICHED_ALL_CTE, DAILY_ALL_CTE, MATCHED_CTE
)

COST_MATCH_SQL = COSTED_WITH + "SELECT * FROM costed"

COST_MATCH_MONTHLY_CHILDREN_SQL = _costed(ENRICHED_MONTH_CTE) + "SELECT * FROM costed"

DELIVERED_COST_SQL = (
    COSTED_WITH
    + """SELECT del_date, del_placement_id, del_campaign, del_placement,
       del_placement_cost_structure, del_placement_rate, plan_cost_method, plan_package_type,
       delivered_cost
FROM costed"""
)

UNPRICED_ROWS_SQL = (
    COSTED_WITH
    + """SELECT del_date, del_placement_id, del_campaign, del_placement_cost_structure,
       plan_cost_method, plan_package_type,
       CASE
         WHEN plan_adserver_placement_id IS NULL THEN 'unplanned'
         WHEN lower(rtrim(del_placement_cost_structure)) = 'cpm' THEN 'missing_value'
         WHEN lower(rtrim(plan_cost_method)) = 'flat'
              AND lower(rtrim(plan_package_type)) IN ('child', 'standalone') THEN 'missing_value'
         ELSE 'no_rule'
       END AS reason
FROM costed WHERE delivered_cost IS NULL"""
)

ORPHAN_CHILDREN_SQL = """WITH {0},
packages AS (SELECT placement_key, plan_month FROM scoped
             WHERE lower(rtrim(package_type)) = 'package')
SELECT c.placement_key, c.plan_month, c.package_id,
       CASE WHEN c.package_id IS NULL THEN 'no_package_id'
            WHEN EXISTS (SELECT 1 FROM packages p WHERE p.placement_key = c.package_id)
              THEN 'other_month'
            ELSE 'no_package' END AS reason
FROM scoped c
WHERE lower(rtrim(c.package_type)) = 'child'
  AND NOT EXISTS (SELECT 1 FROM packages p
                  WHERE p.placement_key = c.package_id AND p.plan_month = c.plan_month)""".format(
    SCOPED_PERIOD_CTE
)

DUPLICATE_PARENTS_SQL = """WITH {0}
SELECT placement_key, plan_month, count(*) AS rows,
       count(DISTINCT (cost_method, planned_cost, planned_impressions, placement_rate))
         AS term_sets
FROM scoped WHERE lower(rtrim(package_type)) = 'package'
GROUP BY placement_key, plan_month HAVING count(*) >= 2""".format(SCOPED_PERIOD_CTE)

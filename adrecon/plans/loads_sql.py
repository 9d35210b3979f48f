"""Reference SQL (DuckDB dialect) for the jobs that write stored tables, at
their default parameters: what each job's table holds afterwards."""

from adrecon.plans.costing_sql import (
    COST_MATCH_SQL,
    COSTED_WITH,
    PLAN_EXTRACT_MONTH_SQL,
    PLAN_EXTRACT_PERIOD_SQL,
    PLAN_SCOPE_PERIOD_SQL,
)
from adrecon.plans.defaults import BACKFILL_FROM, BACKFILL_TO
from adrecon.plans.reports_sql import DELIVERY_QUARANTINE_SQL

# The plan export, read back from its CSV file.
PLAN_EXTRACT_MONTH_EXPORT_SQL = PLAN_EXTRACT_MONTH_SQL

# The open-period plan export, read back from its CSV file.
PLAN_EXTRACT_PERIOD_EXPORT_SQL = PLAN_EXTRACT_PERIOD_SQL

# The plan table after one reload into an empty table.
PLAN_RELOAD_SQL = PLAN_EXTRACT_PERIOD_SQL

# The cost match, read back from its CSV export.
COST_CSV_EXPORT_SQL = COST_MATCH_SQL

# A delivery table loaded once, by append or by partition replacement.
DELIVERY_LOAD_APPEND_SQL = "SELECT * FROM delivery"
DELIVERY_REPLACE_PARTITIONS_SQL = "SELECT * FROM delivery"

COST_MATCH_BACKFILL_SQL = COSTED_WITH + (
    "SELECT * FROM costed WHERE del_date BETWEEN DATE '{0}' AND DATE '{1}'".format(
        BACKFILL_FROM.isoformat(), BACKFILL_TO.isoformat()
    )
)

# After an incremental refresh the table equals the full cost match.
COST_MATCH_INCREMENTAL_SQL = COST_MATCH_SQL

DELIVERY_QUARANTINE_TABLES_SQL = DELIVERY_QUARANTINE_SQL

PLANNING_VIEW_SCAN_SQL = PLAN_SCOPE_PERIOD_SQL

STORED_DELIVERY_SCAN_SQL = "SELECT * FROM delivery"

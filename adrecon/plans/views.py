"""Temporary views for SQL users.

``register_views`` names the stored tables and every costing stage so that
analysts can query them with ``spark.sql``; each view is a lazy plan, so a
query over ``cost_match`` still gets filter pushdown into the table scans.
"""

from pyspark.sql import SparkSession

from adrecon.operators import costing, delivery as dlv, plan
from adrecon.plans.defaults import AS_OF, CLIENT, SINCE, read
from adrecon.sinks.tables import table_exists

TABLES = [
    "placements",
    "delivery",
    "landed_files",
    "profile_pages",
    "report_pages",
    "file_pages",
    "report_requests",
]


def register_views(
    spark: SparkSession,
    tables_dir: str,
    client: str = CLIENT,
    since=SINCE,
    as_of=AS_OF,
    child_scope: str = "all",
    prefix: str = "",
) -> list[str]:
    """Register the tables found in ``tables_dir`` and the views ``plan``,
    ``plan_enriched``, ``delivery_daily`` and ``cost_match`` (each name
    preceded by ``prefix``); returns the names registered."""
    names = []
    for name in TABLES:
        path = "{0}/{1}.parquet".format(tables_dir.rstrip("/"), name)
        if not table_exists(spark, path):
            continue
        read(spark, tables_dir, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    flat = plan.build_plan(read(spark, tables_dir, "placements"), client, as_of, since=since)
    delivery = read(spark, tables_dir, "delivery")
    stages = {
        "plan": flat,
        "plan_enriched": plan.enrich_plan(flat, child_scope),
        "delivery_daily": dlv.rollup_delivery(delivery),
        "cost_match": costing.cost_match_from_plan(delivery, flat, child_scope),
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names

"""Jobs that follow the media plan as it is revised: the stored cost table kept
right while exports arrive, and what revisions explain of a changed cost."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.functions import month_label
from adrecon.operators import revisions
from adrecon.operators.costing import cost_match_from_plan
from adrecon.plans.defaults import EARLIER_REPORT, LATER_REPORT, read
from adrecon.schemas import COST_MATCH, PLAN
from adrecon.sinks import tables
from adrecon.sources import landed
from adrecon.storage import join_path, new_run_dir

COST_KEY = ["del_placement_id", "del_month"]
COST_PARTITION = ["del_month"]


def read_repriced(spark: SparkSession, target: str) -> DataFrame:
    """The cost table that ``reprice_revisions`` keeps at ``target``."""
    return tables.read_table(spark, join_path(target, "rows"), COST_MATCH)


def reprice_revisions(spark: SparkSession, delivery: DataFrame, exported: DataFrame, target: str) -> None:
    """Bring the cost table at ``target`` in line with newly arrived plan exports.

    ``exported`` holds their plan rows (14 columns), of one export or several.
    The first call prices all delivery.  Later ones price and replace only the
    placement-months whose plan rows or child count the exports change; exports
    that change nothing write nothing.

    A changed plan is stored as the next version before any cost is touched.  The
    call after a stopped one first finishes that version, then takes its own
    exports, so a stopped call can be repeated or left.
    """
    done = _versions_done(spark, target)
    if _stored_plan(spark, target, done + 1) is not None:
        done += 1
        _price_version(spark, delivery, target, done)
    before = _stored_plan(spark, target, done)
    if before is None:
        before = spark.createDataFrame([], PLAN)
    after, staged = tables.stage(revisions.current_plan(before.unionByName(exported.select(*PLAN.fieldNames()))))
    if done == 0 or not revisions.differing_rows(before, after).isEmpty():
        after.write.parquet(join_path(_plan_folder(target, done + 1), "attempt-" + uuid.uuid4().hex))
        _price_version(spark, delivery, target, done + 1)
    tables.unstage(spark, staged)


def _plan_folder(target: str, version: int) -> str:
    return join_path(target, "_plans", "version-{0:06d}".format(version))


def _stored_plan(spark: SparkSession, target: str, version: int) -> DataFrame | None:
    """A version of the plan, if it was written completely."""
    found = tables.complete_attempt(spark, _plan_folder(target, version))
    return None if found is None else spark.read.schema(PLAN).parquet(found)


def _versions_done(spark: SparkSession, target: str) -> int:
    """The last version of the plan that the whole cost table follows."""
    path = join_path(target, "_versions_done")
    return (spark.read.parquet(path).agg(F.max("version")).first()[0] or 0) if tables.table_exists(spark, path) else 0


def _price_version(spark: SparkSession, delivery: DataFrame, target: str, version: int) -> None:
    """Price what a stored version of the plan changes, then note it as done."""
    rows, plan = join_path(target, "rows"), _stored_plan(spark, target, version)
    if version == 1:
        tables.replace_partitions(cost_match_from_plan(delivery, plan), rows, COST_PARTITION)
    else:
        revised, folder = tables.stage(revisions.revised_placement_months(_stored_plan(spark, target, version - 1), plan))
        first, last = revised.select(F.try_to_date("month", "MMM-yyyy").alias("day")).agg(F.min("day"), F.last_day(F.max("day"))).first()
        if first is not None:
            # Delivery that left the plan stays, so the priced rows name all that is replaced.
            touched = delivery.filter(F.col("date").between(first, last)).withColumn("month", month_label("date"))
            touched = touched.join(revised, ["placement_id", "month"], "left_semi").drop("month")
            priced, priced_folder = tables.stage(cost_match_from_plan(touched, plan))
            staging = join_path(target, "_merge_staging", "version-{0:06d}".format(version))
            tables.merge_by_key(spark, priced, rows, COST_MATCH, COST_KEY, COST_PARTITION, staging=staging)
            tables.unstage(spark, priced_folder)
        tables.unstage(spark, folder)
    mark = spark.createDataFrame([(version,)], "version long")
    mark.coalesce(1).write.mode("append").parquet(join_path(target, "_versions_done"))


def cost_match_replan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cost table after all plan exports, in the order in which they
    landed: one run for each quarter, with the exports that landed in it."""
    target = new_run_dir(spark, "repriced-cost")
    delivery = read(spark, tables_dir, "delivery")
    exports = read(spark, tables_dir, "plan_exports").withColumn("quarter", F.date_trunc("quarter", "landed_at"))
    # Every export is parsed once, not once for each quarter.
    arrived, staged = tables.stage(landed.parse_plan_exports(exports, keep=("quarter",)))
    # A few quarters, however many exports; without any, all delivery is unplanned.
    quarters = [row[0] for row in exports.select("quarter").distinct().orderBy("quarter").collect()]
    for quarter in quarters or [None]:
        reprice_revisions(spark, delivery, arrived.filter(F.col("quarter").eqNullSafe(F.lit(quarter))), target)
    tables.unstage(spark, staged)
    return read_repriced(spark, target)


def cost_change_bridge(
    spark: SparkSession, tables_dir: str, earlier: datetime = EARLIER_REPORT, later: datetime = LATER_REPORT
) -> DataFrame:
    """Why costs differ between two daily reports: late delivery or plan revisions."""
    exports = read(spark, tables_dir, "plan_exports")
    plans = [
        revisions.current_plan(landed.parse_plan_exports(exports.filter(F.col("landed_at") <= F.lit(at))))
        for at in (earlier, later)
    ]
    return revisions.cost_change_bridge(read(spark, tables_dir, "delivery"), *plans, earlier, later)

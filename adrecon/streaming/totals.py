"""Running aggregates over a stream of delivery rows, kept in stored tables.

Each job is a streaming aggregation without a watermark: late rows, however
late, update their key, so nothing is ever dropped.  In update mode every
micro-batch emits the full current totals of the keys it changed, and
``foreachBatch`` merges them into a stored table partitioned by day.  The
aggregation state lives in the checkpoint, and merging full totals is
idempotent, so a replayed batch after a restart cannot double count.
For large key spaces run these with the RocksDB state store provider.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from adrecon.operators import costing
from adrecon.operators.delivery import MEASURES, ROLLUP_KEYS, exclude_campaigns
from adrecon.functions import month_label, utc_date
from adrecon.schemas import COST_MATCH, SUMMED_MONEY
from adrecon.sinks import tables
from adrecon.storage import join_path, materialize
from adrecon.streaming.batches import adaptively

DAILY_TOTALS = StructType(
    [
        StructField("date", DateType()),
        StructField("placement_id", LongType()),
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("media_cost", SUMMED_MONEY),
        StructField("rows", LongType()),
    ]
)

LATE_ROWS = StructType(
    [
        StructField("load_day", DateType()),
        StructField("rows", LongType()),
        StructField("late_rows", LongType()),
        StructField("oldest_date", DateType()),
    ]
)

# A row is late when its delivery date is more than this many days before
# the UTC day it was loaded.
LATE_AFTER_DAYS = 7

COST_KEY = ["del_" + k for k in ROLLUP_KEYS]


def batch_staging(checkpoint: str, batch_id: int) -> str:
    """Staging folder of one micro-batch's merge, stable across its retries."""
    return join_path(checkpoint, "merge-staging", "batch-{0}".format(batch_id))


def upsert_stream(
    updates: DataFrame,
    target: str,
    checkpoint: str,
    merge,
    available_now: bool,
) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(adaptively(merge))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_totals_stream(
    delivery_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep (date, placement) totals of impressions, clicks, media cost and
    rows in the table at ``target``."""
    totals = delivery_stream.groupBy("date", "placement_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("media_cost").alias("media_cost"),
        F.count(F.lit(1)).alias("rows"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows, staging = tables.stage(batch)
        tables.merge_by_key(
            batch.sparkSession, rows, target, DAILY_TOTALS, ["date", "placement_id"], ["date"],
            staging=batch_staging(checkpoint, batch_id),
        )
        tables.unstage(batch.sparkSession, staging)

    return upsert_stream(totals, target, checkpoint, merge, available_now)


def late_row_audit_stream(
    delivery_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per UTC load day: rows loaded, rows more than a week older than their
    load day, and the oldest such delivery date."""
    day = utc_date("loaded_at")
    late = F.datediff(day, F.col("date")) > LATE_AFTER_DAYS
    audit = delivery_stream.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("date"))).alias("oldest_date"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows, staging = tables.stage(batch)
        tables.merge_by_key(
            batch.sparkSession, rows, target, LATE_ROWS, ["load_day"], ["load_day"],
            staging=batch_staging(checkpoint, batch_id),
        )
        tables.unstage(batch.sparkSession, staging)

    return upsert_stream(audit, target, checkpoint, merge, available_now)


def cost_match_stream(
    delivery_stream: DataFrame,
    enriched_plan: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the priced cost match current as delivery streams in.

    The daily roll-up is the streaming aggregation; each changed roll-up row
    is matched to the static enriched plan and priced inside the batch, and
    its previous version (every plan pairing of that roll-up key) is
    replaced in the cost table (partitioned by delivery date).
    """
    enriched_plan = materialize(enriched_plan)  # one plan for all batches
    kept = exclude_campaigns(delivery_stream)
    rollup = kept.groupBy(*ROLLUP_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    daily = rollup.select("date", month_label("date").alias("month"), *ROLLUP_KEYS[1:], *MEASURES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows, staging = tables.stage(batch)
        priced = costing.price(costing.match_plan(rows, enriched_plan))
        changed = rows.select(*[F.col(k).alias("del_" + k) for k in ROLLUP_KEYS])
        tables.merge_by_key(
            batch.sparkSession, priced, target, COST_MATCH, COST_KEY, ["del_date"],
            delete_keys=changed, staging=batch_staging(checkpoint, batch_id),
        )
        tables.unstage(batch.sparkSession, staging)

    return upsert_stream(daily, target, checkpoint, merge, available_now)

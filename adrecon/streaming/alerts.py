"""Budget alerts while delivery streams in.

The state is a table of increments beside the alerts, partitioned by month and
micro-batch; a repeated micro-batch replaces its own partitions.  After each batch
the placement-months that it touched are judged again from all their increments.
Later loads never move a first crossing, so alerts stay as they are, however the
stream is cut; only one raised by the newest load may still change while more rows
of that load arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from adrecon.operators import alerts
from adrecon.sinks import tables
from adrecon.storage import join_path, materialize
from adrecon.streaming.totals import batch_staging, upsert_stream

BATCH = "batch"
_STATE = StructType(alerts.INCREMENTS.fields + [StructField(BATCH, LongType())])


def budget_alert_stream(
    delivery_stream: DataFrame, enriched_plan: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one alert per placement-month that has exceeded its budget in the
    table at ``target``, partitioned by month."""
    plan = materialize(alerts.budgeted(enriched_plan))  # one plan for all batches
    state = join_path(checkpoint, "increments")

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = alerts.increments(batch, plan).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        tables.replace_partitions(added, state, ["month", BATCH])
        stored = tables.read_table(spark, state, _STATE)
        touched = stored.filter(F.col(BATCH) == batch_id).select("placement_id", "month").distinct()
        # One row per month that the batch has rows for, to read no others.
        months = [row["month"] for row in touched.select("month").distinct().collect()]
        asked = stored.filter(F.col("month").isin(months)).join(touched, ["placement_id", "month"], "left_semi")
        found, folder = tables.stage(alerts.first_overruns(asked.drop(BATCH), plan).select(*alerts.ALERTS.fieldNames()))
        tables.merge_by_key(
            spark, found, target, alerts.ALERTS, ["placement_id", "month"], ["month"],
            delete_keys=touched, staging=batch_staging(checkpoint, batch_id),
        )
        tables.unstage(spark, folder)

    return upsert_stream(delivery_stream, target, checkpoint, judge, available_now)

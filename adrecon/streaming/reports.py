"""Landed delivery reports as a stream: ingest and validation.

Ingest loads each micro-batch into the report table with the writer that batch
jobs use, so both can load one table; a repeated micro-batch replaces its own
reports.  Validation writes a table of its own, where the file sink's commit log
gives exactly-once output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adrecon.sinks.reports import load_reports
from adrecon.sources import landed
from adrecon.storage import join_path
from adrecon.streaming.batches import adaptively


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def ingest_report_stream(
    landed_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, load=load_reports
) -> StreamingQuery:
    """Parse each landed delivery report of a stream of landed files into the
    table at ``target``, exactly once.  ``load`` is the table's writer in
    ``adrecon.sinks.reports``."""
    reports = landed.landed_of_kind(landed_stream, landed.DELIVERY_REPORT)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load(batch, target, join_path(checkpoint, "merge-staging", "batch-{0}".format(batch_id)))

    writer = reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(adaptively(load_batch))
    return _triggered(writer, available_now).start()


def validate_report_stream(
    landed_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Record one verdict per landed delivery report, exactly once."""
    reports = landed.landed_of_kind(landed_stream, landed.DELIVERY_REPORT)
    writer = landed.validate_reports(reports).writeStream.format("parquet").outputMode("append")
    return _triggered(writer.option("checkpointLocation", checkpoint), available_now).start(target)

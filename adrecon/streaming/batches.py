"""How the micro-batches of a stream are written to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

_ADAPTIVE = "spark.sql.adaptive.enabled"


def adaptively(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write``, for ``foreachBatch``, with adaptive execution.

    A stream's session has it off, since the partitions of streaming state are
    fixed.  Without it Spark does not bring the rows of a table's partition
    together before a write, and every task writes a file to every partition.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, "true")
        try:
            write(batch, batch_id)
        finally:
            conf.set(_ADAPTIVE, before)

    return run

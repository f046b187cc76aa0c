"""Configure and start streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barwright.runtime.scratch import scratch_scope

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


@dataclass(frozen=True)
class Runner:
    """Starts a streaming query.

    If `every` is a trigger interval such as "1 minute", the query runs until it is stopped.
    Otherwise, it processes all available data and terminates.

    `partitions` overrides the session's shuffle partition count. Every state partition is
    checkpointed on every batch, and the count is fixed by the query's first run.
    """

    every: str | None = None
    partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        checkpoint: str,
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `write_batch`, which must be idempotent."""

        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = df.writeStream.outputMode("update").trigger(**trigger)
        with _override_shuffle_partitions(df.sparkSession, self.partitions):
            return writer.foreachBatch(write_with_cleanup).start(
                checkpointLocation=checkpoint
            )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    A query copies the session config on startup, so the original value can be restored right after.
    """
    with _START_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


AVAILABLE_NOW_RUNNER = Runner()

"""Helpers for starting streaming jobs. Each job checkpoints next to its output and resumes from there on restart."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Without a watermark, state is unbounded, so store it on disk in RocksDB. Explicit session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A handle to a started streaming job. ``read`` returns its output as of the last completed micro-batch."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job terminates and return its output. If one query fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, process all available data and stop.

    The query copies the session config at startup, so STATE_STORE_CONF defaults are set only while it starts.
    """
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _start_lock:
        missing_keys = [
            key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        try:
            return writer_with_trigger.option(
                "checkpointLocation", checkpoint_dir
            ).start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    apply_batch: Callable[[int, DataFrame], bool],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_batch``, which returns False if it skipped a replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not apply_batch(batch_id, batch_df):
            # Spark updates the state store only when the batch is evaluated, so force evaluation with a no-op write.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, f"{output_dir}/checkpoint", interval)

"""Checkpoint, trigger and state store configuration for streaming jobs, with exactly-once write helpers."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cupel.functions.dates import format_interval
from cupel.session import settings
from cupel.sources.location import Location
from cupel.sources.tables import Table

TRIGGER_INTERVAL = timedelta(seconds=30)

# Loads a lookup table for a join. Called for every batch so the job picks up changes to the table.
Lookup = Callable[[], DataFrame]

_STREAM_SETTINGS = {
    # Close windows and sessions when the watermark advances, even if no new messages arrive.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge sessions locally before the shuffle, so a high-volume customer doesn't overload a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changes instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on start, so two queries must not apply their settings concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunConfig:
    """Run configuration for a streaming job. Restarting from the same checkpoint neither loses nor duplicates data.

    With ``interval=None`` the job processes all available data and then stops. ``state_partitions`` defaults to the
    session's shuffle partitions, and ``state_on_disk`` stores state in RocksDB so it can exceed executor memory.
    Neither can be changed after the first start.
    """

    checkpoint: str
    interval: timedelta | None = TRIGGER_INTERVAL
    state_partitions: int | None = None
    state_on_disk: bool = False

    def append(
        self, rows: DataFrame, table: Table, clustered: bool = False
    ) -> StreamingQuery:
        """Append the stream to a dedicated table. Columns added on restart extend the table's schema.

        While the job is stopped, compaction and retention can run on the table as usual.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            table.append_once(
                batch, self.stream_id(table.spark), batch_id, clustered=clustered
            )

        return self.each_batch(table.admit_stream(rows), write_batch, cache=False)

    def stream_id(self, spark: SparkSession) -> str:
        """Return the query ID that Spark assigned on first start. A new checkpoint restarts batch IDs from 0."""
        return (Location(spark, self.checkpoint) / "metadata").read_json()["id"]

    def append_batches(
        self,
        rows: DataFrame,
        table: Table,
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Append each micro-batch to a table partitioned by ``batch_id``.

        ``transform`` is applied to each batch first, for operations that streaming DataFrames don't support.
        """
        writer = rows.writeStream.foreachBatch(
            lambda batch, batch_id: append_batch(transform(batch), batch_id, table)
        )
        return self._start(rows, writer.outputMode(output_mode))

    def each_batch(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        cache: bool = True,
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. The last batch may be redelivered after a restart.

        Batches are cached by default. Pass ``cache=False`` if the function reads each batch only once.
        """

        def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                process_batch(batch.persist(), batch_id)
            finally:
                batch.unpersist()

        return self._start(
            rows,
            rows.writeStream.foreachBatch(
                process_cached_batch if cache else process_batch
            ),
        )

    def _start(self, rows: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        spark = rows.sparkSession
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": format_interval(self.interval)}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with _START_LOCK, settings(
            spark,
            _STREAM_SETTINGS
            | shuffle_conf
            | (_ROCKSDB_STATE_SETTINGS if self.state_on_disk else {}),
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )


def append_batch(rows: DataFrame, batch_id: int, table: Table) -> None:
    """Append a micro-batch to a table whose last partition column is ``batch_id``. A retry overwrites its own rows."""
    table.replace_partitions(
        rows.withColumn("batch_id", lit(batch_id).cast("long")), clustered=True
    )

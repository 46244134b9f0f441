"""Capture events that arrive behind the watermark so they can be reprocessed instead of dropped.

Spark's built-in watermark advances once per batch and doesn't expose the rows it drops. Here the watermark is computed
per message: the maximum event time at earlier offsets in the same partition, minus the lag. Whether a message is late
therefore doesn't depend on batch boundaries.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from cupel.bronze.messages import decode_messages
from cupel.functions.dates import to_micros
from cupel.operators.windows import RunningMax, SplitWindow
from cupel.schemas import TRANSACTION, select_fields
from cupel.session import run_concurrently
from cupel.sources.tables import Table
from cupel.streaming.event_time import WATERMARK_LAG
from cupel.streaming.runs import StreamRunConfig, append_batch

_PARTITION_KEY = ("topic", "partition")


def catch_late_messages(
    messages: DataFrame,
    late: Table,
    progress: Table,
    run: StreamRunConfig,
    lag: timedelta = WATERMARK_LAG,
) -> StreamingQuery:
    """Append late messages, with their payloads, to a side table.

    ``progress`` stores the maximum event time per partition. Batches alternate between two slots, so a retried batch
    reads the same state as its first attempt. An event time later than the arrival time indicates clock skew and
    doesn't advance the watermark.
    """
    events = (
        decode_messages(messages, select_fields(TRANSACTION, "event_id", "timestamp"))
        .filter("timestamp > 0 AND event_time IS NOT NULL")
        .withColumn(
            "reached", when(col("event_time") <= col("kafka_ts"), col("event_time"))
        )
        .drop("timestamp")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            # Progress rows have a null offset, so they sort before all messages in the batch.
            batch = batch.unionByName(
                progress.read([(batch_id - 1) % 2]).drop("slot"),
                allowMissingColumns=True,
            )
        max_times = batch.groupBy(*_PARTITION_KEY).agg(
            F.max("reached").alias("reached"), lit(batch_id % 2).alias("slot")
        )
        run_concurrently(
            late.spark,
            lambda: append_batch(_filter_behind_watermark(batch, lag), batch_id, late),
            partial(progress.replace_partitions, max_times, clustered=True),
        )

    return run.each_batch(events, process_batch)


def _filter_behind_watermark(events: DataFrame, lag: timedelta) -> DataFrame:
    with_running_max = SplitWindow(events, _PARTITION_KEY, ["offset"]).add(
        events, newest=RunningMax("reached")
    )
    watermarked = with_running_max.withColumn(
        "watermark", timestamp_micros(unix_micros("newest") - to_micros(lag))
    )
    return watermarked.filter(col("event_time") < col("watermark")).select(
        *_PARTITION_KEY,
        "offset",
        "event_id",
        "event_time",
        "watermark",
        "kafka_ts",
        "value"
    )

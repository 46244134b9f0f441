"""Event-time deduplication, windowed aggregation and sessionization.

A key, window or session is evicted once the watermark shows that no on-time event can change it, so state size depends
on the traffic within the watermark lag rather than the length of the stream. Also subscribe to the heartbeat topic so
that the final results are emitted when a topic goes idle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, min_by, session_window
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.dates import format_interval
from cupel.functions.money import money_sum, to_money
from cupel.functions.text import label, coalesce_unknown
from cupel.sources.tables import Table
from cupel.streaming.event_time import WATERMARK_LAG, filter_on_time_events
from cupel.streaming.runs import StreamRunConfig

SESSION_GAP = timedelta(minutes=30)

_LABEL_COLUMNS = ("channel", "event_type")


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        money_sum(to_money(col("amount"))).alias("revenue"),
    ]


def append_first_copies(
    messages: DataFrame,
    table: Table,
    run: StreamRunConfig,
    lag: timedelta = WATERMARK_LAG,
) -> StreamingQuery:
    """Deduplicate on-time events that have an ID, appending each first occurrence in the batch in which it arrives.

    ``dropDuplicates`` would shuffle every duplicate, sending a producer's retry storm to a single task. An aggregation
    combines them before the shuffle. It emits a key on every update, and the key is new if all of its occurrences
    arrived in the same batch.
    """
    events = filter_on_time_events(
        messages, lag, "event_id", "amount", "customer_id"
    ).filter(col("event_id") != "")
    deduplicated = (
        events.withColumn("batch_time", current_timestamp())
        .groupBy("event_id", "event_time")
        .agg(
            *[
                min_by(name, "kafka_ts").alias(name)
                for name in ("kafka_ts", "amount", "customer_id")
            ],
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return run.append_batches(
        deduplicated.filter("is_new").drop("is_new"), table, output_mode="update"
    )


def windowed_sales(
    messages: DataFrame,
    by: str,
    length: timedelta,
    slide: timedelta | None = None,
    lag: timedelta = WATERMARK_LAG,
) -> DataFrame:
    """Aggregate message count and revenue per event-time window and payload field ``by``.

    Uses tumbling windows unless ``slide`` is given.
    """
    window = F.window(
        "event_time", format_interval(length), format_interval(slide or length)
    )
    group_col = coalesce_unknown(label(by)) if by in _LABEL_COLUMNS else col(by)
    totals = (
        filter_on_time_events(messages, lag, "amount", by)
        .groupBy(window, group_col.alias(by))
        .agg(*_sales_aggregates())
    )
    bounds = [
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return totals.select(*bounds, by, "messages", "revenue")


def customer_sessions(
    messages: DataFrame, gap: timedelta = SESSION_GAP, lag: timedelta = WATERMARK_LAG
) -> DataFrame:
    """Group each customer's events into sessions with at most ``gap`` between consecutive events."""
    return (
        filter_on_time_events(messages, lag, "amount", "customer_id")
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id", session_window("event_time", format_interval(gap)))
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            *_sales_aggregates(),
        )
        .drop("session_window")
    )

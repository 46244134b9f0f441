"""Event-time watermarks that bound how long stateful jobs wait for out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from cupel.bronze.messages import decode_messages
from cupel.functions.dates import to_micros, format_interval, explode_periods
from cupel.schemas import TRANSACTION, select_fields
from cupel.sources.topics import is_heartbeat

WATERMARK_LAG = timedelta(hours=2)


def with_watermark(decoded_df: DataFrame, time_col: str, lag: timedelta) -> DataFrame:
    """Apply a watermark that heartbeats also advance, then drop the heartbeats."""
    # Emit the other columns through a generator to block predicate pushdown. Otherwise Catalyst would push
    # downstream filters below the watermark and drop heartbeats before they can advance it.
    other_cols = struct(
        *[name for name in decoded_df.columns if name not in (time_col, "value")]
    )
    watermarked_df = decoded_df.withWatermark(time_col, format_interval(lag))
    return watermarked_df.select(
        time_col, inline(when(~is_heartbeat(), array(other_cols)))
    )


def filter_on_time_events(
    messages: DataFrame, lag: timedelta, *fields: str
) -> DataFrame:
    """Keep events that reached the broker less than ``lag`` after their event time, and apply a watermark of ``lag``.

    Comparing event time to broker time, rather than to the watermark, makes results independent of micro-batch
    boundaries for a stream in arrival order. It also stops future-dated events from advancing the watermark past
    valid ones.
    """
    decoded_df = decode_messages(
        messages, select_fields(TRANSACTION, "timestamp", *fields)
    )
    df = decoded_df.withColumn(
        "event_time", when(is_heartbeat(), col("kafka_ts")).otherwise(col("event_time"))
    )
    on_time_df = df.filter(
        explode_periods("event_time", "kafka_ts").between(0, to_micros(lag) - 1)
    )
    return with_watermark(on_time_df, "event_time", lag)

"""Referential integrity between two live topics: every refund should match a recent sale.

Sales are buffered in the state of a stream-stream join keyed on order and product, so a refund only probes its own key.
Sales are salted to spread hot keys across tasks, and each refund is replicated for every salt value.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.dates import to_micros, explode_periods
from cupel.sources.tables import Table
from cupel.sources.topics import REFUNDS, SALES, is_heartbeat
from cupel.streaming.event_time import WATERMARK_LAG, filter_on_time_events
from cupel.streaming.runs import StreamRunConfig

REFUND_PERIOD = timedelta(days=7)

_ITEM_KEY = ("order_id", "product_id")

# Spark subtracts whole days in the session time zone, where DST can make a day shorter than 24 hours.
_DST_MARGIN = timedelta(hours=2)


def match_refunds(
    messages: DataFrame,
    matches: Table,
    run: StreamRunConfig,
    period: timedelta = REFUND_PERIOD,
    lag: timedelta = WATERMARK_LAG,
    salts: int = 8,
) -> StreamingQuery:
    """Left join each refund to the sales of the same order and product in the preceding ``period``.

    Results are appended to ``matches``, which is partitioned by batch. A sale is evicted from state once no on-time
    refund can match it. ``salts`` may be increased on restart, but not decreased.
    """
    is_sale, is_refund = (col("topic") == topic for topic in (SALES, REFUNDS))
    events = filter_on_time_events(
        messages.filter(is_sale | is_refund | is_heartbeat()),
        lag,
        "event_id",
        *_ITEM_KEY
    )
    item_key = struct(*_ITEM_KEY)

    # Each refund also joins to itself on its own negative salt, so the inner join emits unmatched refunds too.
    event_salt = xxhash64("event_time", "event_id").bitwiseOR(-(2**63))
    probe_salts = array_append(
        sequence(lit(0), lit(salts - 1).cast("long")), event_salt
    )
    refunds = _emit_after_watermark(events.filter(is_refund)).select(
        col("event_id").alias("refund_event_id"),
        col("event_time").alias("refund_time"),
        item_key.alias("item"),
        explode(probe_salts).alias("salt"),
    )
    has_item_key = col("order_id").isNotNull() & col("product_id").isNotNull()
    candidates = _emit_after_watermark(events.filter(is_refund | has_item_key)).select(
        col("event_id").alias("sale_event_id"),
        col("event_time").alias("sale_time"),
        item_key.alias("sale_item"),
        when(is_sale, pmod(event_salt, lit(salts)))
        .otherwise(event_salt)
        .alias("sale_salt"),
    )

    min_sale_time = col("refund_time") - lit(period + _DST_MARGIN)
    keys_match = (col("item") == col("sale_item")) & (col("salt") == col("sale_salt"))
    joined = refunds.join(
        candidates,
        keys_match & col("sale_time").between(min_sale_time, col("refund_time")),
    )
    is_match = (col("salt") >= 0) & (
        explode_periods("sale_time", "refund_time") <= to_micros(period)
    )
    sale = when(is_match, struct("sale_event_id", "sale_time")).alias("sale")
    return run.append_batches(
        joined.select("refund_event_id", "refund_time", "item.*", sale),
        matches,
        _resolve_refund_matches,
    )


def _resolve_refund_matches(met: DataFrame) -> DataFrame:
    """Return one row per refund and matching sale, or one row with null sale columns for an unmatched refund.

    Grouping by both refund and sale spreads a refund with many matches across tasks. Each match also flags the
    refund's null row as matched, so that row is filtered out. The batch is read once, so it doesn't need caching.
    """
    refund_cols = ("refund_event_id", "refund_time", *_ITEM_KEY)
    is_match = col("sale").isNotNull()
    sale_and_null = explode(array_distinct(array("sale", lit(None))))
    flagged = met.select(
        *refund_cols, is_match.alias("matched"), sale_and_null.alias("sale")
    )
    grouped = flagged.groupBy(*refund_cols, "sale").agg(
        bool_or("matched").alias("matched")
    )
    return grouped.filter(is_match | ~col("matched")).select(*refund_cols, "sale.*")


def _emit_after_watermark(events: DataFrame) -> DataFrame:
    """Deduplicate events and emit each one when the watermark passes its event time.

    By then, every on-time event up to that time has also been emitted.
    """
    return (
        events.groupBy("event_time", "event_id", *_ITEM_KEY, "topic")
        .count()
        .drop("count")
    )

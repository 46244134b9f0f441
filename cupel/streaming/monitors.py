"""Data quality and progress monitoring for streaming jobs."""

import json
from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when, window
from pyspark.sql.streaming import StreamingQuery

from cupel.bronze.messages import decode_messages
from cupel.functions.dates import utc_date
from cupel.operators.joins import MAX_BROADCAST_ROWS
from cupel.operators.merges import add_to_totals
from cupel.quality.checks import MAX_NULL_RATE, MAX_ORPHAN_RATE
from cupel.schemas import TRANSACTION, select_fields
from cupel.sources.location import Location
from cupel.sources.tables import Table
from cupel.sources.topics import is_heartbeat
from cupel.streaming.runs import Lookup, StreamRunConfig

LATENCY_TARGET = timedelta(seconds=5)

_POLL_SECONDS = 10
_PROGRESS_SCHEMA = "batch_id long, started_at timestamp, input_rows long, backlog_rows long, latency_ms long"


def monitor_quality(
    messages: DataFrame, customers: Lookup, results: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Track null rates, orphan rates and alert status per topic and arrival hour.

    Each batch increments the stored hourly totals, so messages are counted no matter how far their partition lags.
    """

    def update_hourly_counts(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to avoid join skew: even the busiest customer has only one row per topic and hour.
        per_customer = batch.groupBy(
            "topic", window("kafka_ts", "1 hour"), "customer_id"
        ).agg(
            count("*").alias("messages"),
            count_if(col("event_id").isNull()).alias("null_event_ids"),
        )
        known_ids = _get_matching_customer_ids(batch, customers()).withColumn(
            "known", lit(True)
        )
        counts = per_customer.join(
            known_ids.hint("shuffle_hash"), "customer_id", "left"
        ).select(
            "topic",
            col("window.start").alias("hour_start"),
            utc_date("window.start").alias("arrival_date"),
            "messages",
            "null_event_ids",
            when(col("known"), 0).otherwise(col("messages")).alias("orphans"),
        )
        key_cols = ["topic", "hour_start", "arrival_date"]
        add_to_totals(
            results,
            counts,
            key_cols,
            f"{run.stream_id(results.spark)}-{batch_id}",
            _with_rates,
        )

    fields = select_fields(TRANSACTION, "event_id", "timestamp", "customer_id")
    decoded = decode_messages(messages.filter(~is_heartbeat()), fields)
    return run.each_batch(
        decoded.select("topic", "kafka_ts", "event_id", "customer_id"),
        update_hourly_counts,
    )


def _get_matching_customer_ids(batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the IDs in ``customers`` that also appear in the batch.

    Only the batch's IDs may be broadcast. Broadcasting ``customers`` would collect it to the driver on every batch.
    """
    referenced_ids = batch.select("customer_id").distinct()
    join_hint = "broadcast" if batch.count() <= MAX_BROADCAST_ROWS else "merge"
    return customers.select("customer_id").join(
        referenced_ids.hint(join_hint), "customer_id", "left_semi"
    )


def _with_rates(hours: DataFrame) -> DataFrame:
    null_rate, orphan_rate = (
        col(name) / col("messages") for name in ("null_event_ids", "orphans")
    )
    alert = (null_rate > MAX_NULL_RATE) | (orphan_rate > MAX_ORPHAN_RATE)
    return hours.withColumns(
        {"null_rate": null_rate, "orphan_rate": orphan_rate, "alert": alert}
    )


def record_progress(
    query: StreamingQuery, folder: Location, published: Callable[[], int] | None = None
) -> None:
    """Write one progress record per non-empty micro-batch to ``folder``, blocking until the query terminates.

    Kafka reports its own backlog. For other sources, ``published`` returns the number of rows published so far.
    """
    last_record = folder.latest_document() or {"batch_id": -1, "total_rows": 0}
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId <= last_record["batch_id"] or not progress.numInputRows:
                continue
            total = last_record["total_rows"] + progress.numInputRows
            last_record = {
                "batch_id": progress.batchId,
                "started_at": progress.timestamp,
                "input_rows": progress.numInputRows,
                "total_rows": total,
                "backlog_rows": (
                    published() - total
                    if published
                    else get_kafka_backlog(json.loads(progress.json))
                ),
                "latency_ms": progress.durationMs["triggerExecution"],
            }
            folder.add_document(last_record, progress.batchId)


def get_kafka_backlog(progress: dict[str, Any]) -> int | None:
    """Return the total lag between a batch's end offsets and the latest broker offsets; None for non-Kafka sources."""
    partition_lags = [
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in progress["sources"]
        if source["description"].startswith("Kafka") and source.get("latestOffset")
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    ]
    return sum(partition_lags) if partition_lags else None


def build_progress_report(
    folder: Location, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Return metrics for the batches logged by ``record_progress``. Latency is measured from trigger to commit."""
    folder.make_folder()
    latency = col("latency_ms") / 1000
    return folder.spark.read.json(folder.path, _PROGRESS_SCHEMA).select(
        "batch_id",
        "started_at",
        "input_rows",
        try_divide("input_rows", latency).alias("rows_per_second"),
        "backlog_rows",
        latency.alias("latency_seconds"),
        (latency < target.total_seconds()).alias("meets_target"),
    )

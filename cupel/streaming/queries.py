"""Entry points that run the streaming jobs against the message archive in a source data directory.

Each replays the archive through the live job, respecting its per-trigger row limit, and returns the job's output table.
"""

from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cupel.bronze.messages import messages_to_bronze
from cupel.functions.dates import to_micros, explode_periods
from cupel.operators.merges import LAST_BATCH
from cupel.schemas import TRANSACTION
from cupel.sources.datasets import read_table
from cupel.sources.lake import Lake
from cupel.sources.topics import MAX_MESSAGES_PER_TRIGGER, REFUNDS, SALES
from cupel.streaming import ingestion, monitors
from cupel.streaming.event_time import WATERMARK_LAG
from cupel.streaming.jobs import STREAMING_JOBS
from cupel.streaming.replay import OFFSET_ORDER, Replay, get_max_rows_per_trigger

# Maps each lookup table used by a live job to its source table.
_LOOKUP_SOURCES = {"silver.customers": "customer_snapshot", "silver.stores": "stores"}


def _read_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read the archived messages for the given topics, or for all topics if none are given."""
    messages = read_table(spark, data_dir, "topic_messages")
    return messages.filter(col("topic").isin(*topics)) if topics else messages


def _prepare_replay(
    spark: SparkSession, data_dir: str, *topics: str, **options: Any
) -> tuple[Lake, Replay]:
    """Create an empty lake and a replay of the given topics."""
    lake = Lake.scratch(spark)
    return lake, Replay.of_messages(
        _read_messages(spark, data_dir, *topics), lake.root / "replay", **options
    )


def _run_job_on_replay(
    name: str,
    spark: SparkSession,
    data_dir: str,
    *topics: str,
    min_batches: int = 2,
    **options: Any,
) -> Lake:
    """Run the named streaming job to completion on a replay and return the lake it wrote to."""
    job = STREAMING_JOBS[name]
    batch_rows = get_max_rows_per_trigger(
        _read_messages(spark, data_dir, *topics), min_batches
    )
    lake, replay = _prepare_replay(
        spark, data_dir, *topics, batch_rows=batch_rows, drain=job.holds_back, **options
    )
    lookups = [
        cache(partial(read_table, spark, data_dir, _LOOKUP_SOURCES[table]))
        for table in job.lookups
    ]
    job.start_on(
        replay.stream(), lake, replay.run_per_core(), *lookups
    ).awaitTermination()
    return lake


def _ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, replay = _prepare_replay(spark, data_dir, SALES)
    ingestion.ingest_topic(SALES, replay.source, lake, replay.run).awaitTermination()
    return lake[f"bronze.{SALES}"].read()


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the sales and refunds topics and store each message exactly as it was received."""
    lake, replay = _prepare_replay(spark, data_dir)
    messages = replay.source.subscribe(spark, replay.run.checkpoint, SALES, REFUNDS)
    archive = lake["archive.messages"]
    replay.run.append(messages, archive).awaitTermination()
    return archive.read()


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into one table, restart the job (a no-op), and return a summary per topic and date."""
    lake, replay = _prepare_replay(spark, data_dir)
    bronze = lake["bronze.all_topics"]
    for _ in range(2):
        replay.run.append(
            messages_to_bronze(replay.stream()), bronze
        ).awaitTermination()
    arrival_bounds = F.min("kafka_ts").alias("first_arrival"), F.max("kafka_ts").alias(
        "last_arrival"
    )
    return (
        bronze.read()
        .groupBy("_topic", "ingestion_date")
        .agg(count("*").alias("messages"), *arrival_bounds)
    )


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that arrived too late for the stateful jobs' watermark but are still stored in Bronze."""
    bronze = _ingest_sales(spark, data_dir)
    late_sales = bronze.filter(
        explode_periods("event_time", "kafka_ts") >= to_micros(WATERMARK_LAG)
    )
    return late_sales.select(
        "partition", "offset", "event_id", "event_time", "kafka_ts"
    )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales topic into Bronze and return one row per message, including late and malformed ones."""
    bronze = _ingest_sales(spark, data_dir)
    return bronze.select(
        *TRANSACTION.names, "kafka_ts", "event_time", "_topic", "ingestion_date"
    )


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, limit: int = MAX_MESSAGES_PER_TRIGGER
) -> DataFrame:
    """Stream the sales topic into Bronze and return each micro-batch's row count, throughput, backlog and latency."""
    lake, replay = _prepare_replay(spark, data_dir, SALES, batch_rows=limit)
    folder = lake.root / "progress" / SALES
    count_published = cache(spark.read.parquet(replay.source.address).count)
    monitors.record_progress(
        ingestion.ingest_topic(SALES, replay.source, lake, replay.run),
        folder,
        count_published,
    )
    return monitors.build_progress_report(folder)


def stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all topics to their tables and return the dead letters with their raw bytes and rejection reasons."""
    return (
        _run_job_on_replay("route", spark, data_dir)["quarantine.dead_letters"]
        .read()
        .drop("batch_id")
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from all topics that were over two hours behind their partition's maximum event time."""
    late_table = _run_job_on_replay(
        "late-events", spark, data_dir, order_by=OFFSET_ORDER
    )["quarantine.late_messages"]
    return late_table.read().select(
        "topic", "partition", "offset", "event_id", "event_time", "watermark"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly null and orphan rates per topic, with alert flags."""
    return (
        _run_job_on_replay("quality", spark, data_dir)["quality.hourly_rates"]
        .read()
        .drop("arrival_date", LAST_BATCH)
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time sales with duplicates from producer retries removed."""
    return (
        _run_job_on_replay("dedup", spark, data_dir, SALES)["silver.live_events"]
        .read()
        .drop("batch_id")
    )


def stream_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per store over hourly tumbling event-time windows."""
    return _run_job_on_replay("store-hours", spark, data_dir, SALES)[
        "gold.store_hourly"
    ].read()


def stream_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per channel over one-hour windows that slide every 15 minutes."""
    return _run_job_on_replay("channel-hours", spark, data_dir, SALES)[
        "gold.channel_moving_hour"
    ].read()


def stream_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per event type, with a one-day watermark for late events."""
    return _run_job_on_replay("event-type-days", spark, data_dir, SALES)[
        "gold.event_type_daily"
    ].read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sessions, separated by more than 30 minutes of inactivity."""
    return _run_job_on_replay("visits", spark, data_dir, SALES)["gold.visits"].read()


def stream_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each refund to its candidate sales. Unmatched refunds have null sale columns."""
    return (
        _run_job_on_replay("refunds", spark, data_dir, SALES, REFUNDS)[
            "quality.refund_matches"
        ]
        .read()
        .drop("batch_id")
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales topic into Silver and return the latest valid version of each event."""
    silver = _run_job_on_replay("silver", spark, data_dir, SALES, min_batches=3)[
        "silver.live_transactions"
    ]
    return silver.read().select(
        "event_id",
        "event_time",
        "amount",
        "customer_id",
        "store_id",
        "channel",
        "kafka_ts",
    )


def stream_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue per sales region from the sales topic."""
    return _run_job_on_replay("region-totals", spark, data_dir, SALES, min_batches=3)[
        "gold.region_daily"
    ].read()

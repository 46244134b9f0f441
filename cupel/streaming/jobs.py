"""Registry of streaming jobs and their output tables. Each job accepts any stream of broker messages."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.sources.lake import Lake
from cupel.sources.tables import Table
from cupel.sources.topics import (
    CUSTOMER_CHANGES,
    HEARTBEAT_TOPIC,
    REFUNDS,
    SALES,
    TopicSource,
)
from cupel.streaming import ingestion, lateness, monitors, refunds, stateful, upserts
from cupel.streaming.runs import Lookup, StreamRunConfig

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job definition. ``work`` is called with the messages, lookups, output tables and run config.

    Jobs with ``holds_back`` set emit results only after the watermark advances, so they also subscribe to heartbeats.
    """

    purpose: str
    topics: tuple[str, ...]
    work: Callable[..., StreamingQuery]
    tables: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    holds_back: bool = False

    def start(
        self, source: TopicSource, lake: Lake, run: StreamRunConfig
    ) -> StreamingQuery:
        """Subscribe to the job's topics and start it, reading its lookup tables from the lake."""
        topics = (*self.topics, HEARTBEAT_TOPIC) if self.holds_back else self.topics
        lookups = [lake[name].read for name in self.lookups]
        return self.start_on(
            source.subscribe(lake.spark, run.checkpoint, *topics), lake, run, *lookups
        )

    def start_on(
        self, messages: DataFrame, lake: Lake, run: StreamRunConfig, *lookups: Lookup
    ) -> StreamingQuery:
        """Start the job with the given message stream and lookups."""
        return self.work(messages, *lookups, *[lake[name] for name in self.tables], run)


def _make_append_job(
    transform: Callable[..., DataFrame], **options: object
) -> Callable[..., StreamingQuery]:
    def start_query(
        messages: DataFrame, table: Table, run: StreamRunConfig
    ) -> StreamingQuery:
        return run.append(transform(messages, **options), table)

    return start_query


STREAMING_JOBS = {
    "route": StreamingJob(
        "Store each message under its topic, or with a reason among the dead letters.",
        (SALES, REFUNDS),
        ingestion.route_messages,
        ("bronze.messages", "quarantine.dead_letters"),
    ),
    "late-events": StreamingJob(
        "Keep the messages that arrive behind the watermark, for reprocessing.",
        (SALES, REFUNDS),
        lateness.catch_late_messages,
        ("quarantine.late_messages", "quality.partition_progress"),
    ),
    "quality": StreamingJob(
        "Record each topic's hourly null and orphan rates, with alerts.",
        (SALES, REFUNDS),
        monitors.monitor_quality,
        ("quality.hourly_rates",),
        lookups=("silver.customers",),
    ),
    "refunds": StreamingJob(
        "Match each refund to the sales that it may take back.",
        (SALES, REFUNDS),
        refunds.match_refunds,
        ("quality.refund_matches",),
        holds_back=True,
    ),
    "dedup": StreamingJob(
        "Append each timely sale once, although senders resend.",
        (SALES,),
        stateful.append_first_copies,
        ("silver.live_events",),
    ),
    "silver": StreamingJob(
        "Keep the last valid version of each sale, however late it comes.",
        (SALES,),
        upserts.maintain_silver,
        ("silver.live_transactions", "quarantine.live_transactions"),
    ),
    "region-totals": StreamingJob(
        "Do the work of the silver job, and keep each region's daily revenue current too.",
        (SALES,),
        upserts.maintain_region_totals,
        (
            "silver.live_transactions",
            "quarantine.live_transactions",
            "gold.live_store_daily",
            "gold.region_daily",
        ),
        lookups=("silver.stores",),
    ),
    "customers": StreamingJob(
        "Apply the customer database's changes to the current customer table.",
        (CUSTOMER_CHANGES,),
        upserts.maintain_from_change_topic,
        ("silver.current_customers", "quarantine.customer_changes"),
    ),
    "store-hours": StreamingJob(
        "Total each store's sales by the hour.",
        (SALES,),
        _make_append_job(stateful.windowed_sales, by="store_id", length=_HOUR),
        ("gold.store_hourly",),
        holds_back=True,
    ),
    "channel-hours": StreamingJob(
        "Total each channel's sales over an hour that moves every 15 minutes.",
        (SALES,),
        _make_append_job(
            stateful.windowed_sales, by="channel", length=_HOUR, slide=_HOUR / 4
        ),
        ("gold.channel_moving_hour",),
        holds_back=True,
    ),
    "event-type-days": StreamingJob(
        "Total each event type's sales by the day, waiting a whole day for stragglers.",
        (SALES,),
        _make_append_job(
            stateful.windowed_sales, by="event_type", length=_DAY, lag=_DAY
        ),
        ("gold.event_type_daily",),
        holds_back=True,
    ),
    "visits": StreamingJob(
        "Group each customer's purchases into visits.",
        (SALES,),
        _make_append_job(stateful.customer_sessions),
        ("gold.visits",),
        holds_back=True,
    ),
}

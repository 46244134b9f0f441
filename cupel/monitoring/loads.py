"""Load metrics: row volumes, invalid record counts and completeness by event date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff

from cupel.bronze.flags import (
    AMOUNT_POSITIVE,
    HAS_EVENT_ID,
    HAS_TIMESTAMP,
    is_flagged,
    with_quality_flags,
)
from cupel.bronze.lines import parse_json_fields
from cupel.functions.dates import utc_date
from cupel.schemas import EVENT_KEY
from cupel.silver.transactions import valid_transactions

COMPLETENESS_LAG_DAYS = (0, 1, 3, 7)


def json_load_volume(lines: DataFrame) -> DataFrame:
    """Count rows, source files and quality failures per load date for landed lines from JSON files."""
    records = parse_json_fields(lines, ["event_id", "timestamp", "amount"]).withColumn(
        "load_date", utc_date("landed_at")
    )
    failure_conditions = {
        "corrupt_rows": col("corrupt"),
        "bad_event_id": ~col(HAS_EVENT_ID),
        "bad_timestamp": ~col(HAS_TIMESTAMP),
        "bad_amount": ~col(AMOUNT_POSITIVE),
        "flagged_rows": is_flagged(),
    }
    return (
        with_quality_flags(records)
        .groupBy("load_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_path").alias("source_files"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
    )


def completeness(
    bronze: DataFrame, lag_days: Sequence[int] = COMPLETENESS_LAG_DAYS
) -> DataFrame:
    """Return the share of valid events ingested within each of ``lag_days``, and the maximum lag, per event date.

    This shows how long late-arriving data keeps changing a day's Gold totals, and so the lookback a refresh needs.
    """
    events = (
        valid_transactions(bronze, keep=["ingestion_date"])
        .groupBy(*EVENT_KEY)
        .agg(
            datediff(F.min("ingestion_date"), utc_date("event_time")).alias("days_late")
        )
    )
    shares = [
        (count_if(col("days_late") <= days) / count("*")).alias(f"share_day_{days}")
        for days in lag_days
    ]
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        count("*").alias("events"),
        *shares,
        F.max("days_late").alias("complete_after_days"),
    )

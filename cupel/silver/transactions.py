"""Transform flagged Bronze rows into Silver transactions: one typed, normalized row per event."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by
from pyspark.sql.types import DoubleType, LongType, StructType

from cupel.bronze.flags import AMOUNT_POSITIVE, HAS_EVENT_ID, HAS_TIMESTAMP, flag_rules
from cupel.functions.conversion import column_as, column_as_text
from cupel.functions.dates import MAX_EPOCH_MILLIS, instant_of_millis, utc_date
from cupel.functions.money import MAX_AMOUNT, to_money
from cupel.functions.text import label
from cupel.operators.latest import latest_per_key
from cupel.operators.merges import upsert
from cupel.operators.validation import filter_valid_rows, filter_invalid_rows
from cupel.schemas import EVENT_KEY, SILVER_TRANSACTION
from cupel.session import run_concurrently
from cupel.sources.tables import Table

# Producers retry with a higher record ID, so the highest ID is the latest record.
EXPORT_ORDER = ("record_id",)


def silver_rules(schema: StructType) -> dict[str, Column]:
    """Return the Silver validation rules: the Bronze quality flags plus range checks on timestamp and amount."""
    epoch_millis = column_as(schema, "timestamp", LongType())
    amount = column_as(schema, "amount", DoubleType())
    return {
        **flag_rules(),
        "timestamp_in_range": ~col(HAS_TIMESTAMP) | (epoch_millis <= MAX_EPOCH_MILLIS),
        "amount_in_range": ~col(AMOUNT_POSITIVE)
        | amount.isNull()
        | (amount <= MAX_AMOUNT),
    }


def valid_transactions(bronze_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid rows in the Silver schema plus the ``keep`` columns, without deduplicating."""
    schema = bronze_df.schema
    event_time = instant_of_millis(column_as(schema, "timestamp", LongType()))
    columns = {
        field.name: column_as(schema, field.name, field.dataType)
        for field in SILVER_TRANSACTION
    } | {
        "event_time": event_time,
        "event_date": utc_date(event_time),
        "amount": to_money(column_as(schema, "amount", DoubleType())),
        "event_type": label(column_as_text(schema, "event_type")),
        "channel": label(column_as_text(schema, "channel")),
    }
    return filter_valid_rows(bronze_df, silver_rules(schema)).select(
        *[column.alias(name) for name, column in columns.items()],
        *[name for name in keep if name not in columns]
    )


def invalid_transactions(bronze_df: DataFrame) -> DataFrame:
    """Return rows that fail Silver validation, with all original columns and the failed rules in ``failed_flags``."""
    return filter_invalid_rows(bronze_df, silver_rules(bronze_df.schema))


def clean_transactions(
    bronze_df: DataFrame,
    order_by: Sequence[str] = EXPORT_ORDER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each event's latest valid record. Validation runs first, so a bad retry can't replace a valid original."""
    return latest_per_key(
        valid_transactions(bronze_df, [*order_by, *keep]), EVENT_KEY, order_by
    )


def rebuild_silver(bronze_df: DataFrame, silver: Table, quarantine: Table) -> None:
    """Run a full refresh of the Silver and quarantine tables from the given Bronze rows."""
    run_concurrently(
        silver.spark,
        partial(silver.overwrite, clean_transactions(bronze_df)),
        partial(quarantine.overwrite, invalid_transactions(bronze_df)),
    )


def merge_load(
    load: DataFrame,
    silver: Table,
    load_id: int | str | None = None,
    order_by: Sequence[str] = EXPORT_ORDER,
    keep: Sequence[str] = (),
) -> list[date]:
    """Upsert one Bronze load into Silver and return the affected event dates. Only those partitions are rewritten.

    With a ``load_id``, ``inserted_load`` tracks the load that inserted each event and ``current_load`` its last update.
    """
    valid_df = valid_transactions(load, [*order_by, *keep])
    if load_id is None:
        return upsert(silver, valid_df, EVENT_KEY, order_by)
    with_lineage_df = valid_df.withColumns(
        {"inserted_load": lit(load_id), "current_load": lit(load_id)}
    )
    return upsert(
        silver, with_lineage_df, EVENT_KEY, order_by, set_once=["inserted_load"]
    )


def summarize_event_duplicates(bronze_df: DataFrame) -> DataFrame:
    """Return the latest record for each event, with duplicate counts and a flag for conflicting amounts.

    ``copies`` counts all rows and ``deliveries`` counts distinct records. Rows without an event ID or timestamp
    have an incomplete event key and are excluded.
    """
    amount = col("amount")
    is_partially_null = bool_or(amount.isNull()) & bool_or(amount.isNotNull())
    return (
        bronze_df.filter(col(HAS_EVENT_ID) & col(HAS_TIMESTAMP))
        .groupBy("event_id", "timestamp", "record_id", "amount", "landed_at")
        .agg(count("*").alias("repeats"))
        .groupBy("event_id", "timestamp")
        .agg(
            F.max("record_id").alias("record_id"),
            max_by("amount", "record_id").alias("amount"),
            max_by("landed_at", "record_id").alias("landed_at"),
            F.sum("repeats").alias("copies"),
            count("*").alias("deliveries"),
            (is_partially_null | ~F.min(amount).eqNullSafe(F.max(amount))).alias(
                "amounts_differ"
            ),
        )
    )

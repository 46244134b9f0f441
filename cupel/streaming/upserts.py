"""Streaming upserts that apply corrections no matter how late they arrive.

The target table holds the state, so no watermark is needed. Each batch writes only its own rows, as new versions.
Every step is idempotent, so a batch can safely be redelivered after a restart.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.bronze.flags import ROW_HASH, with_quality_flags
from cupel.bronze.messages import decode_messages
from cupel.cdc.apply import apply_changes
from cupel.cdc.envelopes import change_rules, decode_changes
from cupel.gold.sales import region_daily, store_daily
from cupel.operators.latest import latest_per_key
from cupel.operators.merges import add_to_totals, append_versions, null_safe_filter_join
from cupel.operators.validation import filter_valid_rows, filter_invalid_rows
from cupel.schemas import CUSTOMER_STATE, EVENT_KEY, MESSAGE_ORDER
from cupel.session import run_concurrently
from cupel.silver.transactions import invalid_transactions, valid_transactions
from cupel.sources.tables import Table
from cupel.sources.topics import is_heartbeat
from cupel.streaming.runs import Lookup, StreamRunConfig, append_batch


def maintain_silver(
    messages: DataFrame, silver: Table, quarantine: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert the latest valid message per event into Silver, and quarantine invalid messages with their raw bytes."""
    return run.each_batch(
        _decode_and_flag(messages), partial(_write_silver_batch, silver, quarantine)
    )


def maintain_region_totals(
    messages: DataFrame,
    stores: Lookup,
    silver: Table,
    quarantine: Table,
    per_store: Table,
    gold: Table,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Upsert into Silver like ``maintain_silver``, and incrementally update the store and region totals.

    A correction retracts the event's previous version. Totals are updated first, while Silver still reflects the
    versions they include.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = f"{run.stream_id(gold.spark)}-{batch_id}"
        with silver.exclusive():
            dates = _update_store_totals(
                silver.admit(_get_valid_transactions(batch)),
                silver,
                per_store,
                batch_name,
            )
        gold.replace_partitions(
            region_daily(per_store.read(dates).filter("transactions > 0"), stores())
        )
        _write_silver_batch(silver, quarantine, batch, batch_id)

    return run.each_batch(_decode_and_flag(messages), process_batch)


def merge_cdc_stream(
    changes: DataFrame, table: Table, run: StreamRunConfig, key: str = "customer_id"
) -> StreamingQuery:
    """Merge a CDC stream, including tombstones, into a table initialized by ``load_snapshot``."""
    return run.each_batch(
        changes.select(key, "lsn", "op", "after"),
        lambda batch, _: apply_changes(batch, table, key),
    )


def maintain_from_change_topic(
    messages: DataFrame,
    table: Table,
    quarantine: Table,
    run: StreamRunConfig,
    row: StructType = CUSTOMER_STATE,
    key: str = "customer_id",
) -> StreamingQuery:
    """Decode CDC connector messages and merge them like ``merge_cdc_stream``, quarantining invalid changes."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            table.spark,
            partial(
                apply_changes, filter_valid_rows(batch, change_rules(key)), table, key
            ),
            partial(
                append_batch,
                filter_invalid_rows(batch, change_rules(key)),
                batch_id,
                quarantine,
            ),
        )

    return run.each_batch(decode_changes(messages, row, key), merge_batch)


def _decode_and_flag(messages: DataFrame) -> DataFrame:
    return with_quality_flags(decode_messages(messages.filter(~is_heartbeat()))).drop(
        ROW_HASH
    )


def _get_valid_transactions(batch: DataFrame) -> DataFrame:
    return valid_transactions(batch, keep=MESSAGE_ORDER).drop("record_id")


def _write_silver_batch(
    silver: Table, quarantine: Table, batch: DataFrame, batch_id: int
) -> None:
    run_concurrently(
        silver.spark,
        partial(append_versions, silver, _get_valid_transactions(batch)),
        partial(append_batch, invalid_transactions(batch), batch_id, quarantine),
    )


def _update_store_totals(
    incoming: DataFrame, silver: Table, per_store: Table, batch_name: str
) -> list[date]:
    columns = [*EVENT_KEY, *MESSAGE_ORDER, "event_date", "store_id", "amount"]
    counts = dict(incoming.groupBy("event_date").count().collect())
    existing = null_safe_filter_join(
        silver.all_versions(counts),
        incoming,
        EVENT_KEY,
        "left_semi",
        sum(counts.values()),
    )
    per_store.settle()
    # Backfill dates that were loaded into Silver before these totals were first maintained.
    backfill = silver.read(counts.keys() - per_store.holding(counts))
    # Rank stored versions twice in a single pass: on their own to find the version to retract from the totals,
    # and together with the batch to find the version to add.
    retract_weight, add_weight = lit(-1), lit(1)
    stored = existing.select(
        *columns, explode(array(retract_weight, add_weight)).alias("weight")
    )
    latest = latest_per_key(
        stored.union(incoming.select(*columns, add_weight)),
        [*EVENT_KEY, "weight"],
        MESSAGE_ORDER,
    )
    deltas = store_daily(
        latest.union(backfill.select(*columns, add_weight)), weight=col("weight")
    )
    return add_to_totals(per_store, deltas, ["event_date", "store_id"], batch_name)

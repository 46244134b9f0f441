"""Corrections to stored layers: handling late-arriving data and reprocessing after a rule is fixed."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, when
from pyspark.sql.types import LongType

from cupel.bronze.flags import with_quality_flags
from cupel.cdc.erasure import ERASED
from cupel.functions.conversion import column_as
from cupel.functions.dates import as_date
from cupel.functions.text import first_matching_condition_name
from cupel.gold.sales import diff_totals, store_daily
from cupel.silver.transactions import clean_transactions, merge_load
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table

_EPOCH = date(1970, 1, 1)

# As epoch milliseconds these bounds fall in 1973 and after the year 33000, so values outside them imply other units.
_EPOCH_SECONDS_UPPER_BOUND = 10**11
_EPOCH_MICROS_LOWER_BOUND = 10**15


def update_totals(load: DataFrame, silver: Table, gold: Table) -> None:
    """Merge a Bronze load into Silver and recompute the per-store Gold totals for the affected dates only."""
    _recompute_totals(silver, gold, merge_load(load, silver))


def restate_totals(load: DataFrame, silver: Table, gold: Table) -> DataFrame:
    """Update an existing Gold table as in ``update_totals``, returning the changed groups with old and new values."""
    dates = merge_load(load, silver)
    old_totals = materialize(gold.read(dates))
    _recompute_totals(silver, gold, dates)
    return materialize(
        diff_totals(old_totals, gold.read(dates), ["event_date", "store_id"])
    )


def _recompute_totals(silver: Table, gold: Table, dates: list[date]) -> None:
    gold.replace_partitions(store_daily(silver.read(dates)), dates)


def fix_time_units(bronze: DataFrame) -> DataFrame:
    """Convert timestamps sent in seconds or microseconds to milliseconds."""
    raw_timestamp = column_as(bronze.schema, "timestamp", LongType())
    millis = (
        when(
            (raw_timestamp > 0) & (raw_timestamp < _EPOCH_SECONDS_UPPER_BOUND),
            raw_timestamp * 1000,
        )
        .when(
            raw_timestamp >= _EPOCH_MICROS_LOWER_BOUND,
            call_function("div", raw_timestamp, lit(1000)),
        )
        .otherwise(raw_timestamp)
    )
    return bronze.withColumn("timestamp", millis)


def replay_bronze(
    bronze: Table,
    silver: Table,
    fix: Callable[[DataFrame], DataFrame],
    since: date = _EPOCH,
) -> DataFrame:
    """Rebuild Silver from the retained Bronze rows after applying ``fix``. Bronze is not modified.

    Silver has longer retention than Bronze, so once Bronze starts to expire, pass ``since`` to preserve earlier event
    dates. Returns the records that the replay ``added`` to Silver, ``removed`` from it, or ``moved`` to another time.
    """
    in_replay_range = col("event_date") >= since

    def read_events(prefix: str) -> DataFrame:
        stored = (
            silver.read()
            .filter(in_replay_range)
            .select("record_id", "event_id", "event_time")
        )
        return stored.withColumnRenamed("event_time", f"{prefix}_event_time")

    old_events = materialize(read_events("old"))
    fixed = with_quality_flags(fix(bronze.read()))
    rebuilt = clean_transactions(
        fixed, keep=[ERASED] if ERASED in fixed.columns else []
    ).filter(in_replay_range)
    silver.replace_partitions(
        rebuilt, [day for day in silver.partitions() if as_date(day) >= since]
    )

    old_time = col("old_event_time")
    new_time = col("new_event_time")
    change_type = first_matching_condition_name(
        {
            "added": old_time.isNull(),
            "removed": new_time.isNull(),
            "moved": old_time != new_time,
        }
    )
    joined = old_events.join(read_events("new"), ["record_id", "event_id"], "full")
    changes = joined.select(
        "record_id", "event_id", change_type.alias("change"), old_time, new_time
    )
    return materialize(changes.dropna(subset="change"))

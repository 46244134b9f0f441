"""Apply a database change log to a current-state table.

Each change has a key, a log sequence number ``lsn``, an ``op`` (c, u, d or r) and an ``after`` image. The highest LSN
wins and deletes are stored as tombstones, so out-of-order and duplicate changes are safe to apply.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from cupel.operators.latest import latest_per_key
from cupel.operators.merges import append_versions
from cupel.schemas import CUSTOMER_STATE
from cupel.sources.tables import Table

CUSTOMER_ATTRIBUTES = tuple(CUSTOMER_STATE.names)

# Keys are hashed into this many partitions, which are compacted one at a time. Reads compare a key's versions
# across all partitions, so existing tables remain correct if the bucket count changes.
_BUCKETS = 16


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return col("op") == "d"


def changes_to_rows(changes: DataFrame, key: str = "customer_id") -> DataFrame:
    """Flatten each change into its key, attributes, ``lsn`` and ``is_deleted``. Tombstones have null attributes."""
    after_images = changes.withColumns(
        {"after": when(~is_delete(), col("after")), "is_deleted": is_delete()}
    )
    return after_images.select(key, "after.*", "lsn", "is_deleted")


def get_latest_changes(changes: DataFrame, key: str = "customer_id") -> DataFrame:
    """Return the latest row state for each key, by LSN."""
    return latest_per_key(changes_to_rows(changes, key), [key], ["lsn"])


def load_snapshot(snapshot: DataFrame, table: Table, key: str = "customer_id") -> None:
    """Initialize a table partitioned by ``bucket`` from a snapshot. Existing rows are never overwritten."""
    if table.exists():
        snapshot = snapshot.join(table.all_versions().select(key), key, "left_anti")
    _merge(
        snapshot.withColumns({"lsn": lit(None).cast("long"), "is_deleted": lit(False)}),
        table,
        key,
    )


def apply_changes(changes: DataFrame, table: Table, key: str = "customer_id") -> None:
    """Merge changes into a versioned table. An interrupted merge is safe to retry."""
    _merge(changes_to_rows(changes, key), table, key)


def _merge(df: DataFrame, table: Table, key: str) -> None:
    append_versions(table, df.withColumn("bucket", pmod(xxhash64(key), lit(_BUCKETS))))

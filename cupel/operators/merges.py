"""Merge strategies for stored tables: copy-on-write upserts, merge-on-read upserts and incremental aggregation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from cupel.operators.joins import MAX_BROADCAST_ROWS
from cupel.operators.latest import latest_per_key
from cupel.sources.scratch import materialized
from cupel.sources.tables import Table

LAST_BATCH = "_last_batch"


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    set_once: Sequence[str] = (),
) -> list[Any]:
    """Insert new keys, and replace a stored row when the incoming row is greater by ``order_by``.

    Upserts are idempotent and order-independent. Columns in ``set_once`` keep the value from the key's first insert.
    A row's key must determine its partition, because only the partitions present in ``rows`` are read. All of those
    are returned, but only the ones with changes are rewritten. This suits daily loads; for frequent small batches,
    see ``append_versions``.

    ``rows`` must be deterministic: it is read once for its keys and, if anything changes, again in full.
    A table's initial load is read only once.
    """
    with table.exclusive():
        incoming = table.admit(rows)
        resolver = _Contest(table.partition_by[0], keys, order_by, set_once)
        # The partition directory listing is unreliable until any interrupted rewrite is rolled back.
        table.settle()
        if partition_names := table.partition_names():
            return _upsert(
                table, incoming, resolver, contested=table.within(partition_names)
            )
        return _initial_load(table, incoming, resolver)


def _initial_load(table: Table, incoming: DataFrame, resolver: "_Contest") -> list[Any]:
    observation = Observation()
    latest = latest_per_key(incoming, resolver.keys, resolver.order_by)
    table.replace_partitions(
        latest.observe(
            observation,
            _collect_distinct_values(resolver.partition).alias("partitions"),
        )
    )
    # Spark prunes plan nodes with empty input, which also removes the observation.
    return (
        [value for (value,) in observation.get["partitions"]]
        if table.partition_names()
        else []
    )


def _upsert(
    table: Table, incoming: DataFrame, resolver: "_Contest", contested: Column
) -> list[Any]:
    # In a single pass, collect the incoming partitions and materialize the keys that may match a stored row.
    observation = Observation()
    metrics = _collect_distinct_values(resolver.partition).alias(
        "partitions"
    ), count_if(contested).alias("contenders")
    with materialized(
        incoming.select(*resolver.deciding)
        .observe(observation, *metrics)
        .filter(contested)
    ) as candidates:
        incoming_partitions = [value for (value,) in observation.get["partitions"]]
        existing_partitions = table.holding(incoming_partitions)
        with materialized(
            resolver.changes(
                table.read(existing_partitions),
                candidates,
                observation.get["contenders"],
            )
        ) as changes:
            counts = (
                changes.groupBy(resolver.partition)
                .agg(count("*"), count_if("_known"))
                .collect()
            )
            change_count = sum(row[1] for row in counts)
            update_count = sum(row[2] for row in counts)
            unchanged_partitions = set(existing_partitions) - {row[0] for row in counts}
            if changed_partitions := set(incoming_partitions) - unchanged_partitions:
                added = resolver.winners(
                    incoming.filter(~table.within(unchanged_partitions)),
                    contested,
                    changes,
                    change_count,
                )
                table.rewrite(
                    changed_partitions,
                    partial(
                        _apply_changes,
                        table,
                        added,
                        changes,
                        resolver.keys,
                        update_count,
                    ),
                    clustered=True,
                )
    return incoming_partitions


def _apply_changes(
    table: Table,
    added: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    replaced: int,
    stored: DataFrame,
) -> DataFrame:
    unchanged = null_safe_filter_join(
        stored, changes.filter("_known"), keys, "left_anti", replaced
    )
    # A broadcast join preserves the file order of the unchanged rows, so they need no shuffle.
    if replaced <= MAX_BROADCAST_ROWS:
        return unchanged.unionByName(table.arranged(added))
    return table.arranged(unchanged.unionByName(added))


def _collect_distinct_values(name: str) -> Column:
    """Aggregate a column's distinct values, wrapping each in a struct so that null is included."""
    return collect_set(struct(name))


def append_versions(table: Table, rows: DataFrame) -> None:
    """Upsert into a versioned table by appending one row per key in the batch, regardless of table size.

    Reads select each key's latest version, so out-of-order and repeated batches are safe. Compaction removes the
    older versions.
    """
    if table.versioning is None:
        raise ValueError(f"The table at {table.path} is not versioned")
    table.append(latest_per_key(rows, *table.versioning))


def add_to_totals(
    table: Table,
    additions: DataFrame,
    keys: Sequence[str],
    batch: str,
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> list[Any]:
    """Add a batch's measures to the stored totals for each key, and return the affected partitions.

    ``keys`` must include the partition column; all other columns are summed. Each total records the ``batch`` that
    last updated it, so retrying that batch does not double count. ``finish`` derives extra columns from the totals.
    """
    measures = [field for field in additions.schema if field.name not in keys]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]

    def merge_totals(stored: DataFrame) -> DataFrame:
        unapplied = null_safe_filter_join(
            batch_totals, stored.filter(col(LAST_BATCH) == batch), keys, "left_anti"
        )
        totals = (
            stored.select(*batch_totals.columns)
            .union(unapplied)
            .groupBy(*keys)
            .agg(*sums)
        )
        return finish(totals).withColumn(LAST_BATCH, lit(batch))

    with materialized(additions.groupBy(*keys).agg(*sums)) as batch_totals:
        table.admit(finish(batch_totals).withColumn(LAST_BATCH, lit(batch)))
        partitions = table.partitions_of(batch_totals)
        table.rewrite(partitions, merge_totals)
    return partitions


def null_safe_filter_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    other_count: int | None = None,
) -> DataFrame:
    """Perform a null-safe semi or anti join, broadcasting ``other`` if ``other_count`` is given and small enough."""
    key = struct(*keys)
    other_keys = other.select(key.alias("_key"))
    should_broadcast = other_count is not None and other_count <= MAX_BROADCAST_ROWS
    return rows.join(
        broadcast(other_keys) if should_broadcast else other_keys,
        key == col("_key"),
        how,
    )


@dataclass(frozen=True)
class _Contest:
    """Conflict resolution between a stored row and incoming rows with the same key."""

    partition: str
    keys: Sequence[str]
    order_by: Sequence[str]
    set_once: Sequence[str]

    @property
    def deciding(self) -> list[str]:
        """The key, ordering and partition columns needed for change detection."""
        return list(dict.fromkeys([*self.keys, *self.order_by, self.partition]))

    def changes(
        self, stored: DataFrame, candidates: DataFrame, candidate_count: int
    ) -> DataFrame:
        """Return the keys to insert or update, with their partition and stored ``set_once`` values.

        ``_known`` is true for keys that are already stored.
        """
        existing = stored.select(
            *self.deciding,
            *[col(name).alias(f"_first_{name}") for name in self.set_once],
        )
        # Pre-filter only if the incoming keys can be broadcast; otherwise the stored keys would be shuffled twice.
        if candidate_count <= MAX_BROADCAST_ROWS:
            existing = null_safe_filter_join(
                existing, candidates, self.keys, "left_semi", candidate_count
            )
        versions = candidates.withColumn("_stored", lit(False)).unionByName(
            existing.withColumn("_stored", lit(True)), allowMissingColumns=True
        )
        latest = versions.groupBy(*dict.fromkeys([*self.keys, self.partition])).agg(
            F.max(struct(*self.order_by, "_stored")).alias("_winner"),
            bool_or("_stored").alias("_known"),
            *[
                max_by(f"_first_{name}", "_stored").alias(f"_first_{name}")
                for name in self.set_once
            ],
        )
        return latest.filter(~col("_winner._stored")).drop("_winner")

    def winners(
        self,
        incoming: DataFrame,
        contested: Column,
        changes: DataFrame,
        change_count: int,
    ) -> DataFrame:
        """Return the full rows to write: the latest for each key that is in ``changes`` or is not ``contested``.

        ``contested`` is true for rows whose partition already exists.
        """
        key = struct(*self.keys).alias("_key")
        changed_keys = changes.select(
            key, "_known", *[f"_first_{name}" for name in self.set_once]
        )
        if change_count <= MAX_BROADCAST_ROWS:
            latest = latest_per_key(incoming, self.keys, self.order_by).select("*", key)
            changed_keys = broadcast(changed_keys)
        else:
            # Deduplicate on the join key so that the window and the join share one shuffle.
            latest = latest_per_key(incoming.select("*", key), ["_key"], self.order_by)
        is_update = col("_known")
        upserts = latest.join(changed_keys, "_key", "left").filter(
            is_update.isNotNull() | ~contested
        )
        set_once_values = {
            name: when(is_update, col(f"_first_{name}")).otherwise(col(name))
            for name in self.set_once
        }
        return upserts.withColumns(set_once_values).select(*incoming.columns)

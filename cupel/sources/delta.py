"""Delta Lake implementation of ``Table``. Requires a session configured with the ``delta-spark`` package.

Delta commits atomically and tracks its own schema, so the safeguards used for Parquet tables are not needed.
"""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.sources.evolution import evolve
from cupel.sources.tables import Table


def partition_predicate(column: str, values: Iterable[Any]) -> str:
    """Build a null-safe SQL predicate that matches the given values of a partition column."""

    def build_condition(value: Any) -> str:
        if value is None:
            return f"`{column}` IS NULL"
        escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"`{column}` = '{escaped}'"

    return " OR ".join(sorted(set(map(build_condition, values)))) or "false"


class DeltaTable(Table):
    """A path-based Delta table."""

    format = "delta"

    def schema(self) -> StructType | None:
        return self.read().schema if (self._root / "_delta_log").exists() else None

    def partitions(self) -> list[str]:
        return (
            [str(value) for value in self.partitions_of(self.read())]
            if self.exists()
            else []
        )

    def partition_names(self) -> list[Any]:
        return self.partitions_of(self.read()) if self.exists() else []

    def holding(self, partitions: Iterable[Any]) -> list[Any]:
        return self.partitions_of(self.read(partitions)) if self.exists() else []

    def all_versions(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        df = self.spark.read.load(self.path, self.format)
        return (
            df
            if partitions is None
            else df.filter(partition_predicate(self.partition_by[0], partitions))
        )

    def admit(self, df: DataFrame) -> DataFrame:
        table_schema = self.schema()
        evolved_schema = evolve(table_schema or StructType(), df.schema)
        if evolved_schema != table_schema:
            self._save(
                self.spark.range(0).select().to(evolved_schema),
                "append",
                mergeSchema="true",
            )
        return df.to(evolved_schema)

    def admit_stream(self, df: DataFrame) -> DataFrame:
        return self.admit(df)

    def exclusive(self) -> AbstractContextManager[None]:
        """Skip locking, since Delta Lake's optimistic concurrency control rejects conflicting commits."""
        return nullcontext()

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        self._save(self.arranged(df, clustered), "append")

    def append_once(
        self, df: DataFrame, stream_id: str, batch_id: int, *, clustered: bool = False
    ) -> None:
        self._save(
            self.arranged(df, clustered),
            "append",
            txnAppId=stream_id,
            txnVersion=str(batch_id),
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Any] = (), *, clustered: bool = False
    ) -> None:
        df = self.arranged(df, clustered)
        partitions = list(partitions)
        if partitions:
            self._replace_where(df, [*partitions, *self.partitions_of(df)])
        else:
            self._save(df, "overwrite", partitionOverwriteMode="dynamic")

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> None:
        self._save(
            self.arranged(df, clustered), "overwrite", partitionOverwriteMode="static"
        )

    def clear_partitions(self, partitions: Iterable[Any]) -> None:
        self._replace_where(self.read().limit(0), partitions)

    def rewrite(
        self,
        partitions: Iterable[Any],
        transform: Callable[[DataFrame], DataFrame],
        *,
        clustered: bool = False,
    ) -> None:
        partitions = list(partitions)
        self._replace_where(
            self.arranged(transform(self.read(partitions)), clustered), partitions
        )

    def settle(self) -> None:
        """No-op: an interrupted write commits nothing, so no rollback is needed."""

    def _replace_where(self, df: DataFrame, partitions: Iterable[Any]) -> None:
        self._save(
            df,
            "overwrite",
            replaceWhere=partition_predicate(self.partition_by[0], partitions),
        )

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        df.write.save(self.path, self.format, mode, list(self.partition_by), **options)

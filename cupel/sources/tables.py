"""Plain partitioned Parquet tables with idempotent reruns and schema evolution.

Any engine can read the files. Writes to a table are serialized by a lock. Rows are only ever replaced through Spark's
overwrite of individual partition directories, and only in tables that this library created.
"""

import logging
import secrets
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import partial, wraps
from itertools import batched
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from cupel.operators.latest import Versioning, latest_per_key
from cupel.session import estimated_bytes, run_concurrently
from cupel.sources.evolution import evolve
from cupel.sources.leases import lease
from cupel.sources.location import Location, escape_glob
from cupel.sources.scratch import TempFolder

log = logging.getLogger(__name__)

# Below this size, opening the output files takes longer than writing the data.
SMALL_WRITE_BYTES = 8 << 20

# Unpartitioned tables are stored as a single partition of this constant column. Spark clears an unpartitioned
# directory before computing the overwrite, but replaces a partition only once the new files are complete.
_WHOLE_TABLE = "whole_table"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINK_METADATA_DIR = "_spark_metadata"
_STAGED_BATCHES = "_batches"
_FOLDERS_PER_LISTING = 64


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(schema).limit(0)


def _with_write_lock(write: Callable[..., None]) -> Callable[..., None]:
    """Decorate a ``Table`` method so that it runs under the table's write lock."""

    @wraps(write)
    def wrapper(table: "Table", *args: Any, **kwargs: Any) -> None:
        with table.exclusive():
            write(table, *args, **kwargs)

    return wrapper


class Table:
    """A path-based Parquet table.

    ``partitions`` arguments are values of the first partition column. Pass ``clustered=True`` to skip the shuffle
    when each task already holds only a few partitions. The schema is stored in the ``_schema`` directory, so that
    neither reads nor pre-write schema validation have to open every file.

    If ``versioning`` is set, the files may contain several versions of a key, and ``read`` returns the latest.
    """

    format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        versioning: Versioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.versioning = versioning
        self._root = Location(spark, path)
        self._last_staged: dict[str, TempFolder] = {}
        self._folder_columns = self.partition_by or (_WHOLE_TABLE,)

    def schema(self) -> StructType | None:
        """Return the table's schema, or None before its first write."""
        schema_json = (self._root / "_schema").latest_document()
        if schema_json:
            return StructType.fromJson(schema_json)
        if self._root.names("{*=*,*.parquet}"):
            return self.spark.read.parquet(self.path, mergeSchema=True).schema
        return None

    def exists(self) -> bool:
        return self.schema() is not None

    def partitions(self) -> list[str]:
        """List the values of the non-empty partitions as strings."""
        return [_parse_partition_value(folder) for folder in self._folders()]

    def partition_names(self) -> list[str]:
        """List the values of all partitions, including empty ones, without listing their files."""
        return [
            _parse_partition_value(folder)
            for folder in self._root.names(f"{self._folder_columns[0]}=*")
        ]

    def holding(self, partitions: Iterable[Any]) -> list[Any]:
        """Filter ``partitions`` to those that contain data files."""
        values_by_str = {_format_partition_value(value): value for value in partitions}
        return [
            values_by_str[_parse_partition_value(folder)]
            for folder in self._folders(values_by_str)
        ]

    def within(self, partitions: Iterable[Any]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        value = coalesce(col(self.partition_by[0]).cast("string"), lit(_NULL_PARTITION))
        return value.isin(sorted(_format_partition_values(partitions)))

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by[0]).distinct().collect()]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others.

        Partitions with an in-progress or interrupted ``rewrite`` return their pre-rewrite rows.
        """
        return self.current(self.all_versions(partitions))

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate to the latest version of each key if the table is versioned."""
        return (
            latest_per_key(versions_df, *self.versioning)
            if self.versioning
            else versions_df
        )

    def all_versions(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Like ``read``, but include superseded versions that compaction has not removed yet."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        undo_dir = self._unsettled_rewrite()
        if partitions is None and undo_dir is None:
            return self.spark.read.schema(schema).parquet(self.path).to(schema)

        self._refuse_sink_output()
        selected = None if partitions is None else _format_partition_values(partitions)
        if undo_dir is None:
            return self._scan(self._folders(selected), schema)
        affected = (undo_dir / "partitions.json").read_json()
        backup_df = self.spark.read.schema(schema).parquet((undo_dir / "rows").path)
        if selected is not None:
            backup_df = backup_df.filter(self.within(selected))
        unaffected = [
            folder
            for folder in self._folders(selected)
            if _parse_partition_value(folder) not in affected
        ]
        return self._scan(unaffected, schema).union(backup_df)

    def admit(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema with any new columns in ``df``, and return ``df`` conformed to that schema.

        Raises ``SchemaConflictError`` before anything is written if a column has an incompatible type.
        """
        self._refuse_foreign_folder()
        current_schema = self.schema()
        evolved_schema = evolve(current_schema or StructType(), df.schema)
        if evolved_schema != current_schema:
            (self._root / "_schema").add_document(evolved_schema.jsonValue())
        return df.to(evolved_schema)

    def admit_stream(self, df: DataFrame) -> DataFrame:
        """Like ``admit``, but also mark the table as a streaming sink for ``append_once``.

        Batch overwrites are rejected from then on, since they would replace the stream's rows.
        """
        self._refuse_foreign_folder()
        self._refuse_sink_output()
        if not (self._root / _STAGED_BATCHES).exists() and self.partitions():
            raise ValueError(
                f"The table at {self.path} holds batch loads, whose reruns would erase a stream's rows"
            )
        conformed_df = self.admit(df)
        (self._root / _STAGED_BATCHES).make_folder()
        return conformed_df

    def arranged(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Like ``admit``, but also repartition by the partition columns to avoid small files."""
        df = self.admit(df)
        if clustered or not self.partition_by:
            return df
        if estimated_bytes(df) <= SMALL_WRITE_BYTES:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        # Unlike repartitioning, rebalancing splits a skewed partition across several tasks.
        return df.hint("rebalance", *self.partition_by)

    def exclusive(self) -> AbstractContextManager[None]:
        """Return a context manager that holds the table's write lock, for read-modify-write operations."""
        self._refuse_foreign_folder()
        self._refuse_sink_output()
        return lease(self._root / ".writers")

    @_with_write_lock
    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows to the table."""
        self.settle()
        # Hadoop commits everything in a job attempt's directory, which all jobs share by default.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
        }
        self._writer(df, clustered).options(**attempt_options).parquet(
            self.path, mode="append"
        )

    @_with_write_lock
    def append_once(
        self, df: DataFrame, stream_id: str, batch_id: int, *, clustered: bool = False
    ) -> None:
        """Append a micro-batch idempotently. Replaying the latest batch adds no duplicates, even after maintenance.

        Files are staged and then moved into their partitions. The staging directory is kept until the next batch,
        so a retry finds it and moves only the files left by an interrupted attempt.
        """
        self.settle()
        staging_root = self._root / _STAGED_BATCHES
        batch_name = f"{stream_id}-{batch_id}"
        if markers := staging_root.names(f"{escape_glob(batch_name)}-*/complete.json"):
            staging_dir = staging_root / markers[0].partition("/")[0]
            # A stateful query commits its state only when the batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            if stream_id in self._last_staged:
                self._last_staged[stream_id].discard()
            self._last_staged[stream_id] = TempFolder(staging_root, batch_name)
            staging_dir = self._last_staged[stream_id].location
            self._writer(df, clustered).parquet((staging_dir / "rows").path)
            (staging_dir / "complete.json").create_json(batch_id)

        def move_staged_file(file: str) -> None:
            (self._root / file.rpartition("/")[0]).make_folder()
            (staging_dir / "rows" / file).move_to(self._root / file)

        files = (staging_dir / "rows").names(
            "*=*/" * len(self._folder_columns) + "[!_.]*"
        )
        run_concurrently(
            self.spark, *[partial(move_staged_file, file) for file in files]
        )

    @_with_write_lock
    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Any] = (), *, clustered: bool = False
    ) -> None:
        """Replace the partitions present in ``df`` using dynamic partition overwrite.

        Those listed in ``partitions`` are replaced even if ``df`` has no rows for them, so that an empty rerun
        clears them. Existing rows stay in place until all the new files have been written.
        """
        if not self.partition_by:
            raise ValueError(f"The table at {self.path} has no partitions to replace")
        self._refuse_stream_output()
        self.settle()
        self._swap_in(df, partitions, clustered)

    @_with_write_lock
    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the whole table. Existing rows stay in place until all the new files have been written.

        ``df`` must not read from this table; use ``rewrite`` for that.
        """
        self._refuse_stream_output()
        self.settle()
        self._swap_in(df, self.partitions(), clustered)

    @_with_write_lock
    def clear_partitions(self, partitions: Iterable[Any]) -> None:
        """Truncate the given partitions."""
        self.settle()
        self._write_nothing(self._folders(partitions))

    @_with_write_lock
    def rewrite(
        self,
        partitions: Iterable[Any],
        transform: Callable[[DataFrame], DataFrame],
        *,
        clustered: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their current rows.

        Swapping directories is not atomic, and these rows may exist nowhere else, so they are backed up first.
        If the job is interrupted, reads use the backup, and the next write restores it before doing anything else.
        """
        self.settle()
        folders = self._folders(partitions)
        current_df = self.current(self._scan(folders, self.schema()))
        if not folders:
            self._swap_in(transform(current_df), (), clustered)
            return

        undo_dir = TempFolder(self._root / "_undo", "rewrite")
        affected = [_parse_partition_value(f) for f in folders]
        backup_path = (undo_dir.location / "rows").path
        current_df.write.parquet(backup_path)
        (undo_dir.location / "partitions.json").create_json(affected)
        self._swap_in(
            transform(self.spark.read.schema(current_df.schema).parquet(backup_path)),
            affected,
            clustered,
        )
        (undo_dir.location / "settled.json").create_json("replaced")
        undo_dir.discard()

    @_with_write_lock
    def settle(self) -> None:
        """Roll back an interrupted ``rewrite`` by restoring its partitions from backup. Runs before every write."""
        if undo_dir := self._unsettled_rewrite():
            backup_df = self.spark.read.parquet((undo_dir / "rows").path)
            self._swap_in(
                backup_df, (undo_dir / "partitions.json").read_json(), clustered=True
            )
            (undo_dir / "settled.json").create_json("restored")
            log.warning(
                "Undid a stopped rewrite of %s; %s is no longer needed",
                self.path,
                undo_dir.path,
            )

    def _unsettled_rewrite(self) -> Location | None:
        undo_dirs = [
            self._root / marker.rpartition("/")[0]
            for marker in self._root.names("_undo/*/partitions.json")
        ]
        return next(
            (
                undo_dir
                for undo_dir in undo_dirs
                if not (undo_dir / "settled.json").exists()
            ),
            None,
        )

    def _refuse_foreign_folder(self) -> None:
        if (self._root / "_schema").exists():
            return
        # A concurrent writer may have created the table since the check above.
        if (names := self._root.names("[!.]*")) and "_schema" not in names:
            raise ValueError(
                f"{self.path} holds files that this library didn't write, so it can only be read"
            )

    def _refuse_sink_output(self) -> None:
        if (self._root / _SINK_METADATA_DIR).exists():
            raise ValueError(
                f"Spark's file sink keeps the list of the files in {self.path}; it can only be read whole"
            )

    def _refuse_stream_output(self) -> None:
        if (self._root / _STAGED_BATCHES).exists():
            raise ValueError(
                f"A stream appends to {self.path}, and a batch load would erase its rows"
            )

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [(self._root / folder).path for folder in folders]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )

    def _writer(self, df: DataFrame, clustered: bool) -> DataFrameWriter:
        df = self.arranged(df, clustered)
        if not self.partition_by:
            df = df.withColumn(_WHOLE_TABLE, lit(1))
        return df.write.partitionBy(*self._folder_columns)

    def _swap_in(
        self, df: DataFrame, partitions: Iterable[Any], clustered: bool
    ) -> None:
        # Dynamic overwrite skips partitions that receive no rows. Every write uses new file names, so an unchanged
        # listing identifies a partition that still has to be cleared.
        partitions = _format_partition_values(partitions)
        before = self._folders(partitions)
        self._writer(df, clustered).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        after = self._folders(partitions) if before else {}
        self._write_nothing(
            folder
            for folder, listing_hash in before.items()
            if after.get(folder) == listing_hash
        )

    def _write_nothing(self, folders: Iterable[str]) -> None:
        def truncate_partition(folder: str) -> None:
            # Partitioning the empty output prevents Spark from writing a schema-only file.
            writer = (
                self.spark.range(0)
                .withColumn("unused", lit(0))
                .write.partitionBy("unused")
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            writer.option("partitionOverwriteMode", "static").parquet(
                (self._root / folder).path, mode="overwrite"
            )

        run_concurrently(
            self.spark, *[partial(truncate_partition, folder) for folder in folders]
        )

    def _folders(self, partitions: Iterable[Any] | None = None) -> dict[str, int]:
        """Map each non-empty partition directory to a hash of its file names, to avoid keeping listings in memory.

        Directory names come from listing the table and are never built from the partition values.
        """
        selected = None if partitions is None else _format_partition_values(partitions)
        if selected == set():
            return {}
        names = self._root.names(f"{self._folder_columns[0]}=*")
        patterns = [
            escape_glob(name)
            for name in names
            if selected is None or _parse_partition_value(name) in selected
        ]
        listing_hashes: dict[str, int] = {}
        for chunk in batched(patterns, _FOLDERS_PER_LISTING):
            for file in self._root.names(
                "{" + ",".join(chunk) + "}" + "/[!_.]*" * len(self._folder_columns)
            ):
                folder = file.partition("/")[0]
                listing_hashes[folder] = hash((listing_hashes.get(folder), file))
        return listing_hashes


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2])


def _format_partition_value(partition: Any) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


def _format_partition_values(partitions: Iterable[Any]) -> set[str]:
    return set(map(_format_partition_value, partitions))

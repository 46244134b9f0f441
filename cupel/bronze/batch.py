"""Batch ingestion into Bronze. Each load overwrites only its own partitions, so reruns are idempotent."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    size,
    spark_partition_id,
    struct,
    substring,
)
from pyspark.sql.types import StringType, StructType

from cupel.bronze.flags import is_flagged, with_quality_flags
from cupel.functions.conversion import with_types
from cupel.functions.dates import (
    as_date,
    date_range,
    is_in_date_range,
    utc_date,
    utc_hour,
)
from cupel.schemas import TRANSACTION, struct_of, select_fields
from cupel.session import estimated_bytes
from cupel.sources.files import SOURCE_FILE, detect_format, read_raw, read_source
from cupel.sources.inventory import path_below
from cupel.sources.location import Location, escape_glob
from cupel.sources.tables import SMALL_WRITE_BYTES, Table, empty_dataframe

log = logging.getLogger(__name__)

# The quality flags validate these fields against their declared types, so those types are never inferred.
_FLAG_INPUT_FIELDS = select_fields(TRANSACTION, "event_id", "timestamp", "amount")
_HASHED_FIELDS = ("event_id", "timestamp")


@dataclass(frozen=True)
class LoadReport:
    """Total and flagged record counts for a single load."""

    ingestion_date: date
    records: int
    flagged: int


def to_bronze(
    records: DataFrame, ingestion_date: Column, types: StructType | None = None
) -> DataFrame:
    """Convert records to Bronze rows: all source columns plus quality flags and lineage.

    Raw string records are flagged and hashed as received, before being cast to ``types``.
    """
    flagged = (
        with_quality_flags(records)
        if types is None
        else with_types(with_quality_flags(records), types)
    )
    return flagged.withColumns(
        {"_ingestion_ts": current_timestamp(), "ingestion_date": ingestion_date}
    )


def with_ingestion_date_from_arrival(
    records: DataFrame, arrival: str = "landed_at"
) -> DataFrame:
    """Convert records to Bronze rows, using each record's UTC arrival date as its ``ingestion_date``."""
    return to_bronze(records, utc_date(arrival))


def ingest_batch(
    source: str,
    target: Table,
    partition_date: date | str,
    schema: StructType | None = None,
    source_format: str | None = None,
) -> LoadReport:
    """Load the JSON, Parquet or CSV files under a path into one date partition of a Bronze table.

    A JSON or CSV value that doesn't match its column type never fails the load. It is stored as null, with its raw
    text in ``_unreadable``. Parquet files whose types conflict with the table schema are rejected.
    """
    records, types = read_batch_source(target, [source], source_format, schema)
    return overwrite_date_partition(records, target, partition_date, types)


def read_batch_source(
    target: Table,
    paths: Sequence[str],
    source_format: str | None = None,
    schema: StructType | None = None,
) -> tuple[DataFrame, StructType | None]:
    """Read the records under ``paths``. Returns the records and, for JSON or CSV, the schema to cast them to."""
    source_format = source_format or detect_format(paths[0])
    if source_format not in ("json", "csv"):
        return (
            reduce(
                _union_by_name,
                [
                    read_source(target.spark, path, schema, source_format)
                    for path in paths
                ],
            ),
            None,
        )
    known_schema = schema or StructType([*_FLAG_INPUT_FIELDS, *(target.schema() or [])])
    return read_raw(
        target.spark,
        paths,
        source_format,
        known_schema,
        _HASHED_FIELDS,
        infer=schema is None,
    )


def _union_by_name(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other, allowMissingColumns=True)


def overwrite_date_partition(
    records: DataFrame,
    target: Table,
    partition_date: date | str,
    types: StructType | None = None,
) -> LoadReport:
    """Overwrite one date partition with ``records``. Counts are collected during the write, without a shuffle."""
    day = as_date(partition_date)
    observation = Observation()
    bronze_df = to_bronze(records, lit(day), types).observe(
        observation,
        count("*").alias("records"),
        count_if(is_flagged()).alias("flagged"),
    )
    target.replace_partitions(bronze_df, [day], clustered=True)
    report = LoadReport(day, **observation.get)
    log.info(
        "Loaded %d records (%d flagged) into %s for %s",
        report.records,
        report.flagged,
        target.path,
        day,
    )
    return report


def load_by_arrival(
    records: DataFrame,
    target: Table,
    arrival: str = "landed_at",
    covering: Iterable[date] = (),
    types: StructType | None = None,
) -> list[date]:
    """Overwrite the partitions for the records' arrival dates and any dates in ``covering``. Returns the arrival dates.

    If the table is also partitioned by ``ingestion_hour``, only the hours present in the records are overwritten, so
    loads for different hours of the same day never overwrite each other.
    """
    df = to_bronze(records, utc_date(arrival), types)
    if "ingestion_hour" in target.partition_by:
        df = df.withColumn("ingestion_hour", utc_hour(arrival))
    # A single scan of the arrival times gives both the dates and the file count of a write without a shuffle.
    splits = df.select(
        spark_partition_id().alias("task"), struct(*target.partition_by).alias("part")
    ).distinct()
    n_files, n_tasks, partitions = splits.agg(
        count("*"), size(collect_set("task")), collect_set("part")
    ).first()
    is_clustered = n_files <= 2 * (n_tasks + len(partitions))
    target.replace_partitions(
        df,
        covering,
        clustered=is_clustered and estimated_bytes(records) > SMALL_WRITE_BYTES,
    )
    return list({partition[0] for partition in partitions})


def backfill(
    source: str,
    target: Table,
    start: date | str,
    end: date | str,
    arrival: str = "landed_at",
    source_format: str | None = None,
) -> None:
    """Reload the dates ``start`` to ``end``, inclusive, in one job. Dates in the range with no records are cleared."""
    days = _backfill_dates(start, end)
    records, types = read_batch_source(target, [source], source_format)
    in_range = is_in_date_range(col(arrival).try_cast("timestamp"), days[0], days[-1])
    load_by_arrival(records.filter(in_range), target, arrival, days, types)


def backfill_folders(
    sources: Sequence[str],
    target: Table,
    start: date | str,
    end: date | str,
    load_id: int | None = None,
) -> None:
    """Reload the dates ``start`` to ``end``, inclusive, in one job, reading only the matching ``dt=<date>`` folders.

    Each source's format is inferred from its path. Dates with no folder are cleared. If ``load_id`` is given, it is
    stored in the ``_load_id`` column.
    """
    days = _backfill_dates(start, end)
    roots = [Location(target.spark, path) for path in sources]
    bronze_dfs = []
    if missing := [root.path for root in roots if not root.exists()]:
        raise FileNotFoundError(f"There is no folder {missing[0]}")
    for source in roots:
        if folders := {f"dt={day}" for day in days}.intersection(source.names("dt=*")):
            paths = [escape_glob((source / name).path) for name in sorted(folders)]
            records, types = read_batch_source(
                target, paths, detect_format(f"{source.path}/")
            )
            day = substring(
                path_below(source, col(SOURCE_FILE)), len("/dt=") + 1, len("yyyy-MM-dd")
            ).cast("date")
            # Register this source's columns in the table schema so that later sources use the same types.
            bronze_dfs.append(target.admit(to_bronze(records, day, types)))
    empty_df = empty_dataframe(target.spark, struct_of(**{SOURCE_FILE: StringType()}))
    df = reduce(_union_by_name, bronze_dfs or [to_bronze(empty_df, lit(days[0]))])
    df = df if load_id is None else df.withColumn("_load_id", lit(load_id))
    target.replace_partitions(df, days, clustered=True)


def _backfill_dates(start: date | str, end: date | str) -> list[date]:
    if not (days := date_range(as_date(start), as_date(end))):
        raise ValueError(f"The backfill range {start} to {end} is empty")
    return days

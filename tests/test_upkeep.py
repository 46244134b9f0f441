from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, when, xxhash64

from cupel.sources.datasets import read_table
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table
from cupel.upkeep import queries
from cupel.upkeep.clustering import write_zordered, with_file_number
from cupel.upkeep.compaction import compact
from cupel.upkeep.retention import RetentionPolicy, apply_retention
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    rows,
    inject_rewrite_failure,
)


def test_retention_cutoff_uses_calendar_years_and_days():
    assert RetentionPolicy(days=90).cutoff(date(2024, 4, 20)) == date(2024, 1, 21)
    assert RetentionPolicy(years=2).cutoff(date(2024, 2, 29)) == date(2022, 2, 28)


def test_retention_deletes_only_expired_files_and_is_idempotent(spark, lake):
    table = lake["bronze.transactions"]
    today = date(2024, 4, 20)
    cutoff = date(2024, 1, 21)
    table.append(
        frame(
            spark,
            "n int, ingestion_date date",
            [(1, date(2024, 1, 20)), (2, cutoff), (3, None)],
        )
    )
    retained_files = {name for name in list_data_files(table) if "01-20" not in name}

    assert rows(apply_retention(table, "gold", date(2099, 1, 1)), "expired_rows") == [
        (0,)
    ]
    assert rows(apply_retention(table, "bronze", today)) == [
        (today, "bronze", 1, 2, cutoff)
    ]
    assert rows(apply_retention(table, "bronze", today)) == [
        (today, "bronze", 0, 2, cutoff)
    ]
    assert list_data_files(table) == retained_files


def test_retention_requires_date_partitions(spark, lake):
    lake["silver.customers"].overwrite(spark.range(3))
    with pytest.raises(ValueError, match="not partitioned by a date"):
        apply_retention(lake["silver.customers"], "silver", date(2099, 1, 1))


def test_compaction_preserves_rows_and_skips_already_compact_partitions(spark, lake):
    table = lake["bronze.hourly_transactions"]
    schema = "n int, ingestion_date date, ingestion_hour int"
    table.append(frame(spark, schema, [(0, date(2024, 1, 1), 0)]))
    untouched_files = list_data_files(table)
    for _ in range(3):
        table.append(
            frame(
                spark,
                schema,
                [(1, date(2024, 1, 2), 5), (2, date(2024, 1, 2), 6), (3, None, None)],
            )
        )
    rows_before = rows(table.read())

    assert rows(compact(table), "ingestion_hour", "files_before", "files_after") == [
        (None, 3, 1),
        (0, 1, 1),
        (5, 3, 1),
        (6, 3, 1),
    ]
    assert rows(table.read()) == rows_before
    compacted_files = list_data_files(table)
    compact(table)
    assert untouched_files < compacted_files == list_data_files(table)


def test_plain_spark_reads_all_rows_after_interrupted_compaction_is_retried(
    spark, lake, monkeypatch
):
    table = lake["bronze.transactions"]
    for n in range(3):
        table.append(
            frame(spark, "n int, ingestion_date date", [(n, date(2024, 1, 1))])
        )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_rewrite_failure(patch, table)
        compact(table)
    assert list_data_files(table) == set()
    assert rows(compact(table), "files_after") == [(1,)]
    assert rows(spark.read.parquet(table.path), "n") == [(0,), (1,), (2,)]


def test_compaction_preserves_concurrent_streaming_append(spark, lake, monkeypatch):
    table = lake["bronze.transactions"]
    stream_table = Table(spark, table.path, table.partition_by)
    swap_in = table._swap_in
    append_futures = []

    def append_batch(batch_id):
        batch_df = frame(
            spark, "n int, ingestion_date date", [(batch_id, date(2024, 1, 1))]
        )
        stream_table.append_once(stream_table.admit_stream(batch_df), "sales", batch_id)

    def swap_in_with_concurrent_append(*args):
        append_futures.append(pool.submit(append_batch, 2))
        wait(append_futures, timeout=4)
        swap_in(*args)

    append_batch(0)
    append_batch(1)
    monkeypatch.setattr(table, "_swap_in", swap_in_with_concurrent_append)
    with ThreadPoolExecutor() as pool:
        assert rows(compact(table), "files_before", "files_after") == [(2, 1)]
    append_futures[0].result()
    assert rows(spark.read.parquet(table.path), "n") == [(0,), (1,), (2,)]


def test_compaction_splits_large_partition_into_files_near_target_size(spark, lake):
    table = lake["bronze.transactions"]
    target_bytes = 400_000
    incompressible_df = spark.range(200_000, numPartitions=40).select(
        xxhash64("id").alias("n")
    )
    table.append(
        incompressible_df.withColumn("ingestion_date", lit(date(2024, 1, 1))),
        clustered=True,
    )
    compact(table, target_bytes)
    file_sizes = [
        (Path(table.path) / name).stat().st_size for name in list_data_files(table)
    ]
    assert all(target_bytes / 2 < size < target_bytes * 1.2 for size in file_sizes)
    assert (
        table.read().select("n").exceptAll(incompressible_df).isEmpty()
        and table.read().count() == 200_000
    )


def assert_well_clustered(records):
    """Assert balanced files and effective min/max data skipping, given (file number, customer, order) rows."""
    rows_per_file = Counter(file_no for file_no, *_ in records)
    assert len(rows_per_file) >= 16
    assert max(rows_per_file.values()) <= len(records) / 4
    for column_index in (1, 2):
        values_by_file = defaultdict(set)
        for row in records:
            values_by_file[row[0]] |= {row[column_index]} - {None}
        ranges = [
            (min(values), max(values)) for values in values_by_file.values() if values
        ]
        files_scanned = [
            sum(low <= value <= high for low, high in ranges)
            for value in set().union(*values_by_file.values())
        ]
        assert mean(files_scanned) / len(rows_per_file) <= 0.45


def test_zorder_clustering_preserves_rows_and_enables_data_skipping(spark, sample_dir):
    result = queries.zorder_cluster(spark, sample_dir)
    columns = ("record_id", "customer_id", "order_id", "amount")
    assert_same_rows(
        rows(result, *columns),
        rows(read_table(spark, sample_dir, "raw_transactions"), *columns),
    )
    assert_well_clustered(rows(result, "file_no", "customer_id", "order_id"))


def test_clustering_handles_skewed_null_sparse_and_string_values(spark, lake):
    bucket = col("id") % 6
    source_df = spark.range(6_000).select(
        when(bucket < 2, 1).when(bucket < 5, xxhash64("id")).alias("customer"),
        when(bucket < 2, "hot").otherwise(md5(col("id").cast("string"))).alias("order"),
    )
    table = lake["silver.clustered"]
    report = write_zordered(materialize(source_df), table, ["customer", "order"])
    assert report.columns == [
        "file_no",
        "row_count",
        "min_customer",
        "max_customer",
        "min_order",
        "max_order",
    ]
    assert sum(count for (count,) in rows(report, "row_count")) == 6_000
    assert_well_clustered(rows(with_file_number(table), "file_no", "customer", "order"))


def test_rows_are_sorted_within_each_clustered_file(spark, lake):
    table = lake["silver.clustered"]
    write_zordered(
        materialize(spark.range(2_000).select(xxhash64("id").alias("n"))),
        table,
        ["n"],
        files=2,
    )
    values_by_file = [
        pq.ParquetFile(Path(table.path) / name).read()["n"].to_pylist()
        for name in list_data_files(table)
    ]
    assert len(values_by_file) == 2 and all(
        values == sorted(values) for values in values_by_file
    )

"""Compaction of the small files created by frequent appends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cupel.operators.joins import lookup_join
from cupel.schemas import select_fields
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table

TARGET_FILE_BYTES = 128 << 20

# Rows are assigned to files round-robin in runs of this length. Keeping adjacent rows together improves compression.
_RUN_ROWS = 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return each partition's data file count (``files``) and size (``bytes``), using only the file listing."""
    listing = table.spark.read.load(table.path, "binaryFile")
    files = listing.to(
        select_fields(table.schema(), *table.partition_by).add("length", "long")
    )
    partitions = files.groupBy(*table.partition_by)
    return partitions.agg(
        count("*").cast("int").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions that have more files than their size requires.

    All rows and columns are preserved, even if the job is interrupted and rerun; only the outdated versions of a
    versioned table are removed. A stream writing to the table can keep running; its next batch blocks until compaction
    finishes. Returns each partition's ``files_before`` and ``files_after``.
    """
    if table.format != Table.format or not table.partition_by:
        raise ValueError(f"{table.path} is not a partitioned Parquet table")
    with table.exclusive():
        table.settle()
        return _compact(table, target_bytes)


def _compact(table: Table, target_bytes: int) -> DataFrame:
    target_file_count = greatest(ceil(col("bytes") / target_bytes), lit(1))
    stats_before = materialize(
        get_partition_file_stats(table).withColumns(
            {"_files": target_file_count, "_partition": _partition_join_key(table)}
        )
    )
    fragmented_partitions = table.partitions_of(
        stats_before.filter(col("files") > col("_files"))
    )

    if fragmented_partitions:
        # Assign one task ID per output file so that large partitions are written in parallel.
        fragmented_stats = stats_before.filter(table.within(fragmented_partitions))
        last_task_id = F.sum("_files").over(Window.orderBy("_partition")) - 1
        plan = fragmented_stats.select(
            "_partition", "_files", last_task_id.alias("_last_task")
        )
        num_tasks = fragmented_stats.agg(F.sum("_files")).first()[0]

        def repartition_by_output_file(df: DataFrame) -> DataFrame:
            run_index = (
                floor(monotonically_increasing_id() / _RUN_ROWS) + spark_partition_id()
            )
            joined_df = lookup_join(
                df.withColumns(
                    {"_partition": _partition_join_key(table), "_run": run_index}
                ),
                plan,
                "_partition",
            )
            task_id = (col("_last_task") - col("_run") % col("_files")).cast("int")
            assigned_df = joined_df.withColumn("_task", task_id).drop(
                *plan.columns, "_run"
            )
            return assigned_df.repartitionById(num_tasks, "_task").drop("_task")

        table.rewrite(fragmented_partitions, repartition_by_output_file, clustered=True)

    stats_after = get_partition_file_stats(table).select(
        _partition_join_key(table).alias("_partition"),
        col("files").alias("files_after"),
    )
    joined_stats = stats_before.join(stats_after, "_partition")
    return materialize(
        joined_stats.select(
            *table.partition_by, col("files").alias("files_before"), "files_after"
        )
    )


def _partition_join_key(table: Table) -> Column:
    """Combine the partition columns into a single null-safe join key."""
    return struct(*table.partition_by)

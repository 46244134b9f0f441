"""Readers for the retail dataset, a directory with one Parquet file or subdirectory per source table."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.session import run_concurrently

# When the dataset snapshot was taken. The built-in queries use this as the current time.
SNAPSHOT_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table by name."""
    return spark.read.parquet(source_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the given order. File listing runs concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )

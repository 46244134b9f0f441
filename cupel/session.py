"""Helpers for creating and configuring a Spark session and running actions on it."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

# Results do not depend on these settings, so jobs can also run on an externally created session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Event IDs and row hashes are hex strings, which Snappy compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each micro-batch runs many small plans. Keep their generated code cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression costs several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "cupel", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or start one. Master and sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. It is based on file sizes and triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a DataFrame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block, and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

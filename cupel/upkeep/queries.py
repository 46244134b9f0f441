"""Table maintenance jobs that run on a directory of source tables. Each job works on its own copy of the data."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze.batch import load_by_arrival
from cupel.bronze.queries import raw_exports
from cupel.gold.sales import total_aggregates
from cupel.session import run_concurrently
from cupel.silver.queries import silver_rows
from cupel.sources.datasets import read_table
from cupel.sources.lake import Lake
from cupel.upkeep import clustering
from cupel.upkeep.retention import apply_retention

# Two as-of dates on which part of the dataset has expired: first in Bronze, then in Silver.
RETENTION_DAYS = (date(2024, 4, 20), date(2026, 2, 1))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three layers, apply retention as of two later dates, and return each pass's expired and kept counts."""
    lake = Lake.scratch(spark)
    layers = {
        "bronze": lake["bronze.transactions"],
        "silver": lake["silver.transactions"],
        "gold": lake["gold.daily"],
    }

    def write_silver_and_gold() -> None:
        layers["silver"].overwrite(silver_rows(spark, data_dir))
        layers["gold"].overwrite(
            layers["silver"].read().groupBy("event_date").agg(*total_aggregates())
        )

    run_concurrently(
        spark,
        write_silver_and_gold,
        partial(load_by_arrival, raw_exports(spark, data_dir), layers["bronze"]),
    )
    reports = []
    for as_of_date in RETENTION_DAYS:
        retention_jobs = [
            partial(apply_retention, table, layer, as_of_date)
            for layer, table in layers.items()
        ]
        reports += run_concurrently(spark, *retention_jobs)
    return reduce(DataFrame.union, reports)


def zorder_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the exports by customer and order, save per-file ranges, and return each row with its file number."""
    lake = Lake.scratch(spark)
    clustered_table = lake["upkeep.clustered_transactions"]
    file_ranges = clustering.write_zordered(
        read_table(spark, data_dir, "raw_transactions"),
        clustered_table,
        ["customer_id", "order_id"],
    )
    lake["upkeep.file_ranges"].overwrite(file_ranges)
    return clustering.with_file_number(clustered_table).select(
        "record_id", "customer_id", "order_id", "amount", "file_no"
    )

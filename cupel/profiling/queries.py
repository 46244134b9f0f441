"""Approximate profiling entry points that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cupel.functions.dates import utc_date
from cupel.functions.text import label, coalesce_unknown
from cupel.profiling import columns, key_filter, reach
from cupel.sources.datasets import read_table, read_tables
from cupel.sources.lake import Lake

KEY_COLUMNS = ("customer_id", "order_id", "store_id", "product_id")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the exports to help set data quality thresholds."""
    return columns.profile_columns(read_table(spark, data_dir, "raw_transactions"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that occur in at least 1% of exported rows, to reveal placeholder IDs and data skew."""
    return columns.find_hot_keys(
        read_table(spark, data_dir, "raw_transactions"), KEY_COLUMNS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per load date and channel."""
    transactions = read_table(spark, data_dir, "raw_transactions").withColumns(
        {
            "load_date": utc_date("landed_at"),
            "channel": coalesce_unknown(label("channel")),
        }
    )
    return columns.amount_quantiles(transactions, ["load_date", "channel"])


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily customer sketches per region, then use them to estimate distinct customers by day, week and month."""
    sketches = reach.daily_customer_sketches(
        *read_tables(spark, data_dir, "retail_orders", "stores")
    )
    return reach.customers_per_period(
        Lake.scratch(spark).publish("gold.customer_sketches", sketches)
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of order IDs, then list the order IDs in the exports that are definitely not in it."""
    exports, orders = read_tables(spark, data_dir, "raw_transactions", "retail_orders")
    bloom_filter = Lake.scratch(spark).publish(
        "quality.order_key_filter", key_filter.build_bloom_filter(orders, "order_id")
    )
    orphans_by_order = key_filter.find_definite_orphans(
        exports, "order_id", bloom_filter
    ).groupBy("order_id")
    return orphans_by_order.agg(
        count("*").alias("orphan_rows"), F.min("landed_at").alias("first_landed_at")
    )

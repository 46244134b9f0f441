"""Approximate distinct customer counts for any period, computed from daily sketches without rescanning orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from cupel.functions.dates import GRAINS, each_period, utc_date
from cupel.gold.dimensions import with_region
from cupel.profiling.columns import distinct_sketch


def daily_customer_sketches(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the order count and a bounded-size HyperLogLog sketch of customer IDs per day and sales region."""
    return (
        with_region(orders.dropna(subset=["order_ts", "customer_id"]), stores)
        .groupBy(utc_date("order_ts").alias("order_date"), "sales_region")
        .agg(
            count("*").alias("order_count"),
            distinct_sketch(col("customer_id")).alias("customers"),
        )
    )


def customers_per_period(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per period and sales region."""
    return (
        sketches.select("*", each_period(col("order_date"), grains))
        .groupBy("grain", "period_start", "sales_region")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )

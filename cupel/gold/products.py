"""Product reports: top products by revenue and revenue rollups over the category hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from cupel.functions.dates import period_start
from cupel.functions.money import money_sum, coalesce_zero, safe_divide
from cupel.gold.dimensions import with_region
from cupel.gold.sales import total_aggregates
from cupel.operators.graphs import find_ancestors


def top_products(
    transactions: DataFrame, stores: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` catalog products by revenue per week and sales region, with their revenue share."""
    product_sales = (
        with_region(transactions, stores)
        .groupBy(
            period_start(col("event_date"), "week").alias("week_start"),
            "sales_region",
            "product_id",
        )
        .agg(*total_aggregates())
        .join(products, "product_id")
    )
    # After aggregation, each window partition has at most one row per catalog product, regardless of sales volume.
    week_region_window = Window.partitionBy("week_start", "sales_region")
    ranked = product_sales.select(
        "week_start",
        "sales_region",
        row_number()
        .over(week_region_window.orderBy(desc("revenue"), "product_id"))
        .alias("position"),
        "product_id",
        "product_name",
        "transactions",
        "revenue",
        safe_divide(col("revenue"), F.sum("revenue").over(week_region_window)).alias(
            "revenue_share"
        ),
    )
    return ranked.filter(col("position") <= top_n)


def category_rollup(
    transactions: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each category's direct revenue and its total including descendants, without double counting cycles."""
    ancestors = find_ancestors(
        categories.select(
            col("category_id").alias("node"), col("parent_id").alias("parent")
        )
    )
    is_self = col("node") == col("ancestor")
    hierarchy_stats = ancestors.groupBy(col("node").alias("category_id")).agg(
        count_if(~is_self).cast("int").alias("depth"), bool_or(is_self).alias("in_loop")
    )

    direct_revenue = (
        transactions.groupBy("product_id")
        .agg(money_sum("amount").alias("revenue"))
        .join(products, "product_id")
        .groupBy(col("category_id").alias("node"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    closure = ancestors.filter(~is_self).union(
        categories.select("category_id", "category_id")
    )
    revenue = (
        closure.join(direct_revenue, "node")
        .groupBy(col("ancestor").alias("category_id"))
        .agg(
            F.sum(when(is_self, col("revenue"))).alias("own"),
            F.sum("revenue").alias("total"),
        )
    )
    return (
        categories.join(hierarchy_stats, "category_id", "left")
        .join(revenue, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            coalesce("depth", lit(0)).alias("depth"),
            coalesce("in_loop", lit(False)).alias("in_loop"),
            coalesce_zero("own").alias("own_revenue"),
            coalesce_zero("total").alias("total_revenue"),
        )
    )

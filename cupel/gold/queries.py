"""Entry points that build Gold tables and reports from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.bronze.flags import with_quality_flags
from cupel.bronze.messages import decode_messages
from cupel.gold import baskets, customers, order_facts, products, refunds, sales, star
from cupel.schemas import MESSAGE_ORDER
from cupel.silver.queries import silver_rows
from cupel.silver.transactions import clean_transactions
from cupel.sources.datasets import SNAPSHOT_TIME, read_table, read_tables
from cupel.sources.lake import Lake
from cupel.sources.scratch import materialize
from cupel.sources.topics import REFUNDS


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return the stored facts joined to their dimensions."""
    lake = Lake.scratch(spark)
    sources = read_tables(spark, data_dir, "customer_snapshot", "stores", "products")
    star.build_star_schema(
        materialize(
            silver_rows(spark, data_dir).drop("event_id", "event_type", "channel")
        ),
        *sources,
        lake
    )
    dimension_cols = (
        "event_date",
        "customer_id",
        "segment",
        "store_id",
        "sales_region",
        "product_id",
        "product_name",
    )
    return star.read_star_schema(lake).select(
        "record_id", *dimension_cols, "quantity", "amount"
    )


def gold_repair_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order facts using the snapshot, repair unknown customers from CDC and return the early-arriving orders."""
    orders, snapshot, changes = read_tables(
        spark, data_dir, "retail_orders", "customer_snapshot", "customer_cdc"
    )
    lake = Lake.scratch(spark)
    tables = lake["gold.fact_orders"], lake["gold.dim_order_customer"]
    order_facts.write_order_facts(orders, snapshot, *tables)
    order_facts.repair_unknown_customers(changes, *tables)
    return order_facts.get_early_arriving_orders(*tables)


def gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily, weekly and monthly metrics per customer segment."""
    metrics = sales.segment_metrics(
        silver_rows(spark, data_dir), read_table(spark, data_dir, "customer_snapshot")
    )
    return Lake.scratch(spark).publish("gold.segment_metrics", metrics)


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard totals for every combination of month, sales region and channel."""
    cube = sales.sales_cube(
        silver_rows(spark, data_dir), read_table(spark, data_dir, "stores")
    )
    return Lake.scratch(spark).publish("gold.sales_cube", cube)


def gold_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily gross and net revenue per store, attributing streamed refunds to their original sales."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        col("topic") == REFUNDS
    )
    refunds_df = materialize(
        clean_transactions(with_quality_flags(decode_messages(messages)), MESSAGE_ORDER)
    )
    sales_df = materialize(
        silver_rows(spark, data_dir).drop("event_id", "event_type", "channel")
    )
    return Lake.scratch(spark).publish(
        "gold.net_revenue", refunds.net_revenue(sales_df, refunds_df)
    )


def gold_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with its rolling 7-day total, month-to-date total and week-over-week ratio."""
    return sales.revenue_trend(sales.store_daily(silver_rows(spark, data_dir)))


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per week and sales region."""
    return products.top_products(
        silver_rows(spark, data_dir),
        *read_tables(spark, data_dir, "stores", "products")
    )


def gold_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue over the product category hierarchy."""
    catalog = read_tables(spark, data_dir, "products", "categories")
    return products.category_rollup(silver_rows(spark, data_dir), *catalog)


def gold_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with support and lift."""
    return baskets.basket_pairs(silver_rows(spark, data_dir))


def gold_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold customer table with each purchasing customer's recency, frequency, revenue and rank."""
    customer_metrics = customers.customer_value(
        silver_rows(spark, data_dir), SNAPSHOT_TIME.date()
    )
    return Lake.scratch(spark).publish("gold.customer_value", customer_metrics)


def gold_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly customer retention for cohorts defined by first-order week."""
    return customers.cohort_retention(read_table(spark, data_dir, "retail_orders"))

"""Customer value and cohort retention metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from cupel.functions.dates import period_start, utc_date
from cupel.functions.money import money_sum
from cupel.operators.ordering import rank_descending
from cupel.sources.scratch import materialize


def customer_value(transactions_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's recency, frequency, revenue and revenue rank. Ties share a rank."""
    customer_metrics_df = (
        transactions_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            datediff(lit(as_of_date), utc_date(F.max("event_time"))).alias(
                "recency_days"
            ),
            count("*").alias("transactions"),
            count_distinct("order_id").alias("order_count"),
            money_sum("amount").alias("revenue"),
        )
    )
    return rank_descending(materialize(customer_metrics_df), "revenue", "revenue_rank")


def cohort_retention(orders_df: DataFrame) -> DataFrame:
    """Compute weekly active customers, retention rate and revenue for cohorts defined by first-order week."""
    customer_weeks_df = (
        orders_df.dropna(subset=["customer_id", "order_ts"])
        .groupBy(
            "customer_id", period_start(utc_date("order_ts"), "week").alias("week")
        )
        .agg(money_sum("total_amount").alias("revenue"))
    )
    cohort_activity_df = (
        customer_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
    )
    # Every member of a cohort is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity_df.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention_rate"),
        "revenue",
    )

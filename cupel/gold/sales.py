"""Sales aggregations over Silver transactions. Counts, distinct counts and monetary amounts are all exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lit, unix_date, when

from cupel.functions.dates import GRAINS, each_period, period_start
from cupel.functions.money import money_sum, coalesce_zero, safe_divide
from cupel.functions.text import coalesce_unknown
from cupel.gold.dimensions import with_region, with_segment


def total_aggregates() -> list[Column]:
    """Return aggregate expressions for transaction count and revenue."""
    return [count("*").alias("transactions"), money_sum("amount").alias("revenue")]


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the results of ``total_aggregates``."""
    return [
        F.sum("transactions").alias("transactions"),
        money_sum("revenue").alias("revenue"),
    ]


def weighted_total_aggregates(weight: Column) -> list[Column]:
    """Return ``total_aggregates`` with each transaction scaled by ``weight``. A weight of -1 retracts it."""
    return [
        F.sum(weight).alias("transactions"),
        money_sum(weight * col("amount")).alias("revenue"),
    ]


def store_daily(transactions: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute totals per event date and store, optionally scaled by ``weight``. Null store IDs form their own group."""
    measures = (
        total_aggregates() if weight is None else weighted_total_aggregates(weight)
    )
    return transactions.groupBy("event_date", "store_id").agg(*measures)


def region_daily(daily_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up ``store_daily`` output to totals per event date and sales region."""
    return (
        with_region(daily_totals, stores)
        .groupBy("event_date", "sales_region")
        .agg(*rollup_aggregates())
    )


def segment_metrics(
    transactions: DataFrame, customers: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute totals, mean amount and distinct customers per time grain, period and customer segment."""
    customer_daily = transactions.groupBy("customer_id", "event_date").agg(
        *total_aggregates(), count("amount").alias("amounts")
    )
    # Each customer now has at most one row per day, so window partitions stay small. Counting customers only on
    # their first active day in a period makes the distinct count additive, so all grains roll up from one small table.
    previous_date = lag("event_date").over(
        Window.partitionBy("customer_id").orderBy("event_date")
    )
    daily_totals = (
        with_segment(
            customer_daily.withColumn("previous_date", previous_date), customers
        )
        .groupBy("segment", "event_date", "previous_date")
        .agg(
            *rollup_aggregates(),
            F.sum("amounts").alias("amounts"),
            count("customer_id").alias("customers"),
        )
    )
    first_seen_count = when(col("previous_date") >= col("period_start"), 0).otherwise(
        col("customers")
    )
    return (
        daily_totals.select("*", each_period(col("event_date"), grains))
        .groupBy("grain", "period_start", "segment")
        .agg(
            *rollup_aggregates(),
            safe_divide(F.sum("revenue"), F.sum("amounts")).alias("mean_amount"),
            F.sum(first_seen_count).alias("customers"),
        )
    )


def segment_daily(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute totals and distinct customers per event date and customer segment."""
    customer_daily = transactions.groupBy("customer_id", "event_date").agg(
        *total_aggregates()
    )
    grouped = with_segment(customer_daily, customers).groupBy("event_date", "segment")
    return grouped.agg(*rollup_aggregates(), count("customer_id").alias("customers"))


def sales_cube(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Cube totals and distinct orders by month, sales region and channel. Rolled-up dimensions are null.

    An exact distinct count in a cube would shuffle every order eight times. Most orders fall in a single cell and
    can be counted additively, so only orders that span multiple cells keep their ID for the distinct count.
    """
    dimension_cols = ["event_month", "sales_region", "channel"]
    enriched = with_region(transactions, stores).withColumns(
        {
            "event_month": period_start(col("event_date"), "month"),
            "channel": coalesce_unknown("channel"),
        }
    )
    order_cells = enriched.groupBy("order_id", *dimension_cols).agg(*total_aggregates())
    spanning_order_id = when(
        count("*").over(Window.partitionBy("order_id")) > 1, col("order_id")
    )
    return (
        order_cells.withColumn("spanning_order", spanning_order_id)
        .groupBy("spanning_order", *dimension_cols)
        .agg(
            *rollup_aggregates(),
            (count("order_id") - count("spanning_order")).alias("whole_orders"),
        )
        .cube(*dimension_cols)
        .agg(
            *rollup_aggregates(),
            (F.sum("whole_orders") + count_distinct("spanning_order")).alias(
                "order_count"
            ),
        )
    )


def revenue_trend(daily_totals: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and month-to-date revenue and the week-over-week ratio from ``store_daily``."""
    epoch_day = unix_date("event_date")
    store_window = Window.partitionBy("store_id").orderBy(epoch_day)
    month_window = Window.partitionBy(
        "store_id", period_start(col("event_date"), "month")
    ).orderBy(epoch_day)
    revenue_sum = F.sum("revenue")
    return daily_totals.select(
        "store_id",
        "event_date",
        "revenue",
        coalesce_zero(revenue_sum.over(store_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        coalesce_zero(revenue_sum.over(month_window)).alias("month_to_date"),
        safe_divide(
            col("revenue"), revenue_sum.over(store_window.rangeBetween(-7, -7))
        ).alias("weekly_ratio"),
    )


def diff_totals(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the groups whose totals differ between two versions of a table. A missing group is treated as 0."""
    combined = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )

    def get_measure(side: str, measure: str) -> Column:
        return when(col("side") == side, col(measure)).otherwise(0)

    compared = combined.groupBy(*keys).agg(
        *[
            F.sum(get_measure(side, "transactions")).alias(f"{side}_transactions")
            for side in ("old", "new")
        ],
        *[
            money_sum(get_measure(side, "revenue")).alias(f"{side}_revenue")
            for side in ("old", "new")
        ],
    )
    return compared.filter(
        "old_transactions <> new_transactions OR old_revenue <> new_revenue"
    )

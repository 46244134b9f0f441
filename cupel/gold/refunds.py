"""Net revenue, with each refund attributed to the date and store of the original sale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, lit, struct, when

from cupel.functions.money import money_sum, coalesce_zero
from cupel.operators.ordering import as_of_join


def net_revenue(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate Silver sales and refunds into counts, amounts and net revenue per event date and store.

    Each refund is matched to the latest sale of the same order and product at or before the refund time. Unmatched
    refunds are grouped under a null date and store. Materialize both inputs first, as they are read several times.
    """
    join_key = concat(
        col("order_id").cast("string"), lit("/"), col("product_id").cast("string")
    ).alias("item")
    sale = struct("event_time", "record_id", "event_date", "store_id").alias("sale")
    keyed_refunds = refunds.select(join_key, "event_time", "event_id", "amount")
    joined_refunds = as_of_join(
        keyed_refunds,
        sales.select(join_key, "event_time", sale),
        "item",
        "event_time",
        "sale",
        "event_id",
    )

    entries = sales.select(
        "event_date", "store_id", "amount", lit(True).alias("is_sale")
    ).union(
        joined_refunds.select("sale.event_date", "sale.store_id", "amount", lit(False))
    )
    is_sale = col("is_sale")
    daily_totals = entries.groupBy("event_date", "store_id").agg(
        count_if(is_sale).alias("sales"),
        count_if(~is_sale).alias("refunds"),
        money_sum(when(is_sale, col("amount"))).alias("gross_revenue"),
        money_sum(when(~is_sale, col("amount"))).alias("refunded_amount"),
    )
    return daily_totals.withColumn(
        "net_revenue", coalesce_zero(col("gross_revenue") - col("refunded_amount"))
    )

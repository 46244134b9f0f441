"""Reconciliation across layers, ingestion paths and source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from cupel.functions.money import money_sum, coalesce_zero
from cupel.functions.text import first_matching_condition_name
from cupel.operators.validation import passes_all_rules
from cupel.schemas import EVENT_KEY
from cupel.silver.transactions import clean_transactions, silver_rules


def reconcile_bronze(bronze: DataFrame) -> DataFrame:
    """Break down each load's Bronze row count into rejected, duplicate and Silver rows."""
    bronze_totals = bronze.groupBy("ingestion_date").agg(
        count("*").alias("bronze_rows"),
        count_if(~passes_all_rules(silver_rules(bronze.schema))).alias("rejected_rows"),
    )
    silver_totals = (
        clean_transactions(bronze, keep=["ingestion_date"])
        .groupBy("ingestion_date")
        .agg(count("*").alias("winners"), F.sum("amount").alias("amount"))
    )
    silver_rows = coalesce("winners", lit(0))
    return bronze_totals.join(silver_totals, "ingestion_date", "left").select(
        col("ingestion_date").alias("load_date"),
        "bronze_rows",
        "rejected_rows",
        (col("bronze_rows") - col("rejected_rows") - silver_rows).alias(
            "duplicate_rows"
        ),
        silver_rows.alias("silver_rows"),
        coalesce_zero("amount").alias("silver_amount"),
    )


def reconcile_batch_and_stream(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Count cleaned transactions per event date that match, differ in amount, or are batch-only or stream-only."""
    join_keys = [*EVENT_KEY]
    join_inputs = [
        df.select(*join_keys, struct("event_date", "amount").alias(name))
        for name, df in {"batch": batch, "stream": stream}.items()
    ]
    in_batch = col("batch").isNotNull()
    in_stream = col("stream").isNotNull()
    same_amount = col("batch.amount").eqNullSafe(col("stream.amount"))
    return (
        join_inputs[0]
        .join(join_inputs[1], join_keys, "full")
        .groupBy(coalesce("batch.event_date", "stream.event_date").alias("event_date"))
        .agg(
            count_if(in_batch & in_stream & same_amount).alias("matching"),
            count_if(in_batch & in_stream & ~same_amount).alias("amount_differs"),
            count_if(~in_stream).alias("batch_only"),
            count_if(~in_batch).alias("stream_only"),
        )
    )


def order_discrepancies(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders whose total differs from the amount paid, or that have no header, transactions or total."""
    payments = (
        transactions.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("transactions"), money_sum("amount").alias("paid_amount"))
    )
    headers = orders.select("order_id", "total_amount", lit(True).alias("has_header"))
    discrepancy_conditions = {
        "no_order": col("has_header").isNull(),
        "no_transactions": col("transactions").isNull(),
        "no_total": col("total_amount").isNull(),
        "amount_differs": col("paid_amount") != col("total_amount"),
    }
    compared = payments.join(headers, "order_id", "full").select(
        "order_id",
        first_matching_condition_name(discrepancy_conditions).alias("problem"),
        coalesce("transactions", lit(0)).alias("transactions"),
        coalesce_zero("paid_amount").alias("paid_amount"),
        "total_amount",
    )
    return compared.filter(col("problem").isNotNull())

"""CDC jobs that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.bronze.queries import bronze_rows
from cupel.cdc import apply, erasure, history
from cupel.silver.transactions import merge_load
from cupel.sources.datasets import read_table, read_tables
from cupel.sources.lake import Lake


def _read_snapshot_and_changes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "customer_snapshot", "customer_cdc")


def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the snapshot, then replay it to demonstrate idempotency. Returns the merged table."""
    snapshot, changes = _read_snapshot_and_changes(spark, data_dir)
    table = Lake.scratch(spark)["silver.current_customers"]
    apply.load_snapshot(
        snapshot.select("customer_id", *apply.CUSTOMER_ATTRIBUTES), table
    )
    for _ in range(2):
        apply.apply_changes(changes, table)
    return table.read().drop("bucket")


def cdc_erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' PII from Silver, then merge all exports again. Returns Silver, still anonymized."""
    lake = Lake.scratch(spark)
    bronze_df = bronze_rows(spark, data_dir)
    extra_columns = ["note", erasure.ERASED]
    silver = lake["silver.transactions"]
    registry = lake["silver.erased_customers"]
    merge_load(
        bronze_df.withColumn(erasure.ERASED, lit(False)), silver, keep=extra_columns
    )
    erasure.erase_customers(
        read_table(spark, data_dir, "customer_cdc"), silver, registry
    )
    merge_load(
        erasure.anonymize_deleted_customers(bronze_df, registry.read()),
        silver,
        keep=extra_columns,
    )
    return silver.read().select(
        "record_id", "event_id", "event_date", "amount", "customer_id", *extra_columns
    )


def cdc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer dimension, tracking changes to segment and country."""
    versions = history.build_customer_scd2(*_read_snapshot_and_changes(spark, data_dir))
    return Lake.scratch(spark).publish("gold.dim_customer_history", versions)


def cdc_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's segment and country as of the order time."""
    orders = read_table(spark, data_dir, "retail_orders")
    return history.attributes_at_order_time(
        orders, *_read_snapshot_and_changes(spark, data_dir)
    )


def cdc_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that indicate an earlier missing or inconsistent change."""
    return history.find_change_log_gaps(*_read_snapshot_and_changes(spark, data_dir))

"""Entry points that run the monitoring reports on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze.flags import with_quality_flags
from cupel.bronze.messages import decode_messages
from cupel.bronze.queries import bronze_rows
from cupel.monitoring import gauges, loads, reconciliation, scorecard, sla, topics
from cupel.schemas import MESSAGE_ORDER, TRANSACTION, select_fields
from cupel.silver.queries import silver_rows
from cupel.silver.transactions import clean_transactions
from cupel.sources.datasets import SNAPSHOT_TIME, read_table, read_tables
from cupel.sources.lake import Lake


def job_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, source files and flagged rows in each day's JSON load."""
    return loads.json_load_volume(read_table(spark, data_dir, "landing_lines"))


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each date's events exported by that day and within one, three and seven days."""
    return loads.completeness(bronze_rows(spark, data_dir))


def sla_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of the platform's four SLAs was met on each day."""
    tables = (
        "topic_messages",
        "raw_transactions",
        "retail_orders",
        "customer_snapshot",
        "job_runs",
    )
    return scorecard.daily_scorecard(
        *read_tables(spark, data_dir, *tables), SNAPSHOT_TIME
    )


def dq_alert_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each check's latest status as gauges, and export them in Prometheus text format for alerting."""
    lake = Lake.scratch(spark)
    published = lake.publish(
        "quality.gauges",
        gauges.build_check_gauges(read_table(spark, data_dir, "check_history")),
    )
    gauges.write_gauges(published, (lake.root / "exported_gauges").path)
    return published


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that finished, or are still unfinished, more than 30 minutes after they were due."""
    return sla.find_breaches(read_table(spark, data_dir, "job_runs"), SNAPSHOT_TIME)


def sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's weekly SLA attainment, failures, volume and throughput."""
    return sla.weekly_attainment(read_table(spark, data_dir, "job_runs"), SNAPSHOT_TIME)


def sla_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each SLA breach through its upstream dependencies to the first late run."""
    return sla.find_root_causes(read_table(spark, data_dir, "job_runs"), SNAPSHOT_TIME)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that were never ingested."""
    return topics.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness per topic to help choose a watermark delay."""
    return topics.lateness_profile(read_table(spark, data_dir, "topic_messages"))


def dq_schema_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily share of messages that conform to the transaction schema with the 99.9% target."""
    return topics.schema_compliance(read_table(spark, data_dir, "topic_messages"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new fields and changed types in each topic's payloads, and when they first appeared."""
    return topics.schema_drift(read_table(spark, data_dir, "topic_messages"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each load's Bronze row count into rejected, duplicate and Silver rows."""
    return reconciliation.reconcile_bronze(bronze_rows(spark, data_dir))


def reconcile_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch exports with the streaming topic by event key, summarized per event date."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        "topic = 'transactions'"
    )
    decoded = decode_messages(
        messages, select_fields(TRANSACTION, "event_id", "timestamp", "amount")
    )
    stream_transactions = clean_transactions(with_quality_flags(decoded), MESSAGE_ORDER)
    return reconciliation.reconcile_batch_and_stream(
        silver_rows(spark, data_dir), stream_transactions
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that do not reconcile with their transactions."""
    orders = read_table(spark, data_dir, "retail_orders")
    return reconciliation.order_discrepancies(silver_rows(spark, data_dir), orders)

"""Bronze jobs and row-level transformations that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.bronze import batch, flags, messages, responses
from cupel.schemas import TRANSACTION
from cupel.sources.datasets import SNAPSHOT_TIME, read_table, source_path
from cupel.sources.files import SOURCE_FILE, read_source
from cupel.sources.lake import Lake
from cupel.sources.tables import Table


def raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Parquet transaction exports, including each row's source file."""
    return read_source(
        spark, source_path(data_dir, "raw_transactions"), source_format="parquet"
    )


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exports to Bronze rows, dated by arrival time, without writing them."""
    return batch.with_ingestion_date_from_arrival(raw_exports(spark, data_dir))


def with_date_as_text(bronze: DataFrame) -> DataFrame:
    """Cast ``ingestion_date`` to a string, as it appears in partition directory names."""
    return bronze.withColumn("ingestion_date", bronze["ingestion_date"].cast("string"))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported rows as received."""
    return raw_exports(spark, data_dir).drop(SOURCE_FILE)


def flag_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each exported row has an event id."""
    return bronze_rows(spark, data_dir).select(
        "record_id", "event_id", flags.HAS_EVENT_ID
    )


def flag_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each exported row has a valid event timestamp."""
    return bronze_rows(spark, data_dir).select(
        "record_id", "timestamp", flags.HAS_TIMESTAMP
    )


def flag_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each exported row passes the amount check."""
    return bronze_rows(spark, data_dir).select(
        "record_id", "amount", flags.AMOUNT_POSITIVE
    )


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported row's hash, which identifies duplicate events across loads."""
    return bronze_rows(spark, data_dir).select(
        "record_id", "event_id", "timestamp", flags.ROW_HASH
    )


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported row's source file, ingestion timestamp and ingestion date."""
    return bronze_rows(spark, data_dir).select(
        "record_id", SOURCE_FILE, "_ingestion_ts", "ingestion_date"
    )


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payload fields of every archived message."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "topic_messages"))
    return decoded.select(*TRANSACTION.names, "kafka_ts")


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived message's event time alongside its Kafka timestamp."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "topic_messages"))
    return decoded.select(
        "topic", "partition", "offset", "timestamp", "event_time", "kafka_ts"
    )


def stream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived message's Kafka metadata and Bronze ingestion date."""
    bronze_df = messages.messages_to_bronze(
        read_table(spark, data_dir, "topic_messages")
    )
    return bronze_df.select(
        "_topic", "partition", "offset", "kafka_ts", "ingestion_date"
    )


def _load_exports(data_dir: str, bronze: Table) -> batch.LoadReport:
    source = source_path(data_dir, "raw_transactions")
    return batch.ingest_batch(
        source, bronze, SNAPSHOT_TIME.date(), source_format="parquet"
    )


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into Bronze. Returns the load report with total and flagged record counts."""
    report = _load_exports(data_dir, Lake.scratch(spark)["bronze.transactions"])
    counts = [
        lit(getattr(report, name)).cast("long").alias(name)
        for name in ("records", "flagged")
    ]
    return spark.range(1, numPartitions=1).select(
        lit(report.ingestion_date).alias("ingestion_date"), *counts
    )


def ingest_batch_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into Bronze twice to demonstrate idempotency. Returns the stored Bronze rows."""
    bronze = Lake.scratch(spark)["bronze.transactions"]
    for _ in range(2):
        _load_exports(data_dir, bronze)
    source_columns = (
        "record_id",
        "event_id",
        "timestamp",
        "amount",
        "customer_id",
        "channel",
    )
    return with_date_as_text(bronze.read()).select(
        *source_columns, *flags.FLAGS, flags.ROW_HASH, "ingestion_date"
    )


def ingest_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved REST API responses into Bronze and quarantine invalid ones. Returns one row per stored record."""
    lake = Lake.scratch(spark)
    bronze = lake["bronze.api_transactions"]
    responses.ingest_responses(
        read_table(spark, data_dir, "api_responses"),
        bronze,
        lake["quarantine.api_responses"],
    )
    return with_date_as_text(bronze.read()).select(
        "response_id",
        "position",
        "page",
        "event_id",
        "timestamp",
        "amount",
        "customer_id",
        "ingestion_date",
    )


def bronze_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union batch and streamed transactions, applying the same schema and quality checks to both."""
    streamed = read_table(spark, data_dir, "topic_messages").filter(
        "topic = 'transactions'"
    )
    return messages.union_batch_and_stream(
        bronze_rows(spark, data_dir), messages.messages_to_bronze(streamed)
    ).select(
        "route",
        "record_id",
        "event_id",
        "timestamp",
        "amount",
        "customer_id",
        "arrived_at",
        "flagged",
    )

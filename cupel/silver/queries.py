"""Silver layer jobs that run against a directory of source tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import LongType, StringType

from cupel.bronze import lines, messages, responses
from cupel.bronze.flags import flag_rules, with_quality_flags
from cupel.bronze.queries import bronze_rows
from cupel.operators.validation import filter_valid_rows, filter_invalid_rows
from cupel.schemas import MONEY, struct_of
from cupel.session import run_concurrently
from cupel.silver import customers, enforcement, repairs, routes, transactions
from cupel.sources.datasets import read_table, read_tables
from cupel.sources.lake import Lake
from cupel.sources.topics import SALES

log = logging.getLogger(__name__)

# Target Silver schema for transactions ingested from CSV.
CSV_TRANSACTION = struct_of(
    event_id=StringType(),
    timestamp=LongType(),
    amount=MONEY,
    customer_id=LongType(),
    coupon_code=StringType(),
)


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported transactions cleaned for Silver, without writing them."""
    return transactions.clean_transactions(
        with_quality_flags(read_table(spark, data_dir, "raw_transactions"))
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the exports, quarantine invalid rows, and return the stored Silver table."""
    lake = Lake.scratch(spark)
    silver = lake["silver.transactions"]
    transactions.rebuild_silver(
        bronze_rows(spark, data_dir), silver, lake["quarantine.transactions"]
    )
    return silver.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Bronze into accepted and quarantine tables. Return all rows with their destination and failed flags."""
    lake = Lake.scratch(spark)
    bronze_df = bronze_rows(spark, data_dir)
    valid_df, quarantined_df = run_concurrently(
        spark,
        partial(
            lake.publish,
            "silver.accepted_transactions",
            filter_valid_rows(bronze_df, flag_rules()),
        ),
        partial(
            lake.publish,
            "quarantine.transactions",
            filter_invalid_rows(bronze_df, flag_rules()),
        ),
    )
    record_columns = ("record_id", "event_id", "timestamp", "amount")
    empty_failed_flags = array().cast("array<string>").alias("failed_flags")
    return valid_df.select(
        *record_columns, empty_failed_flags, lit("valid").alias("destination")
    ).union(quarantined_df.select(*record_columns, "failed_flags", lit("quarantine")))


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each event, with duplicate counts and a flag for conflicting amounts."""
    return transactions.summarize_event_duplicates(bronze_rows(spark, data_dir))


def silver_enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the schema on landed CSV lines, flag failed casts, and log the compliance rate."""
    parsed_df = lines.parse_csv_fields(
        read_table(spark, data_dir, "landing_lines"), CSV_TRANSACTION.names
    )
    enforced_df = enforcement.enforce_schema(
        parsed_df, CSV_TRANSACTION, keep=["file_path", "line_no"]
    )
    published_df = Lake.scratch(spark).publish("silver.csv_transactions", enforced_df)
    log.info(
        "Share of compliant CSV rows: %s", enforcement.compliance_rate(published_df)
    )
    return published_df


def silver_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the customer snapshot and write the Silver customer table."""
    normalized_df = customers.normalize_customers(
        read_table(spark, data_dir, "customer_snapshot")
    )
    return Lake.scratch(spark).publish("silver.customers", normalized_df)


def silver_customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities and write the mapping from each account to its master account."""
    master_mapping_df = customers.resolve_identities(
        read_table(spark, data_dir, "customer_snapshot")
    )
    return Lake.scratch(spark).publish("silver.customer_masters", master_mapping_df)


def silver_repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived messages that have string-encoded numeric fields, with values repaired where possible."""
    return repairs.repair_messages(read_table(spark, data_dir, "topic_messages"))


def silver_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per sale, deduplicated across exports, messages, landed files and REST pages."""
    exports_df, messages_df, lines_df, responses_df = read_tables(
        spark,
        data_dir,
        "raw_transactions",
        "topic_messages",
        "landing_lines",
        "api_responses",
    )
    schema = struct_of(
        **dict.fromkeys(
            ("event_id", "timestamp", "amount", "customer_id"), StringType()
        )
    )

    def with_ordering(
        df: DataFrame, arrival_column: str, sequence_column: str
    ) -> DataFrame:
        return df.withColumns(
            {"arrived_at": col(arrival_column), "sequence": col(sequence_column)}
        )

    sales_df = messages_df.filter(col("topic") == SALES)
    dfs_by_route = {
        "export": with_ordering(exports_df, "landed_at", "record_id"),
        "message": with_ordering(
            messages.decode_messages(sales_df, schema), "kafka_ts", "offset"
        ),
        "json_file": with_ordering(
            lines.parse_json_fields(lines_df, schema.names), "landed_at", "line_no"
        ),
        "csv_file": with_ordering(
            lines.parse_csv_fields(lines_df, schema.names), "landed_at", "line_no"
        ),
        "rest_page": with_ordering(
            responses.extract_response_records(responses_df, schema),
            "fetched_at",
            "response_id",
        ),
    }
    return Lake.scratch(spark).publish(
        "silver.all_transactions", routes.merge_ingestion_routes(dfs_by_route)
    )

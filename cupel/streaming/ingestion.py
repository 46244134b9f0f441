"""Streaming ingestion into Bronze. Late, duplicate and malformed records are never dropped."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, length, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from cupel.bronze.batch import to_bronze
from cupel.bronze.messages import messages_to_bronze
from cupel.functions.dates import format_interval, utc_date
from cupel.functions.payloads import parse_object, with_payload
from cupel.functions.text import first_matching_condition_name
from cupel.schemas import EXTENDED_TRANSACTION, TRANSACTION, struct_of
from cupel.session import run_concurrently
from cupel.sources.files import (
    decode_json_lines,
    detect_format_column,
    with_corrupt_record,
)
from cupel.sources.lake import Lake
from cupel.sources.tables import Table
from cupel.sources.topics import TopicSource, is_heartbeat
from cupel.streaming.event_time import WATERMARK_LAG
from cupel.streaming.runs import StreamRunConfig, append_batch

# Spark ignores files much older than the newest it has seen, and copied files often keep their modification time.
_UNLIMITED_FILE_AGE = "36500d"


def ingest_topic(
    topic: str,
    source: TopicSource,
    lake: Lake,
    run: StreamRunConfig,
    schema: StructType = TRANSACTION,
    lag: timedelta = WATERMARK_LAG,
    keep_value: bool = False,
) -> StreamingQuery:
    """Append every message from a topic to the ``bronze.<topic>`` table, partitioned by event date.

    The watermark only reports event-time progress: the query is stateless, so no rows are dropped.
    ``keep_value`` also stores the raw bytes, so that malformed messages can be reprocessed later.
    """
    bronze_df = messages_to_bronze(
        source.subscribe(lake.spark, run.checkpoint, topic), schema, keep_value
    )
    return run.append(
        bronze_df.withWatermark("event_time", format_interval(lag)),
        lake[f"bronze.{topic}"],
    )


def ingest_json_files(
    source_dir: str,
    target: Table,
    run: StreamRunConfig,
    schema: StructType = EXTENDED_TRANSACTION,
    max_files: int = 10_000,
) -> StreamingQuery:
    """Watch a directory recursively and append each JSON file (detected by path) to Bronze exactly once.

    Lines that are not valid JSON objects are preserved in ``_corrupt_record``.
    """
    reader = target.spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_UNLIMITED_FILE_AGE
    )
    lines_df = reader.text(source_dir, recursiveFileLookup=True).filter(
        detect_format_column(col("_metadata.file_path")) == "json"
    )
    records_df = decode_json_lines(lines_df, with_corrupt_record(schema))
    return run.append(
        to_bronze(records_df, utc_date(current_timestamp())), target, clustered=True
    )


def route_messages(
    messages: DataFrame, accepted: Table, dead_letters: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Route valid messages to ``accepted`` and invalid ones to the dead-letter table with their raw bytes and a reason.

    ``accepted`` is partitioned by topic and batch, so each topic's directory can be read as a separate table.
    """
    metadata_cols = ["topic", "partition", "offset", "kafka_ts"]
    events_df = messages.filter(~is_heartbeat()).withColumnRenamed(
        "timestamp", "kafka_ts"
    )
    parsed_df = with_payload(events_df, "value", TRANSACTION)
    validated_df = parsed_df.withColumn("reason", _rejection_reason())
    is_invalid = col("reason").isNotNull()

    def route_batch(df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            df.sparkSession,
            partial(
                append_batch,
                df.filter(~is_invalid).select(*metadata_cols, *TRANSACTION.names),
                batch_id,
                accepted,
            ),
            partial(
                append_batch,
                df.filter(is_invalid).select(*metadata_cols, "value", "reason"),
                batch_id,
                dead_letters,
            ),
        )

    value_if_invalid = when(is_invalid, col("value")).alias("value")
    return run.each_batch(
        validated_df.select(*metadata_cols, "payload.*", value_if_invalid, "reason"),
        route_batch,
    )


def _rejection_reason() -> Column:
    payload, value = col("payload"), col("value")
    # An amount of the wrong type decodes to null. Only null amounts are reparsed, to distinguish invalid from missing.
    raw_amount = parse_object(value, struct_of(amount=StringType()))["amount"]
    return first_matching_condition_name(
        {
            "empty": value.isNull() | (length(value) == 0),
            "malformed": payload.isNull(),
            "bad_event_id": coalesce(payload["event_id"], lit("")) == "",
            "bad_timestamp": coalesce(payload["timestamp"], lit(0)) <= 0,
            "bad_amount": coalesce(payload["amount"] < 0, raw_amount.isNotNull()),
        }
    )

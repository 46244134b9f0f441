"""Convert Kafka messages to Bronze rows. These transformations support both streams and archived messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import LongType, StructType

from cupel.bronze.flags import is_flagged, with_quality_flags
from cupel.functions.conversion import columns_as, convert
from cupel.functions.dates import instant_of_millis, utc_date
from cupel.functions.payloads import with_payload
from cupel.schemas import SILVER_TRANSACTION, TRANSACTION


def decode_messages(
    messages: DataFrame, schema: StructType = TRANSACTION, time_field: str = "timestamp"
) -> DataFrame:
    """Decode each message into one row with its payload fields, ``event_time``, Kafka metadata and raw value.

    A malformed message produces a row with null fields. ``event_time`` comes from the payload's epoch milliseconds.
    """
    millis = convert(
        col("payload")[time_field], schema[time_field].dataType, LongType()
    )
    return with_payload(messages, "value", schema).select(
        "payload.*",
        col("timestamp").alias("kafka_ts"),
        instant_of_millis(millis).alias("event_time"),
        "topic",
        "partition",
        "offset",
        "value",
    )


def messages_to_bronze(
    messages: DataFrame, schema: StructType = TRANSACTION, keep_value: bool = False
) -> DataFrame:
    """Decode messages and add lineage columns. Unlike in batch loads, ``ingestion_date`` is the event date."""
    decoded = decode_messages(messages, schema).withColumnRenamed("topic", "_topic")
    bronze_df = decoded.withColumns(
        {"_ingestion_ts": current_timestamp(), "ingestion_date": utc_date("event_time")}
    )
    return bronze_df if keep_value else bronze_df.drop("value")


def union_batch_and_stream(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Union batch and streaming Bronze rows under a common schema, computing ``flagged`` the same way for both."""
    common_schema = StructType([SILVER_TRANSACTION["record_id"], *TRANSACTION])

    def normalize_source(route: str, df: DataFrame, arrival_column: str) -> DataFrame:
        return with_quality_flags(df).select(
            lit(route).alias("route"),
            *columns_as(df.schema, common_schema),
            col(arrival_column).alias("arrived_at"),
            is_flagged().alias("flagged"),
        )

    return normalize_source("batch", batch, "landed_at").union(
        normalize_source("stream", stream, "kafka_ts")
    )

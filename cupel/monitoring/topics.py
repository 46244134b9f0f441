"""Topic health reports: offset gaps, late events, schema compliance and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from cupel.bronze.messages import decode_messages
from cupel.functions.dates import MICROS_PER_MINUTE, explode_periods, utc_date
from cupel.functions.payloads import (
    is_json_integer,
    is_json_missing,
    json_type,
    json_type_for,
    with_payload,
)
from cupel.functions.text import first_matching_condition_name
from cupel.operators.windows import Lag, SplitWindow
from cupel.schemas import TRANSACTION, struct_of, select_fields

MAX_NONCOMPLIANT_RATE = 0.001
MIN_COMPLIANCE_RATE = 1 - MAX_NONCOMPLIANT_RATE
CANDIDATE_LAG_MINUTES = (1, 10, 30, 120, 360, 1440)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition. Ingestion tolerates gaps, so they are only reported here."""
    offsets = messages.select("topic", "partition", "offset", "timestamp")
    with_previous = SplitWindow(offsets, ["topic", "partition"], ["offset"]).add(
        offsets, before=Lag("offset"), before_ts=Lag("timestamp")
    )
    first_missing = col("before") + 1
    last_missing = col("offset") - 1
    return with_previous.filter(first_missing < col("offset")).select(
        "topic",
        "partition",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing"),
        "before_ts",
        col("timestamp").alias("after_ts"),
    )


def lateness_profile(
    messages: DataFrame, lag_minutes: Sequence[int] = CANDIDATE_LAG_MINUTES
) -> DataFrame:
    """For each topic and candidate watermark delay, return the share of events reaching Kafka at least that late."""
    decoded = decode_messages(messages, select_fields(TRANSACTION, "timestamp"))
    timestamped = decoded.filter("timestamp > 0 AND event_time IS NOT NULL")
    delay = explode_periods("event_time", "kafka_ts")
    late_by_lag = [
        struct(
            lit(lag).alias("lag_minutes"),
            count_if(delay >= lag * MICROS_PER_MINUTE).alias("late_messages"),
        )
        for lag in lag_minutes
    ]
    topic_stats = timestamped.groupBy("topic").agg(
        count("*").alias("messages"),
        count_if(delay < 0).alias("early_messages"),
        array(*late_by_lag).alias("lags"),
    )
    return topic_stats.select("*", inline("lags")).select(
        "topic",
        "lag_minutes",
        "messages",
        "early_messages",
        "late_messages",
        (col("late_messages") / col("messages")).alias("late_share"),
    )


def schema_compliance(
    messages: DataFrame, min_rate: float = MIN_COMPLIANCE_RATE
) -> DataFrame:
    """Return the share of messages with the required fields and expected JSON types, per topic and day."""
    fields = ("event_id", "timestamp", "amount", "customer_id")
    parsed = with_payload(
        messages, "value", struct_of(**dict.fromkeys(fields, VariantType()))
    )
    event_id, timestamp, amount, customer_id = (col("payload")[name] for name in fields)
    is_compliant = (
        (json_type(event_id) == "string")
        & is_json_integer(timestamp)
        & (is_json_missing(amount) | (json_type(amount) == "number"))
        & (is_json_missing(customer_id) | is_json_integer(customer_id))
    )
    daily_counts = parsed.groupBy(
        "topic", utc_date("timestamp").alias("arrival_date")
    ).agg(count("*").alias("messages"), count_if(is_compliant).alias("compliant"))
    rate = col("compliant") / col("messages")
    return daily_counts.withColumns(
        {"compliance_rate": rate, "meets_sla": rate > min_rate}
    )


def schema_drift(
    messages: DataFrame, expected_schema: StructType = TRANSACTION
) -> DataFrame:
    """Compare each topic's top-level fields and JSON types with ``expected_schema``, with first and last seen times."""
    parsed = with_payload(messages, "value", MapType(StringType(), VariantType()))
    fields = parsed.select(
        "topic", "timestamp", explode("payload").alias("field", "content")
    )
    observed_fields = fields.groupBy(
        "topic", "field", json_type(col("content")).alias("json_type")
    ).agg(
        count("*").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    type_map = create_map(
        *[
            lit(item)
            for field in expected_schema
            for item in (field.name, json_type_for(field.dataType))
        ]
    )
    expected_type = type_map[col("field")]
    status_conditions = {
        "new_field": expected_type.isNull(),
        "expected": col("json_type").isin(expected_type, lit("null")),
        "wrong_type": lit(True),
    }
    return observed_fields.withColumn(
        "status", first_matching_condition_name(status_conditions)
    )

"""Decode Debezium change events. These transformations support both streams and archived messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cupel.functions.payloads import with_payload
from cupel.schemas import struct_of

# Debezium operation codes: create, update, delete and snapshot read.
OPERATIONS = ("c", "u", "d", "r")


def decode_changes(
    messages: DataFrame, schema: StructType, key: str = "customer_id"
) -> DataFrame:
    """Decode each change into ``lsn``, the 64-bit key, ``op``, ``before``, ``after``, ``ts_ms`` and the raw message.

    Keys and values are JSON, with or without a schema wrapper; decimals must be encoded as numbers or strings. Kafka
    tombstones that follow deletes are dropped. Malformed messages are kept with nulls for ``change_rules`` to catch.
    """
    envelope = struct_of(
        op=StringType(),
        before=schema,
        after=schema,
        source=struct_of(lsn=LongType(), ts_ms=LongType()),
    )
    keyed = _unwrap_payload(
        messages.filter(col("value").isNotNull()),
        "key",
        struct_of(**{key: LongType()}),
        "row_key",
    )
    return _unwrap_payload(keyed, "value", envelope, "change").select(
        "change.source.lsn",
        col("row_key")[key].alias(key),
        "change.op",
        "change.before",
        "change.after",
        "change.source.ts_ms",
        *("topic", "partition", "offset", "value"),
    )


def change_rules(key: str = "customer_id") -> dict[str, Column]:
    """Return the validation rules that a decoded change must pass before it is applied."""
    return {
        "has_key": col(key).isNotNull(),
        "has_position": col("lsn").isNotNull(),
        "known_operation": col("op").isin(*OPERATIONS),
    }


def _unwrap_payload(
    messages: DataFrame, input_column: str, schema: StructType, output_column: str
) -> DataFrame:
    parsed = with_payload(
        messages, input_column, StructType([*schema, StructField("payload", schema)])
    )
    outer = col("payload")
    return parsed.withColumn(
        output_column, coalesce(outer["payload"], outer.dropFields("payload"))
    ).drop("payload")

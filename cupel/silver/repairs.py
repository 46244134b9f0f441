"""Repair messages whose numeric fields were sent as strings.

The live jobs parse strictly and read these values as null. Run this on the dead-letter queue or the message archive
to recover the values that can be parsed unambiguously.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    regexp_replace,
    size,
    unix_millis,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, VariantType

from cupel.bronze.flags import with_quality_flags
from cupel.functions.conversion import parse_number
from cupel.functions.payloads import json_type, typed_value, with_payload
from cupel.functions.text import matching_condition_names
from cupel.operators.validation import passes_all_rules
from cupel.schemas import TRANSACTION, struct_of
from cupel.silver.transactions import silver_rules

# Timestamps without a time zone and commas followed by three digits are ambiguous, so they are not repaired.
_ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
_DECIMAL_COMMA_PATTERN = r"\A(-?[0-9]+),([0-9]{1,2})\z"


def _parse_epoch_millis(text: Column) -> Column:
    iso_timestamp = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return coalesce(parse_number(text, LongType()), unix_millis(iso_timestamp))


def _parse_amount(text: Column) -> Column:
    return parse_number(
        regexp_replace(text, _DECIMAL_COMMA_PATTERN, "$1.$2"), DoubleType()
    )


def _parse_customer_id(text: Column) -> Column:
    return parse_number(regexp_replace(text, r"\AC-", ""), LongType())


_FIELD_PARSERS = {
    "timestamp": _parse_epoch_millis,
    "amount": _parse_amount,
    "customer_id": _parse_customer_id,
}


def repair_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that have string-encoded numeric fields, parsed into typed records.

    Each such field is listed in ``repaired`` or ``unreadable``. ``fit_for_silver`` marks records that are now valid.
    """
    raw_schema = struct_of(
        event_id=StringType(), **dict.fromkeys(_FIELD_PARSERS, VariantType())
    )
    raw_values = {name: col("payload")[name] for name in _FIELD_PARSERS}
    string_fields = matching_condition_names(
        {name: json_type(value) == "string" for name, value in raw_values.items()}
    )

    def parse_field(name: str) -> Column:
        repaired = when(
            array_contains("in_text", name),
            _FIELD_PARSERS[name](raw_values[name].cast("string")),
        )
        return coalesce(
            typed_value(raw_values[name], TRANSACTION[name].dataType), repaired
        ).alias(name)

    parsed_df = (
        with_payload(messages_df, "value", raw_schema)
        .withColumn("in_text", string_fields)
        .filter(size("in_text") > 0)
        .select(
            "topic",
            "partition",
            "offset",
            "payload.event_id",
            *map(parse_field, _FIELD_PARSERS),
            "in_text",
        )
    )
    null_fields = matching_condition_names(
        {name: col(name).isNull() for name in _FIELD_PARSERS}
    )
    unparseable_fields = array_intersect("in_text", null_fields)
    flagged_df = with_quality_flags(parsed_df)
    return flagged_df.select(
        *parsed_df.drop("in_text").columns,
        array_except("in_text", null_fields).alias("repaired"),
        unparseable_fields.alias("unreadable"),
        (
            (size(unparseable_fields) == 0)
            & passes_all_rules(silver_rules(flagged_df.schema))
        ).alias("fit_for_silver"),
    )

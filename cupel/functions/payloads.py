"""Strict JSON parsing shared by files, messages and API responses.

A payload is valid only if it is exactly one complete UTF-8 JSON object. A missing or mistyped field becomes null
without affecting the other fields, and a quoted number is treated as a type mismatch.
"""

import secrets
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    map_contains_key,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from cupel.schemas import struct_of

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel key, randomized so that a payload cannot spoof it.
_MARKER = f"_{secrets.token_hex(8)}"


def _parse_framed(value: Column, schema: StructType | MapType) -> Column:
    # Spark's parser ignores content after the first object and treats malformed JSON like a type mismatch. Wrap the
    # payload in an array with a sentinel, which is the second element only if exactly one valid value precedes it.
    is_map = isinstance(schema, MapType)
    element_type, marker_value = (
        (schema, "null")
        if is_map
        else (StructType([*schema]).add(_MARKER, BooleanType()), "true")
    )
    prefix = f'{{"{_MARKER}":['
    suffix = f',{{"{_MARKER}":{marker_value}}}]}}'
    framed_json = concat(
        lit(prefix), try_validate_utf8(value.cast("string")), lit(suffix)
    )
    return from_json(
        framed_json, struct_of(**{_MARKER: ArrayType(element_type)}), STRICT_JSON
    )


def _payload_if_complete(schema: StructType | MapType, frame: Column) -> Column:
    payload = get(frame[_MARKER], 0)
    marker = get(frame[_MARKER], 1)
    if isinstance(schema, MapType):
        return when(map_contains_key(marker, _MARKER), payload)
    return when(
        marker[_MARKER] & payload.isNotNull(),
        payload.dropFields(_MARKER) if schema else struct(),
    )


def parse_object(value: Column, schema: StructType | MapType) -> Column:
    """Parse a binary or string value into a struct or map, returning null unless it is one complete JSON object.

    Spark interprets this expression. When parsing every row, ``with_payload`` is faster because it supports codegen.
    """
    return get(
        transform(
            array(_parse_framed(value, schema)), partial(_payload_if_complete, schema)
        ),
        0,
    )


def with_payload(
    df: DataFrame, value_col: str, schema: StructType | MapType
) -> DataFrame:
    """Add a ``payload`` column, parsed from ``value_col`` exactly once per row.

    Uses a generator because Catalyst would inline a plain expression into every downstream filter on its fields.
    """
    framed_df = df.withColumn(
        "payload", explode(array(_parse_framed(col(value_col), schema)))
    )
    return framed_df.withColumn("payload", _payload_if_complete(schema, col("payload")))


def json_type(variant: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``; SQL null for a missing field."""
    sql_type = substring_index(schema_of_variant(variant), "<", 1)
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    type_map = create_map(
        *[lit(type_name) for pair in json_types.items() for type_name in pair]
    )
    return when(variant.isNotNull(), coalesce(type_map[sql_type], lit("number")))


def json_type_for(data_type: DataType) -> str:
    """Return the JSON type used to serialize a Spark type."""
    json_types = {
        NumericType: "number",
        BooleanType: "boolean",
        StructType: "object",
        MapType: "object",
        ArrayType: "array",
    }
    return next(
        (
            name
            for spark_type, name in json_types.items()
            if isinstance(data_type, spark_type)
        ),
        "string",
    )


def is_json_integer(variant: Column) -> Column:
    """Check whether a value is an unquoted integer that fits in 64 bits."""
    return schema_of_variant(variant).eqNullSafe("BIGINT")


def is_json_missing(variant: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return variant.isNull() | is_variant_null(variant)


def typed_value(variant: Column, target_type: DataType) -> Column:
    """Convert a variant to the target type, using the same rules that ``parse_object`` applies to fields."""
    value = try_variant_get(variant, "$", target_type.simpleString())
    if isinstance(target_type, IntegralType):
        return when(is_json_integer(variant), value)
    if isinstance(target_type, NumericType):
        return when(json_type(variant) == "number", value)
    if isinstance(target_type, StructType):
        return when(
            json_type(variant) == "object", struct(*typed_fields(variant, target_type))
        )
    return value


def typed_fields(variant: Column, schema: StructType) -> list[Column]:
    """Extract the schema's fields from a variant. All are null if the variant is not an object."""
    return [
        typed_value(
            try_variant_get(variant, f"$['{field.name}']", "variant"), field.dataType
        ).alias(field.name)
        for field in schema
    ]

"""Safe type conversions that return null for invalid input instead of failing or coercing it.

Spark's built-in casts also accept strings such as ``1d``, ``0x1p3`` and ``inf``. Only decimal notation is valid here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    from_json,
    json_object_keys,
    lit,
    struct,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cupel.functions.text import column_named

# Column holding a JSON object of the row's raw values that failed type conversion; null if none failed.
UNREADABLE = "_unreadable"

NESTED_TYPES = (StructType, ArrayType, MapType)

_INTEGER = r"\A *[+-]?[0-9]++ *\z"
_NUMBER = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def parse_number(text: Column, target_type: NumericType) -> Column:
    """Parse a string as the target numeric type, returning null if it is invalid or overflows."""
    number = text.try_cast(target_type)
    if isinstance(target_type, DecimalType):
        # Short-circuit values like 1e-999999999: they round to zero, but rescaling them as decimals would take hours.
        rounds_to_zero = F.abs(text.try_cast("double")) < 0.1 ** (target_type.scale + 1)
        number = when(rounds_to_zero, lit(0).cast(target_type)).otherwise(number)
    return when(
        text.rlike(_INTEGER if isinstance(target_type, IntegralType) else _NUMBER),
        number,
    )


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value from the source type to the target type, returning null on failure."""
    if source_type == target_type:
        return value
    if isinstance(target_type, NumericType) and not isinstance(
        source_type, NumericType
    ):
        return parse_number(value.cast("string"), target_type)
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        return when(value.try_cast(target_type) == value, value.try_cast(target_type))
    if isinstance(target_type, NESTED_TYPES) and source_type == StringType():
        return from_json(value, target_type)
    return value.try_cast(target_type)


def comparable_type(left_type: DataType, right_type: DataType) -> DataType | None:
    """Return the type to cast the string side of a comparison to, or None unless exactly one side is a string."""
    non_string_types = [
        data_type for data_type in (left_type, right_type) if data_type != StringType()
    ]
    return non_string_types[0] if len(non_string_types) == 1 else None


def column_as(schema: StructType, name: str, target_type: DataType) -> Column:
    """Convert the named column to the target type, or return a typed null if it is not in the schema."""
    if name not in schema.names:
        return lit(None).cast(target_type)
    return convert(column_named(name), schema[name].dataType, target_type)


def columns_as(source_schema: StructType, target_schema: StructType) -> list[Column]:
    """Return the select list that conforms the source schema to the target schema."""
    return [
        column_as(source_schema, field.name, field.dataType).alias(field.name)
        for field in target_schema
    ]


def column_as_text(schema: StructType, name: str) -> Column:
    """Convert the named column to a string, or return null if it is not in the schema."""
    return column_as(schema, name, StringType())


def is_present(schema: StructType, name: str) -> Column:
    """Check whether the source row had a value in the column, even one that failed conversion."""
    has_value = column_named(name).isNotNull() if name in schema.names else lit(False)
    return has_value | is_unreadable(schema, name)


def is_unreadable(schema: StructType, name: str) -> Column:
    """Check whether ``with_types`` failed to convert the row's value in the column."""
    if UNREADABLE not in schema.names:
        return lit(False)
    return coalesce(array_contains(json_object_keys(UNREADABLE), name), lit(False))


def with_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Convert the columns in ``target_schema``. Invalid values become null, with the raw string in ``_unreadable``."""
    string_cols = {field.name for field in df.schema if field.dataType == StringType()}
    parsed_fields = [
        field
        for field in target_schema
        if field.name in string_cols and field.dataType != StringType()
    ]
    raw_cols = {
        f"{UNREADABLE}_{index}": column_named(field.name)
        for index, field in enumerate(parsed_fields)
    }
    converted_df = df.withColumns(
        dict(zip(target_schema.names, columns_as(df.schema, target_schema))) | raw_cols
    )

    def get_raw_if_invalid(field: StructField, raw_col: str) -> Column:
        value = column_named(field.name)
        # A nested value may parse only partially, so round-trip it through JSON to detect data loss.
        if isinstance(field.dataType, NESTED_TYPES):
            return when(
                value.isNull()
                | ~_normalize_json(to_json(value)).eqNullSafe(
                    _normalize_json(col(raw_col))
                ),
                col(raw_col),
            )
        return when(value.isNull(), col(raw_col))

    invalid_values = [
        get_raw_if_invalid(field, raw_col).alias(field.name)
        for field, raw_col in zip(parsed_fields, raw_cols)
    ]
    unreadable_json = (
        when(coalesce(*invalid_values).isNotNull(), to_json(struct(*invalid_values)))
        if invalid_values
        else lit(None)
    )
    return converted_df.withColumn(UNREADABLE, unreadable_json.cast("string")).drop(
        *raw_cols
    )


def _normalize_json(text: Column) -> Column:
    """Return a JSON string in canonical form, with sorted keys."""
    return to_json(try_parse_json(text))

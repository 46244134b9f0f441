"""Fragments for the DuckDB statements in each package's ``sql`` module.

Those statements say in plain SQL what a query returns. The tests compare the two; no job uses them.
"""

from pyspark.sql.types import DoubleType, LongType, StructType


def utc_date(instant: str) -> str:
    """The UTC date of an instant, whatever the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({instant})) AS DATE)"


def utc_hour(instant: str) -> str:
    """The UTC hour of the day of an instant."""
    return f"CAST(hour(make_timestamp(epoch_us({instant}))) AS INT)"


def midnight(day: str) -> str:
    """The instant at which a UTC date begins."""
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


def label(text: str) -> str:
    """Text without outer spaces, in lower case, null if empty."""
    return f"nullif(lower(trim({text}, ' ')), '')"


def money_sum(amount: str) -> str:
    """An exact sum, 0 if there is nothing to add."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28, 2))"


def to_money(amount: str) -> str:
    """A plausible amount to the nearest cent of its decimal notation, else null."""
    return f"CASE WHEN {amount} BETWEEN 0 AND 1e12 THEN CAST(CAST({amount} AS VARCHAR) AS DECIMAL(18, 2)) END"


def json_object(text: str) -> str:
    """The text if it is one complete JSON object, else null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_fields(document: str, schema: StructType) -> str:
    """A select list of a JSON object's fields, in which a mistyped or quoted number is null."""
    json_types = {
        LongType(): "'BIGINT', 'UBIGINT'",
        DoubleType(): "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    columns = []
    for field in schema:
        value = f"json_extract_string({document}, '$.{field.name}')"
        if field.dataType in json_types:
            fits = f"json_type({document}, '$.{field.name}') IN ({json_types[field.dataType]})"
            value = f"CASE WHEN {fits} THEN TRY_CAST({value} AS {field.dataType.simpleString()}) END"
        columns.append(f'{value} AS "{field.name}"')
    return ", ".join(columns)

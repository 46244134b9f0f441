"""Parse landed files, stored as a table of ``file_path``, ``line_no`` and ``line``, into records of string fields.

Fields keep their raw values, so a quoted number can still be cast to a numeric type. Other columns are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    from_csv,
    get,
    lit,
    regexp_count,
    when,
)
from pyspark.sql.types import StringType, StructType

from cupel.bronze.batch import to_bronze
from cupel.functions.dates import utc_date
from cupel.functions.payloads import with_payload
from cupel.functions.text import is_not_blank
from cupel.operators.joins import lookup_join
from cupel.schemas import EXTENDED_TRANSACTION, struct_of
from cupel.sources.files import CORRUPT_RECORD, CSV_DIALECT, detect_format_column
from cupel.sources.scratch import materialize


def parse_json_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the named fields from each non-blank line of the JSON files, flagging malformed lines as ``corrupt``."""
    json_lines = lines.filter(
        (detect_format_column(col("file_path")) == "json") & is_not_blank(col("line"))
    )
    parsed = with_payload(
        json_lines, "line", struct_of(**dict.fromkeys(names, StringType()))
    )
    return parsed.select(
        *lines.drop("line").columns,
        "payload.*",
        col("payload").isNull().alias("corrupt"),
    )


def json_lines_to_bronze(
    lines: DataFrame, schema: StructType = EXTENDED_TRANSACTION
) -> DataFrame:
    """Convert JSON lines to Bronze rows cast to ``schema``, deriving ``ingestion_date`` from ``landed_at``."""
    parsed = parse_json_fields(
        lines.withColumn(CORRUPT_RECORD, col("line")), schema.names
    )
    records = parsed.withColumn(
        CORRUPT_RECORD, when(col("corrupt"), col(CORRUPT_RECORD))
    ).drop("corrupt")
    return to_bronze(records, utc_date("landed_at"), schema)


def parse_csv_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the named fields from each record of the ``.csv`` files outside JSON folders.

    Column positions come from each file's header (line 1), so column order and count may vary between files.
    """
    csv_lines = lines.filter(
        col("file_path").endswith(".csv")
        & (detect_format_column(col("file_path")) != "json")
    )
    headers = materialize(
        csv_lines.filter(col("line_no") == 1).select("file_path", "line")
    )
    max_fields = 1 + (
        headers.agg(F.max(regexp_count("line", lit(",")))).first()[0] or 0
    )
    positions = _split_csv_lines(headers, max_fields).select(
        "file_path",
        array(
            *[(array_position("fields", name) - 1).cast("int") for name in names]
        ).alias("places"),
    )

    body = lookup_join(
        csv_lines.filter((col("line_no") > 1) & is_not_blank(col("line"))),
        positions,
        "file_path",
    )
    fields = [
        get("fields", col("places")[index]).alias(name)
        for index, name in enumerate(names)
    ]
    return _split_csv_lines(body, max_fields).select(
        *lines.drop("line").columns, *fields
    )


def _split_csv_lines(lines: DataFrame, max_fields: int) -> DataFrame:
    """Add a ``fields`` array holding the first ``max_fields`` fields of each line, padded with nulls."""
    parsed = from_csv(
        "line",
        ", ".join(f"_{index} string" for index in range(max_fields)),
        CSV_DIALECT,
    )
    return lines.withColumn("parsed", explode(array(parsed))).withColumn(
        "fields", array("parsed.*")
    )

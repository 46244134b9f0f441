"""DuckDB SQL fragments for parsing the lines and fields of landing files."""

from cupel.functions.sql import json_object
from cupel.schemas import TRANSACTION

NOT_BLANK = r"regexp_matches(line, '\S')"

JSON_LINES = f"""(
    SELECT *, {json_object("line")} AS payload FROM landing_lines
    WHERE (file_path LIKE '%.json' OR file_path LIKE '%/json/%') AND {NOT_BLANK}
)"""

_BY_HEADER = ", ".join(
    f"""body.fields[list_position(header.fields, '{name}')] AS "{name}" """
    for name in (*TRANSACTION.names, "coupon_code")
)


def csv_records_sql(file_filter: str) -> str:
    """Build a subquery that parses CSV records into string columns, matched by name against each file's header."""
    return f"""(
    WITH split AS (
        SELECT file_path, line_no, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
        FROM landing_lines WHERE {file_filter} AND {NOT_BLANK}
    )
    SELECT body.file_path, body.line_no, {_BY_HEADER}
    FROM split body LEFT JOIN (SELECT * FROM split WHERE line_no = 1) header USING (file_path)
    WHERE body.line_no > 1
)"""


CSV_RECORDS = csv_records_sql(
    "file_path LIKE '%.csv' AND file_path NOT LIKE '%/json/%'"
)


def parse_integer(expr: str) -> str:
    """Build SQL that casts a string to BIGINT, or returns null if it is not a valid integer."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({expr}) AS BIGINT) END"


def parse_number(expr: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that casts a string in decimal or scientific notation to ``sql_type``, or returns null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS {sql_type}) END"

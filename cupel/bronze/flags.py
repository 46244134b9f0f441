"""Row-level data quality flags. Bronze keeps every row, and Silver filters on the flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, md5
from pyspark.sql.types import DoubleType, LongType

from cupel.functions.conversion import column_as, column_as_text, is_present

HAS_EVENT_ID = "_dq_has_event_id"
HAS_TIMESTAMP = "_dq_has_timestamp"
AMOUNT_POSITIVE = "_dq_amount_positive"
ROW_HASH = "_dq_row_hash"
FLAGS = (HAS_EVENT_ID, HAS_TIMESTAMP, AMOUNT_POSITIVE)


def with_quality_flags(
    records: DataFrame,
    id_column: str = "event_id",
    time_column: str = "timestamp",
    amount_column: str = "amount",
) -> DataFrame:
    """Add three non-null quality flags and a hash of the raw event key.

    - ``_dq_has_event_id``: the id is neither null nor empty.
    - ``_dq_has_timestamp``: the timestamp is a positive integer.
    - ``_dq_amount_positive``: the amount is missing or a non-negative number. Zero and NaN pass.

    The columns may be of any type. Non-numeric strings fail the numeric checks, and a missing column counts as null.
    """
    schema = records.schema
    event_id = column_as_text(schema, id_column)
    millis = column_as(schema, time_column, LongType())
    amount = column_as(schema, amount_column, DoubleType())
    is_non_negative = amount.isNotNull() & ((amount >= 0) | isnan(amount))
    return records.withColumns(
        {
            HAS_EVENT_ID: event_id.isNotNull() & (event_id != ""),
            HAS_TIMESTAMP: millis.isNotNull() & (millis > 0),
            AMOUNT_POSITIVE: ~is_present(schema, amount_column) | is_non_negative,
            ROW_HASH: md5(
                concat_ws("|", event_id, column_as_text(schema, time_column))
            ),
        }
    )


def flag_rules() -> dict[str, Column]:
    """Return the quality flags as validation rules for splitting valid and invalid rows."""
    return {flag: col(flag) for flag in FLAGS}


def is_flagged() -> Column:
    """Return whether a row fails any quality check."""
    return ~(col(HAS_EVENT_ID) & col(HAS_TIMESTAMP) & col(AMOUNT_POSITIVE))

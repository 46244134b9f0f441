"""Enforce a schema on loosely typed records and report cast failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, size
from pyspark.sql.types import StructType

from cupel.functions.conversion import column_as, columns_as, is_present
from cupel.functions.text import matching_condition_names


def enforce_schema(
    df: DataFrame, target_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast records to the target schema, passing through the ``keep`` columns as the leading columns.

    Missing columns and values become null and do not count as failures. A value that cannot be cast also becomes
    null, but its column is listed in ``failed_columns`` and the row is not ``compliant``.
    """
    source_schema = df.schema
    cast_failures = {
        field.name: is_present(source_schema, field.name)
        & column_as(source_schema, field.name, field.dataType).isNull()
        for field in target_schema
    }
    typed_df = df.select(
        *keep,
        *columns_as(source_schema, target_schema),
        matching_condition_names(cast_failures).alias("failed_columns")
    )
    return typed_df.withColumn("compliant", size("failed_columns") == 0)


def compliance_rate(enforced_df: DataFrame) -> float | None:
    """Return the fraction of ``enforce_schema`` output rows with no cast failures, or None if there are no rows."""
    return enforced_df.agg(avg(col("compliant").cast("int"))).first()[0]

"""Dimension tables, surrogate keys, and the ``UNKNOWN`` member for unmatched facts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StringType

from cupel.functions.text import UNKNOWN, label, coalesce_unknown
from cupel.operators.joins import lookup_join

UNKNOWN_KEY = -1


def build_dimension_members(
    source_df: DataFrame, name: str, attributes: Mapping[str, Column]
) -> DataFrame:
    """Build dimension rows with the surrogate key ``<name>_key``, the natural key ``<name>_id`` and the attributes.

    The surrogate key is a one-to-one hash of the 64-bit id, so it needs no global sequence and is stable on rebuild.
    """
    surrogate_key = xxhash64(col(f"{name}_id").cast("long")).alias(f"{name}_key")
    return source_df.select(
        surrogate_key,
        f"{name}_id",
        *[value.alias(column) for column, value in attributes.items()],
    )


def build_dimension(
    source_df: DataFrame, name: str, attributes: Mapping[str, Column]
) -> DataFrame:
    """Build the dimension rows plus the unknown member, which has a null id and ``UNKNOWN`` string attributes."""
    members_df = build_dimension_members(source_df, name, attributes)
    _, _, *attribute_fields = members_df.schema
    unknown_values = [
        lit(UNKNOWN if isinstance(field.dataType, StringType) else None)
        for field in attribute_fields
    ]
    return members_df.union(
        source_df.sparkSession.range(1, numPartitions=1).select(
            lit(UNKNOWN_KEY), lit(None), *unknown_values
        )
    )


def with_surrogate_key(
    facts_df: DataFrame, dimension_df: DataFrame, name: str
) -> DataFrame:
    """Add ``<name>_key``, defaulting to the unknown member if the fact's id is null or not in the dimension."""
    key_col = f"{name}_key"
    joined_df = lookup_join(
        facts_df, dimension_df.select(f"{name}_id", key_col), f"{name}_id"
    )
    return joined_df.withColumn(key_col, coalesce(key_col, lit(UNKNOWN_KEY)))


def with_segment(customer_totals_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add the ``segment`` label, or ``UNKNOWN``. Expects rows aggregated by customer, so the join key is not skewed."""
    segments_df = customers_df.select("customer_id", label("segment").alias("segment"))
    return customer_totals_df.join(segments_df, "customer_id", "left").withColumn(
        "segment", coalesce_unknown("segment")
    )


def with_region(facts_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Add the store's ``sales_region``, or ``UNKNOWN``."""
    regions_df = stores_df.select("store_id", "sales_region")
    return lookup_join(facts_df, regions_df, "store_id").withColumn(
        "sales_region", coalesce_unknown("sales_region")
    )

"""Single-pass column profiling: summary statistics, hot keys and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from cupel.functions.text import column_named

# 2^14 registers: a sketch of at most 16 KB with a standard error of 0.8%.
HLL_PRECISION = 14

_MERGE_BUCKETS = 256


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group rows by partition ID into a fixed number of buckets, so no single task merges every partial sketch."""
    return df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "_lane"
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row, null and blank counts, maximum string length and approximate distinct count."""

    def build_column_stats(field: StructField) -> Column:
        value = column_named(field.name)
        string_value = (
            value
            if isinstance(field.dataType, StringType)
            else lit(None).cast("string")
        )
        return struct(
            lit(field.name).alias("column_name"),
            count(value).alias("filled"),
            count_if(trim(string_value) == "").alias("blanks"),
            F.max(length(string_value)).alias("longest"),
            distinct_sketch(value).alias("sketch"),
        )

    partial_stats = _group_by_merge_bucket(df).agg(
        count("*").alias("rows"),
        array(*map(build_column_stats, df.schema)).alias("columns"),
    )
    return (
        partial_stats.select("rows", inline("columns"))
        .unionByName(_column_names(df), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - col("filled")).alias("null_count"),
            F.sum("blanks").alias("blank_count"),
            F.max("longest").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_distinct"),
        )
        .fillna(0, ["row_count", "null_count", "blank_count"])
    )


def _column_names(df: DataFrame) -> DataFrame:
    """Return one row per column name, so that an empty table still has a profile."""
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find non-null values that occur in at least a ``min_support`` fraction of rows. ``columns`` must share one type.

    There are no false negatives, and no value below half that fraction is reported. The frequent-items sketches are
    sized so that the error in ``approx_rows`` is less than ``min_support / 5`` of the total row count.
    """
    max_items_tracked = lit(round(20 / min_support))
    sketches = [
        call_function("approx_top_k_accumulate", col(name), max_items_tracked).alias(
            name
        )
        for name in columns
    ]

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), max_items_tracked)
        top_k = call_function(
            "approx_top_k_estimate", merged, lit(round(2 / min_support) + 1)
        )
        return struct(lit(name).alias("column_name"), top_k.alias("leaders"))

    partial_sketches = _group_by_merge_bucket(df).agg(
        count("*").alias("_rows"), *sketches
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches to merge.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(
            F.sum("_rows").alias("rows"),
            array(*map(estimate_top_k, columns)).alias("columns"),
        )
        .select("rows", inline("columns"))
        .select("rows", "column_name", inline("leaders"))
        .filter(
            col("item").isNotNull() & (col("count") >= 0.75 * min_support * col("rows"))
        )
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("approx_rows"),
        )
    )


def amount_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "amount",
    accuracy: int = 2_000,
) -> DataFrame:
    """Return the count, min, max and approximate p50, p95 and p99 of the finite values in each group.

    Each quantile is an observed value, with a rank error of at most ``1 / accuracy`` of the group size.
    """
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx(value_col, list(quantiles.values()), accuracy)
    return (
        df.filter(F.abs(value_col) < float("inf"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("amounts"),
            F.min(value_col).alias("min_amount"),
            F.max(value_col).alias("max_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )

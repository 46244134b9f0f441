"""Exact ranks, medians and as-of joins that never sort a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from cupel.operators.joins import lookup_join
from cupel.operators.windows import GroupSum, RunningMax, RunningSum, SplitWindow


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value. Values must be non-null numbers.

    The input is read several times, so it should be materialized.
    """
    negated = df.withColumn("_negated", -col(value_col))
    value_counts = negated.groupBy("_negated").agg(count("*").alias("_ties"))
    cumulative_counts = SplitWindow(negated, [], ["_negated"]).add(
        value_counts, _reached=RunningSum("_ties")
    )
    ranks = cumulative_counts.select(
        "_negated", (col("_reached") - col("_ties") + 1).alias(rank_col)
    )
    return lookup_join(negated, ranks, "_negated").drop("_negated")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two when the count is even.

    Spark's ``median`` holds a group's distinct values in one task's memory; this uses cumulative counts instead.
    """
    values = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    value_counts = values.groupBy(*keys, value_col).agg(count("*").alias("_ties"))
    cumulative_counts = SplitWindow(values, keys, [value_col]).add(
        value_counts, _reached=RunningSum("_ties"), _total=GroupSum("_ties")
    )
    middle_values = cumulative_counts.filter(
        col("_total").between(2 * (col("_reached") - col("_ties")), 2 * col("_reached"))
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(median_col))


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    version_col: str,
    fact_id_col: str,
) -> DataFrame:
    """Join each fact to the greatest version of its key at or before the fact's time, or null if there is none.

    Both sides must have ``key`` and ``time_col``; a null in either never matches. ``version_col`` is usually a
    struct that starts with a sequence number. Facts and versions are unioned into one timeline per key instead of
    joined pairwise, so the cost grows with the sum of their row counts rather than the product.
    """
    valid_versions = versions.filter(col(key).isNotNull() & col(time_col).isNotNull())
    latest_per_timestamp = valid_versions.groupBy(key, time_col).agg(
        F.max(version_col).alias(version_col)
    )

    def build_timeline(version_rows: DataFrame) -> DataFrame:
        tagged_facts = facts.withColumn("_is_fact", lit(True))
        return tagged_facts.unionByName(
            version_rows.withColumn("_is_fact", lit(False)), allowMissingColumns=True
        )

    window = SplitWindow(
        build_timeline(valid_versions.select(key, time_col)),
        [key],
        [time_col, "_is_fact", fact_id_col],
    )
    matched = window.add(
        build_timeline(latest_per_timestamp), _in_force=RunningMax(version_col)
    ).filter("_is_fact")
    return matched.select(*facts.columns, col("_in_force").alias(version_col))

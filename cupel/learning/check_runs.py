"""Multivariate anomaly detection for data quality runs, including runs where every individual check passes.

Each check's metric is first standardized to a z-score. A run is then represented as a vector with one element per
check, and scored by its Mahalanobis distance from the table's passing runs. For example, if null and orphan rates
normally rise together, a run scores high when only one of them does.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_sort,
    avg,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    session_window,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cupel.functions.dates import format_interval
from cupel.operators.joins import lookup_join
from cupel.quality.history import CHECK_KEY
from cupel.sources.scratch import materialize

TABLE_KEYS = ["table", "layer"]

# Session window gap used to group a table's consecutive check results into one run.
RUN_GAP = timedelta(minutes=10)

# The 99.9th percentile of the standard normal distribution, for a false positive rate of 0.1%.
_ANOMALY_Z_SCORE = 3.09

# Shrinkage prior, as a number of runs with independent metrics. Avoids spurious correlations in a short history.
_PRIOR_RUNS = 5

# Minimum standard deviation, so that a previously constant metric scores high when it changes.
_MIN_SPREAD = 1e-6


def run_metrics(history: DataFrame) -> DataFrame:
    """Return one row per run, with the standardized ``metrics`` by check name and whether all its checks passed."""
    check_type = substring_index("check_name", ":", 1)
    metric = col("metric_value")
    # Stabilize the variance: volumes vary multiplicatively, and the variance of a small rate grows with its mean.
    is_rate = check_type.isin("null_rate", "referential_integrity", "unique", "rule")
    stabilized = (
        when(check_type == "volume_check", log1p(metric))
        .when(is_rate, sqrt(metric))
        .otherwise(metric)
    )
    value = when(F.abs(stabilized) < float("inf"), stabilized).alias("value")
    results = materialize(
        history.distinct().select(*CHECK_KEY, "run_ts", "passed", value)
    )
    results = results.withColumn("check", struct(*CHECK_KEY))
    baseline = materialize(
        results.filter("passed")
        .groupBy("check")
        .agg(avg("value").alias("mean"), F.stddev("value").alias("spread"))
    )
    deviation = col("value") - col("mean")
    stddev = col("spread")
    z_score = when(
        greatest(stddev, F.abs(deviation)) > _MIN_SPREAD,
        deviation / (stddev + _MIN_SPREAD),
    )

    # Pre-aggregate to limit skew: even the most frequent check sends at most one row per minute to a task.
    minute = concat(substring("run_ts", 1, 16), lit(":00Z")).try_cast("timestamp")
    minute_metrics = (
        lookup_join(results, baseline, "check")
        .groupBy(*CHECK_KEY, minute.alias("minute"))
        .agg(
            F.min("run_ts").alias("run_ts"),
            count("*").alias("checks"),
            bool_and("passed").alias("within_limits"),
            avg(z_score).alias("standard"),
        )
    )
    # If a check repeats within a run, keep the result with the largest absolute z-score.
    reading = when(
        col("standard").isNotNull(), struct(F.abs("standard"), "check_name", "standard")
    )
    runs = minute_metrics.groupBy(
        *TABLE_KEYS, session_window("minute", format_interval(RUN_GAP))
    ).agg(
        F.min("run_ts").alias("run_ts"),
        F.sum("checks").alias("checks"),
        bool_and("within_limits").alias("within_limits"),
        sort_array(collect_list(reading), asc=False).alias("readings"),
    )
    names = col("readings.check_name")
    values = col("readings.standard")
    entries = transform(
        array_distinct(names),
        lambda key: struct(key, values[array_position(names, key) - 1]),
    )
    return runs.withColumn("metrics", map_from_entries(entries)).drop(
        "session_window", "readings"
    )


def fit_covariances(runs: DataFrame) -> DataFrame:
    """Return each table's check ``names`` and the Cholesky ``factor`` (as rows) of their correlation in passing runs."""
    pairs = runs.select(
        *TABLE_KEYS, "within_limits", "metrics", explode("metrics").alias("row", "x")
    )
    pairs = pairs.select("*", explode("metrics").alias("column", "y")).groupBy(
        *TABLE_KEYS, "row", "column"
    )
    product_sums = pairs.agg(
        F.sum(when(col("within_limits"), col("x") * col("y"))).alias("product")
    )
    matrix_rows = product_sums.groupBy(*TABLE_KEYS, "row").agg(
        _collect_map("column", "product").alias("cells")
    )
    model = matrix_rows.groupBy(*TABLE_KEYS).agg(
        _collect_map("row", "cells").alias("sums")
    )

    def cross_moment(check_a: Column, check_b: Column) -> Column:
        return zeroifnull(col("sums")[check_a][check_b]) + when(
            check_a == check_b, _PRIOR_RUNS
        ).otherwise(0)

    def append_cholesky_row(factor: Column, name: Column) -> Column:
        def correlation(other: Column) -> Column:
            return cross_moment(name, other) / sqrt(
                cross_moment(name, name) * cross_moment(other, other)
            )

        def append_diagonal(row: Column) -> Column:
            return array_append(row, sqrt(1 - _dot(row, row)))

        return concat(
            factor,
            transform(
                array(_whitened_residuals(factor, transform("names", correlation))),
                append_diagonal,
            ),
        )

    model = model.withColumn("names", array_sort(map_keys("sums")))
    factor = aggregate(
        "names", array().cast("array<array<double>>"), append_cholesky_row
    )
    return model.select(*TABLE_KEYS, "names", factor.alias("factor"))


def score_runs(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Return each run's ``score``, its ``anomalous`` flag and the check that contributed most to the score."""
    values = transform("names", lambda name: col("metrics")[name])
    scored = runs.join(model, TABLE_KEYS, "left").withColumn(
        "surprises", _whitened_residuals(col("factor"), values)
    )
    score = sqrt(zeroifnull(_dot(col("surprises"), col("surprises"))))
    # Wilson-Hilferty approximation of the chi-squared quantile, with one degree of freedom per metric.
    dof = greatest(size("metrics"), lit(1))
    threshold = sqrt(
        dof * (1 - 2 / (9 * dof) + _ANOMALY_Z_SCORE * sqrt(2 / (9 * dof))) ** 3
    )
    contributions = zip_with(
        "surprises",
        "names",
        lambda value, name: struct(F.abs(value), name.alias("name")),
    )
    return scored.select(
        *TABLE_KEYS,
        "run_ts",
        "checks",
        "within_limits",
        score.alias("score"),
        (score > threshold).alias("anomalous"),
        when(score > 0, array_max(contributions)["name"]).alias("most_unusual"),
    )


def _whitened_residuals(factor: Column, values: Column) -> Column:
    """Whiten ``values`` by forward substitution with the Cholesky ``factor``. Missing values get a residual of 0."""

    def append_residual(residuals: Column, row: Column) -> Column:
        index = size(residuals)
        return array_append(
            residuals, zeroifnull((values[index] - _dot(residuals, row)) / row[index])
        )

    return aggregate(factor, array().cast("array<double>"), append_residual)


def _dot(shorter: Column, longer: Column) -> Column:
    products = transform(shorter, lambda value, index: value * longer[index])
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _collect_map(key: str, value: str) -> Column:
    return map_from_entries(collect_list(struct(key, value)))

"""Run duration prediction at start time, for early warning of SLA breaches.

Each job gets a log-log linear regression of duration on input size. Its slope is shrunk towards the pooled slope of
all jobs, so the estimate stays stable for jobs with few runs or constant input sizes. The model is a table with one
row per job, plus a fallback row with a null job for jobs that have no history.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    when,
)

from cupel.functions.dates import MICROS_PER_MINUTE, explode_periods
from cupel.monitoring.sla import MAX_DELAY, run_duration_seconds
from cupel.operators.joins import lookup_join

# Shrinkage weight of the pooled slope, expressed as an equivalent sum of squared deviations of log input size.
_SHARED_SLOPE_WEIGHT = 0.5
_DEFAULT_DURATION_SECONDS = 60.0
_SECONDS_RANGE = (1e-6, 1e9)


def timed_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs with a known input size, adding ``actual_seconds``."""
    return runs.withColumn("actual_seconds", run_duration_seconds()).dropna(
        subset="actual_seconds"
    )


def _log_size() -> Column:
    return log1p(greatest("input_bytes", lit(0)))


def fit_durations(runs: DataFrame) -> DataFrame:
    """Fit the duration model to the output of ``timed_runs``."""
    log_size = _log_size()
    log_seconds = log("actual_seconds")
    regression_aggs = [
        coalesce(avg(log_size), lit(0.0)).alias("log_size"),
        coalesce(avg(log_seconds), log(lit(_DEFAULT_DURATION_SECONDS))).alias(
            "log_seconds"
        ),
        coalesce(regr_sxx(log_seconds, log_size), lit(0.0)).alias("sxx"),
        coalesce(regr_sxy(log_seconds, log_size), lit(0.0)).alias("sxy"),
    ]
    job_stats = runs.groupBy("job").agg(*regression_aggs)
    pooled_slope = (
        job_stats.agg(F.sum("sxy") / (F.sum("sxx") + _SHARED_SLOPE_WEIGHT)).first()[0]
        or 0.0
    )
    slope = (col("sxy") + _SHARED_SLOPE_WEIGHT * pooled_slope) / (
        col("sxx") + _SHARED_SLOPE_WEIGHT
    )
    stats_with_fallback = job_stats.unionByName(
        runs.agg(*regression_aggs), allowMissingColumns=True
    )
    return stats_with_fallback.select(
        "job", "log_size", "log_seconds", slope.alias("slope")
    )


def predict_durations(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add a positive, finite ``predicted_seconds`` column based only on each run's job and input size.

    A missing input size is imputed with the job's mean log size.
    """
    fallback = model.filter(col("job").isNull()).first()
    mean_log_size, mean_log_seconds, slope = (
        coalesce(name, lit(fallback[name]))
        for name in ("log_size", "log_seconds", "slope")
    )
    min_seconds, max_seconds = map(lit, _SECONDS_RANGE)
    centered_log_size = when(
        col("input_bytes").isNotNull(), _log_size() - mean_log_size
    ).otherwise(0)
    predicted = least(
        greatest(exp(mean_log_seconds + slope * centered_log_size), min_seconds),
        max_seconds,
    )
    return lookup_join(runs, model, "job").select(
        *runs.columns, predicted.alias("predicted_seconds")
    )


def predict_sla_breaches(
    runs: DataFrame, model: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the started runs with ``predicted_delay_minutes`` and an ``at_risk`` flag for predicted SLA breaches."""
    predictions = predict_durations(runs.dropna(subset="started_ts"), model)
    delay = (
        explode_periods("due_ts", "started_ts") / MICROS_PER_MINUTE
        + col("predicted_seconds") / 60
    )
    return predictions.withColumns(
        {
            "predicted_delay_minutes": delay,
            "at_risk": delay > max_delay.total_seconds() / 60,
        }
    )


def prediction_error(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean and approximate median absolute error, in seconds."""
    error = F.abs(col("predicted_seconds") - col("actual_seconds"))
    return (
        predictions.agg(
            avg(error).alias("mean"), percentile_approx(error, 0.5).alias("median")
        )
        .first()
        .asDict()
    )

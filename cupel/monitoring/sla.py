"""SLA monitoring for scheduled runs: breaches, attainment and upstream root causes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cupel.functions.dates import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    as_utc,
    to_micros,
    explode_periods,
    period_start,
    utc_date,
)
from cupel.operators.graphs import find_roots
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import exact_median

MAX_DELAY = timedelta(minutes=30)


def _delay_micros(as_of: datetime) -> Column:
    """Return the microseconds from a run's due time to its finish time, or to ``as_of`` if it is unfinished."""
    return explode_periods("due_ts", coalesce("finished_ts", lit(as_utc(as_of))))


def run_duration_seconds() -> Column:
    """Return the duration in seconds, if positive, of a successful run with a known input size; otherwise null."""
    duration_micros = explode_periods("started_ts", "finished_ts")
    is_measurable = (
        (col("status") == "success")
        & col("input_bytes").isNotNull()
        & (duration_micros > 0)
    )
    return when(is_measurable, duration_micros / MICROS_PER_SECOND)


def is_breach(as_of: datetime, max_delay: timedelta = MAX_DELAY) -> Column:
    """Check whether a run finished, or is still unfinished, more than ``max_delay`` after it was due."""
    return _delay_micros(as_of) > to_micros(max_delay)


def find_breaches(
    runs: DataFrame, as_of: datetime, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the runs that breached the SLA, with their delay in minutes."""
    return runs.filter(is_breach(as_of, max_delay)).select(
        "run_id",
        "job",
        "due_ts",
        "status",
        (_delay_micros(as_of) / MICROS_PER_MINUTE).alias("delay_minutes"),
        col("finished_ts").isNull().alias("still_open"),
    )


def weekly_attainment(
    runs: DataFrame, as_of: datetime, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Compute the on-time rate, failures, volume, median duration and throughput per job and week due."""
    group_keys = ["job", "week_start"]
    runs = runs.withColumns(
        {
            "week_start": period_start(utc_date("due_ts"), "week"),
            "seconds": run_duration_seconds(),
        }
    )
    run_count = count("*")
    breach_count = count_if(is_breach(as_of, max_delay))
    measured_bytes = F.sum(
        when(col("seconds").isNotNull(), col("input_bytes").cast("double"))
    )
    weekly_stats = runs.groupBy(*group_keys).agg(
        run_count.alias("runs"),
        breach_count.alias("breaches"),
        count_if(col("status") == "failed").alias("failed_runs"),
        ((run_count - breach_count) / run_count).alias("attainment"),
        coalesce(F.sum("rows_written"), lit(0)).alias("rows_written"),
        (measured_bytes / 1e6 / F.sum("seconds")).alias("mb_per_second"),
    )
    with_median = weekly_stats.join(
        exact_median(runs, group_keys, "seconds", "median_seconds"), group_keys, "left"
    )
    return with_median.select(
        *weekly_stats.drop("mb_per_second").columns, "median_seconds", "mb_per_second"
    )


def find_root_causes(
    runs: DataFrame, as_of: datetime, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Trace each breach to the first late run in its dependency chain, and count the breaches that run caused.

    The root columns are null when late runs form a dependency cycle.
    """
    late_runs = runs.filter(is_breach(as_of, max_delay))
    roots = find_roots(
        late_runs.select(
            col("run_id").alias("node"), col("upstream_run_id").alias("parent")
        )
    )
    jobs = late_runs.select("run_id", "job")
    causes = (
        roots.groupBy("root")
        .agg(count("*").alias("affected_runs"))
        .join(jobs.toDF("root", "root_job"), "root")
    )
    traced = (
        lookup_join(roots, causes, "root")
        .withColumnRenamed("node", "run_id")
        .join(jobs, "run_id")
    )
    return traced.select(
        "run_id",
        "job",
        col("root").alias("root_run_id"),
        "root_job",
        col("hops").cast("int"),
        "affected_runs",
    )

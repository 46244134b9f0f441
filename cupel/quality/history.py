"""Reports over saved check results. ``run_ts`` is an ISO-8601 string, so it sorts chronologically."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lag,
    max_by,
    sort_array,
    substring,
    when,
)

from cupel.operators.windows import Lead, RunningMax, SplitWindow
from cupel.quality.results import is_blocking, summarize_by

CHECK_KEY = ("table", "layer", "check_name")


def _deduplicate_with_run_day(history: DataFrame) -> DataFrame:
    """Deduplicate the results, so a run saved twice counts once, and add ``run_day``."""
    return history.distinct().withColumn("run_day", substring("run_ts", 1, 10))


def daily_summary(history: DataFrame) -> DataFrame:
    """Return result totals and critical failure details per table, layer and day."""
    return summarize_by(
        _deduplicate_with_run_day(history), ["table", "layer", "run_day"]
    )


def current_gate_status(history: DataFrame) -> DataFrame:
    """Return whether each table is blocked and by which checks, using only each check's latest results."""
    last_blocking_ts = F.max(when(is_blocking(), col("run_ts")))
    check_status = history.groupBy(*CHECK_KEY).agg(
        last_blocking_ts.eqNullSafe(F.max("run_ts")).alias("blocks")
    )
    return check_status.groupBy("table", "layer").agg(
        count("*").alias("checks"),
        sort_array(collect_list(when(col("blocks"), col("check_name")))).alias(
            "blocking_checks"
        ),
        bool_or("blocks").alias("blocked"),
    )


def daily_trend(history: DataFrame) -> DataFrame:
    """Return each check's daily pass rate, critical failure count, maximum finite metric and previous pass rate."""
    metric = col("metric_value")
    daily_stats = (
        _deduplicate_with_run_day(history)
        .groupBy(*CHECK_KEY, "run_day")
        .agg(
            count("*").alias("results"),
            (count_if("passed") / count("*")).alias("pass_rate"),
            count_if(is_blocking()).alias("critical_failures"),
            F.max(when(F.abs(metric) < float("inf"), metric)).alias("max_metric"),
        )
    )
    return daily_stats.withColumn(
        "previous_pass_rate",
        lag("pass_rate").over(Window.partitionBy(*CHECK_KEY).orderBy("run_day")),
    )


def find_incidents(history: DataFrame) -> DataFrame:
    """Group each check's consecutive failures into one incident row, so it alerts once instead of on every run.

    ``resolved_ts`` is the timestamp of the next passing run, or null while the incident is open.
    """
    check_runs = history.groupBy(*CHECK_KEY, "run_ts").agg(
        bool_and("passed").alias("passed"), bool_or(is_blocking()).alias("critical")
    )
    # Gaps and islands: failures that follow the same passing run belong to the same incident.
    windowed_runs = SplitWindow(history, CHECK_KEY, ["run_ts"]).add(
        check_runs,
        last_pass=RunningMax(when(col("passed"), col("run_ts"))),
        next_ts=Lead("run_ts"),
    )
    failures_by_incident = windowed_runs.filter(~col("passed")).groupBy(
        *CHECK_KEY, "last_pass"
    )
    return failures_by_incident.agg(
        F.min("run_ts").alias("opened_ts"),
        F.max("run_ts").alias("last_failed_ts"),
        count("*").alias("failures"),
        max_by("next_ts", "run_ts").alias("resolved_ts"),
        bool_or("critical").alias("critical"),
    ).drop("last_pass")

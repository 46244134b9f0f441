"""Save and summarize check results, and determine whether they block promotion."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from cupel.operators.merges import null_safe_filter_join
from cupel.quality.checks import CRITICAL
from cupel.sources.tables import Table

RESULT_COLUMNS = (
    "check_name",
    "table",
    "layer",
    "passed",
    "severity",
    "metric_value",
    "threshold",
    "details",
    "run_ts",
)


@dataclass(frozen=True)
class RunSummary:
    """Summary metrics for one run."""

    total_checks: int
    passed: int
    failed: int
    critical_failures: int
    pass_rate: float
    critical_failure_details: list[str]

    @property
    def blocks_promotion(self) -> bool:
        """Whether a critical failure blocks promotion to the next layer."""
        return self.critical_failures > 0


def is_blocking() -> Column:
    """Return a predicate matching critical failures, which block promotion."""
    return ~col("passed") & (col("severity") == CRITICAL)


def save_results(
    results: DataFrame,
    history_table: Table,
    run_id: str | None = None,
    scope: str | None = None,
) -> DataFrame:
    """Write a run's results to a table partitioned by ``run_id``, and return the stored rows.

    Evaluating the quality gate on the returned rows keeps it consistent with the history. Reusing a ``run_id``
    overwrites only that run's partition. ``scope`` names the column by which the checks were grouped.
    """
    run_id = run_id or uuid.uuid4().hex
    scope_col = col(scope) if scope else lit(None)
    run_df = results.select(
        *RESULT_COLUMNS,
        scope_col.cast("string").alias("scope"),
        lit(run_id).alias("run_id")
    )
    history_table.replace_partitions(run_df, [run_id], clustered=True)
    return history_table.read([run_id])


def write_alerts(saved_results: DataFrame, alerts_table: Table) -> None:
    """Append one alert per failed check of a saved run, unless one already exists for that check and scope."""
    failed_df = alerts_table.admit(saved_results.filter(~col("passed")).drop("passed"))
    alerts_table.append(
        null_safe_filter_join(
            failed_df,
            alerts_table.read(),
            ["table", "layer", "check_name", "scope"],
            "left_anti",
        )
    )


def summarize_by(results: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``RunSummary`` fields for each group. Details are collected only for critical failures."""
    total, passed = count("*"), count_if("passed")
    failures = sort_array(
        collect_list(when(is_blocking(), struct("run_ts", "check_name", "details")))
    )
    return results.groupBy(*group_cols).agg(
        total.alias("total_checks"),
        passed.alias("passed"),
        (total - passed).alias("failed"),
        count_if(is_blocking()).alias("critical_failures"),
        (passed / greatest(total, lit(1))).alias("pass_rate"),
        failures["details"].alias("critical_failure_details"),
    )


def summarize(results: DataFrame) -> RunSummary:
    """Summarize one run's results. An empty run has a pass rate of 0 and does not block promotion."""
    return RunSummary(**summarize_by(results, []).first().asDict())

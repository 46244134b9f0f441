"""Run data quality checks in a shared scan. Each key check after the first needs its own scan of its key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline_outer, lit, struct

from cupel.functions.dates import as_utc
from cupel.operators.series import fill_missing_days
from cupel.quality.checks import (
    BaselineCheck,
    Check,
    KeyCheck,
    CheckContext,
    SchemaCheck,
)


@dataclass(frozen=True)
class CheckSuite:
    """The data quality checks for one table.

    Every run method returns a lazy DataFrame with one row per check: ``check_name``, ``table``, ``layer``, ``passed``,
    ``severity``, ``metric_value``, ``threshold``, ``details`` and ``run_ts``. ``as_of`` is the evaluation time and
    defaults to now.
    """

    table: str
    layer: str
    checks: Sequence[Check]

    def __post_init__(self) -> None:
        if not self.checks:
            raise ValueError(f"The suite for {self.layer}.{self.table} has no checks")

    @property
    def lookback_days(self) -> int:
        """The number of days of history required before a checked date."""
        return max(
            (
                check.lookback_days
                for check in self.checks
                if isinstance(check, BaselineCheck)
            ),
            default=0,
        )

    def run(self, df: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Run the checks on the entire DataFrame."""
        return self._run(df, [], lambda metrics_df: metrics_df, as_of)

    def run_by(
        self,
        df: DataFrame,
        group_col: str,
        expected_groups: DataFrame | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Run the checks separately for each value of ``group_col``.

        If ``expected_groups`` is given, check exactly those groups, treating any without rows as empty tables.
        """
        if expected_groups is None:
            return self._run(df, [group_col], lambda metrics_df: metrics_df, as_of)
        return self._run(
            df,
            [group_col],
            lambda metrics_df: expected_groups.select(group_col).join(
                metrics_df, group_col, "left"
            ),
            as_of,
        )

    def run_daily(
        self, df: DataFrame, date_col: str, as_of: datetime | None = None
    ) -> DataFrame:
        """Run the checks for each day in the data's date range, treating missing days as empty."""
        return self._run(
            df,
            [date_col],
            lambda metrics_df: fill_missing_days(metrics_df, date_col),
            as_of,
        )

    def _run(
        self,
        df: DataFrame,
        group_cols: list[str],
        fill_groups: Callable[[DataFrame], DataFrame],
        as_of: datetime | None,
    ) -> DataFrame:
        run_ts = as_utc(as_of or datetime.now(UTC))
        row_count = coalesce("_rows", lit(0))
        results = []
        for checks in _group_checks_into_scans(self.checks):
            outcomes = [
                self._result(
                    check,
                    CheckContext(
                        row_count,
                        col(_value_column_name(index)),
                        df.schema,
                        run_ts,
                        group_cols,
                    ),
                )
                for index, check in enumerate(checks)
            ]
            evaluated_df = fill_groups(
                _compute_metrics(df, checks, group_cols)
            ).withColumn("_results", array(*outcomes))
            results.append(evaluated_df.select(*group_cols, inline_outer("_results")))
        return reduce(DataFrame.union, results)

    def _result(self, check: Check, context: CheckContext) -> Column:
        outcome = check.assess(context)
        return struct(
            lit(check.name).alias("check_name"),
            lit(self.table).alias("table"),
            lit(self.layer).alias("layer"),
            outcome.passed.alias("passed"),
            lit(check.severity).alias("severity"),
            outcome.metric.cast("double").alias("metric_value"),
            lit(float(check.threshold)).alias("threshold"),
            outcome.details.alias("details"),
            lit(f"{context.as_of:%Y-%m-%dT%H:%M:%S.%f}").alias("run_ts"),
        )


def _value_column_name(index: int) -> str:
    return f"_value_{index}"


def _group_checks_into_scans(checks: Sequence[Check]) -> list[list[Check]]:
    """Group checks into scans, each with at most one key check, listed first and never with baseline checks."""
    key_checks = [check for check in checks if isinstance(check, KeyCheck)]
    baseline_checks = [
        check for check in checks if key_checks and isinstance(check, BaselineCheck)
    ]
    other_checks = [
        check
        for check in checks
        if not isinstance(check, KeyCheck) and check not in baseline_checks
    ]
    return [
        scan
        for scan in (
            [*key_checks[:1], *other_checks],
            *[[check] for check in key_checks[1:]],
            baseline_checks,
        )
        if scan
    ]


def _compute_metrics(
    df: DataFrame, checks: list[Check], group_cols: list[str]
) -> DataFrame:
    """Return one row per group, with its row count and each check's metric."""
    if not group_cols and all(isinstance(check, SchemaCheck) for check in checks):
        df = df.limit(0)
    metrics = [
        check.measure(df.schema).alias(_value_column_name(index))
        for index, check in enumerate(checks)
    ]
    first_check, *other_checks = checks
    if not isinstance(first_check, KeyCheck):
        return df.groupBy(*group_cols).agg(count("*").alias("_rows"), *metrics)

    per_key_df = df.groupBy(*group_cols, first_check.key().alias("_key")).agg(
        count("*").alias("_rows"), *metrics
    )
    merged_metrics = [
        check.merge(col(_value_column_name(index))).alias(_value_column_name(index))
        for index, check in enumerate(other_checks, 1)
    ]
    grouped = first_check.with_faults(per_key_df).groupBy(*group_cols)
    return grouped.agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_faulty").alias(_value_column_name(0)),
        *merged_metrics,
    )

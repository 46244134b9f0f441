"""Quality gates between layers. Each day is promoted only if none of its critical checks fails."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    when,
)

from cupel.functions.dates import as_date, utc_date
from cupel.functions.money import money_sum
from cupel.operators.validation import filter_valid_rows, filter_invalid_rows
from cupel.quality.checks import (
    WARNING,
    ComplianceCheck,
    NullRateCheck,
    ReferentialCheck,
    VolumeCheck,
    conforms_to_schema,
)
from cupel.quality.results import is_blocking, write_alerts, save_results
from cupel.quality.runner import CheckSuite
from cupel.session import run_concurrently
from cupel.silver.transactions import EXPORT_ORDER, merge_load, silver_rules
from cupel.sources.tables import Table


def daily_promotion_status(results: DataFrame, date_col: str) -> DataFrame:
    """Summarize a run's saved results by day: failure counts by severity, failed checks and a ``promoted`` flag."""
    return results.groupBy(col("scope").cast("date").alias(date_col)).agg(
        count_if(is_blocking()).cast("int").alias("critical_failures"),
        count_if(~col("passed") & (col("severity") == WARNING))
        .cast("int")
        .alias("warnings"),
        (~bool_or(is_blocking())).alias("promoted"),
        sort_array(collect_list(when(~col("passed"), col("check_name")))).alias(
            "failed_checks"
        ),
    )


def get_promotable_dates(results: DataFrame) -> list[date]:
    """Return the dates with no blocking failures in a run's saved daily results."""
    return [
        row["day"]
        for row in daily_promotion_status(results, "day").filter("promoted").collect()
    ]


@dataclass(frozen=True)
class QualityGate:
    """A check suite evaluated per day, with tables for its results and alerts. Each ``run_id`` is saved only once."""

    suite: CheckSuite
    history: Table
    alerts: Table | None = None
    run_id: str | None = None
    as_of: datetime | None = None

    def check(self, df: DataFrame, date_col: str) -> DataFrame:
        """Run the suite for each date in ``df`` and return the saved results."""
        return self._save(self.suite.run_by(df, date_col, as_of=self.as_of), date_col)

    def check_stored(self, table: Table, dates: Iterable[date | str]) -> DataFrame:
        """Like ``check``, for the given dates of a table. Reads only those dates and their lookback windows."""
        date_col, dates = table.partition_by[0], set(map(as_date, dates))
        dates_to_read = {
            day - timedelta(offset)
            for day in dates
            for offset in range(self.suite.lookback_days + 1)
        }
        return self._save(
            self.suite.run_by(
                table.read(dates_to_read), date_col, as_of=self.as_of
            ).filter(table.within(dates)),
            date_col,
        )

    def _save(self, results: DataFrame, date_col: str) -> DataFrame:
        saved = save_results(results, self.history, self.run_id, scope=date_col)
        if self.alerts:
            write_alerts(saved, self.alerts)
        return saved


def promote(
    df: DataFrame,
    gate: QualityGate,
    transform: Callable[[DataFrame], DataFrame],
    target: Table,
) -> DataFrame:
    """Check each date, transform the passing dates and write them to the target, and return the saved results.

    Dates come from the target's partition column. Partitions for blocked dates are left unchanged, and a rerun
    overwrites the promoted partitions instead of appending to them. The input is read twice.
    """
    results = gate.check(df, target.partition_by[0])
    passing_dates = get_promotable_dates(results)
    target.replace_partitions(
        transform(df.filter(col(target.partition_by[0]).isin(passing_dates))),
        passing_dates,
    )
    return results


def promote_load_to_silver(
    load: DataFrame,
    silver: Table,
    quarantine: Table,
    load_dates: Iterable[date | str],
    suite: CheckSuite | None = None,
    order_by: Sequence[str] = EXPORT_ORDER,
    keep: Sequence[str] = (),
) -> list[date]:
    """Merge complete Bronze date partitions into Silver, quarantine invalid rows, and return the affected event dates.

    A load may pass its ``suite`` with a few noncompliant rows. Those are quarantined too.
    """
    compliance_checks = [
        check
        for check in (suite.checks if suite else ())
        if isinstance(check, ComplianceCheck)
    ]
    compliance_rules = {
        check.name: conforms_to_schema(load.schema, check.expected)
        for check in compliance_checks
    }
    event_dates, _ = run_concurrently(
        silver.spark,
        partial(
            merge_load,
            filter_valid_rows(load, compliance_rules),
            silver,
            order_by=order_by,
            keep=keep,
        ),
        partial(
            quarantine.replace_partitions,
            filter_invalid_rows(load, silver_rules(load.schema) | compliance_rules),
            load_dates,
        ),
    )
    return event_dates


def promote_orders(
    orders: DataFrame, customers: DataFrame, target: Table, history: Table
) -> DataFrame:
    """Promote each day of orders to per-store totals if it passes null rate, referential and volume checks."""
    checks = [
        NullRateCheck("total_amount"),
        ReferentialCheck("customer_id", customers),
        VolumeCheck(100, 10_000_000),
    ]

    def aggregate_store_totals(passing_orders: DataFrame) -> DataFrame:
        grouped = passing_orders.groupBy("order_date", "store_id")
        return grouped.agg(
            count("*").alias("orders"), money_sum("total_amount").alias("revenue")
        )

    results = promote(
        with_order_date(orders),
        QualityGate(CheckSuite("orders", "silver", checks), history),
        aggregate_store_totals,
        target,
    )
    return daily_promotion_status(results, "order_date").drop("failed_checks")


def with_order_date(orders: DataFrame) -> DataFrame:
    """Drop orders with a null ``order_ts`` and add the timestamp's UTC date as ``order_date``."""
    return orders.filter(col("order_ts").isNotNull()).withColumn(
        "order_date", utc_date("order_ts")
    )

"""Standard check suites, and suites built from configuration such as a JSON file."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.quality.checks import (
    CRITICAL,
    WARNING,
    Check,
    ComplianceCheck,
    FreshnessCheck,
    MeanDriftCheck,
    NullRateCheck,
    ReferentialCheck,
    RuleCheck,
    SchemaCheck,
    StddevDriftCheck,
    UniqueCheck,
    VolumeCheck,
    VolumeSpikeCheck,
)
from cupel.quality.results import RunSummary, save_results, summarize
from cupel.quality.runner import CheckSuite
from cupel.schemas import SILVER_TRANSACTION, select_fields
from cupel.sources.tables import Table

log = logging.getLogger(__name__)

STANDARD_VOLUME_CHECK = VolumeCheck(1_000, 100_000_000)

_CHECK_TYPES = {
    "schema": SchemaCheck,
    "null_rate": NullRateCheck,
    "referential": ReferentialCheck,
    "volume": VolumeCheck,
    "freshness": FreshnessCheck,
    "unique": UniqueCheck,
    "rule": RuleCheck,
    "compliance": ComplianceCheck,
    "mean_drift": MeanDriftCheck,
    "stddev_drift": StddevDriftCheck,
    "volume_spike": VolumeSpikeCheck,
}


def silver_transactions_suite(customers: DataFrame) -> CheckSuite:
    """Build the Silver transactions suite: schema, null rate, referential integrity, volume and freshness."""
    checks = [
        SchemaCheck(
            select_fields(SILVER_TRANSACTION, "event_id", "event_time", "amount")
        ),
        NullRateCheck("event_id"),
        NullRateCheck("customer_id"),
        ReferentialCheck("customer_id", customers),
        STANDARD_VOLUME_CHECK,
        FreshnessCheck("event_time"),
    ]
    return CheckSuite("transactions", "silver", checks)


def standard_suite(
    table: str, layer: str, columns: Sequence[str], time_column: str | None = None
) -> CheckSuite:
    """Build a default suite for any table: volume, optional freshness, and per-column null rate (critical for IDs)."""
    null_checks = [
        NullRateCheck(name, severity=CRITICAL if name.endswith("_id") else WARNING)
        for name in columns
    ]
    freshness_checks = [FreshnessCheck(time_column)] if time_column else []
    return CheckSuite(
        table, layer, [*null_checks, STANDARD_VOLUME_CHECK, *freshness_checks]
    )


def build_suite_from_config(
    table: str,
    layer: str,
    check_configs: Sequence[Mapping[str, Any]],
    load_table: Callable[[str], DataFrame],
) -> CheckSuite:
    """Build a suite from config entries such as ``{"check": "null_rate", "column": "amount", "max_rate": 0.01}``.

    ``check`` selects the check type, and the other keys are passed to its constructor. ``expected`` is a DDL schema
    string, and ``parents`` is a table name passed to ``load_table``.
    """

    def build_check(config: Mapping[str, Any]) -> Check:
        options = dict(config)
        check_type = options.pop("check", None)
        if check_type not in _CHECK_TYPES:
            raise ValueError(
                f"Check '{check_type}' is none of {', '.join(_CHECK_TYPES)}"
            )
        loaders = {"expected": StructType.fromDDL, "parents": load_table}
        return _CHECK_TYPES[check_type](
            **{
                key: loaders[key](value) if key in loaders else value
                for key, value in options.items()
            }
        )

    return CheckSuite(table, layer, [build_check(config) for config in check_configs])


def run_and_save(
    suite: CheckSuite,
    df: DataFrame,
    history_table: Table,
    as_of: datetime | None = None,
) -> tuple[DataFrame, RunSummary]:
    """Run a suite and save its results. Return them with a summary indicating whether promotion is blocked."""
    results = save_results(suite.run(df, as_of), history_table)
    summary = summarize(results)
    level = logging.WARNING if summary.blocks_promotion else logging.INFO
    log.log(level, "Checked %s.%s: %s", suite.layer, suite.table, summary)
    return results, summary

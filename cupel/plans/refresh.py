"""The scheduled pipeline from raw exports through Bronze, Silver and the quality gates to Gold.

Each stage reads the previous stage's stored output, processes only the dates affected by the new exports, and is
idempotent. A completed stage writes a checkpoint, so an interrupted run resumes at its first incomplete stage. Every
stage attempt is recorded in the run log.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.bronze.batch import load_by_arrival
from cupel.cdc.erasure import ERASED, anonymize_deleted_customers
from cupel.gold.sales import segment_daily
from cupel.monitoring.run_log import RunAttempt
from cupel.plans.promotion import (
    QualityGate,
    get_promotable_dates,
    promote_load_to_silver,
)
from cupel.quality.checks import Check, NullRateCheck, ReferentialCheck
from cupel.quality.runner import CheckSuite
from cupel.session import estimated_bytes
from cupel.sources.lake import Lake

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "checks", "gold")


@dataclass(frozen=True)
class StageRecord:
    """Checkpoint of a completed stage: its output row count for the run's dates, and the dates passed downstream."""

    run_id: str
    stage: str
    row_count: int
    dates: list[str]


# A stage's input, its output, and the dates to pass downstream.
_StageOutput = tuple[DataFrame, DataFrame, list]


@dataclass(frozen=True)
class RefreshRun:
    """A pipeline run over full days of exports. Rerunning the same ``run_id`` resumes it, or is a no-op if complete.

    ``load_checks`` validate each Bronze date before any of its rows reach Silver. ``silver_checks`` validate each event
    date before Gold; they default to checking for null amounts and unknown customers, and an empty sequence skips that
    stage. ``due`` maps stages to deadlines. For text exports, pass the ``types`` returned by ``read_batch_source``.
    """

    lake: Lake
    exports: DataFrame
    customers: DataFrame
    run_id: str
    as_of: datetime | None = None
    load_checks: Sequence[Check] = ()
    silver_checks: Sequence[Check] | None = None
    due: Mapping[str, datetime] = field(default_factory=dict)
    types: StructType | None = None

    def run(self, through: str = STAGES[-1]) -> list[StageRecord]:
        """Run the stages that have not finished yet, up to and including ``through``."""
        handlers = dict(
            zip(
                STAGES,
                (
                    self._load_bronze,
                    self._merge_silver,
                    self._check_silver,
                    self._promote_gold,
                ),
            )
        )
        if not self._silver_checks():
            del handlers["checks"]
        attempt = RunAttempt(self.lake, "refresh", self.run_id)
        records: list[StageRecord] = []
        for stage in (
            name for name in STAGES[: STAGES.index(through) + 1] if name in handlers
        ):
            checkpoint = (
                self.lake.root / "runs" / quote(self.run_id, safe="") / f"{stage}.json"
            )
            if not checkpoint.exists():
                with attempt.stage(stage, self.due.get(stage)) as log_entry:
                    input_df, output_df, dates = handlers[stage](
                        records[-1].dates if records else []
                    )
                    rows_written = output_df.count()
                    # Bronze ingests every row, so its input doesn't need a separate count.
                    rows_read = (
                        rows_written if input_df is self.exports else input_df.count()
                    )
                    log_entry.update(
                        rows_read=rows_read,
                        input_bytes=estimated_bytes(input_df),
                        rows_written=rows_written,
                    )
                    checkpoint.create_json(
                        asdict(
                            StageRecord(
                                self.run_id,
                                stage,
                                rows_written,
                                sorted(map(str, dates)),
                            )
                        )
                    )
            records.append(StageRecord(**checkpoint.read_json()))
            log.info(
                "Run %s has %d rows in stage %s",
                self.run_id,
                records[-1].row_count,
                stage,
            )
        return records

    def _load_bronze(self, _: list[str]) -> _StageOutput:
        bronze = self.lake["bronze.transactions"]
        load_dates = load_by_arrival(self.exports, bronze, types=self.types)
        return self.exports, bronze.read(load_dates), load_dates

    def _merge_silver(self, load_dates: list) -> _StageOutput:
        bronze = self.lake["bronze.transactions"]
        silver = self.lake["silver.transactions"]
        suite = (
            CheckSuite("transactions", "bronze", self.load_checks)
            if self.load_checks
            else None
        )
        if suite:
            load_dates = get_promotable_dates(
                self._gate(suite, f"{self.run_id}-load").check_stored(
                    bronze, load_dates
                )
            )
        bronze_df = bronze.read(load_dates)
        erased_customers = self.lake["silver.erased_customers"]
        source_df, keep = (
            (anonymize_deleted_customers(bronze_df, erased_customers.read()), [ERASED])
            if erased_customers.exists()
            else (bronze_df, [])
        )
        event_dates = promote_load_to_silver(
            source_df,
            silver,
            self.lake["quarantine.transactions"],
            load_dates,
            suite,
            keep=keep,
        )
        return bronze_df, silver.read(event_dates), event_dates

    def _check_silver(self, event_dates: list[str]) -> _StageOutput:
        silver = self.lake["silver.transactions"]
        suite = CheckSuite("transactions", "silver", self._silver_checks())
        results = self._gate(suite, self.run_id).check_stored(silver, event_dates)
        return silver.read(event_dates), results, get_promotable_dates(results)

    def _promote_gold(self, event_dates: list[str]) -> _StageOutput:
        gold = self.lake["gold.segment_daily"]
        silver_df = self.lake["silver.transactions"].read(event_dates)
        gold.replace_partitions(segment_daily(silver_df, self.customers), event_dates)
        return silver_df, gold.read(event_dates), event_dates

    def _silver_checks(self) -> Sequence[Check]:
        if self.silver_checks is None:
            return [
                NullRateCheck("amount"),
                ReferentialCheck("customer_id", self.customers),
            ]
        return self.silver_checks

    def _gate(self, suite: CheckSuite, run_id: str) -> QualityGate:
        return QualityGate(
            suite,
            self.lake["quality.results"],
            self.lake["quality.alerts"],
            run_id,
            self.as_of,
        )

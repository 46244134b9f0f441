"""Run log for the library's own jobs, using the schema that the SLA reports expect."""

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame

from cupel.functions.dates import as_utc
from cupel.operators.latest import latest_per_key
from cupel.sources.lake import Lake

_RUN_LOG_SCHEMA = """
    run_id long, job string, upstream_run_id long, due_ts timestamp, started_ts timestamp, finished_ts timestamp,
    status string, input_bytes long, rows_written long, rows_read long, run string, attempt int, stage string,
    error string
"""
_MAX_ERROR_CHARACTERS = 1_000


@dataclass
class RunAttempt:
    """One attempt at a ``run`` of a ``job``. Each stage is logged with the previous one as its upstream dependency."""

    lake: Lake
    job: str
    run: str

    def __post_init__(self) -> None:
        self._folder = (
            self.lake.root / "run_log" / quote(f"{self.job}-{self.run}", safe="")
        )
        self._last_entry: int | None = None
        self.number = 1 + max(
            (int(name.partition("-")[0]) for name in self._folder.names("[0-9]*.json")),
            default=0,
        )

    @contextmanager
    def stage(self, name: str, due: datetime | None = None) -> Iterator[dict[str, Any]]:
        """Log the start and end of a stage, yielding the log entry so that the caller can add volume metrics.

        Exceptions are logged and re-raised. If the process is killed, the stage stays ``running`` and eventually
        breaches its SLA.
        """
        entry = {
            "run_id": secrets.randbits(63),
            "job": f"{self.job}_{name}",
            "upstream_run_id": self._last_entry,
            "due_ts": due and as_utc(due).isoformat(),
            "started_ts": datetime.now(UTC).isoformat(),
            "run": self.run,
            "attempt": self.number,
            "stage": name,
        }

        def log_status(status: str, **extra: str) -> None:
            (self._folder / f"{self.number}-{name}-{status}.json").create_json(
                entry | {"status": status} | extra
            )

        log_status("running")
        self._last_entry = entry["run_id"]
        try:
            yield entry
        except BaseException as error:
            log_status(
                "failed",
                finished_ts=datetime.now(UTC).isoformat(),
                error=repr(error)[:_MAX_ERROR_CHARACTERS],
            )
            raise
        log_status("success", finished_ts=datetime.now(UTC).isoformat())


def read_run_log(lake: Lake) -> DataFrame:
    """Return the latest entry per attempt and started stage, with the columns of a scheduler's run history."""
    log_dir = lake.root / "run_log"
    log_dir.make_folder()
    entries = lake.spark.read.json(
        log_dir.path, _RUN_LOG_SCHEMA, recursiveFileLookup=True
    )
    return latest_per_key(entries, ["run_id"], ["finished_ts"])

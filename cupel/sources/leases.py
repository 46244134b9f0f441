"""Lease-based locking for jobs that share only a directory, such as a streaming query and a compaction job.

A job writes a claim to the directory and then checks for other claims. If two jobs race, at least one sees the other,
backs off and retries. A claim is renewed while its job holds the lease, so it expires if the job is killed.
"""

import logging
import random
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from threading import Event

from cupel.sources.location import Location, escape_glob
from cupel.sources.scratch import TempFolder

log = logging.getLogger(__name__)

LEASE_TTL_SECONDS = 60

_held_leases: ContextVar[frozenset[str]] = ContextVar("held", default=frozenset())


@contextmanager
def lease(folder: Location, lapse_seconds: float = LEASE_TTL_SECONDS) -> Iterator[None]:
    """Hold an exclusive, reentrant lease on ``folder``, blocking until other jobs and threads release it."""
    if folder.path in _held_leases.get():
        yield
        return
    for attempt in count():
        claim = TempFolder(folder, "claim")
        try:
            if _is_sole_active_claim(claim.location / "renewed", folder, lapse_seconds):
                with _keep_lease_renewed(
                    claim.location / "renewed", folder, lapse_seconds / 6
                ):
                    yield
                return
        finally:
            claim.discard()
        if not attempt:
            log.info("Waiting for another job to release %s", folder.path)
        time.sleep(random.uniform(0.05, 1))


def _is_sole_active_claim(
    stamp: Location, folder: Location, lapse_seconds: float
) -> bool:
    # All timestamps come from the storage system, so clock skew between jobs doesn't matter.
    stamp.touch()
    expiry_cutoff_ms = stamp.modified_at() - 1_000 * lapse_seconds
    claims_glob = Location(folder.spark, f"{escape_glob(folder.path)}/claim-*/renewed")
    claims = folder.file_system.globStatus(claims_glob.hadoop_path)
    return sum(claim.getModificationTime() >= expiry_cutoff_ms for claim in claims) == 1


@contextmanager
def _keep_lease_renewed(
    stamp: Location, folder: Location, renewal_seconds: float
) -> Iterator[None]:
    released = Event()

    def renew() -> None:
        while not released.wait(renewal_seconds):
            stamp.touch()

    with ThreadPoolExecutor(1) as pool:
        renewal_future = pool.submit(renew)
        token = _held_leases.set(_held_leases.get() | {folder.path})
        try:
            yield
        finally:
            released.set()
            _held_leases.reset(token)
    renewal_future.result()

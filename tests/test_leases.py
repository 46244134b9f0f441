import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel.sources.leases import lease
from cupel.sources.location import Location
from tests.support import write_file


def test_lease_stays_exclusive_when_held_longer_than_ttl(spark, tmp_path):
    folder = Location(spark, str(tmp_path / "odd [name]"))
    events = []

    def hold_lease(seconds):
        with lease(folder, lapse_seconds=1.5):
            events.append("begin")
            time.sleep(seconds)
            events.append("end")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(hold_lease, [3, 3, 0.1, 0.1]))
    assert events == ["begin", "end"] * 4


def test_lease_is_reentrant_and_released_on_error(spark, tmp_path):
    with pytest.raises(KeyError), lease(Location(spark, str(tmp_path))), lease(
        Location(spark, str(tmp_path))
    ):
        assert len(os.listdir(tmp_path)) == 1
        raise KeyError
    assert os.listdir(tmp_path) == []


def test_lease_waits_for_orphaned_claim_to_expire_without_deleting_it(spark, tmp_path):
    orphaned_claim_path = write_file(tmp_path / "claim-killed" / "renewed")
    with lease(Location(spark, str(tmp_path)), lapse_seconds=1):
        assert time.time() - os.path.getmtime(orphaned_claim_path) >= 1
    assert os.listdir(tmp_path) == ["claim-killed"]

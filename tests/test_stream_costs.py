"""Tests that micro-batch cost scales with the batch's row count, not with the size of the tables it uses."""

import pyarrow.parquet as pq
import pytest

from cupel.schemas import MESSAGE
from cupel.session import settings
from cupel.sources.lake import Lake
from cupel.streaming import monitors, queries, sql
from cupel.streaming.replay import Replay
from tests.support import assert_matches_sql, frame, make_message, to_epoch_millis, rows


@pytest.fixture
def cores(spark):
    return min(max(spark.sparkContext.defaultParallelism, 8), 16)


@pytest.fixture
def state_partitions(spark, tmp_path, cores):
    """Write messages to ``tmp_path``, raise shuffle partitions and yield a function that counts state partitions."""
    # The sale, its retry and its refund are synthetic test data.
    sale = {
        "event_id": "sale",
        "timestamp": to_epoch_millis("2024-01-15"),
        "customer_id": 1,
        "order_id": 1,
        "product_id": 1,
    }
    refund = make_message(0, "2024-01-15", {**sale, "event_id": "refund"}, "refunds")
    messages = frame(
        spark,
        MESSAGE,
        [
            make_message(0, "2024-01-15", sale),
            make_message(1, "2024-01-15", sale),
            refund,
        ],
    )
    pq.write_table(messages.toArrow(), tmp_path / "topic_messages.parquet")
    with settings(
        spark, {"spark.sql.shuffle.partitions": str(3 * cores)}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Lake, "scratch", lambda session: Lake(session, str(tmp_path / "lake"))
        )
        yield lambda: len(
            {
                path.name
                for path in tmp_path.glob("lake/replay/checkpoint/state/*/[0-9]*")
            }
        )


@pytest.fixture
def large_cluster(spark, monkeypatch):
    """Patch ``defaultParallelism`` to simulate a large cluster."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 600)


def test_replay_state_partitions_do_not_exceed_shuffle_partitions(spark, lake):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            Replay.plan(MESSAGE, lake.root / "replay").run_per_core().state_partitions
            == 3
        )


def test_refund_replay_uses_one_state_partition_per_core(
    spark, tmp_path, cores, state_partitions
):
    assert_matches_sql(
        queries.stream_refund_match(spark, str(tmp_path)), tmp_path, sql.REFUND_MATCHES
    )
    assert state_partitions() == cores


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_quality_monitor_never_broadcasts_customers(
    spark, lake, monkeypatch, broadcast_rows
):
    def load_customers():
        return spark.range(500_000).toDF("customer_id")

    monkeypatch.setattr(monitors, "MAX_BROADCAST_ROWS", broadcast_rows, raising=False)
    messages = [
        make_message(offset, "2024-01-15", {"customer_id": key})
        for offset, key in enumerate((7, 7, 499_999, -1, None))
    ]
    replay = Replay.of_messages(frame(spark, MESSAGE, messages), lake.root / "replay")
    rates = lake["quality.hourly_rates"]
    # Spark would auto-broadcast a customer table of this size, which would exceed this limit and fail the batch.
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "8m"}):
        monitors.monitor_quality(
            replay.stream(), load_customers, rates, replay.run
        ).awaitTermination()
    assert rows(rates.read(), "messages", "orphans") == [(5, 2)]


def test_deduplication_replay_uses_one_state_partition_per_core(
    spark, tmp_path, cores, state_partitions
):
    assert rows(queries.stream_dedup(spark, str(tmp_path)), "event_id") == [("sale",)]
    assert state_partitions() == cores


def test_sliding_window_replay_uses_one_state_partition_per_core(
    spark, tmp_path, cores, state_partitions
):
    assert_matches_sql(
        queries.stream_window_sliding(spark, str(tmp_path)),
        tmp_path,
        sql.MOVING_CHANNEL_SALES,
    )
    assert state_partitions() == cores


def test_tumbling_window_replay_uses_one_state_partition_per_core(
    spark, tmp_path, cores, state_partitions
):
    assert_matches_sql(
        queries.stream_window_tumbling(spark, str(tmp_path)),
        tmp_path,
        sql.HOURLY_STORE_SALES,
    )
    assert state_partitions() == cores


def test_session_window_replay_uses_one_state_partition_per_core(
    spark, tmp_path, cores, state_partitions
):
    assert_matches_sql(
        queries.stream_sessions(spark, str(tmp_path)), tmp_path, sql.CUSTOMER_SESSIONS
    )
    assert state_partitions() == cores


def test_daily_window_replay_uses_one_state_partition_per_core(
    spark, tmp_path, cores, state_partitions
):
    assert_matches_sql(
        queries.stream_window_agg(spark, str(tmp_path)),
        tmp_path,
        sql.DAILY_SALES_BY_TYPE,
    )
    assert state_partitions() == cores


def test_deduplication_caps_state_partitions_on_large_cluster(
    spark, tmp_path, state_partitions, large_cluster
):
    assert rows(queries.stream_dedup(spark, str(tmp_path)), "event_id") == [("sale",)]
    assert state_partitions() == 16


def test_sliding_window_caps_state_partitions_on_large_cluster(
    spark, tmp_path, state_partitions, large_cluster
):
    assert_matches_sql(
        queries.stream_window_sliding(spark, str(tmp_path)),
        tmp_path,
        sql.MOVING_CHANNEL_SALES,
    )
    assert state_partitions() == 16


def test_tumbling_window_caps_state_partitions_on_large_cluster(
    spark, tmp_path, state_partitions, large_cluster
):
    assert_matches_sql(
        queries.stream_window_tumbling(spark, str(tmp_path)),
        tmp_path,
        sql.HOURLY_STORE_SALES,
    )
    assert state_partitions() == 16


def test_session_window_caps_state_partitions_on_large_cluster(
    spark, tmp_path, state_partitions, large_cluster
):
    assert_matches_sql(
        queries.stream_sessions(spark, str(tmp_path)), tmp_path, sql.CUSTOMER_SESSIONS
    )
    assert state_partitions() == 16


def test_daily_window_caps_state_partitions_on_large_cluster(
    spark, tmp_path, state_partitions, large_cluster
):
    assert_matches_sql(
        queries.stream_window_agg(spark, str(tmp_path)),
        tmp_path,
        sql.DAILY_SALES_BY_TYPE,
    )
    assert state_partitions() == 16

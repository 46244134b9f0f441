"""Tests for running, stopping and restarting streams. Final results are compared with SQL elsewhere."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cupel.cdc.apply import CUSTOMER_ATTRIBUTES, load_snapshot
from cupel.cdc.sql import CURRENT_CUSTOMERS
from cupel.schemas import EXTENDED_TRANSACTION, MESSAGE
from cupel.sources.datasets import read_table, read_tables
from cupel.sources.segments import SegmentFolder
from cupel.sources.topics import SALES, TopicSource
from cupel.streaming import ingestion, monitors, queries, sql, stateful, upserts
from cupel.streaming.jobs import STREAMING_JOBS
from cupel.streaming.replay import (
    ARRIVAL_ORDER,
    END_OF_TIME,
    Replay,
    create_heartbeat,
    get_max_rows_per_trigger,
)
from cupel.streaming.runs import StreamRunConfig
from cupel.upkeep.compaction import compact
from cupel.upkeep.retention import apply_retention
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    at,
    list_data_files,
    frame,
    make_message,
    to_epoch_millis,
    physical_plan,
    rows,
    write_file,
)

HOUR = timedelta(hours=1)


def make_sale_message(
    offset, arrival_time, event_time=None, topic="transactions", **fields
):
    payload = {
        "event_id": f"e{offset}",
        "timestamp": to_epoch_millis(event_time or arrival_time),
        "amount": 1.0,
        **fields,
    }
    return make_message(offset, arrival_time, payload, topic)


def delete_last_commit(run):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = Path(run.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture
def archive(lake):
    return SegmentFolder.create(lake.root / "archive", MESSAGE, segment_rows=1_000)


@pytest.fixture
def run(tmp_path):
    return StreamRunConfig(
        str(tmp_path / "checkpoint"), interval=None, state_partitions=2
    )


@pytest.fixture
def publish(spark, archive):
    return lambda *messages: archive.publish(
        frame(spark, MESSAGE, messages), ARRIVAL_ORDER
    )


def test_kafka_defaults_use_latest_offsets_tolerate_data_loss_and_limit_batch_size():
    assert TopicSource("broker-1:9092,broker-2:9092").kafka_options(
        "transactions", "refunds"
    ) == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "transactions,refunds",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100000",
    }
    assert StreamRunConfig("checkpoint").interval == timedelta(seconds=30)


def test_ingestion_starts_at_latest_offset_and_resumes_with_evolved_schema(
    lake, archive, run, publish
):
    start_query = partial(
        ingestion.ingest_topic, "transactions", TopicSource(archive.folder.path), lake
    )
    publish(make_sale_message(0, "2024-01-15T09:00"))
    query = start_query(replace(run, interval=timedelta(milliseconds=50)))
    publish(
        make_sale_message(1, "2024-01-15T23:00", coupon_code="EARLY"),
        make_sale_message(1, "2024-01-15T23:00", topic="refunds"),
    )
    query.processAllAvailable()
    query.stop()

    # The last payload is deliberately unparseable.
    publish(
        make_sale_message(9, "2024-01-16", "2024-01-01", coupon_code="LATE"),
        make_message(10, "2024-01-16", b"\xff"),
    )
    start_query(run, EXTENDED_TRANSACTION).awaitTermination()
    delete_last_commit(run)
    start_query(run, EXTENDED_TRANSACTION).awaitTermination()
    bronze_df = lake["bronze.transactions"].read().dropna(subset="_ingestion_ts")
    assert rows(bronze_df, "offset", "coupon_code", "ingestion_date") == [
        (1, None, date(2024, 1, 15)),
        (9, "LATE", date(2024, 1, 1)),
        (10, None, None),
    ]
    with pytest.raises(ValueError, match="A stream appends"):
        lake["bronze.transactions"].replace_partitions(
            bronze_df.limit(0), [date(2024, 1, 1)]
        )


def test_stream_rejects_batch_loaded_table(spark, lake, archive, run):
    bronze = lake["bronze.transactions"]
    bronze.append(
        frame(spark, "event_id string, ingestion_date date", [("e", date(2024, 1, 1))])
    )
    with pytest.raises(ValueError, match="holds batch loads"):
        ingestion.ingest_topic(
            SALES, TopicSource(archive.folder.path), lake, run
        ).awaitTermination()
    assert rows(bronze.read(), "event_id") == [("e",)]


def test_streamed_bronze_supports_compaction_and_retention_between_crash_and_restart(
    spark, lake, archive, run, publish
):
    bronze = lake["bronze.transactions"]
    start_query = partial(
        ingestion.ingest_topic,
        SALES,
        TopicSource(archive.folder.path, "earliest", 1),
        lake,
        run,
    )
    for offset in (0, 2, 4):
        publish(
            make_sale_message(offset, "2024-02-01", "2024-01-01"),
            make_sale_message(offset + 1, "2024-02-01"),
        )
    start_query().awaitTermination()
    delete_last_commit(run)

    assert rows(bronze.read([date(2024, 1, 1)]), "offset") == [(0,), (2,), (4,)]
    assert rows(compact(bronze), "files_before", "files_after") == [(3, 1), (3, 1)]
    assert rows(
        apply_retention(bronze, "bronze", date(2024, 4, 20)),
        "expired_rows",
        "kept_rows",
    ) == [(3, 3)]
    publish(make_sale_message(6, "2024-02-02"))
    start_query().awaitTermination()
    assert rows(spark.read.parquet(bronze.path), "offset") == [(1,), (3,), (5,), (6,)]
    assert len(list(Path(bronze.path).rglob("*.parquet"))) == 2


def test_streamed_bronze_supports_compaction_while_stream_runs(
    spark, lake, archive, run, publish
):
    bronze = lake["bronze.transactions"]
    live_run = replace(run, interval=timedelta(seconds=1))
    publish(make_sale_message(0, "2024-02-01"))
    query = ingestion.ingest_topic(
        SALES, TopicSource(archive.folder.path, "earliest", 1), lake, live_run
    )
    try:
        query.processAllAvailable()
        for offset in range(1, 7):
            publish(make_sale_message(offset, "2024-02-01"))
            if offset % 2 == 0:
                compact(bronze)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(spark.read.parquet(bronze.path), "offset") == [
        (offset,) for offset in range(7)
    ]
    assert len(list_data_files(bronze)) < 7


def test_ingestion_reports_two_hour_watermark_and_keeps_late_events(
    lake, archive, run, publish
):
    for offset, event_time in enumerate(
        ("2024-01-15T12:00", "2024-01-15T11:00", "2020-01-01")
    ):
        publish(make_sale_message(offset, "2024-01-15T12:00", event_time))
    query = ingestion.ingest_topic(
        SALES, TopicSource(archive.folder.path, "earliest", 1), lake, run
    )
    query.awaitTermination()
    assert query.lastProgress.eventTime["watermark"] == "2024-01-15T10:00:00.000Z"
    assert rows(lake["bronze.transactions"].read(), "offset") == [(0,), (1,), (2,)]


def test_quality_monitor_counts_messages_from_lagging_partition(
    spark, lake, archive, run, publish
):
    for offset, arrival_time in enumerate(
        ("2024-01-15T10:30", "2024-01-15T16:16", "2024-01-15T16:17")
    ):
        publish(make_sale_message(offset, arrival_time, customer_id=1))
    publish(make_message(0, "2024-01-15T10:59", {"customer_id": 404}, partition=1))
    load_customers = partial(frame, spark, "customer_id long", [(1,)])
    STREAMING_JOBS["quality"].start_on(
        archive.stream(1), lake, run, load_customers
    ).awaitTermination()
    assert rows(
        lake["quality.hourly_rates"].read(),
        "hour_start",
        "messages",
        "null_rate",
        "orphans",
        "alert",
    ) == [
        (at("2024-01-15T10:00"), 2, 0.5, 1, True),
        (at("2024-01-15T16:00"), 2, 0.0, 0, False),
    ]


def test_replay_defaults_to_live_rate_limit_and_session_partition_count(spark, lake):
    replay = Replay.plan(MESSAGE, lake.root / "replay")
    assert (replay.source.max_messages, replay.run.state_partitions) == (100_000, None)
    assert [
        get_max_rows_per_trigger(spark.range(count), min_batches=3)
        for count in (0, 1_000, 10**7)
    ] == [1, 400, 100_000]


def test_batches_respect_rate_limit_and_progress_is_recorded(spark, lake, run):
    archive = SegmentFolder.create(lake.root / "archive", MESSAGE, segment_rows=5)
    archive.publish(
        frame(spark, MESSAGE, [make_sale_message(n, "2024-01-15") for n in range(24)]),
        ARRIVAL_ORDER,
        tasks=2,
    )
    query = ingestion.ingest_topic(
        "transactions", TopicSource(archive.folder.path, "earliest", 10), lake, run
    )
    monitors.record_progress(query, lake.root / "progress", published=lambda: 24)

    report = monitors.build_progress_report(lake.root / "progress", target=timedelta(0))
    assert rows(report, "batch_id", "input_rows", "backlog_rows", "meets_target") == [
        (0, 10, 14, False),
        (1, 7, 7, False),
        (2, 7, 0, False),
    ]
    assert (
        report.filter(
            "abs(rows_per_second * latency_seconds - input_rows) < 1e-6"
        ).count()
        == 3
    )


def test_replay_progress_input_rows_sum_to_message_count(spark, data_dir):
    remaining_rows = (
        read_table(spark, data_dir, "topic_messages")
        .filter("topic = 'transactions'")
        .count()
    )
    limit = remaining_rows // 2
    batches = rows(
        queries.stream_progress_metrics(spark, data_dir, limit),
        "batch_id",
        "input_rows",
        "backlog_rows",
    )
    for _, input_rows, backlog_rows in batches:
        remaining_rows -= input_rows
        assert backlog_rows == remaining_rows and input_rows <= limit
    assert len(batches) > 1 and remaining_rows == 0


def test_kafka_backlog_is_summed_over_partitions():
    source = {
        "description": "KafkaV2[Subscribe[t]]",
        "endOffset": {"t": {"0": 5}},
        "latestOffset": {"t": {"0": 9, "1": 2}},
    }
    assert monitors.get_kafka_backlog({"sources": [source]}) == 6
    assert (
        monitors.get_kafka_backlog(
            {"sources": [{"description": "FileStreamSource", "latestOffset": None}]}
        )
        is None
    )


def test_file_ingestion_loads_each_file_exactly_once(lake, run, tmp_path):
    bronze = lake["bronze.transactions"]
    for name in ("dt=1/a", "dt=1/a", "dt=2/deep/b"):
        write_file(tmp_path / f"landing/{name}.json", f'{{"event_id":"{name}"}}')
        ingestion.ingest_json_files(
            str(tmp_path / "landing"), bronze, run
        ).awaitTermination()
        delete_last_commit(run)
    ingestion.ingest_json_files(
        str(tmp_path / "landing"), bronze, run
    ).awaitTermination()
    bronze_rows = rows(
        bronze.read(),
        "event_id",
        "_dq_has_timestamp",
        col("_source_file").contains(col("event_id")),
    )
    assert bronze_rows == [("dt=1/a", False, True), ("dt=2/deep/b", False, True)]


def test_file_ingestion_reads_only_json_and_keeps_corrupt_records(lake, run, tmp_path):
    # The second JSON line is deliberately truncated.
    write_file(tmp_path / "landing/json/a.txt", '{"event_id":"e"}', '{"event_')
    write_file(tmp_path / "landing/csv/b.csv", "event_id", "f")
    bronze = lake["bronze.transactions"]
    ingestion.ingest_json_files(
        str(tmp_path / "landing"), bronze, run
    ).awaitTermination()
    assert rows(bronze.read(), "event_id", "_corrupt_record") == [
        (None, '{"event_'),
        ("e", None),
    ]


def test_window_is_emitted_and_evicted_after_watermark_delay(
    lake, archive, run, publish
):
    def publish_and_process(*messages):
        publish(*messages)
        hourly_table = lake["gold.hours"]
        query = run.append(
            stateful.windowed_sales(archive.stream(1_000), "store_id", HOUR, lag=HOUR),
            hourly_table,
        )
        query.awaitTermination()
        return (
            rows(hourly_table.read(), "window_start", "messages"),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    assert publish_and_process(
        make_sale_message(0, "2024-01-15T10:00"),
        make_sale_message(1, "2024-01-15T10:01", "2099-01-01"),
    ) == ([], 1)
    assert publish_and_process(
        make_sale_message(2, "2024-01-15T11:58", "2024-01-15T10:59")
    ) == ([], 1)
    assert publish_and_process(make_sale_message(3, "2024-01-15T12:00")) == (
        [(at("2024-01-15T10:00"), 2)],
        1,
    )


def test_refund_period_is_exact_across_dst_transitions(spark, lake):
    def make_sale_and_refund(order_id, sold_at, refunded_at):
        join_keys = {"order_id": order_id, "product_id": 1}
        return [
            make_sale_message(order_id, sold_at, **join_keys),
            make_sale_message(order_id, refunded_at, topic="refunds", **join_keys),
        ]

    messages = make_sale_and_refund(
        1, "2024-03-05", "2024-03-12"
    ) + make_sale_and_refund(2, "2024-10-30", "2024-11-06T00:00:00.001")
    replay = Replay.of_messages(
        frame(spark, MESSAGE, messages), lake.root / "replay", drain=True
    )
    STREAMING_JOBS["refunds"].start_on(
        replay.stream(), lake, replay.run
    ).awaitTermination()
    assert rows(lake["quality.refund_matches"].read(), "order_id", "sale_event_id") == [
        (1, "e1"),
        (2, None),
    ]


def test_sales_stay_in_join_state_without_rereads_until_refund_period_ends(
    lake, archive, run, publish
):
    def publish_and_process(offset, arrival_time, topic):
        publish(
            make_sale_message(
                offset, arrival_time, topic=topic, order_id=1, product_id=1
            )
        )
        query = STREAMING_JOBS["refunds"].start_on(archive.stream(1_000), lake, run)
        query.awaitTermination()
        (join_state,) = (
            state
            for state in query.lastProgress.stateOperators
            if "Join" in state.operatorName
        )
        return (
            sum(progress.numInputRows for progress in query.recentProgress),
            join_state.numRowsTotal,
        )

    # Both sides of the join read the new message, and the join state holds events that the watermark has passed.
    assert publish_and_process(0, "2024-01-01T12:00", "transactions") == (2, 0)
    assert publish_and_process(1, "2024-01-08T12:00", "refunds") == (2, 1)
    assert publish_and_process(2, "2024-01-09T12:00", "refunds") == (2, 1)
    assert publish_and_process(3, "2024-01-20T12:00", "refunds") == (2, 0)
    matches = rows(
        lake["quality.refund_matches"].read(), "refund_event_id", "sale_event_id"
    )
    assert matches == [("e1", "e0"), ("e2", None)]
    assert lake.table_names("silver") == []


def test_correction_updates_totals_without_rewriting_silver_files(
    spark, lake, archive, run, publish
):
    load_stores = partial(
        frame, spark, "store_id long, sales_region string", [(1, "west"), (2, "east")]
    )
    publish(
        make_sale_message(0, "2024-01-15", store_id=1, amount=5.0),
        make_sale_message(1, "2024-01-15", store_id=2, amount=1.0),
    )
    STREAMING_JOBS["silver"].start_on(archive.stream(1), lake, run).awaitTermination()
    silver = lake["silver.live_transactions"]
    files_before = list_data_files(silver)

    publish(
        make_sale_message(
            2, "2024-03-01", "2024-01-15", event_id="e0", store_id=2, amount=7.0
        )
    )
    publish(
        make_sale_message(
            3, "2024-02-01", "2024-01-15", event_id="e0", store_id=1, amount=99.0
        )
    )
    STREAMING_JOBS["region-totals"].start_on(
        archive.stream(1), lake, run, load_stores
    ).awaitTermination()
    assert rows(lake["gold.region_daily"].read()) == [(date(2024, 1, 15), "east", 2, 8)]
    assert rows(silver.read(), "event_id", "amount") == [
        ("e0", 7),
        ("e1", 1),
    ] and files_before < list_data_files(silver)


def test_batch_updates_totals_with_single_silver_scan(
    spark, lake, archive, run, publish, monkeypatch
):
    def capture_plan(table, changes, *args):
        plans.append(physical_plan(changes))
        return add_to_totals(table, changes, *args)

    plans, add_to_totals = [], upserts.add_to_totals
    monkeypatch.setattr(upserts, "add_to_totals", capture_plan)
    load_stores = partial(
        frame, spark, "store_id long, sales_region string", [(1, "west")]
    )
    publish(make_sale_message(0, "2024-01-15", store_id=1))
    publish(
        make_sale_message(
            1, "2024-01-16", "2024-01-15", event_id="e0", store_id=1, amount=7.0
        )
    )
    STREAMING_JOBS["region-totals"].start_on(
        archive.stream(1), lake, run, load_stores
    ).awaitTermination()

    assert rows(lake["gold.region_daily"].read()) == [(date(2024, 1, 15), "west", 1, 7)]
    assert (
        plans[1].count("silver/live_transactions") == 1 and "cupel-step" not in plans[1]
    )
    assert plans[1].count(") Exchange\n") == 2


def test_live_totals_handle_nulls_duplicates_stale_messages_and_invalid_batch(
    spark, lake, archive, run, publish
):
    def make_sale_version(offset, arrival_time, event_id, store_id, amount):
        return make_sale_message(
            offset,
            arrival_time,
            "2024-01-15",
            event_id=event_id,
            store_id=store_id,
            amount=amount,
        )

    # These messages, including the malformed one, are synthetic test data.
    load_stores = partial(
        frame, spark, "store_id long, sales_region string", [(1, "west"), (2, "east")]
    )
    publish(
        make_sale_version(0, "2024-02-01", "a", 1, 5),
        make_sale_version(1, "2024-02-01", "b", None, None),
        make_sale_version(2, "2024-02-01", "c", 1, 2),
    )
    publish(
        make_sale_version(3, "2024-02-03", "a", 1, 6),
        make_sale_version(4, "2024-02-03", "a", 2, 1e12),
        make_sale_version(5, "2024-02-03", "c", None, 3),
    )
    publish(
        make_sale_version(6, "2024-02-04", None, 1, 9),
        make_message(7, "2024-02-04", b"{broken"),
    )
    publish(
        make_sale_version(8, "2024-02-02", "a", 1, 99),
        make_sale_version(9, "2024-02-05", "c", 3, None),
    )
    for _ in range(2):
        STREAMING_JOBS["region-totals"].start_on(
            archive.stream(1), lake, run, load_stores
        ).awaitTermination()
        totals = rows(
            lake["gold.region_daily"].read(), "sales_region", "transactions", "revenue"
        )
        assert totals == [("UNKNOWN", 2, 0), ("east", 1, 10**12)]
        delete_last_commit(run)


def test_running_job_picks_up_lookup_table_updates(spark, lake, archive, run, publish):
    def update_region_and_process(offset, day, region):
        lake["silver.stores"].overwrite(
            frame(spark, "store_id long, sales_region string", [(1, region)])
        )
        publish(make_sale_message(offset, day, store_id=1))
        query.processAllAvailable()

    source = TopicSource(archive.folder.path)
    query = STREAMING_JOBS["region-totals"].start(
        source, lake, replace(run, interval=timedelta(milliseconds=200))
    )
    try:
        update_region_and_process(0, "2024-01-15", "west")
        update_region_and_process(1, "2024-01-16", "east")
    finally:
        query.stop()
    assert rows(lake["gold.region_daily"].read(), "sales_region") == [
        ("east",),
        ("west",),
    ]


def test_dedup_keeps_one_source_row_per_on_time_event(spark, data_dir):
    deduplicated_rows = rows(queries.stream_dedup(spark, data_dir))
    source_rows = rows(query_duckdb(data_dir, sql.ON_TIME_SALES_WITH_DUPLICATES))
    assert set(deduplicated_rows) <= set(source_rows)
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in source_rows}
    )


EXPECTED_RESULTS = {
    "dedup": (
        "silver.live_events",
        f"SELECT DISTINCT event_id, event_time FROM ({sql.ON_TIME_SALES_WITH_DUPLICATES})",
    ),
    "store-hours": ("gold.store_hourly", sql.HOURLY_STORE_SALES),
    "visits": ("gold.visits", sql.CUSTOMER_SESSIONS),
    "refunds": ("quality.refund_matches", sql.REFUND_MATCHES),
    "route": ("quarantine.dead_letters", sql.DEAD_LETTERS),
    "late-events": ("quarantine.late_messages", sql.LATE_MESSAGES),
    "quality": ("quality.hourly_rates", sql.HOURLY_QUALITY),
    "region-totals": ("gold.region_daily", sql.STREAMED_REGION_TOTALS),
}
LOOKUP_SOURCES = {"silver.customers": "customer_snapshot", "silver.stores": "stores"}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, lake, archive, run, odd_dir, job
):
    table_name, expected_sql = EXPECTED_RESULTS[job]
    table = lake[table_name]
    messages = read_table(spark, odd_dir, "topic_messages")
    if STREAMING_JOBS[job].topics == (SALES,):
        messages = messages.filter(col("topic") == SALES)

    def start_query():
        lookups = [
            partial(read_table, spark, odd_dir, LOOKUP_SOURCES[name])
            for name in STREAMING_JOBS[job].lookups
        ]
        return STREAMING_JOBS[job].start_on(archive.stream(1_000), lake, run, *lookups)

    # The cutoffs fall inside a burst of messages so that windows, sessions and duplicates span the crash.
    chunk_index = sum(
        (col("timestamp") > at(cutoff)).cast("int")
        for cutoff in ("2024-01-16T03:00", "2024-01-16T03:30")
    )
    for index in (0, 1):
        archive.publish(messages.filter(chunk_index == index), ARRIVAL_ORDER)
    start_query().awaitTermination()
    delete_last_commit(run)
    archive.publish(
        messages.filter(chunk_index == 2).union(create_heartbeat(spark, END_OF_TIME)),
        ARRIVAL_ORDER,
    )
    for _ in range(2):
        query = start_query()
        query.awaitTermination()
        states = [
            state
            for progress in query.recentProgress
            for state in progress.stateOperators
        ]
        assert all(state.numRowsDroppedByWatermark == 0 for state in states)

    assert_matches_sql(
        table.read().select(query_duckdb(odd_dir, expected_sql).column_names),
        odd_dir,
        expected_sql,
    )
    key_columns = ("topic", "partition", "offset")
    if job == "route":
        bronze_keys = rows(lake["bronze.messages"].read(), *key_columns)
        assert sorted(bronze_keys + rows(table.read(), *key_columns)) == rows(
            messages, *key_columns
        )
    if job == "region-totals":
        invalid_sales = query_duckdb(odd_dir, sql.INVALID_SALES)
        assert rows(
            lake["quarantine.live_transactions"].read(), *invalid_sales.column_names
        ) == rows(invalid_sales)


@pytest.mark.parametrize("job", ["dedup", "visits", "refunds"])
def test_all_state_is_evicted_after_watermark_advances(spark, lake, odd_dir, job):
    messages = read_table(spark, odd_dir, "topic_messages")
    replay = Replay.of_messages(
        messages,
        lake.root / "replay",
        batch_rows=get_max_rows_per_trigger(messages, 2),
        drain=True,
    )
    query = STREAMING_JOBS[job].start_on(replay.stream(), lake, replay.run)
    query.awaitTermination()
    state_row_counts = [
        sum(state.numRowsTotal for state in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert state_row_counts[0] > 0 and state_row_counts[-1] == 0


def test_cdc_stream_handles_out_of_order_and_replayed_changes(spark, lake, odd_dir):
    snapshot, changes = read_tables(spark, odd_dir, "customer_snapshot", "customer_cdc")
    table = lake["silver.current_customers"]
    replay = Replay.plan(changes.schema, lake.root / "replay")
    for predicate in ("lsn >= 5e11", "lsn < 5e11", "false"):
        load_snapshot(snapshot.select("customer_id", *CUSTOMER_ATTRIBUTES), table)
        replay.archive.publish(changes.filter(predicate), ["ts_ms"])
        upserts.merge_cdc_stream(replay.stream(), table, replay.run).awaitTermination()
        if predicate == "lsn >= 5e11":
            delete_last_commit(replay.run)
    assert_matches_sql(table.read().drop("bucket"), odd_dir, CURRENT_CUSTOMERS)

import json

import pytest

from cupel import cli
from cupel.bronze.flags import with_quality_flags
from cupel.bronze.sql import API_RECORDS
from cupel.cdc.sql import CURRENT_CUSTOMERS
from cupel.commands import EXIT_BLOCKED
from cupel.monitoring.sql import BREACHES
from cupel.operators.merges import LAST_BATCH
from cupel.plans.corrections import fix_time_units
from cupel.schemas import MESSAGE
from cupel.silver.transactions import clean_transactions
from cupel.sources.datasets import read_table
from cupel.sources.segments import SegmentFolder
from cupel.sources.topics import CUSTOMER_CHANGES
from cupel.streaming.replay import ARRIVAL_ORDER, END_OF_TIME, create_heartbeat
from cupel.streaming.sql import CUSTOMER_SESSIONS, HOURLY_QUALITY, REFUND_MATCHES
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    frame,
    make_message,
    rows,
    write_file,
)

STREAMING_JOB_RESULTS = {
    "visits": ("gold.visits", CUSTOMER_SESSIONS),
    "refunds": ("quality.refund_matches", REFUND_MATCHES),
    "quality": (
        "quality.hourly_rates",
        f"FROM ({HOURLY_QUALITY}) WHERE topic IN ('transactions', 'refunds')",
    ),
}


@pytest.fixture
def cupel(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    return lambda command, *extra_args: (
        cli.main([*command.split(), *extra_args]),
        capsys.readouterr().out,
    )


@pytest.fixture
def archive(lake):
    return SegmentFolder.create(lake.root / "archive", MESSAGE)


@pytest.fixture
def live(lake, archive, tmp_path):
    """Return the CLI options for a streaming command to process all messages in the archive."""
    path_options = f"--lake {lake.root.path} --source {archive.folder.path} --checkpoint {tmp_path}/checkpoint"
    return f"{path_options} --starting earliest --available-now"


def test_load_backfill_compact_and_expire(cupel, lake, odd_dir):
    path_options = f"--source {odd_dir}/raw_transactions.parquet --target {lake['bronze.transactions'].path}"
    table_options = f"--lake {lake.root.path} --layer bronze --table transactions"
    exit_code, report = cupel(
        f"ingest-batch {path_options} --partition-date 2024-03-01"
    )
    assert (exit_code, json.loads(report)["records"]) == (0, 565)
    cupel(f"backfill {path_options} --first 2024-01-10 --last 2024-01-15")
    assert lake["bronze.transactions"].partitions() == [
        "2024-01-10",
        "2024-01-15",
        "2024-03-01",
    ]
    assert json.loads(cupel(f"compact {table_options}")[1])["files_after"] == 3
    assert (
        json.loads(cupel(f"expire {table_options} --as-of 2024-05-01")[1])["kept_rows"]
        == 565
    )


def test_refresh_check_and_query(cupel, spark, lake, odd_dir, tmp_path):
    lake_option = f"--lake {lake.root.path}"
    cupel(f"load-customers {lake_option} --source {odd_dir}/customer_snapshot.parquet")
    stages = json.loads(
        cupel(
            f"refresh {lake_option} --source {odd_dir}/raw_transactions.parquet --run-id 1"
        )[1]
    )
    assert list(stages) == ["bronze", "silver", "checks", "gold"]

    exit_code, summary = cupel(
        f"check {lake_option} --layer silver --table transactions --as-of 2024-03-01"
    )
    assert (exit_code, json.loads(summary)["total_checks"]) == (EXIT_BLOCKED, 6)
    checks_path = write_file(
        tmp_path / "checks.json",
        json.dumps([{"check": "null_rate", "column": "event_id"}]),
    )
    assert (
        cupel(
            f"check {lake_option} --layer silver --table transactions --checks {checks_path}"
        )[0]
        == 0
    )
    empty_partition_command = f"check {lake_option} --layer silver --table transactions --checks {checks_path} --partitions 2001-01-01"
    assert cupel(empty_partition_command)[0] == EXIT_BLOCKED
    assert cupel(f"check {lake_option} --layer gold --table segment_daily")[0] == 0

    count_sql = "SELECT (SELECT count(*) FROM silver_transactions) AS silver, count(*) AS gold FROM gold_segment_daily"
    cupel(f"sql {lake_option} --output {tmp_path}/answer", count_sql)
    assert rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        (stages["silver"], stages["gold"])
    ]
    assert (
        "null_rate:event_id"
        in cupel(f"sql {lake_option}", "SELECT check_name FROM quality_results")[1]
    )

    cupel(f"export-gauges {lake_option} --output {tmp_path}/gauges")
    blocking_gauge = 'cupel_check_blocking{table="transactions",layer="silver",check_name="null_rate:customer_id"} 1.0'
    assert (blocking_gauge,) in rows(spark.read.text(f"{tmp_path}/gauges"))


def test_replay_star_schema_and_clustering(cupel, lake, odd_dir, tmp_path):
    lake_option = f"--lake {lake.root.path}"
    cupel(f"load-customers {lake_option} --source {odd_dir}/customer_snapshot.parquet")
    for table in ("stores", "products"):
        cupel(
            f"load-table {lake_option} --table {table} --source {odd_dir}/{table}.parquet"
        )
    _, stages = cupel(
        f"refresh {lake_option} --source {odd_dir}/raw_transactions.parquet --run-id 1 --through silver"
    )

    change_counts = json.loads(cupel(f"replay {lake_option} --since 1970-01-01")[1])
    expected_count = (
        json.loads(stages)["silver"]
        + change_counts.get("added", 0)
        - change_counts.get("removed", 0)
    )
    cupel(f"build-star {lake_option}")
    table_options = f"{lake_option} --layer gold --table fact_transactions"
    _, report = cupel(
        f"cluster {table_options} --target {tmp_path}/clustered --columns customer_key order_id"
    )
    assert change_counts and json.loads(report)["rows"] == expected_count


def test_late_refresh_with_custom_checks_breaches_sla_and_erasure_persists_after_replay(
    cupel, lake, odd_dir, tmp_path
):
    lake_option = f"--lake {lake.root.path}"
    silver = lake["silver.transactions"]
    checks_path = write_file(
        tmp_path / "checks.json", json.dumps([{"check": "volume_spike"}])
    )
    options = f"--run-id 1 --due 2024-03-01T06:00 --load-checks {checks_path} --silver-checks {checks_path}"
    cupel(f"load-customers {lake_option} --source {odd_dir}/customer_snapshot.parquet")
    cupel(
        f"refresh {lake_option} --source {odd_dir}/raw_transactions.parquet {options}"
    )
    saved_checks_df = (
        lake["quality.results"].read().select("layer", "check_name").distinct()
    )
    assert rows(saved_checks_df) == [
        ("bronze", "volume_spike"),
        ("silver", "volume_spike"),
    ]
    assert "refresh_gold" in cupel(f"breaches {lake_option}")[1]

    cdc_log_path = write_file(
        tmp_path / "log.json",
        '{"customer_id":1,"lsn":1,"op":"d","after":{"segment":""}}',
    )
    customer_row_count = silver.read().filter("customer_id = 1").count()
    assert json.loads(
        cupel(f"erase-customers {lake_option} --source {cdc_log_path}")[1]
    ) == {"erased_rows": customer_row_count}
    cupel(f"replay {lake_option} --since 1970-01-01")
    replayed_df = clean_transactions(
        with_quality_flags(fix_time_units(lake["bronze.transactions"].read()))
    )
    assert rows(silver.read().filter("erased"), "record_id") == rows(
        replayed_df.filter("customer_id = 1"), "record_id"
    )
    assert customer_row_count and silver.read().filter("customer_id = 1").isEmpty()


def test_refresh_quarantines_malformed_csv_rows_after_clean_load(
    cupel, lake, odd_dir, tmp_path
):
    lake_option = f"--lake {lake.root.path}"
    cupel(f"load-customers {lake_option} --source {odd_dir}/customer_snapshot.parquet")
    # The second amount is intentionally malformed.
    for day, amount in enumerate(("2.5", '"12,50"'), 1):
        lines = (
            "record_id,event_id,timestamp,amount,landed_at",
            f"{day},e,1,{amount},2024-01-0{day}T12:00:00Z",
        )
        cupel(
            f"refresh {lake_option} --source {write_file(tmp_path / f'{day}.csv', *lines)} --run-id {day} --through silver"
        )
    assert rows(lake["silver.transactions"].read(), "record_id", "amount") == [(1, 2.5)]
    assert rows(lake["quarantine.transactions"].read(), "record_id", "_unreadable") == [
        (2, '{"amount":"12,50"}')
    ]


def test_backfill_from_dated_folders(cupel, lake, tmp_path):
    write_file(tmp_path / "csv/dt=2024-01-02/a.csv", "event_id", "e")
    bronze = lake["bronze.transactions"]
    cupel(
        f"backfill-folders --sources {tmp_path}/csv --target {bronze.path} --first 2024-01-01 --last 2024-01-31"
    )
    assert bronze.partitions() == ["2024-01-02"]


def test_ingests_hourly_exports_and_saved_api_responses(cupel, lake, odd_dir):
    cupel(
        f"ingest-hourly --lake {lake.root.path} --source {odd_dir}/raw_transactions.parquet"
    )
    assert lake["bronze.hourly_transactions"].read().count() == 565
    cupel(
        f"ingest-responses --lake {lake.root.path} --source {odd_dir}/api_responses.parquet"
    )
    assert (
        lake["bronze.api_transactions"].read().count()
        == query_duckdb(odd_dir, API_RECORDS).num_rows
    )


def test_named_query_matches_reference_sql(cupel, spark, odd_dir, tmp_path):
    cupel(f"query sla_breaches --data {odd_dir} --output {tmp_path}/answer")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/answer"), odd_dir, BREACHES)


def test_ingest_stream_loads_topic_into_bronze(
    cupel, spark, lake, odd_dir, archive, live
):
    messages_df = read_table(spark, odd_dir, "topic_messages")
    archive.publish(messages_df, ARRIVAL_ORDER)
    cupel(f"ingest-stream --topic refunds {live}")
    assert (
        lake["bronze.refunds"].read().count()
        == messages_df.filter("topic = 'refunds'").count()
    )


def test_watch_files_ingests_landing_folder(cupel, lake, tmp_path):
    write_file(tmp_path / "landing/dt=1/a.json", '{"event_id":"e"}')
    bronze = lake["bronze.transactions"]
    cupel(
        f"watch-files --source {tmp_path}/landing --target {bronze.path} --checkpoint {tmp_path}/c --available-now"
    )
    assert rows(bronze.read(), "event_id") == [("e",)]


@pytest.mark.parametrize("job", STREAMING_JOB_RESULTS)
def test_streaming_job_matches_reference_sql_and_checkpoints_any_state(
    cupel, spark, lake, odd_dir, archive, live, tmp_path, job
):
    cupel(
        f"load-customers --lake {lake.root.path} --source {odd_dir}/customer_snapshot.parquet"
    )
    archive.publish(
        read_table(spark, odd_dir, "topic_messages").union(
            create_heartbeat(spark, END_OF_TIME)
        ),
        ARRIVAL_ORDER,
    )
    cupel(f"stream {job} {live}")
    output_table, reference_sql = STREAMING_JOB_RESULTS[job]
    assert_matches_sql(
        lake[output_table].read().drop("batch_id", "arrival_date", LAST_BATCH),
        odd_dir,
        reference_sql,
    )
    assert any((tmp_path / "checkpoint" / "state").rglob("*.changelog")) == (
        job != "quality"
    )


def test_applies_cdc_changes_from_files_then_topic(
    cupel, spark, lake, odd_dir, archive, live
):
    source_options = f"--source {odd_dir}/customer_cdc.parquet --snapshot {odd_dir}/customer_snapshot.parquet"
    cupel(f"apply-changes --lake {lake.root.path} {source_options}")
    customer_table = lake["silver.current_customers"]
    assert_matches_sql(customer_table.read().drop("bucket"), odd_dir, CURRENT_CUSTOMERS)

    # The second message is intentionally malformed.
    values = [
        {"op": "u", "source": {"lsn": 2**62}, "after": {"segment": "newest"}},
        b"{",
    ]
    messages = [
        make_message(offset, "2024-03-01", value, CUSTOMER_CHANGES)
        for offset, value in enumerate(values)
    ]
    archive.publish(
        frame(
            spark,
            MESSAGE,
            [{**message, "key": b'{"customer_id":1}'} for message in messages],
        ),
        ARRIVAL_ORDER,
    )
    cupel(f"stream customers {live}")
    assert rows(
        customer_table.read().filter("customer_id = 1"), "segment", "is_deleted"
    ) == [("newest", False)]
    assert rows(lake["quarantine.customer_changes"].read(), "offset", "value") == [
        (1, b"{")
    ]

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from cupel.bronze.batch import with_ingestion_date_from_arrival, load_by_arrival
from cupel.monitoring import sla
from cupel.monitoring.run_log import RunAttempt, read_run_log
from cupel.plans.corrections import (
    fix_time_units,
    replay_bronze,
    restate_totals,
    update_totals,
)
from cupel.plans.promotion import promote_orders
from cupel.plans.refresh import STAGES, RefreshRun
from cupel.quality.checks import MeanDriftCheck, NullRateCheck
from cupel.silver.transactions import clean_transactions
from cupel.sources.location import Location
from tests.support import at, list_data_files, frame, to_epoch_millis, rows

EXPORT_SCHEMA = "record_id long, event_id string, timestamp long, amount double, customer_id long, landed_at timestamp"
ORDER_SCHEMA = (
    "customer_id long, store_id long, order_ts timestamp, total_amount decimal(18,2)"
)
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
MONDAY = to_epoch_millis("2024-01-01T10:00")
TUESDAY = to_epoch_millis("2024-01-02T10:00")


@pytest.fixture
def customers(spark):
    return frame(spark, "customer_id long, segment string", [(1, " Retail")])


def exports(spark, landed_at, *records):
    return frame(spark, EXPORT_SCHEMA, [(*record, at(landed_at)) for record in records])


def test_blocked_date_keeps_existing_gold_rows_and_saves_check_results(
    spark, lake, customers
):
    gold = lake["gold.store_orders"]
    history = lake["quality.results"]
    valid_orders = [
        (1, 1, at("2024-01-01"), Decimal(5)),
        (1, None, at("2024-01-02"), Decimal(6)),
    ]
    promote_orders(frame(spark, ORDER_SCHEMA, valid_orders), customers, gold, history)

    new_orders = [
        (1, 1, at("2024-01-01"), Decimal(1)),
        (404, None, at("2024-01-02"), Decimal(100)),
    ]
    promotion_status = promote_orders(
        frame(spark, ORDER_SCHEMA, valid_orders + new_orders), customers, gold, history
    )
    assert rows(promotion_status) == [(FIRST, 0, 1, True), (SECOND, 1, 1, False)]
    assert rows(gold.read(), "order_date", "orders", "revenue") == [
        (FIRST, 2, 6),
        (SECOND, 1, 6),
    ]
    assert history.read().count() == 12


@pytest.mark.parametrize("stage", STAGES)
def test_refresh_recovers_from_crash_before_stage_commit_without_loss_or_duplicates(
    spark, lake, customers, monkeypatch, stage
):
    load = exports(
        spark,
        "2024-01-03",
        (1, "a", MONDAY, 5.0, 1),
        (2, "b", TUESDAY, None, 1),
        (3, None, MONDAY, 1.0, 1),
    )
    refresh = RefreshRun(lake, load, customers, "night/1")
    create_json = Location.create_json

    def crash_before_stage_commit(location, document):
        if location.path.endswith(f"/{stage}.json"):
            raise KeyboardInterrupt
        create_json(location, document)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "create_json", crash_before_stage_commit)
        refresh.run()

    assert [record.row_count for record in refresh.run()] == [3, 2, 4, 1]
    table_names = [
        "bronze.transactions",
        "silver.transactions",
        "quarantine.transactions",
        "quality.results",
    ]
    assert [lake[name].read().count() for name in table_names] == [3, 2, 1, 4]
    assert rows(lake["gold.segment_daily"].read()) == [(FIRST, "retail", 1, 5, 1)]


def test_refresh_skips_completed_stages_and_next_run_applies_corrections(
    spark, lake, customers
):
    load = exports(
        spark, "2024-01-03", (1, "a", MONDAY, 5.0, 1), (2, "b", TUESDAY, None, 1)
    )
    first_run = RefreshRun(lake, load, customers, "1")
    first_run.run(through="silver")
    silver_files = list_data_files(lake["silver.transactions"])
    first_run.run()
    assert list_data_files(lake["silver.transactions"]) == silver_files

    gold_files = list_data_files(lake["gold.segment_daily"])
    RefreshRun(
        lake, exports(spark, "2024-01-04", (3, "b", TUESDAY, 7.0, 1)), customers, "2"
    ).run()
    assert rows(lake["gold.segment_daily"].read(), "event_date", "revenue") == [
        (FIRST, 5),
        (SECOND, 7),
    ]
    assert gold_files < list_data_files(lake["gold.segment_daily"])


def test_load_failing_checks_stays_in_bronze_and_leaves_silver_unchanged(
    spark, lake, customers
):
    valid = exports(spark, "2024-01-03", (1, "a", MONDAY, 5.0, 1))
    invalid = exports(
        spark, "2024-01-04", (2, "a", MONDAY, 500.0, 1), (3, None, MONDAY, 1.0, 1)
    )
    RefreshRun(
        lake,
        valid.union(invalid),
        customers,
        "1",
        load_checks=[NullRateCheck("event_id")],
        silver_checks=[],
    ).run()
    assert lake["bronze.transactions"].read().count() == 3
    assert rows(lake["silver.transactions"].read(), "record_id") == [(1,)]
    assert rows(lake["gold.segment_daily"].read(), "revenue") == [(5,)]
    saved_results = rows(lake["quality.results"].read(), "layer", "scope", "passed")
    assert saved_results == [
        ("bronze", "2024-01-03", True),
        ("bronze", "2024-01-04", False),
    ]


def test_drift_from_stored_history_blocks_gold_promotion_and_alerts_once(
    spark, lake, customers
):
    def run_refresh(run_id, landed_at, amounts):
        sales = [
            (day, f"e{day}", to_epoch_millis(f"2024-02-{day:02}"), amount, 1)
            for day, amount in amounts.items()
        ]
        RefreshRun(
            lake,
            exports(spark, landed_at, *sales),
            customers,
            run_id,
            silver_checks=[MeanDriftCheck("amount")],
        ).run()

    run_refresh("history", "2024-02-12", {day: 10.0 + day % 2 for day in range(5, 13)})
    for run_id in ("night", "rerun"):
        run_refresh(run_id, "2024-02-13", {13: 100.0})
    assert lake["gold.segment_daily"].partitions()[-1] == "2024-02-12"
    assert lake["quality.results"].read().count() == 10
    alerts = rows(
        lake["quality.alerts"].read(), "scope", "check_name", "severity", "details"
    )
    assert alerts == [
        ("2024-02-13", "mean_drift:amount", "critical", "100.0 vs a usual 10.5")
    ]


def test_refresh_does_not_restore_erased_customer(spark, lake, customers):
    lake["silver.erased_customers"].overwrite(customers.select("customer_id"))
    load = exports(
        spark, "2024-01-03", (1, "a", MONDAY, 5.0, 1), (2, "b", MONDAY, 5.0, 2)
    )
    RefreshRun(lake, load, customers, "1").run(through="silver")
    assert rows(lake["silver.transactions"].read(), "customer_id", "erased") == [
        (None, True),
        (2, False),
    ]


def test_sla_breaches_from_run_log_include_running_stages(lake):
    now = datetime.now(UTC)
    assert rows(read_run_log(lake)) == []
    first_attempt = RunAttempt(lake, "refresh", "night/1")
    with first_attempt.stage("bronze", now - timedelta(hours=1)) as entry:
        entry.update(rows_written=3)
    with pytest.raises(ZeroDivisionError), first_attempt.stage("silver", now):
        raise ZeroDivisionError

    with RunAttempt(lake, "refresh", "night/1").stage("silver", now):
        run_log = read_run_log(lake)
        as_of = now + timedelta(hours=1)
        assert rows(run_log, "attempt", "stage", "status", "rows_written", "error") == [
            (1, "bronze", "success", 3, None),
            (1, "silver", "failed", None, "ZeroDivisionError()"),
            (2, "silver", "running", None, None),
        ]
        breaches = rows(sla.find_breaches(run_log, as_of), "job", "still_open")
        assert breaches == [("refresh_bronze", False), ("refresh_silver", True)]


def test_restate_totals_replaces_corrected_row_and_is_idempotent(spark, lake):
    tables = lake["silver.transactions"], lake["gold.store_daily"]
    initial_load = exports(
        spark, "2024-01-03", (1, "a", MONDAY, 5.0, 1), (2, "b", TUESDAY, 6.0, 1)
    )
    update_totals(with_ingestion_date_from_arrival(initial_load), *tables)
    monday_files = {name for name in list_data_files(tables[1]) if "01-01" in name}

    late_load = with_ingestion_date_from_arrival(
        exports(spark, "2024-01-09", (3, "b", TUESDAY, 8.0, 1))
    )
    assert rows(restate_totals(late_load, *tables)) == [(SECOND, None, 1, 1, 6, 8)]
    assert rows(restate_totals(late_load, *tables)) == []
    assert monday_files < list_data_files(tables[1])


def test_replay_preserves_bronze_and_older_silver_and_is_idempotent(spark, lake):
    bronze = lake["bronze.transactions"]
    silver = lake["silver.transactions"]
    retained = exports(
        spark,
        "2024-01-03",
        (2, "b", TUESDAY, 1.0, 1),
        (3, "b", TUESDAY * 1000 + 999, 1.0, 1),
    )
    expired = exports(spark, "2024-01-01", (1, "a", MONDAY, 1.0, 1))
    load_by_arrival(retained, bronze)
    silver.overwrite(
        clean_transactions(with_ingestion_date_from_arrival(retained.union(expired)))
    )
    bronze_files = list_data_files(bronze)

    changes = replay_bronze(bronze, silver, fix_time_units, since=SECOND)
    assert rows(replay_bronze(bronze, silver, fix_time_units, since=SECOND)) == []
    assert rows(changes, "record_id", "change") == [(2, "removed"), (3, "added")]
    assert rows(silver.read(), "record_id") == [(1,), (3,)]
    assert list_data_files(bronze) == bronze_files

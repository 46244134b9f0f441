from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from cupel.bronze.batch import ingest_batch
from cupel.operators.joins import orphans
from cupel.quality.anomalies import detect_amount_drift, detect_volume_spikes
from cupel.quality.checks import (
    ComplianceCheck,
    FreshnessCheck,
    MeanDriftCheck,
    NullRateCheck,
    ReferentialCheck,
    RuleCheck,
    SchemaCheck,
    UniqueCheck,
    VolumeCheck,
)
from cupel.quality.results import RunSummary, save_results, summarize
from cupel.quality.runner import CheckSuite
from cupel.quality.suites import build_suite_from_config, run_and_save
from cupel.sources.datasets import read_tables
from cupel.sources.files import read_source
from tests.support import at, frame, sort_records, to_epoch_millis, rows, write_file

NOW = at("2024-03-01")
INFINITY = float("inf")


def get_check_result(check, df):
    (result,) = rows(
        CheckSuite("t", "silver", [check]).run(df, NOW),
        "passed",
        "metric_value",
        "details",
    )
    return result


@pytest.mark.parametrize(
    "actual, expected",
    [
        ("extra int, b string, a long", (True, 1.0, "")),
        ("a long, B string", (False, 0.0, "Missing columns: ['b'].")),
        (
            "a int",
            (
                False,
                0.0,
                "Missing columns: ['b']. Type mismatches: {'a': ('bigint', 'int')}.",
            ),
        ),
    ],
)
def test_schema_check(spark, actual, expected):
    assert (
        get_check_result(
            SchemaCheck(StructType.fromDDL("a long NOT NULL, b string")),
            frame(spark, actual, []),
        )
        == expected
    )


@pytest.mark.parametrize(
    "values, limit, expected",
    [
        ([None, 1.0, float("nan"), 0.0], 0.25, (True, 0.25, "1/4 nulls (25.000%)")),
        ([None] + [1.0] * 127, 0.0078124, (False, 0.007813, "1/128 nulls (0.781%)")),
        ([None, 1.0, 1.0], 0.333333, (False, 0.333333, "1/3 nulls (33.333%)")),
        ([], 1.0, (False, 1.0, "Empty table — possible upstream failure")),
    ],
)
def test_null_rate_check(spark, values, limit, expected):
    assert (
        get_check_result(
            NullRateCheck("a.b", limit), frame(spark, "`a.b` double", zip(values))
        )
        == expected
    )


@pytest.mark.parametrize(
    "keys, expected",
    [
        ([1, 2, 2, None], (False, 0.75, "3 orphan records (75.000%)")),
        ([2] + [1] * 1999, (True, 0.0005, "1 orphan records (0.050%)")),
        ([], (True, 0.0, "0 orphan records (0.000%)")),
    ],
)
def test_referential_check(spark, keys, expected):
    parents = frame(spark, "id long", [(1,), (1,), (None,)])
    assert (
        get_check_result(
            ReferentialCheck("parent", parents, "id"),
            frame(spark, "parent int", zip(keys)),
        )
        == expected
    )


@pytest.mark.parametrize(
    "keys, expected",
    [
        (
            [(1, "a"), (1, "b"), (None, "a")],
            (True, 0.0, "0 duplicate records (0.000%)"),
        ),
        (
            [(1, "a"), (1, "a"), (1, "a"), (None, None), (None, None)],
            (False, 0.6, "3 duplicate records (60.000%)"),
        ),
        ([], (True, 0.0, "0 duplicate records (0.000%)")),
    ],
)
def test_unique_check(spark, keys, expected):
    assert (
        get_check_result(
            UniqueCheck(["n", "name"]), frame(spark, "n int, name string", keys)
        )
        == expected
    )


@pytest.mark.parametrize("limit, passes", [(0.25, True), (0.24, False)])
def test_rule_check_counts_false_but_not_null(spark, limit, passes):
    df = frame(spark, "n int", [(1,), (2,), (0,), (None,)])
    assert get_check_result(RuleCheck("positive", "n > 0", limit), df) == (
        passes,
        0.25,
        "1 failing records (25.000%)",
    )


@pytest.mark.parametrize(
    "count, passes", [(1, False), (2, True), (4, True), (5, False)]
)
def test_volume_check(spark, count, passes):
    assert get_check_result(VolumeCheck(2, 4), spark.range(count)) == (
        passes,
        count,
        f"Row count {count} vs expected [2, 4]",
    )


@pytest.mark.parametrize(
    "data_type, newest, expected",
    [
        ("timestamp", at("2024-02-29"), (True, 24.0, "24.0")),
        ("timestamp", at("2024-02-28T23:59:59"), (False, 24.0, "24.0")),
        ("timestamp", at("2024-03-01T01:15"), (True, -1.25, "-1.3")),
        ("timestamp", None, (False, INFINITY, "inf")),
        ("timestamp_ntz", datetime(2024, 2, 29, 22), (True, 2.0, "2.0")),
        ("date", date(2024, 2, 28), (False, 48.0, "48.0")),
    ],
)
def test_freshness_check(spark, data_type, newest, expected):
    *expected_result, hours = expected
    df = frame(spark, f"time {data_type}", [(newest,), (None,)])
    assert get_check_result(FreshnessCheck("time"), df) == (
        *expected_result,
        f"Latest event {hours}h ago (SLA: 24h)",
    )


def test_rejects_invalid_severity_that_would_never_block_promotion():
    with pytest.raises(ValueError, match="CRITICAL"):
        NullRateCheck("a", severity="CRITICAL")


def test_suite_results_match_individual_check_results(spark, odd_dir):
    orders, customers, stores = read_tables(
        spark, odd_dir, "retail_orders", "customer_snapshot", "stores"
    )
    check_configs = [
        {
            "check": "null_rate",
            "column": "customer_id",
            "max_rate": 0.5,
            "severity": "info",
        },
        {"check": "referential", "child_key": "customer_id", "parents": "customers"},
        {"check": "freshness", "column": "order_ts"},
        {"check": "referential", "child_key": "store_id", "parents": "stores"},
        {"check": "volume", "min_rows": 1, "max_rows": 10},
        {"check": "schema", "expected": "order_id long"},
        {"check": "unique", "columns": ["customer_id", "order_ts"]},
        {"check": "rule", "rule": "not_negative", "condition": "total_amount >= 0"},
    ]
    suite = build_suite_from_config(
        "orders",
        "silver",
        check_configs,
        {"customers": customers, "stores": stores}.get,
    )
    individual_results = [
        rows(CheckSuite("orders", "silver", [check]).run(orders, NOW))[0]
        for check in suite.checks
    ]
    assert rows(suite.run(orders, NOW)) == sort_records(individual_results)


def test_only_critical_failures_block_promotion_and_every_run_is_saved(spark, lake):
    history = lake["quality.results"]
    df = frame(spark, "a int, b int", [(1, None)])
    non_blocking = [NullRateCheck("a"), VolumeCheck(2, 4)]
    assert not run_and_save(CheckSuite("t", "silver", non_blocking), df, history)[
        1
    ].blocks_promotion

    results, summary = run_and_save(
        CheckSuite("t", "silver", [*non_blocking, NullRateCheck("b")]), df, history, NOW
    )
    assert summary == RunSummary(3, 1, 2, 1, 1 / 3, ["1/1 nulls (100.000%)"])
    assert summary.blocks_promotion
    assert rows(results.select("run_ts").distinct()) == [
        ("2024-03-01T00:00:00.000000",)
    ]
    assert history.read().count() == 5
    assert summarize(results.limit(0)) == RunSummary(0, 0, 0, 0, 0.0, [])


@pytest.mark.parametrize("run_id", ["nightly 2024-03-01T00:00/a=b", "007"])
def test_save_results_is_idempotent_per_run_id(spark, lake, run_id):
    results = CheckSuite("t", "silver", [VolumeCheck(0, 9)]).run(spark.range(3))
    for _ in range(2):
        assert rows(
            save_results(results, lake["quality.results"], run_id), "run_id"
        ) == [(run_id,)]
    assert lake["quality.results"].read().count() == 1


def days(count):
    return [date(2024, 1, 1) + timedelta(days=n) for n in range(count)]


def test_classifies_volume_anomalies_and_treats_z_score_of_three_as_normal(spark):
    # The first seven days have a mean of 10 and a standard deviation of 1.
    baseline = [9, 9, 9, 10, 11, 11, 11]
    series = {
        "edge": [*baseline, 13],
        "up": [*baseline, 14],
        "gap": [*baseline, 0, 1],
        "flat": [10] * 7 + [99],
    }
    records = [
        (name, day)
        for name, counts in series.items()
        for day, n in zip(days(9), counts)
        for _ in range(n)
    ]
    results = detect_volume_spikes(
        frame(spark, "source string, load_date date", records)
    ).filter("load_date = '2024-01-08'")
    expected = {"edge": "normal", "up": "spike", "gap": "drop", "flat": "unknown"}
    assert dict(rows(results, "source", "verdict")) == expected


def test_amount_drift_detects_shifts_in_mean_and_variance(spark):
    records = [
        (day, 10 + n % 3 + sign * (1 + n % 2))
        for n, day in enumerate(days(30))
        for sign in (-1, 1)
    ]
    records[20:22] = [(days(30)[10], 100), (days(30)[10], 103)]
    records[56:58] = [(days(30)[28], 1), (days(30)[28], 21)]
    drifted = detect_amount_drift(
        frame(spark, "event_date date, amount long", records)
    ).filter("drifted")
    assert rows(drifted, "event_date") == [(days(30)[10],), (days(30)[28],)]


def test_freshness_parses_epoch_millis_and_ignores_out_of_range_values(spark):
    df = frame(
        spark,
        "timestamp long",
        [(to_epoch_millis("2024-02-29T21:00"),), (2**62,), (None,)],
    )
    assert get_check_result(FreshnessCheck("timestamp"), df) == (
        True,
        3.0,
        "Latest event 3.0h ago (SLA: 24h)",
    )


# Some of these values are intentionally malformed.
DIRTY_FILES = {
    "a.json": [
        f'{{"event_id":"a","customer_id":1,"timestamp":{to_epoch_millis("2024-02-29T12:00")}}}',
        '{"event_id":"b","customer_id":"C-1","timestamp":"n/a"}',
        '{"event_id":"c","customer_id":"1","timestamp":"5"}',
        '{"event_id":"d","customer_id":404,"timestamp":99999999999999999999}',
    ],
    "a.csv": [
        "event_id,customer_id,timestamp",
        f"a,1,{to_epoch_millis('2024-02-29T12:00')}",
        "b,C-1,n/a",
        "c,1,5",
        "d,404,",
    ],
}


@pytest.mark.parametrize("name", DIRTY_FILES)
def test_checks_give_exact_results_on_dirty_files_before_and_after_ingestion(
    spark, lake, tmp_path, name
):
    source = write_file(tmp_path / name, *DIRTY_FILES[name])
    customers = frame(spark, "customer_id long", [(1,)])
    ingest_batch(source, lake["bronze.transactions"], "2024-03-01")
    for df in (read_source(spark, source), lake["bronze.transactions"].read()):
        assert get_check_result(ReferentialCheck("customer_id", customers), df)[:2] == (
            False,
            0.5,
        )
        assert get_check_result(FreshnessCheck("timestamp"), df)[:2] == (True, 12.0)
        assert get_check_result(ComplianceCheck(customers.schema), df)[:2] == (
            False,
            0.25,
        )
        assert rows(orphans(df, "customer_id", customers), "event_id") == [
            ("b",),
            ("d",),
        ]


@pytest.mark.parametrize(
    "newest",
    ["2024-02-29T12:00:00", "2024-02-29 14:00:00+02:00", "2024-02-29T12:00:00Z"],
)
def test_freshness_parses_timestamp_strings_and_ignores_invalid_values(spark, newest):
    df = frame(
        spark,
        "time string",
        [(newest,), ("2024-02-29",), ("soon",), ("2024-99-99",), (None,)],
    )
    assert get_check_result(FreshnessCheck("time"), df)[:2] == (True, 12.0)


def test_mean_drift_uses_calendar_day_lookback_and_runs_alongside_other_checks(spark):
    records = [
        (date(2024, 1, day), amount, 1)
        for day, amount in ((1, 1.0), (2, 3.0), (3, 2.0), (4, 6.0), (9, 99.0))
    ]
    checks = [
        MeanDriftCheck("amount", lookback_days=4),
        UniqueCheck(["key"]),
        NullRateCheck("amount"),
    ]
    suite = CheckSuite("t", "silver", checks)
    df = frame(spark, "day date, amount double, key int", records)
    results = suite.run_by(df, "day")
    drift = rows(
        results.filter("check_name = 'mean_drift:amount'"),
        "day",
        "metric_value",
        "passed",
    )
    assert [row[1:] for row in drift] == [
        (None, True),
        (None, True),
        (0.0, True),
        (4.0, False),
        (None, True),
    ]
    assert results.count() == 15
    with pytest.raises(ValueError, match="compares days"):
        suite.run(df)

import json
from datetime import UTC, date, datetime
from hashlib import md5

import pytest
from pyspark.sql.functions import col, dayofmonth
from pyspark.sql.types import StructType

from cupel.bronze import queries
from cupel.bronze.batch import (
    LoadReport,
    backfill,
    backfill_folders,
    ingest_batch,
    load_by_arrival,
)
from cupel.bronze.flags import FLAGS, ROW_HASH, with_quality_flags
from cupel.bronze.responses import ingest_responses
from tests.support import at, list_data_files, frame, rows, write_file

EXPORT_SCHEMA = "event_id string, timestamp long, amount double, landed_at timestamp"


def exports(spark, *arrival_times):
    return frame(
        spark,
        EXPORT_SCHEMA,
        [
            (f"e{n}", 1, 1.0, at(arrival_time))
            for n, arrival_time in enumerate(arrival_times)
        ],
    )


@pytest.mark.parametrize(
    "schema, cases",
    [
        (
            "event_id string, timestamp long, amount double",
            {
                ("e1", 1705312800000, 10.5): (True, True, True, "e1|1705312800000"),
                (" ", 0, -1.0): (True, False, False, " |0"),
                ("", -1, float("nan")): (False, False, True, "|-1"),
                (None, 5, 0.0): (False, True, True, "5"),
                ("é", None, None): (True, False, True, "é"),
                (None, None, None): (False, False, True, ""),
            },
        ),
        (
            "event_id long, timestamp string, amount string",
            {
                (7, "0012", "12.50"): (True, True, True, "7|0012"),
                (7, "2024-01-15", "12,50"): (True, False, False, "7|2024-01-15"),
            },
        ),
        ("timestamp double", {(1.5,): (False, False, True, "1.5")}),
        ("unrelated int", {(1,): (False, False, True, "")}),
    ],
)
def test_quality_flags_and_row_hash(spark, schema, cases):
    input_df = frame(
        spark, f"n int, {schema}", [(n, *record) for n, record in enumerate(cases)]
    )
    expected = [
        (n, *flags, md5(key.encode()).hexdigest())
        for n, (*flags, key) in enumerate(cases.values())
    ]
    assert rows(with_quality_flags(input_df), "n", *FLAGS, ROW_HASH) == expected


def test_ingest_reports_record_counts_and_stores_lineage(lake, tmp_path):
    # The second line is intentionally malformed.
    source = write_file(
        tmp_path / "in/a.json", '{"event_id":"e","timestamp":1,"amount":2.5}', "{bad"
    )
    bronze = lake["bronze.transactions"]
    start_time = datetime.now(UTC)
    for _ in range(2):
        assert ingest_batch(source, bronze, "2024-01-15") == LoadReport(
            date(2024, 1, 15), records=2, flagged=1
        )
    actual = rows(
        bronze.read(),
        "event_id",
        "_corrupt_record",
        "_source_file",
        col("_ingestion_ts") >= start_time,
    )
    assert actual == [
        (None, "{bad", f"file:{source}", True),
        ("e", None, f"file:{source}", True),
    ]


def test_new_columns_evolve_schema_and_empty_source_clears_partition(lake, tmp_path):
    bronze = lake["bronze.transactions"]
    ingest_batch(
        write_file(tmp_path / "a.csv", "event_id,timestamp,amount", "a,1,n/a"),
        bronze,
        "2024-01-01",
    )
    ingest_batch(
        write_file(tmp_path / "b.json", '{"event_id":"b","amount":2.5,"coupon":"X"}'),
        bronze,
        "2024-01-02",
    )
    actual = rows(bronze.read(), "event_id", "amount", "_unreadable", "coupon")
    assert actual == [("a", None, '{"amount":"n/a"}', None), ("b", 2.5, None, "X")]

    (tmp_path / "csv").mkdir()
    assert ingest_batch(f"{tmp_path}/csv/", bronze, "2024-01-01").records == 0
    assert rows(bronze.read(), "event_id") == [("b",)]


# The second day's values are intentionally malformed.
CLEAN_AND_DIRTY_DAYS = {
    "json": [
        ['{"event_id":"1","timestamp":1705312800000,"amount":2}'],
        [
            '{"event_id":"a","timestamp":1705312800000,"amount":"2.50"}',
            '{"event_id":"b","timestamp":1705312800000.5,"amount":"12,50"}',
        ],
    ],
    "csv": [
        ["event_id,timestamp,amount", "1,1705312800000,2"],
        [
            "AMOUNT,event_id,timestamp",
            "2.50,a,1705312800000",
            '"12,50",b,1705312800000.5',
        ],
    ],
}


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
@pytest.mark.parametrize("ending", CLEAN_AND_DIRTY_DAYS)
def test_dirty_data_parsing_is_independent_of_load_order_and_other_rows(
    lake, tmp_path, ending, order
):
    bronze = lake["bronze.transactions"]
    for day in order:
        source = write_file(
            tmp_path / f"{day}.{ending}", *CLEAN_AND_DIRTY_DAYS[ending][day]
        )
        ingest_batch(source, bronze, date(2024, 1, 1 + day))
    assert rows(bronze.read(), "event_id", "timestamp", "amount", *FLAGS, ROW_HASH) == [
        (
            "1",
            1705312800000,
            2.0,
            True,
            True,
            True,
            md5(b"1|1705312800000").hexdigest(),
        ),
        (
            "a",
            1705312800000,
            2.5,
            True,
            True,
            True,
            md5(b"a|1705312800000").hexdigest(),
        ),
        ("b", None, None, True, False, False, md5(b"b|1705312800000.5").hexdigest()),
    ]
    ((rescued_json, *flags),) = rows(
        with_quality_flags(bronze.read()).dropna(subset="_unreadable"),
        "_unreadable",
        *FLAGS,
    )
    assert (json.loads(rescued_json), flags) == (
        {"timestamp": "1705312800000.5", "amount": "12,50"},
        [True, False, False],
    )


def test_nested_values_evolve_struct_schema_or_are_rescued_as_text(lake, tmp_path):
    bronze = lake["bronze.transactions"]
    devices_by_day = [
        ['{"build":1}'],
        ['{"model":"m"}'],
        ['{"build":"x","model":"n"}', '{"model":"o","build":2}'],
        ['"none"'],
    ]
    for day, devices in enumerate(devices_by_day, 1):
        source = write_file(
            tmp_path / f"{day}.json",
            *[f'{{"n":{day},"device":{device}}}' for device in devices],
        )
        ingest_batch(source, bronze, date(2024, 1, day))
    assert rows(bronze.read(), "n", "device.model", "device.build", "_unreadable") == [
        (1, None, 1, None),
        (2, "m", None, None),
        (
            3,
            "n",
            None,
            json.dumps({"device": devices_by_day[2][0]}, separators=(",", ":")),
        ),
        (3, "o", 2, None),
        (4, None, None, '{"device":"none"}'),
    ]


@pytest.mark.parametrize(
    "name, lines",
    [("a.csv", ["amount,other", "n/a,1"]), ("a.json", ['{"amount":"n/a","x":1}'])],
)
def test_explicit_schema_selects_columns_and_flags_unparseable_values(
    lake, tmp_path, name, lines
):
    bronze = lake["bronze.transactions"]
    schema = StructType.fromDDL("amount float, quantity int")
    ingest_batch(write_file(tmp_path / name, *lines), bronze, "2024-01-01", schema)
    assert [field for field in bronze.schema() if field.name[0] not in "_i"] == list(
        schema
    )
    assert rows(bronze.read(), "_dq_amount_positive", "_unreadable") == [
        (False, '{"amount":"n/a"}')
    ]


def test_folder_backfill_reads_only_date_range_and_clears_dates_without_source(
    lake, tmp_path
):
    bronze = lake["bronze.transactions"]
    sources = [f"{tmp_path}/json", f"{tmp_path}/csv"]
    for day in ("2024-01-03", "2024-01-04"):
        ingest_batch(
            write_file(tmp_path / "old.json", '{"event_id":"old"}'), bronze, day
        )
    out_of_range_files = {name for name in list_data_files(bronze) if "01-04" in name}
    write_file(
        tmp_path / "json/dt=2024-01-01/deep/a.txt", '{"event_id":"a","store_id":1}'
    )
    write_file(tmp_path / "csv/dt=2024-01-02/b.csv", "event_id,store_id", "b,S-1")
    # This file is not valid gzip, so reading it would fail the job.
    write_file(tmp_path / "json/dt=2024-01-04/c.json.gz", "not compressed")

    backfill_folders(sources, bronze, "2023-12-31", "2024-01-03")
    backfill_folders(sources, bronze, "2023-01-01", "2023-01-02")
    actual = rows(
        bronze.read(),
        dayofmonth("ingestion_date"),
        "event_id",
        "store_id",
        "_unreadable",
    )
    assert actual == [
        (1, "a", 1, None),
        (2, "b", None, '{"store_id":"S-1"}'),
        (4, "old", None, None),
    ]
    assert out_of_range_files < list_data_files(bronze)
    with pytest.raises(FileNotFoundError):
        backfill_folders(
            [f"{tmp_path}/misspelt/json"], bronze, "2024-01-01", "2024-01-03"
        )


def test_rejects_invalid_partition_date(lake, tmp_path):
    with pytest.raises(ValueError):
        ingest_batch(
            write_file(tmp_path / "a.json", "{}"),
            lake["bronze.transactions"],
            "2024-01-15' OR '1'='1",
        )
    assert not lake["bronze.transactions"].exists()


def test_backfill_overwrites_only_partitions_in_range(spark, lake, tmp_path):
    bronze = lake["bronze.transactions"]
    source = str(tmp_path / "exports.parquet")
    load_by_arrival(
        exports(spark, "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"), bronze
    )
    out_of_range_files = {
        name for name in list_data_files(bronze) if "01-01" in name or "01-04" in name
    }
    exports(
        spark,
        "2024-01-01T23:59:59.999",
        "2024-01-02",
        "2024-01-02T23:59:59",
        "2024-01-04",
    ).write.parquet(source)

    backfill(source, bronze, "2024-01-02", "2024-01-03")
    assert rows(bronze.read().groupBy(dayofmonth("ingestion_date")).count()) == [
        (1, 1),
        (2, 2),
        (4, 1),
    ]
    assert out_of_range_files < list_data_files(bronze)


def test_hourly_partition_overwrite_preserves_other_hours(spark, lake):
    bronze = lake["bronze.hourly_transactions"]
    load_by_arrival(
        exports(spark, "2024-01-01T09:59", "2024-01-01T10:00", "2024-01-01T10:30"),
        bronze,
    )
    load_by_arrival(exports(spark, "2024-01-01T10:15"), bronze)
    actual = rows(bronze.read(), "ingestion_hour", "landed_at")
    assert actual == [(9, at("2024-01-01T09:59")), (10, at("2024-01-01T10:15"))]


def test_invalid_responses_are_quarantined_and_ingest_is_idempotent(spark, lake):
    # The error and truncated response bodies are synthetic test data.
    responses = [(200, '{"data":[{"event_id":"e"}]}'), (200, '{"data":[]}')]
    responses += [(200, '{"data":[{'), (503, "busy"), (None, None)]
    responses_df = frame(
        spark,
        "response_id long, fetched_at timestamp, http_status int, body string",
        [(n, at("2024-01-01"), *response) for n, response in enumerate(responses)],
    )
    bronze = lake["bronze.api_transactions"]
    quarantine = lake["quarantine.api_responses"]
    for _ in range(2):
        ingest_responses(responses_df, bronze, quarantine)
    assert rows(bronze.read(), "event_id", *FLAGS) == [("e", True, False, True)]
    assert rows(quarantine.read(), "response_id", "http_status", "body", "reason") == [
        (2, 200, '{"data":[{', "no_page"),
        (3, 503, "busy", "request_failed"),
        (4, None, None, "request_failed"),
    ]


def test_lineage_records_source_file_for_every_row(spark, odd_dir):
    lineage_df = (
        queries.batch_lineage(spark, odd_dir).dropna().groupBy("_source_file").count()
    )
    assert rows(lineage_df) == [
        (
            f"file:{odd_dir}/raw_transactions.parquet",
            queries.raw_exports(spark, odd_dir).count(),
        )
    ]

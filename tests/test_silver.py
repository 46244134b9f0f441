import json
from datetime import date
from decimal import Decimal

from pyspark.sql.types import StructType

from cupel.bronze.batch import with_ingestion_date_from_arrival
from cupel.bronze.queries import bronze_rows
from cupel.schemas import MESSAGE
from cupel.silver.customers import normalize_customers
from cupel.silver.enforcement import compliance_rate, enforce_schema
from cupel.silver.queries import silver_all_routes
from cupel.silver.repairs import repair_messages
from cupel.silver.transactions import (
    invalid_transactions,
    merge_load,
    rebuild_silver,
    valid_transactions,
)
from cupel.sources.datasets import read_table
from tests.support import (
    at,
    list_data_files,
    frame,
    make_message,
    to_epoch_millis,
    rows,
)

MONDAY = to_epoch_millis("2024-01-01T10:00")
TUESDAY = to_epoch_millis("2024-01-02T10:00")


def load(spark, *records):
    schema = "record_id long, event_id string, timestamp long, amount double, landed_at timestamp"
    return with_ingestion_date_from_arrival(
        frame(spark, schema, [(*record, at("2024-01-03")) for record in records])
    )


def test_invalid_rows_are_quarantined_with_reasons_and_never_replace_valid_duplicates(
    spark, lake
):
    bronze = load(
        spark,
        (1, "e", MONDAY, 5.0),
        (2, "e", MONDAY, float("nan")),
        (3, "", 2**62, -1.0),
        (4, "f", None, None),
    )
    silver = lake["silver.transactions"]
    quarantine = lake["quarantine.transactions"]
    for _ in range(2):
        rebuild_silver(bronze, silver, quarantine)
        assert rows(silver.read(), "record_id", "amount") == [(1, Decimal("5.00"))]
        assert rows(quarantine.read(), "record_id", "failed_flags") == [
            (2, ["amount_in_range"]),
            (3, ["_dq_has_event_id", "_dq_amount_positive", "timestamp_in_range"]),
            (4, ["_dq_has_timestamp"]),
        ]
    assert set(bronze.columns) < set(quarantine.read().columns)


def test_every_bronze_row_is_either_valid_or_invalid(spark, odd_dir):
    bronze = bronze_rows(spark, odd_dir)
    classified_ids = rows(valid_transactions(bronze), "record_id") + rows(
        invalid_transactions(bronze), "record_id"
    )
    assert sorted(classified_ids) == rows(bronze, "record_id")


def test_silver_casts_numeric_strings_from_bronze(spark):
    records = [
        ("e", str(MONDAY), "12.50", "C-7", at("2024-01-03")),
        ("f", str(MONDAY), "12,50", "7", at("2024-01-03")),
    ]
    schema = "event_id string, timestamp string, amount string, customer_id string, landed_at timestamp"
    df = frame(spark, schema, records)
    valid = valid_transactions(with_ingestion_date_from_arrival(df))
    assert rows(valid, "event_time", "amount", "customer_id") == [
        (at("2024-01-01T10:00"), Decimal("12.50"), None)
    ]


def test_merge_load_rewrites_only_affected_date_partitions(spark, lake):
    silver = lake["silver.transactions"]
    merge_load(
        load(
            spark, (5, "a", MONDAY, 1.0), (6, "b", TUESDAY, 2.0), (7, "c", TUESDAY, 3.0)
        ),
        silver,
        1,
    )
    monday_files = {name for name in list_data_files(silver) if "01-01" in name}

    correction = (8, "b", TUESDAY, 20.0)
    stale = (1, "c", TUESDAY, 30.0)
    assert merge_load(load(spark, correction, stale), silver, 2) == [date(2024, 1, 2)]
    merge_load(load(spark, correction), silver, 3)
    assert rows(
        silver.read(), "event_id", "amount", "inserted_load", "current_load"
    ) == [
        ("a", 1, 1, 1),
        ("b", 20, 1, 2),
        ("c", 3, 1, 1),
    ]
    assert monday_files < list_data_files(silver)


def test_enforce_schema_flags_failed_casts_but_not_missing_values(spark):
    values = [("1", 2, 0), ("x", 2**40, 0), (None, None, 0), ("4", 5, 0)]
    records = frame(spark, "n string, size long, surplus int", values)
    enforced = enforce_schema(
        records, StructType.fromDDL("n long, size int, absent string")
    )
    assert (
        rows(enforced, "failed_columns", "compliant").count((["n", "size"], False)) == 1
    )
    assert compliance_rate(enforced) == 0.75


def test_repairs_only_unambiguous_strings(spark):
    payloads = [
        {"timestamp": MONDAY, "amount": 1.5, "customer_id": 7},
        {
            "timestamp": "2024-01-01T11:00:00+01:00",
            "amount": "12,5",
            "customer_id": "C-7",
        },
        {"timestamp": "2024-01-01T10:00:00", "amount": "1,250", "customer_id": "7"},
        {"timestamp": MONDAY, "amount": "-3,00"},
    ]
    messages = frame(
        spark,
        MESSAGE,
        [
            make_message(n, "2024-01-02", {"event_id": "e", **p})
            for n, p in enumerate(payloads)
        ],
    )
    assert rows(repair_messages(messages).drop("topic", "partition", "event_id")) == [
        (1, MONDAY, 12.5, 7, ["timestamp", "amount", "customer_id"], [], True),
        (2, None, None, 7, ["customer_id"], ["timestamp", "amount"], False),
        (3, MONDAY, -3.0, None, ["amount"], [], False),
    ]


def test_normalize_customers_is_idempotent(spark, odd_dir):
    normalized = normalize_customers(read_table(spark, odd_dir, "customer_snapshot"))
    assert rows(normalize_customers(normalized)) == rows(normalized)


def test_malformed_or_incomplete_duplicate_from_another_source_does_not_overwrite_valid_values(
    spark, tmp_path
):
    def make_event(event_id, **fields):
        return {"event_id": event_id, "timestamp": MONDAY, **fields}

    exported = [
        make_event(
            name, record_id=1, amount=20.99, customer_id=7, landed_at=at("2024-01-02")
        )
        for name in "abcd"
    ]
    # The later duplicates are intentionally malformed or incomplete.
    page = json.dumps(
        {"data": [make_event("a", amount="20,99"), make_event("c", customer_id="C-7")]}
    )
    messages = [
        make_message(0, "2024-01-03", make_event("b", amount="n/a")),
        make_message(1, "2024-01-03", make_event("d", amount="5.00")),
    ]
    export_schema = "record_id long, event_id string, timestamp long, amount double, customer_id long, landed_at timestamp"
    response_schema = (
        "response_id long, fetched_at timestamp, http_status int, body string"
    )
    tables = {
        "raw_transactions": frame(spark, export_schema, exported),
        "topic_messages": frame(spark, MESSAGE, messages),
        "api_responses": frame(
            spark, response_schema, [(1, at("2024-01-03"), 200, page)]
        ),
        "landing_lines": frame(
            spark,
            "file_path string, line_no long, line string, landed_at timestamp",
            [],
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(
        silver_all_routes(spark, str(tmp_path)),
        "event_id",
        "amount",
        "customer_id",
        "routes",
    ) == [
        ("a", Decimal("20.99"), 7, ["export"]),
        ("b", Decimal("20.99"), 7, ["export"]),
        ("c", Decimal("20.99"), 7, ["export", "rest_page"]),
        ("d", Decimal("5.00"), 7, ["export", "message"]),
    ]

import json
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from cupel.bronze.batch import with_ingestion_date_from_arrival
from cupel.cdc import queries
from cupel.cdc.apply import apply_changes, load_snapshot
from cupel.cdc.envelopes import change_rules, decode_changes
from cupel.cdc.erasure import erase_customers
from cupel.operators.validation import filter_valid_rows, filter_invalid_rows
from cupel.schemas import MESSAGE, MONEY, struct_of
from cupel.upkeep.compaction import compact
from tests.support import (
    at,
    list_data_files,
    frame,
    make_message,
    rows,
    inject_rewrite_failure,
    stored_bytes,
    with_read_counter,
)

CHANGE_SCHEMA = "customer_id long, lsn long, op string, after struct<segment string>"
ROW_SCHEMA = struct_of(segment=StringType(), balance=MONEY)


def test_decodes_bare_and_wrapped_envelopes_and_rejects_invalid_messages(spark):
    def make_change(op, lsn, **row_images):
        return {
            "op": op,
            "source": {"lsn": lsn, "ts_ms": 10 * lsn, "table": "customers"},
            "ts_ms": 999,
            **row_images,
        }

    def wrap_with_schema(payload):
        return {"schema": {"type": "struct"}, "payload": payload}

    # The truncated value and the message without a key are synthetic.
    key_value_pairs = [
        (
            {"customer_id": 1},
            make_change("c", 1, after={"segment": "retail", "balance": "2.50"}),
        ),
        (
            wrap_with_schema({"customer_id": 1}),
            wrap_with_schema(make_change("d", 2, before={"balance": 2.5}, after=None)),
        ),
        ({"customer_id": 1}, None),
        ({"customer_id": 2}, b'{"op": "u", "source": {"lsn": 4'),
        (None, make_change("t", 5)),
    ]
    messages = [
        make_message(offset, "2024-01-15", value)
        | {"key": key and json.dumps(key).encode()}
        for offset, (key, value) in enumerate(key_value_pairs)
    ]
    decoded_df = decode_changes(frame(spark, MESSAGE, messages), ROW_SCHEMA)
    assert rows(
        filter_valid_rows(decoded_df, change_rules()),
        "lsn",
        "customer_id",
        "op",
        "before",
        "after",
        "ts_ms",
    ) == [
        (1, 1, "c", None, {"segment": "retail", "balance": Decimal("2.50")}, 10),
        (2, 1, "d", {"segment": None, "balance": Decimal("2.50")}, None, 20),
    ]
    assert rows(
        filter_invalid_rows(decoded_df, change_rules()), "offset", "failed_flags"
    ) == [
        (3, ["has_position", "known_operation"]),
        (4, ["has_key", "known_operation"]),
    ]


def test_apply_changes_write_size_is_independent_of_table_size(spark, lake):
    table = lake["silver.current_customers"]
    bytes_written = []
    for num_customers in (1_000, 200_000):
        load_snapshot(
            spark.range(num_customers).selectExpr(
                "id AS customer_id", "md5(string(id)) AS segment"
            ),
            table,
        )
        sizes_before = stored_bytes(table)
        apply_changes(
            frame(
                spark,
                CHANGE_SCHEMA,
                [(n, num_customers, "u", {"segment": "new"}) for n in range(100)],
            ),
            table,
        )
        assert sizes_before.items() <= stored_bytes(table).items()
        bytes_written.append(
            sum(stored_bytes(table).values()) - sum(sizes_before.values())
        )
    assert bytes_written[1] == pytest.approx(bytes_written[0], rel=0.05)

    compact(table)
    for stored_df in (table.read(), spark.read.parquet(table.path)):
        assert rows(stored_df.groupBy("lsn").count()) == [
            (None, 199_900),
            (200_000, 100),
        ]


def test_second_snapshot_inserts_only_new_customers(spark, lake):
    table = lake["silver.current_customers"]
    for snapshot in ([(1, "first")], [(1, "second"), (2, "second")]):
        load_snapshot(frame(spark, "customer_id long, segment string", snapshot), table)
    assert rows(table.all_versions(), "customer_id", "segment") == [
        (1, "first"),
        (2, "second"),
    ]


@pytest.mark.parametrize("stopped", [False, True])
def test_erasure_rewrites_only_partitions_of_currently_deleted_customers(
    spark, lake, monkeypatch, stopped
):
    silver = lake["silver.transactions"]
    erasure_registry = lake["silver.erased_customers"]
    sales = [
        (1, 1, "call me", date(2024, 1, 1)),
        (2, None, "till", date(2024, 1, 1)),
        (3, 2, "back", date(2024, 1, 2)),
    ]
    silver.overwrite(
        frame(
            spark,
            "record_id long, customer_id long, note string, event_date date",
            sales,
        )
    )
    unaffected_files = {name for name in list_data_files(silver) if "01-02" in name}
    changes_df = frame(
        spark,
        CHANGE_SCHEMA,
        [(1, 1, "d", None), (1, 1, "d", None), (2, 2, "d", None), (2, 3, "c", {})],
    )
    if stopped:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            inject_rewrite_failure(patch, silver)
            erase_customers(changes_df, silver, erasure_registry)

    assert [
        erase_customers(changes_df, silver, erasure_registry) for _ in range(2)
    ] == [1, 0]
    stored_rows = rows(
        silver.read(),
        "record_id",
        "customer_id",
        "note",
        col("erased").eqNullSafe(True),
    )
    assert stored_rows == [
        (1, None, None, True),
        (2, None, "till", False),
        (3, 2, "back", False),
    ]
    assert unaffected_files < list_data_files(silver)
    all_files_df = spark.read.parquet(*map(str, stored_bytes(silver)))
    assert (
        stopped or all_files_df.filter("customer_id = 1 OR note = 'call me'").isEmpty()
    )


def test_erasure_query_scans_exports_once_for_load_and_once_for_replay(
    spark, tmp_path, monkeypatch
):
    # The sales and their notes are synthetic.
    sales = [
        (1, "a", 1, "first try"),
        (2, "a", 1, "call me"),
        (3, "b", None, "till"),
        (4, "c", 2, None),
    ]
    records = [
        (*sale, 1_000, 5.0, at("2024-01-03"))
        for sale in [*sales, *sales, (5, None, 1, "no id")]
    ]
    sale_schema = "record_id long, event_id string, customer_id long, note string"
    exports_df, read_counter = with_read_counter(
        frame(
            spark,
            f"{sale_schema}, timestamp long, amount double, landed_at timestamp",
            records,
        )
    )
    monkeypatch.setattr(
        queries, "bronze_rows", lambda *_: with_ingestion_date_from_arrival(exports_df)
    )
    pq.write_table(
        frame(spark, CHANGE_SCHEMA, [(1, 1, "d", None)] * 2).toArrow(),
        tmp_path / "customer_cdc.parquet",
    )

    actual = rows(
        queries.cdc_erase_customers(spark, str(tmp_path)),
        "record_id",
        "customer_id",
        "note",
        "erased",
    )
    assert actual == [
        (2, None, None, True),
        (3, None, "till", False),
        (4, 2, None, False),
    ]
    assert read_counter.value == 2 * len(records)

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructType

from cupel.functions.conversion import parse_number
from cupel.functions.dates import (
    MAX_EPOCH_MILLIS,
    MIN_EPOCH_MILLIS,
    instant_of_millis,
    utc_date,
    utc_hour,
)
from cupel.functions.money import to_money
from cupel.functions.payloads import parse_object, with_payload
from cupel.functions.text import label
from cupel.schemas import MONEY, struct_of
from tests.support import at, frame, rows


def evaluate(spark, data_type, values, column_fn):
    indexed_df = frame(spark, f"n int, value {data_type}", enumerate(values))
    return [result for _, result in rows(indexed_df, "n", column_fn(col("value")))]


def test_dates_and_hours_are_utc_in_any_session_time_zone(spark):
    timestamps = [
        at("2024-01-01T00:00"),
        at("2024-01-01T23:59:59.999999"),
        at("1969-12-31T23:59:59.9"),
        None,
    ]
    expected_dates = [date(2024, 1, 1), date(2024, 1, 1), date(1969, 12, 31), None]
    assert evaluate(spark, "timestamp", timestamps, utc_date) == expected_dates
    assert evaluate(spark, "timestamp", timestamps, utc_hour) == [0, 23, 23, None]


def test_out_of_range_epoch_millis_return_null(spark):
    cases = {
        MIN_EPOCH_MILLIS - 1: None,
        MIN_EPOCH_MILLIS: at("1900-01-01"),
        -1: at("1969-12-31T23:59:59.999"),
        MAX_EPOCH_MILLIS: at("9999-12-31T23:59:59.999"),
        MAX_EPOCH_MILLIS + 1: None,
        2**63 - 1: None,
    }
    assert evaluate(spark, "long", cases, instant_of_millis) == list(cases.values())


def test_to_money_rounds_decimal_representation_half_up(spark):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        0.004: "0.00",
        1e12: "1e12",
        -0.01: None,
        1e13: None,
        float("nan"): None,
    }
    assert evaluate(spark, "double", cases, to_money) == [
        text and Decimal(text) for text in cases.values()
    ]


@pytest.mark.parametrize(
    "target, cases",
    [
        (
            LongType(),
            {
                " +7 ": 7,
                "-007": -7,
                "1.0": None,
                "1e3": None,
                "7\t": None,
                "7\n": None,
                "9" * 19: None,
            },
        ),
        (
            DoubleType(),
            {
                ".5": 0.5,
                "5.": 5.0,
                "-1E-2": -0.01,
                "12,50": None,
                "1d": None,
                "NaN": None,
                " ": None,
            },
        ),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "1e16": None,
                "1e-999999999": 0,
                "0e50": 0,
                "1e999999999": None,
            },
        ),
    ],
)
def test_parse_number_accepts_only_decimal_notation(spark, target, cases):
    assert evaluate(
        spark, "string", cases, lambda text: parse_number(text, target)
    ) == list(cases.values())


def test_label_trims_only_spaces_and_lowercases_unicode(spark):
    texts = [" TÉLÉPHONE ", "Web\t", "ΟΔΟΣ", "İ"]
    assert evaluate(spark, "string", [*texts, "  "], label) == [
        *[text.strip(" ").lower() for text in texts],
        None,
    ]


def test_payload_must_be_exactly_one_complete_json_object(spark):
    # The malformed payloads are synthetic.
    cases = {
        b' {"b":"\\u00e9","a":1,"other":[]} ': {"a": 1, "b": "é"},
        b'{"a":"1","b":12}': {"a": None, "b": "12"},
        b'{"a":1.5,"B":"x"}': {"a": None, "b": None},
        b'{"complete":false,"payload":3}': {"a": None, "b": None},
        b'{"values":[{"a":1}],"a":[2],"b":"x"}': {"a": None, "b": "x"},
        **dict.fromkeys([b'{"a":1},"b":"x"', b'1,{"a":1}', b'{"a":1},', b'{"a":1}]']),
        **dict.fromkeys(
            [
                None,
                b"",
                b"null",
                b"[]",
                b'[{"a":1}]',
                b'{"a":1',
                b'{"a":1}}',
                b'{"a":1} x',
            ]
        ),
        **dict.fromkeys(
            [
                b'{"a":1}{"a":2}',
                b'{"a":1},{"a":2}',
                b"{'a':1}",
                b'{"a":NaN}',
                b'{"b":"\xff"}',
            ]
        ),
    }
    schema = StructType.fromDDL("a long, b string")
    assert evaluate(
        spark, "binary", cases, lambda value: parse_object(value, schema)
    ) == list(cases.values())
    parsed_df = with_payload(
        frame(spark, "n int, value binary", enumerate(cases)), "value", schema
    )
    assert rows(parsed_df, "n", "payload") == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    "schema", [struct_of(n=LongType()), struct_of(), MapType(StringType(), LongType())]
)
def test_parse_object_rejects_json_injection(spark, schema):
    # All but the first payload are crafted to escape the JSON wrapper used for parsing.
    payloads = [
        '{"n":5}',
        '{"n":5}],"x":[1',
        '{"n":5}],"complete":true} x',
        '{"n":5},{}]}',
        '{"n":5},{"n":6}',
        "null",
        "",
    ]
    is_parsed = evaluate(
        spark, "string", payloads, lambda value: parse_object(value, schema).isNotNull()
    )
    assert is_parsed == [True] + [False] * 6

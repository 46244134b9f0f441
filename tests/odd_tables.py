"""Small source tables made up mostly of edge cases: nulls, ties, duplicates, cycles and boundary values.

All people, addresses and corrupted texts here are synthetic test data.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, to_epoch_millis

INSTANT = pa.timestamp("us", "UTC")
MONEY = pa.decimal128(18, 2)
ID = pa.int64()
TEXT = pa.string()
MAX_EPOCH_MILLIS = 253_402_300_799_999

TIMESTAMPS = [
    "2024-01-02T23:59:59.999",
    "2024-01-10T00:00:00",
    "2024-01-15T11:59:59.999",
    "2024-01-15T12:00:00",
    "2024-01-16T03:00:00",
    "2024-01-21T00:00:00",
    "2024-01-31T23:59:59.999",
    "2024-02-01T00:00:00",
    "2024-02-08T18:30:00",
    "2024-02-11T00:00:00",
    "2024-02-15T00:00:00",
    "2024-02-29T00:00:00",
]
BAD_MILLIS = [
    None,
    0,
    -1,
    1,
    1_705_320_000,
    1_705_320_000_000_999,
    MAX_EPOCH_MILLIS + 1,
    2**63 - 1,
    to_epoch_millis("2099-01-01"),
]
AMOUNTS = [
    10.0,
    10.0,
    19.99,
    2.675,
    1.005,
    0.004,
    0.0,
    250.5,
    None,
    -0.01,
    1e12,
    1e12 + 1,
]
CHANNELS = [
    "till",
    "till",
    " TILL ",
    "Téléphone",
    "TÉLÉPHONE",
    "web\t",
    "",
    "  ",
    None,
    "UNKNOWN",
]
CUSTOMER_IDS = [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, -1, 99, None]
RECORD_TYPES = {
    "event_id": TEXT,
    "timestamp": ID,
    "amount": pa.float64(),
    **dict.fromkeys(
        ["customer_id", "order_id", "store_id", "product_id", "quantity"], ID
    ),
    **dict.fromkeys(["event_type", "channel", "note"], TEXT),
}
ATTRIBUTE_TYPES = {
    **dict.fromkeys(["full_name", "email", "phone", "segment", "country"], TEXT),
    "balance": MONEY,
}

MISTYPED_VALUES = {
    "event_id": [17, True],
    "timestamp": ["1705320000000", "2024-01-15T12:00:00Z", "", [1]],
    "amount": ["12.50", "-3.5", "12,50", "n/a", "NaN", "", True, {"value": 1}, 7],
    "customer_id": ["C-1042", "1", 1.5, 2.0],
    "coupon_code": ["SAVE-10", None],
    "device": [{"model": "m", "build": 4}, {"model": 5, "build": "4"}, "phone", None],
    "Extra.field": [[1, 2], False],
}
NON_OBJECT_LINES = [
    "heartbeat ok",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"event_id":"in-array","timestamp":1705320000000}]',
    '{"event_id":"cut","timestamp":1705320000000,"amount":',
    '{"event_id":"cut","device":{"model":"m"}',
    '{"event_id":"tail","timestamp":1705320000000} and more',
    '{"event_id":"first"}{"event_id":"second"}',
    "{'event_id':'single','timestamp':1705320000000}",
]


def write_edge_case_tables(output_dir, seed=0):
    for name, (types, records) in _TableGenerator(random.Random(seed)).all().items():
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)),
            output_dir / f"{name}.parquet",
        )


class _TableGenerator:
    def __init__(self, source):
        self.random, self.pick = source, source.choice

    def all(self):
        return {
            "raw_transactions": self.exports(),
            "topic_messages": self.messages(),
            "landing_lines": self.lines(),
            "api_responses": self.responses(),
            "retail_orders": self.orders(),
            "customer_snapshot": self.snapshot(),
            "customer_cdc": self.changes(),
            "check_history": self.checks(),
            "job_runs": self.runs(),
            **self.catalog(),
        }

    def sometimes(self, probability):
        return self.random.random() < probability

    def money(self):
        return self.pick(
            [
                None,
                Decimal("0.00"),
                Decimal("10.00"),
                Decimal("29.99"),
                Decimal("-5.00"),
            ]
        )

    def record(self, event_millis=None):
        valid_millis = event_millis or to_epoch_millis(self.pick(TIMESTAMPS))
        return {
            "event_id": self.pick([*"abcdefgh", "A", "a ", " ", "", None, "é|"]),
            "timestamp": (
                self.pick(BAD_MILLIS) if self.sometimes(0.15) else valid_millis
            ),
            "amount": self.pick(AMOUNTS),
            "customer_id": self.pick(CUSTOMER_IDS),
            "order_id": self.pick([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 500, None]),
            "store_id": self.pick([1, 1, 2, 3, 77, None]),
            "product_id": self.pick([1, 1, 2, 3, 4, 5, 6, 88, None]),
            "quantity": self.pick([1, 1, 2, 5, 0, None]),
            "event_type": self.pick(["purchase", " Renewal", "", None]),
            "channel": self.pick(CHANNELS),
            "note": self.pick([None, None, 'says "hi", twice \\', "😀" * 3]),
        }

    def sent(self, event_millis=None):
        record = {
            name: value
            for name, value in self.record(event_millis).items()
            if not self.sometimes(0.03)
        }
        return record | {
            name: self.pick(values)
            for name, values in MISTYPED_VALUES.items()
            if self.sometimes(0.07)
        }

    def payload(self, event_millis=None):
        if self.sometimes(0.1):
            return self.pick([*NON_OBJECT_LINES, "{}", ""])
        return json.dumps(
            self.sent(event_millis),
            ensure_ascii=self.sometimes(0.5),
            sort_keys=self.sometimes(0.5),
        )

    def exports(self):
        records = [
            {"record_id": n, **self.record(), "landed_at": at(self.pick(TIMESTAMPS))}
            for n in range(500)
        ]
        for record, amount in zip(
            records, [float("nan"), float("inf"), float("-inf"), -0.0] * 6
        ):
            record["amount"] = amount
        for n in range(500, 505):
            valid_record = {
                "event_id": f"fine-{n}",
                "timestamp": to_epoch_millis("2024-02-20"),
                "amount": 1.0,
                "customer_id": 2,
            }
            records.append(
                {"record_id": n, **valid_record, "landed_at": at("2024-02-20T01:00")}
            )
        records += self.random.choices(records, k=60)
        self.random.shuffle(records)
        return {"record_id": ID, **RECORD_TYPES, "landed_at": INSTANT}, records

    def messages(self):
        minutes = [0, 0, 15, 30, 60, 61, 150, 7 * 24 * 60]
        arrival_times = sorted(
            at(self.pick(TIMESTAMPS[::2])) + timedelta(minutes=self.pick(minutes))
            for _ in range(700)
        )
        delays_ms = [
            0,
            0,
            1,
            -1,
            60_000,
            1_800_000,
            1_800_001,
            7_199_999,
            7_200_000,
            7_200_001,
            86_400_000,
        ]
        offsets, records = {}, []
        for arrival_time in arrival_times:
            topic_partition = self.pick(["transactions"] * 3 + ["refunds"]), self.pick(
                [0, 0, 0, 1, 2]
            )
            offsets[topic_partition] = offsets.get(topic_partition, 10) + self.pick(
                [1] * 9 + [2, 1000]
            )
            value = self.payload(
                round(arrival_time.timestamp() * 1000) - self.pick(delays_ms)
            ).encode()
            if self.sometimes(0.04):
                value = self.pick(
                    [None, b"\xc3(", b'{"event_id":"\xff","timestamp":1705320000000}']
                )
            records.append(
                (None, value, *topic_partition, offsets[topic_partition], arrival_time)
            )
        types = {
            "key": pa.binary(),
            "value": pa.binary(),
            "topic": TEXT,
            "partition": pa.int32(),
        }
        return _with_field_names(types | {"offset": ID, "timestamp": INSTANT}, records)

    def csv_line(self, columns):
        def format_field(value):
            text = "" if value is None else str(value)
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set(',"') or self.sometimes(0.1)
                else text
            )

        record = self.record()
        if self.sometimes(0.3):
            record[self.pick(["timestamp", "amount", "customer_id"])] = self.pick(
                [
                    "12,50",
                    " 12 ",
                    "+7",
                    "007",
                    "1e3",
                    ".5",
                    "1d",
                    "inf",
                    " ",
                    "9" * 25,
                    "2024-01-15T12:00:00Z",
                ]
            )
        fields = [format_field(record.get(name, "SAVE-5")) for name in columns]
        return ",".join(self.pick([fields] * 6 + [fields[:2], [*fields, "surplus"]]))

    def lines(self):
        reordered_columns = [
            "amount",
            "coupon_code",
            "event_id",
            "channel",
            "timestamp",
        ]
        files = {
            "/raw/json/dt=2024-01-15/a.json": [self.payload() for _ in range(150)],
            "/raw/json/dt=2024-01-16/with space+plus%20.txt": [
                self.payload() for _ in range(20)
            ]
            + ["  "],
            "/raw/json/misplaced.csv": [
                ",".join(RECORD_TYPES),
                self.csv_line(RECORD_TYPES),
            ],
            "/raw/misc/b.json": NON_OBJECT_LINES,
            "/raw/misc/blank.json": [""],
            "/raw/misc/c.jsonl": [self.payload()],
            "/raw/misc/d.JSON": [self.payload()],
            "/raw/csv/dt=2024-01-15/e.csv": [
                ",".join(RECORD_TYPES),
                "",
                *[self.csv_line(RECORD_TYPES) for _ in range(120)],
            ],
            "/raw/csv/dt=2024-01-16/f.csv": [
                ",".join(reordered_columns),
                *[self.csv_line(reordered_columns) for _ in range(30)],
            ],
            "/raw/csv/header-only.csv": [",".join(RECORD_TYPES)],
            "/raw/csv/g.txt": [",".join(RECORD_TYPES), self.csv_line(RECORD_TYPES)],
            "/raw/transactions/parquet/text.parquet": ["not Parquet"],
        }
        records = [
            (path, line_no, line, at(landed_at))
            for (path, lines), landed_at in zip(
                files.items(), TIMESTAMPS[5:] + TIMESTAMPS[:5]
            )
            for line_no, line in enumerate(lines, 1)
        ]
        self.random.shuffle(records)
        return _with_field_names(
            {"file_path": TEXT, "line_no": ID, "line": TEXT, "landed_at": INSTANT},
            records,
        )

    def responses(self):
        non_object_elements = [
            None,
            3,
            "text",
            [1],
            json.dumps({"event_id": "encoded twice"}),
        ]

        def make_page():
            elements = [
                self.pick(non_object_elements) if self.sometimes(0.2) else self.sent()
                for _ in range(self.pick([0, 1, 9]))
            ]
            return json.dumps({"page": self.pick([0, 1, "2", None]), "data": elements})

        invalid_bodies = [
            None,
            "<html>busy</html>",
            '{"error":"slow down"}',
            '{"data":{}}',
            '{"data":null}',
            '{"data":[{}',
        ]
        responses = [(200, body) for body in invalid_bodies] + [
            (self.pick([200] * 5 + [503, None]), make_page()) for _ in range(50)
        ]
        records = [
            (response_id, at(self.pick(TIMESTAMPS)), *response)
            for response_id, response in enumerate(responses)
        ]
        return _with_field_names(
            {
                "response_id": ID,
                "fetched_at": INSTANT,
                "http_status": pa.int32(),
                "body": TEXT,
            },
            records,
        )

    def orders(self):
        timestamps = [*map(at, TIMESTAMPS), at("2024-01-09T23:59:59.999999"), None]
        choices = (CUSTOMER_IDS, [1, 1, 77, None], timestamps, ["paid", None])
        records = [(n, *map(self.pick, choices), self.money()) for n in range(1, 120)]
        records += [
            (200, 2, 2, at("2024-02-28T23:59:59"), "paid", Decimal("5.00")),
            (201, 2, None, at("2024-02-28T10:00:00"), "paid", Decimal("6.00")),
            (202, 3, 3, at("2024-03-01T01:15:00"), "paid", Decimal("7.00")),
        ]
        types = {
            "order_id": ID,
            "customer_id": ID,
            "store_id": ID,
            "order_ts": INSTANT,
            "status": TEXT,
        }
        return _with_field_names(types | {"total_amount": MONEY}, records)

    def attributes(self):
        segment = self.pick(["retail", "retail", " Retail ", "", None])
        country = self.pick(["XA", " xb\t", None])
        return dict.fromkeys(ATTRIBUTE_TYPES) | {
            "full_name": "Made Up",
            "segment": segment,
            "country": country,
        }

    def snapshot(self):
        records = []
        for customer_id in [-1, *range(1, 6), *range(100, 190)]:
            # Accounts 100 to 139 link transitively. An email shared by 20 accounts links them; 21 exceeds the limit.
            email = f"user{customer_id // 2}@mail.example"
            phone = f"+999 {(customer_id + 1) // 2:04d}"
            if customer_id >= 140:
                email = ("none" if customer_id <= 160 else "family") + "@mail.example"
                phone = self.pick([None, "n/a"])
            if customer_id > 180:
                email = self.pick([None, "", "9990050"])
            raw_email = email and self.pick(["{}", " {}\t"]).format(
                self.pick([email, email.upper()])
            )
            contact = {
                "full_name": self.pick(["\r\n Éva  Made\t", " ", None]),
                "email": raw_email,
                "phone": phone,
            }
            account = {
                "customer_id": customer_id,
                "balance": self.money(),
                "created_at": self.pick([at(TIMESTAMPS[0]), None]),
            }
            records.append(
                self.attributes() | (contact if customer_id >= 100 else {}) | account
            )
        return {"customer_id": ID, **ATTRIBUTE_TYPES, "created_at": INSTANT}, records

    def changes(self):
        records = []
        for lsn in self.random.sample(range(-5, 10**12, 10**9), 70):
            op = self.pick("cuuudr")
            before = self.attributes() if op in "ud" and self.sometimes(0.7) else None
            after = (
                self.attributes()
                if self.sometimes(0.1 if op == "d" else 0.95)
                else None
            )
            records.append(
                (
                    lsn,
                    self.pick([1, 1, 1, 2, 3, 6, 7, 99]),
                    op,
                    before,
                    after,
                    to_epoch_millis(self.pick(TIMESTAMPS)),
                )
            )
        row_image_type = pa.struct(ATTRIBUTE_TYPES)
        types = {
            "lsn": ID,
            "customer_id": ID,
            "op": TEXT,
            "before": row_image_type,
            "after": row_image_type,
            "ts_ms": ID,
        }
        return _with_field_names(types, records + self.random.choices(records, k=15))

    def checks(self):
        choices = {
            "check_name": ["volume_check", "null_rate:a", "null_rate:é", "freshness:Z"],
            "table": ["busy", "busy", "quiet"],
            "layer": ["silver", "gold"],
            "passed": [True, False],
            "severity": ["critical", "critical", "CRITICAL", "warning"],
            "metric_value": [
                0.0,
                0.5,
                -2.0,
                40.0,
                float("inf"),
                float("-inf"),
                float("nan"),
            ],
            "threshold": [1.0],
            "details": ["", "b", "B", "ä"],
            "run_ts": [*TIMESTAMPS[:6], "2024-01-15T12:00:00.000001"],
        }
        records = [
            {name: self.pick(values) for name, values in choices.items()}
            for _ in range(160)
        ]
        non_string_types = {
            "passed": pa.bool_(),
            "metric_value": pa.float64(),
            "threshold": pa.float64(),
        }
        return dict.fromkeys(choices, TEXT) | non_string_types, records + records[:25]

    def runs(self):
        # Late runs: 0 to 19 form a dependency chain, 20 to 22 a cycle that 23 depends on, and 24 depends on itself.
        upstream_ids = {n: n - 1 for n in range(24)} | {20: 22, 24: 24}
        records = []
        for run_id in range(120):
            due_ts = at(
                self.pick([*TIMESTAMPS, "2024-02-29T23:30:00", "2024-02-29T23:29:59"])
                if run_id > 24
                else TIMESTAMPS[3]
            )
            delay = timedelta(
                minutes=30,
                microseconds=self.pick([-(10**9), 0, 1, 10**9]) if run_id > 24 else 1,
            )
            finished_ts = None if self.sometimes(0.2) else due_ts + delay
            started_ts = self.pick(
                [
                    None,
                    due_ts + delay,
                    *[due_ts - timedelta(seconds=s) for s in (1, 1, 2.5, 90)],
                ]
            )
            upstream_run_id = upstream_ids.get(
                run_id, self.pick([None, 5, 21, 999, run_id - 1])
            )
            status = self.pick(["success"] * 5 + ["failed", "FAILED"])
            size = self.pick([None, 0, 10**9, 3 * 10**9])
            records.append(
                (
                    run_id,
                    self.pick("aab"),
                    upstream_run_id,
                    due_ts,
                    started_ts,
                    finished_ts,
                    status,
                    size,
                    size,
                )
            )
        timestamp_types = dict.fromkeys(
            ["due_ts", "started_ts", "finished_ts"], INSTANT
        )
        types = {
            "run_id": ID,
            "job": TEXT,
            "upstream_run_id": ID,
            **timestamp_types,
            "status": TEXT,
        }
        return _with_field_names(
            types | {"input_bytes": ID, "rows_written": ID}, records
        )

    def catalog(self):
        stores = [
            (1, "Same", "west", "mall"),
            (2, "Same", None, None),
            (3, None, "", ""),
            (4, "Idle", "east", "mall"),
        ]
        prices = [
            Decimal("9.99"),
            Decimal("20.00"),
            Decimal("0.50"),
            Decimal("0.00"),
            None,
            Decimal("3.00"),
        ]
        products = zip(
            range(1, 7),
            ["Tea", "", None, "Tea", "Jam", "Oil"],
            [12, 21, 23, 404, None, 30],
            prices,
        )
        # Categories 1 to 12 form a chain, 20 to 22 a cycle with 23 as a child, and 30 is its own parent.
        parents = {n: n - 1 or None for n in range(1, 13)} | {
            20: 22,
            21: 20,
            22: 21,
            23: 22,
            30: 30,
            31: 404,
        }
        return {
            "stores": _with_field_names(
                {
                    "store_id": ID,
                    "store_name": TEXT,
                    "sales_region": TEXT,
                    "store_format": TEXT,
                },
                stores,
            ),
            "products": _with_field_names(
                {
                    "product_id": ID,
                    "product_name": TEXT,
                    "category_id": ID,
                    "list_price": MONEY,
                },
                products,
            ),
            "categories": _with_field_names(
                {"category_id": ID, "parent_id": ID, "category_name": TEXT},
                [
                    (node, parent, self.pick(["Food", None]))
                    for node, parent in parents.items()
                ],
            ),
        }


def _with_field_names(types, records):
    return types, [dict(zip(types, record)) for record in records]

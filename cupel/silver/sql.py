"""DuckDB SQL equivalents of the Silver queries."""

from cupel.bronze.sql import (
    AMOUNT_POSITIVE,
    API_ELEMENTS,
    HAS_EVENT_ID,
    HAS_TIMESTAMP,
    IS_FLAGGED,
    MESSAGES,
    PAYLOADS,
)
from cupel.functions.sql import label, to_money
from cupel.sources.sql import CSV_RECORDS, JSON_LINES, parse_integer, parse_number

IS_VALID = """coalesce(
    event_id <> '' AND "timestamp" BETWEEN 1 AND 253402300799999 AND (amount IS NULL OR amount BETWEEN 0 AND 1e12),
    false
)"""


def latest_valid_events(
    source: str = "raw_transactions", order_by: str = "record_id DESC"
) -> str:
    """Build a subquery for the latest valid record of each event. ``order_by`` must sort the latest record first."""
    return f"""(
    SELECT * REPLACE ({to_money("amount")} AS amount, {label("channel")} AS channel,
                      {label("event_type")} AS event_type),
           make_timestamp("timestamp" * 1000) AS event_time,
           CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date
    FROM (
        SELECT * FROM {source} WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY event_id, "timestamp" ORDER BY {order_by}) = 1
    )
)"""


CLEAN_TRANSACTIONS = latest_valid_events()

SILVER_TRANSACTIONS = f"""
SELECT record_id, event_id, event_time, event_date, amount, customer_id, order_id, store_id, product_id, quantity,
       event_type, channel
FROM {CLEAN_TRANSACTIONS}
"""

QUARANTINE_SPLIT = f"""
SELECT record_id, event_id, "timestamp", amount,
       list_filter([
           CASE WHEN NOT {HAS_EVENT_ID} THEN '_dq_has_event_id' END,
           CASE WHEN NOT {HAS_TIMESTAMP} THEN '_dq_has_timestamp' END,
           CASE WHEN NOT {AMOUNT_POSITIVE} THEN '_dq_amount_positive' END
       ], lambda flag: flag IS NOT NULL) AS failed_flags,
       CASE WHEN {IS_FLAGGED} THEN 'quarantine' ELSE 'valid' END AS destination
FROM raw_transactions
"""

EVENT_DUPLICATE_SUMMARY = """
SELECT event_id, "timestamp", max(record_id) AS record_id, last(amount ORDER BY record_id) AS amount,
       last(landed_at ORDER BY record_id) AS landed_at, count(*) AS copies, count(DISTINCT record_id) AS deliveries,
       count(DISTINCT amount) + max(CAST(amount IS NULL AS INT)) > 1 AS amounts_differ
FROM raw_transactions
WHERE event_id <> '' AND "timestamp" > 0
GROUP BY event_id, "timestamp"
"""

ENFORCED_CSV_RECORDS = f"""
WITH converted AS (
    SELECT *, {parse_integer('"timestamp"')} AS millis, {parse_number("amount", "DECIMAL(18, 2)")} AS money,
           {parse_integer("customer_id")} AS customer
    FROM {CSV_RECORDS}
)
SELECT file_path, line_no, event_id, millis AS "timestamp", money AS amount, customer AS customer_id, coupon_code,
       list_filter([
           CASE WHEN converted."timestamp" IS NOT NULL AND millis IS NULL THEN 'timestamp' END,
           CASE WHEN converted.amount IS NOT NULL AND money IS NULL THEN 'amount' END,
           CASE WHEN converted.customer_id IS NOT NULL AND customer IS NULL THEN 'customer_id' END
       ], lambda name: name IS NOT NULL) AS failed_columns,
       len(failed_columns) = 0 AS compliant
FROM converted
"""

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(13)"

NORMALIZED_CUSTOMERS = f"""
SELECT customer_id,
       nullif(trim(full_name, {_WHITESPACE_CHARS}), '') AS full_name,
       nullif(lower(trim(email, {_WHITESPACE_CHARS})), '') AS email,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
       nullif(lower(trim(segment, {_WHITESPACE_CHARS})), '') AS segment,
       nullif(upper(trim(country, {_WHITESPACE_CHARS})), '') AS country,
       balance, created_at
FROM customer_snapshot
"""

CUSTOMER_MASTERS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ' || chr(9))) AS contact FROM customer_snapshot
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM customer_snapshot
), genuine AS (
    SELECT * FROM contacts WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), links AS (
    SELECT one.customer_id AS a, other.customer_id AS b FROM genuine one JOIN genuine other USING (kind, contact)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM customer_snapshot
    UNION
    SELECT customer_id, b FROM reachable JOIN links ON reached = a
)
SELECT customer_id, min(reached) AS master_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reachable GROUP BY customer_id
"""

_NORMALIZED_AMOUNT_TEXT = "if(regexp_full_match(amount_text, '-?[0-9]+,[0-9]{1,2}'), replace(amount_text, ',', '.'), amount_text)"
_NUMERIC_FIELDS = ("timestamp", "amount", "customer_id")
_STRING_VALUE_COLUMNS = ", ".join(
    f"if(json_type(payload, '$.{name}') = 'VARCHAR', payload ->> '{name}', NULL) AS {name}_text"
    for name in _NUMERIC_FIELDS
)


def _string_encoded_fields(null_check: str) -> str:
    exprs = ", ".join(
        f"""if({name}_text IS NOT NULL AND "{name}" {null_check}, '{name}', NULL)"""
        for name in _NUMERIC_FIELDS
    )
    return f"list_filter([{exprs}], lambda name: name IS NOT NULL)"


REPAIRED_MESSAGES = f"""
WITH reread AS (
    SELECT * REPLACE (
        coalesce(
            "timestamp", {parse_integer("timestamp_text")},
            CASE WHEN regexp_full_match(timestamp_text, '[0-9-]{{10}}T[0-9:]{{8}}([.][0-9]{{1,6}})?(Z|[+-][0-9:]{{5}})')
                 THEN epoch_us(TRY_CAST(timestamp_text AS TIMESTAMPTZ)) // 1000 END
        ) AS "timestamp",
        coalesce(amount, {parse_number(_NORMALIZED_AMOUNT_TEXT)}) AS amount,
        coalesce(customer_id, {parse_integer("regexp_replace(customer_id_text, '^C-', '')")}) AS customer_id
    )
    FROM (SELECT *, {_STRING_VALUE_COLUMNS} FROM {MESSAGES})
    WHERE coalesce(timestamp_text, amount_text, customer_id_text) IS NOT NULL
)
SELECT topic, "partition", "offset", event_id, "timestamp", amount, customer_id,
       {_string_encoded_fields("IS NOT NULL")} AS repaired, {_string_encoded_fields("IS NULL")} AS unreadable,
       len(unreadable) = 0 AND {IS_VALID} AS fit_for_silver
FROM reread
"""


def _select_parsed_records(
    route: str, source: str, order_columns: str = "landed_at, line_no"
) -> str:
    return f"""
    SELECT '{route}', {order_columns}, event_id, {parse_integer('"timestamp"')}, {parse_number("amount")},
           {parse_integer("customer_id")}
    FROM {source} WHERE amount IS NULL OR {parse_number("amount")} IS NOT NULL"""


_JSON_TEXT_COLUMNS = ", ".join(
    f"""payload ->> '{name}' AS "{name}" """ for name in ("event_id", *_NUMERIC_FIELDS)
)
_TRANSACTION_PAYLOADS = f"{PAYLOADS} WHERE topic = 'transactions'"
_API_PAYLOADS = f"(SELECT *, element AS payload FROM {API_ELEMENTS})"

ALL_ROUTES = f"""
WITH copies(route, arrived_at, sequence, event_id, "timestamp", amount, customer_id) AS (
    SELECT 'export', landed_at, record_id, event_id, "timestamp", amount, customer_id FROM raw_transactions
    UNION ALL {_select_parsed_records("message", f"(SELECT *, {_JSON_TEXT_COLUMNS} FROM {_TRANSACTION_PAYLOADS})", 'kafka_ts, "offset"')}
    UNION ALL {_select_parsed_records("json_file", f"(SELECT landed_at, line_no, {_JSON_TEXT_COLUMNS} FROM {JSON_LINES})")}
    UNION ALL {_select_parsed_records("csv_file", f"{CSV_RECORDS} JOIN landing_lines USING (file_path, line_no)")}
    UNION ALL {_select_parsed_records("rest_page", f"(SELECT *, {_JSON_TEXT_COLUMNS} FROM {_API_PAYLOADS})", "fetched_at, response_id")}
), valid AS (
    SELECT * REPLACE ({to_money("amount")} AS amount) FROM copies WHERE {IS_VALID}
)
SELECT event_id, make_timestamp("timestamp" * 1000) AS event_time,
       last(amount ORDER BY arrived_at, route, sequence, amount) FILTER (amount IS NOT NULL) AS amount,
       last(customer_id ORDER BY arrived_at, route, sequence, customer_id) FILTER (customer_id IS NOT NULL)
           AS customer_id,
       last(route ORDER BY arrived_at, route) AS route, min(arrived_at) AS first_arrived_at, count(*) AS copies,
       list_sort(list_distinct(list(route))) AS routes
FROM valid GROUP BY event_id, "timestamp"
"""

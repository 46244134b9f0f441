"""DuckDB SQL equivalents of the Bronze queries."""

from cupel.functions.sql import json_fields, json_object, utc_date
from cupel.schemas import TRANSACTION, select_fields

HAS_EVENT_ID = "coalesce(event_id <> '', false)"
HAS_TIMESTAMP = 'coalesce("timestamp" > 0, false)'
AMOUNT_POSITIVE = "coalesce(amount >= 0 OR isnan(amount), true)"
IS_FLAGGED = f"NOT ({HAS_EVENT_ID} AND {HAS_TIMESTAMP} AND {AMOUNT_POSITIVE})"
KEY_HASH = """md5(concat_ws('|', event_id, "timestamp"))"""

# Every message with its payload as a string, or null if the payload is not a JSON object.
PAYLOADS = f"""(
    SELECT topic, "partition", "offset", "timestamp" AS kafka_ts, "value", {json_object("text")} AS payload
    FROM (SELECT *, try(decode("value")) AS text FROM topic_messages)
)"""

MESSAGES = f"""(
    SELECT *, CASE WHEN "timestamp" BETWEEN -2208988800000 AND 253402300799999
                   THEN make_timestamp("timestamp" * 1000) END AS event_time
    FROM (SELECT *, {json_fields("payload", TRANSACTION)} FROM {PAYLOADS})
)"""

RECORD_FIELDS = ", ".join(f'"{name}"' for name in TRANSACTION.names)

EXPORTED_ROWS = "SELECT * FROM raw_transactions"

EVENT_ID_FLAGS = f"SELECT record_id, event_id, {HAS_EVENT_ID} AS _dq_has_event_id FROM raw_transactions"

TIMESTAMP_FLAGS = f'SELECT record_id, "timestamp", {HAS_TIMESTAMP} AS _dq_has_timestamp FROM raw_transactions'

AMOUNT_FLAGS = f"SELECT record_id, amount, {AMOUNT_POSITIVE} AS _dq_amount_positive FROM raw_transactions"

ROW_HASHES = f'SELECT record_id, event_id, "timestamp", {KEY_HASH} AS _dq_row_hash FROM raw_transactions'

DECODED_MESSAGES = f"SELECT {RECORD_FIELDS}, kafka_ts FROM {MESSAGES}"

EVENT_TIMES = f'SELECT topic, "partition", "offset", "timestamp", event_time, kafka_ts FROM {MESSAGES}'

MESSAGE_LINEAGE = f"""
SELECT topic AS _topic, "partition", "offset", kafka_ts, CAST(event_time AS DATE) AS ingestion_date FROM {MESSAGES}
"""

LOAD_REPORT = f"""
SELECT DATE '2024-03-01' AS ingestion_date, count(*) AS records, count(*) FILTER ({IS_FLAGGED}) AS flagged
FROM raw_transactions
"""

STORED_EXPORTS = f"""
SELECT record_id, event_id, "timestamp", amount, customer_id, channel,
       {HAS_EVENT_ID} AS _dq_has_event_id, {HAS_TIMESTAMP} AS _dq_has_timestamp,
       {AMOUNT_POSITIVE} AS _dq_amount_positive, {KEY_HASH} AS _dq_row_hash, '2024-03-01' AS ingestion_date
FROM raw_transactions
"""

# Each element of each successful page, as JSON.
API_ELEMENTS = f"""(
    SELECT response_id, fetched_at,
           CASE WHEN json_type(body, '$.page') LIKE '%BIGINT' THEN TRY_CAST(body ->> 'page' AS BIGINT) END AS page,
           unnest(json_extract(body, '$.data[*]')) AS element,
           generate_subscripts(json_extract(body, '$.data[*]'), 1) AS place
    FROM (SELECT response_id, fetched_at, {json_object("body")} AS body FROM api_responses WHERE http_status = 200)
    WHERE json_type(body, '$.data') = 'ARRAY'
)"""

API_RECORDS = f"""
SELECT response_id, CAST(place - 1 AS INT) AS position, page,
       {json_fields("element", select_fields(TRANSACTION, "event_id", "timestamp", "amount", "customer_id"))},
       CAST({utc_date("fetched_at")} AS VARCHAR) AS ingestion_date
FROM {API_ELEMENTS}
"""

BATCH_STREAM_UNION = f"""
SELECT *, {IS_FLAGGED} AS flagged FROM (
    SELECT 'batch' AS route, record_id, event_id, "timestamp", amount, customer_id, landed_at AS arrived_at
    FROM raw_transactions
    UNION ALL
    SELECT 'stream', NULL, event_id, "timestamp", amount, customer_id, kafka_ts
    FROM {MESSAGES} WHERE topic = 'transactions'
)
"""

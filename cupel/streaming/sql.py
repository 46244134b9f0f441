"""DuckDB SQL for the expected output of each streaming query once its input is fully processed."""

from cupel.bronze.sql import MESSAGES, RECORD_FIELDS
from cupel.functions.sql import label, money_sum, to_money
from cupel.gold.sql import REGION, TOTALS
from cupel.quality.sql import is_orphan
from cupel.silver.sql import IS_VALID, latest_valid_events

_SALES = f"(SELECT * FROM {MESSAGES} WHERE topic = 'transactions')"
_DELAY = "epoch_us(kafka_ts) - epoch_us(event_time)"
_MESSAGES_AND_REVENUE = (
    f"count(*) AS messages, {money_sum(to_money('amount'))} AS revenue"
)

CLEAN_MESSAGES = latest_valid_events(
    f"(SELECT * EXCLUDE event_time FROM {_SALES})",
    'kafka_ts DESC, "partition" DESC, "offset" DESC',
)


def _on_time_messages_sql(topic: str = "transactions", lag_hours: int = 2) -> str:
    lag_micros = lag_hours * 3_600_000_000
    return f"(SELECT * FROM {MESSAGES} WHERE topic = '{topic}' AND {_DELAY} BETWEEN 0 AND {lag_micros - 1})"


def _windowed_sales_sql(
    group_alias: str, group_expr: str, minutes: int, slide: int, lag_hours: int = 2
) -> str:
    return f"""
SELECT time_bucket(INTERVAL {slide} MINUTES, event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL {minutes} MINUTES AS window_end, {group_expr} AS {group_alias}, {_MESSAGES_AND_REVENUE}
FROM {_on_time_messages_sql(lag_hours=lag_hours)}, range(0, {minutes}, {slide}) steps(back)
GROUP BY 1, 3
"""


RECEIVED_MESSAGES = (
    "SELECT * FROM topic_messages WHERE topic IN ('transactions', 'refunds')"
)

STREAMED_BRONZE = f"""
SELECT {RECORD_FIELDS}, kafka_ts, event_time, topic AS _topic, CAST(event_time AS DATE) AS ingestion_date FROM {_SALES}
"""

STORED_MESSAGES_PER_DATE = f"""
SELECT topic AS _topic, CAST(event_time AS DATE) AS ingestion_date, count(*) AS messages,
       min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival
FROM {MESSAGES}
GROUP BY topic, ingestion_date
"""

STORED_LATE_SALES = f"""
SELECT "partition", "offset", event_id, event_time, kafka_ts FROM {_SALES} WHERE {_DELAY} >= 7200000000
"""

DEAD_LETTERS = f"""
SELECT topic, "partition", "offset", kafka_ts, "value",
       CASE WHEN coalesce(octet_length("value"), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'malformed'
            WHEN coalesce(event_id, '') = '' THEN 'bad_event_id'
            WHEN coalesce("timestamp", 0) <= 0 THEN 'bad_timestamp'
            WHEN amount < 0 OR (amount IS NULL AND json_type(payload, '$.amount') <> 'NULL') THEN 'bad_amount'
       END AS reason
FROM {MESSAGES} WHERE reason IS NOT NULL
"""

LATE_MESSAGES = f"""
SELECT topic, "partition", "offset", event_id, event_time,
       max(event_time) FILTER ({_DELAY} >= 0) OVER earlier - INTERVAL 2 HOURS AS watermark
FROM {MESSAGES} WHERE "timestamp" BETWEEN 1 AND 253402300799999
WINDOW earlier AS (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_time < watermark
"""

HOURLY_QUALITY = f"""
SELECT topic, date_trunc('hour', make_timestamp(epoch_us(kafka_ts))) AS hour_start, count(*) AS messages,
       count(*) - count(event_id) AS null_event_ids, count(*) FILTER (orphan) AS orphans,
       null_event_ids / messages AS null_rate, orphans / messages AS orphan_rate,
       null_rate > 1e-4 OR orphan_rate > 5e-4 AS alert
FROM (SELECT *, {is_orphan()} AS orphan FROM {MESSAGES})
GROUP BY topic, hour_start
"""

# Deduplication may keep any one of an event's duplicates, so this lists every candidate row.
ON_TIME_SALES_WITH_DUPLICATES = f"SELECT event_id, event_time, kafka_ts, amount, customer_id FROM {_on_time_messages_sql()} WHERE event_id <> ''"

HOURLY_STORE_SALES = _windowed_sales_sql("store_id", "store_id", minutes=60, slide=60)

MOVING_CHANNEL_SALES = _windowed_sales_sql(
    "channel", f"coalesce({label('channel')}, 'UNKNOWN')", minutes=60, slide=15
)

DAILY_SALES_BY_TYPE = _windowed_sales_sql(
    "event_type",
    f"coalesce({label('event_type')}, 'UNKNOWN')",
    1440,
    1440,
    lag_hours=24,
)

CUSTOMER_SESSIONS = f"""
WITH gaps AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp") AS gap
    FROM {_on_time_messages_sql()} WHERE customer_id IS NOT NULL
), visits AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY customer_id ORDER BY "timestamp") AS visit FROM gaps
)
SELECT customer_id, min(event_time) AS first_event, max(event_time) AS last_event, {_MESSAGES_AND_REVENUE}
FROM visits GROUP BY customer_id, visit
"""

REFUND_MATCHES = f"""
SELECT refund.event_id AS refund_event_id, refund.event_time AS refund_time, refund.order_id, refund.product_id,
       sale.event_id AS sale_event_id, sale.event_time AS sale_time
FROM (SELECT DISTINCT event_id, event_time, order_id, product_id FROM {_on_time_messages_sql("refunds")}) refund
LEFT JOIN (SELECT DISTINCT event_id, event_time, order_id, product_id FROM {_on_time_messages_sql()}) sale
  ON sale.order_id = refund.order_id AND sale.product_id = refund.product_id
 AND sale.event_time BETWEEN refund.event_time - INTERVAL 7 DAYS AND refund.event_time
"""

INVALID_SALES = (
    f'SELECT "partition", "offset", "value" FROM {_SALES} WHERE NOT {IS_VALID}'
)

STREAMED_SILVER = f"SELECT event_id, event_time, amount, customer_id, store_id, channel, kafka_ts FROM {CLEAN_MESSAGES}"

STREAMED_REGION_TOTALS = f"""
SELECT event_date, {REGION} AS sales_region, {TOTALS}
FROM {CLEAN_MESSAGES} LEFT JOIN stores USING (store_id) GROUP BY ALL
"""

"""DuckDB SQL equivalents of the monitoring queries."""

from cupel.bronze.sql import MESSAGES, PAYLOADS
from cupel.functions.sql import midnight, money_sum, utc_date
from cupel.quality.sql import is_orphan
from cupel.silver.sql import CLEAN_TRANSACTIONS, IS_VALID
from cupel.sources.sql import JSON_LINES, parse_integer, parse_number
from cupel.streaming.sql import CLEAN_MESSAGES

_RUNS_WITH_DELAY = f"""(
    SELECT *, (epoch_us(coalesce(finished_ts, {midnight("2024-03-01")})) - epoch_us(due_ts)) / 6e7 AS delay_minutes,
           CASE WHEN status = 'success' AND input_bytes IS NOT NULL AND finished_ts > started_ts
                THEN (epoch_us(finished_ts) - epoch_us(started_ts)) / 1e6 END AS seconds
    FROM job_runs
)"""

JSON_LOAD_VOLUME = f"""
SELECT {utc_date("landed_at")} AS load_date, count(*) AS row_count, count(DISTINCT file_path) AS source_files,
       count(*) - count(payload) AS corrupt_rows, count(*) FILTER (no_id) AS bad_event_id,
       count(*) FILTER (no_time) AS bad_timestamp, count(*) FILTER (no_amount) AS bad_amount,
       count(*) FILTER (no_id OR no_time OR no_amount) AS flagged_rows
FROM (
    SELECT *, coalesce(payload ->> 'event_id', '') = '' AS no_id,
           coalesce({parse_integer("payload ->> 'timestamp'")}, 0) <= 0 AS no_time,
           coalesce({parse_number("payload ->> 'amount'")} < 0, (payload ->> 'amount') IS NOT NULL) AS no_amount
    FROM {JSON_LINES}
)
GROUP BY load_date
"""

BREACHES = f"""
SELECT run_id, job, due_ts, status, delay_minutes, finished_ts IS NULL AS still_open
FROM {_RUNS_WITH_DELAY} WHERE delay_minutes > 30
"""

WEEKLY_ATTAINMENT = f"""
SELECT job, CAST(date_trunc('week', {utc_date("due_ts")}) AS DATE) AS week_start, count(*) AS runs,
       count(*) FILTER (delay_minutes > 30) AS breaches, count(*) FILTER (status = 'failed') AS failed_runs,
       (runs - breaches) / runs AS attainment, CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written,
       median(seconds) AS median_seconds,
       sum(input_bytes) FILTER (seconds IS NOT NULL) / 1e6 / sum(seconds) AS mb_per_second
FROM {_RUNS_WITH_DELAY}
GROUP BY job, week_start
"""

ROOT_CAUSES = f"""
WITH RECURSIVE late AS (
    SELECT * FROM {_RUNS_WITH_DELAY} WHERE delay_minutes > 30
), caused AS (
    SELECT run_id, run_id AS root_run_id, job AS root_job, 0 AS hops
    FROM late WHERE NOT coalesce(upstream_run_id IN (SELECT run_id FROM late), false)
    UNION ALL
    SELECT late.run_id, root_run_id, root_job, hops + 1 FROM caused JOIN late ON upstream_run_id = caused.run_id
)
SELECT run_id, job, root_run_id, root_job, hops,
       nullif(count(root_run_id) OVER (PARTITION BY root_run_id), 0) AS affected_runs
FROM late LEFT JOIN caused USING (run_id)
"""

OFFSET_GAPS = """
SELECT topic, "partition", lag("offset") OVER in_order + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - first_missing AS missing, lag("timestamp") OVER in_order AS before_ts, "timestamp" AS after_ts
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing > 0
"""

LATENESS_PROFILE = f"""
SELECT topic, lag_minutes, count(*) AS messages, count(*) FILTER (delay < 0) AS early_messages,
       count(*) FILTER (delay >= CAST(lag_minutes AS BIGINT) * 60000000) AS late_messages,
       late_messages / messages AS late_share
FROM (
    SELECT topic, epoch_us(kafka_ts) - epoch_us(event_time) AS delay
    FROM {MESSAGES} WHERE "timestamp" BETWEEN 1 AND 253402300799999
), (VALUES (1), (10), (30), (120), (360), (1440)) lags(lag_minutes)
GROUP BY topic, lag_minutes
"""

SCHEMA_COMPLIANCE = f"""
SELECT topic, {utc_date("kafka_ts")} AS arrival_date, count(*) AS messages,
       count(*) FILTER (
           json_type(payload, '$.event_id') = 'VARCHAR'
           AND json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT')
           AND coalesce(json_type(payload, '$.amount'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           AND coalesce(json_type(payload, '$.customer_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
       ) AS compliant,
       compliant / messages AS compliance_rate, compliance_rate > 0.999 AS meets_sla
FROM {PAYLOADS}
GROUP BY topic, arrival_date
"""

SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT topic, kafka_ts, unnest(json_keys(payload)) AS field, unnest(json_type(payload, '$.*')) AS kind
    FROM {PAYLOADS}
), seen AS (
    SELECT topic, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
    FROM fields GROUP BY ALL
), expected AS (
    SELECT unnest(['event_id', 'event_type', 'channel', 'note']) AS field, 'string' AS expected_type
    UNION ALL
    SELECT unnest(['timestamp', 'amount', 'customer_id', 'order_id', 'store_id', 'product_id', 'quantity']), 'number'
)
SELECT seen.*, CASE WHEN expected_type IS NULL THEN 'new_field' WHEN json_type IN (expected_type, 'null')
                    THEN 'expected' ELSE 'wrong_type' END AS status
FROM seen LEFT JOIN expected USING (field)
"""

BRONZE_RECONCILIATION = f"""
SELECT load_date, bronze_rows, rejected_rows, bronze_rows - rejected_rows - count(record_id) AS duplicate_rows,
       count(record_id) AS silver_rows, {money_sum("amount")} AS silver_amount
FROM (
    SELECT {utc_date("landed_at")} AS load_date, count(*) AS bronze_rows,
           count(*) FILTER (NOT {IS_VALID}) AS rejected_rows
    FROM raw_transactions GROUP BY load_date
) LEFT JOIN {CLEAN_TRANSACTIONS} ON {utc_date("landed_at")} = load_date
GROUP BY load_date, bronze_rows, rejected_rows
"""

BATCH_STREAM_RECONCILIATION = f"""
SELECT event_date,
       count(*) FILTER (record_id IS NOT NULL AND topic IS NOT NULL AND batch.amount IS NOT DISTINCT FROM stream.amount)
           AS matching,
       count(*) FILTER (record_id IS NOT NULL AND topic IS NOT NULL AND batch.amount IS DISTINCT FROM stream.amount)
           AS amount_differs,
       count(*) FILTER (topic IS NULL) AS batch_only, count(*) FILTER (record_id IS NULL) AS stream_only
FROM {CLEAN_TRANSACTIONS} batch FULL JOIN {CLEAN_MESSAGES} stream USING (event_id, "timestamp", event_date)
GROUP BY event_date
"""

ORDER_DISCREPANCIES = f"""
SELECT coalesce(headers.order_id, paid.order_id) AS order_id,
       CASE WHEN headers.order_id IS NULL THEN 'no_order' WHEN paid.order_id IS NULL THEN 'no_transactions'
            WHEN total_amount IS NULL THEN 'no_total' WHEN amount <> total_amount THEN 'amount_differs' END AS problem,
       coalesce(lines, 0) AS transactions, CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS paid_amount, total_amount
FROM (
    SELECT order_id, count(*) AS lines, {money_sum("amount")} AS amount
    FROM {CLEAN_TRANSACTIONS} WHERE order_id IS NOT NULL GROUP BY order_id
) paid
FULL JOIN retail_orders headers ON headers.order_id = paid.order_id
WHERE problem IS NOT NULL
"""

COMPLETENESS = f"""
SELECT event_date, count(*) AS events,
       {", ".join(f"count(*) FILTER (days_late <= {days}) / events AS share_day_{days}" for days in (0, 1, 3, 7))},
       CAST(max(days_late) AS INT) AS complete_after_days
FROM (
    SELECT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date,
           min({utc_date("landed_at")}) - event_date AS days_late
    FROM (SELECT * FROM raw_transactions WHERE {IS_VALID}) GROUP BY event_id, "timestamp"
)
GROUP BY event_date
"""

DAILY_SCORECARD = f"""
WITH tallies(service_level, day, items, faults, max_rate) AS (
    SELECT 'schema_compliance', arrival_date, CAST(sum(messages) AS BIGINT),
           CAST(sum(messages - compliant) AS BIGINT), 1e-3
    FROM ({SCHEMA_COMPLIANCE}) GROUP BY 2
    UNION ALL
    SELECT 'required_fields', {utc_date("landed_at")}, count(*),
           count(*) FILTER (event_id IS NULL OR "timestamp" IS NULL), 1e-4
    FROM raw_transactions GROUP BY 2
    UNION ALL
    SELECT 'orders_have_customers', {utc_date("order_ts")}, count(*), count(*) FILTER ({is_orphan()}), 5e-4
    FROM retail_orders WHERE order_ts IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'runs_on_time', {utc_date("due_ts")}, count(*), count(*) FILTER (delay_minutes > 30), 0
    FROM {_RUNS_WITH_DELAY} GROUP BY 2
)
SELECT *, faults / items AS fault_rate, faults = 0 OR fault_rate < max_rate AS met FROM tallies
"""

CHECK_GAUGES = """
WITH latest AS (
    SELECT "table", layer, check_name, CAST(NOT passed AND severity = 'critical' AS DOUBLE) AS cupel_check_blocking,
           CAST(NOT passed AS DOUBLE) AS cupel_check_failed, metric_value AS cupel_check_value,
           threshold AS cupel_check_threshold
    FROM check_history
    QUALIFY row_number() OVER (
        PARTITION BY "table", layer, check_name
        ORDER BY run_ts DESC, cupel_check_blocking DESC, passed, metric_value DESC, threshold DESC
    ) = 1
)
UNPIVOT latest ON COLUMNS('cupel_check_.*') INTO NAME gauge VALUE "value"
"""

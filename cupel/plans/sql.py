"""DuckDB reference queries for the expected output of the cross-layer pipelines."""

from cupel.functions.sql import money_sum, utc_date
from cupel.gold.sql import SEGMENT, TOTALS
from cupel.quality.sql import is_orphan
from cupel.silver.sql import CLEAN_TRANSACTIONS, latest_valid_events
from cupel.sources.sql import JSON_LINES, parse_integer, parse_number

GATED_SEGMENT_TOTALS = f"""
WITH passing AS (
    SELECT * FROM {CLEAN_TRANSACTIONS}
    WINDOW same_day AS (PARTITION BY event_date)
    QUALIFY avg(CAST(amount IS NULL AS INT)) OVER same_day <= 1e-4
        AND avg(CAST({is_orphan()} AS INT)) OVER same_day <= 5e-4
)
SELECT event_date, {SEGMENT} AS segment, {TOTALS}, count(DISTINCT customer_id) AS customers
FROM passing LEFT JOIN customer_snapshot USING (customer_id)
GROUP BY ALL
"""

ORDER_PROMOTIONS = f"""
SELECT {utc_date("order_ts")} AS order_date, count(*) AS silver_rows,
       CAST(avg(CAST(total_amount IS NULL AS INT)) > 1e-4 AS INT) + CAST(avg(CAST(orphan AS INT)) > 5e-4 AS INT)
           AS critical_failures,
       CAST(count(*) NOT BETWEEN 100 AND 10000000 AS INT) AS warnings, critical_failures = 0 AS promoted,
       if(promoted, count(*), NULL) AS gold_orders, if(promoted, {money_sum("total_amount")}, NULL) AS gold_revenue
FROM (SELECT *, {is_orphan()} AS orphan FROM retail_orders WHERE order_ts IS NOT NULL)
GROUP BY order_date
"""

_NORMALIZED_TO_MILLIS = """(
    SELECT * REPLACE (
        CASE WHEN "timestamp" BETWEEN 1 AND 99999999999 THEN "timestamp" * 1000
             WHEN "timestamp" >= 1000000000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS "timestamp"
    ) FROM raw_transactions
)"""

REPLAY_CHANGES = f"""
SELECT record_id, event_id,
       CASE WHEN was.event_time IS NULL THEN 'added' WHEN now.event_time IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       was.event_time AS old_event_time, now.event_time AS new_event_time
FROM {CLEAN_TRANSACTIONS} was FULL JOIN {latest_valid_events(_NORMALIZED_TO_MILLIS)} now USING (record_id, event_id)
WHERE was.event_time IS DISTINCT FROM now.event_time
"""

STORE_OVERVIEW = f"""
WITH daily AS (SELECT store_id AS store, event_date, {TOTALS} FROM {CLEAN_TRANSACTIONS} GROUP BY ALL)
SELECT store_id, store_name,
       (SELECT count(*) FROM raw_transactions WHERE store_id = stores.store_id) AS bronze_rows,
       CAST(coalesce(sum(transactions), 0) AS BIGINT) AS silver_rows, {money_sum("daily.revenue")} AS revenue,
       first(event_date ORDER BY daily.revenue DESC, event_date) AS best_day
FROM stores LEFT JOIN daily ON store = store_id
GROUP BY store_id, store_name
"""

GATED_LOADS = f"""
WITH received AS (
    SELECT *, payload ->> 'timestamp' AS time_text, payload ->> 'amount' AS amount_text,
           payload ->> 'customer_id' AS customer_text
    FROM {JSON_LINES}
), typed AS (
    SELECT *, {utc_date("landed_at")} AS load_date, payload ->> 'event_id' AS event_id,
           {parse_integer("time_text")} AS "timestamp", {parse_number("amount_text")} AS amount,
           {parse_integer("customer_text")} AS customer_id,
           payload IS NOT NULL AND (time_text IS NULL) = ("timestamp" IS NULL)
               AND (amount_text IS NULL) = (amount IS NULL) AND (customer_text IS NULL) = (customer_id IS NULL)
               AS compliant
    FROM received
), loads AS (
    SELECT load_date, count(*) AS bronze_rows, list_filter([
               if(avg(CAST(event_id IS NULL AS INT)) > 1e-4, 'null_rate:event_id', NULL),
               if(avg(CAST("timestamp" IS NULL AS INT)) > 1e-4, 'null_rate:timestamp', NULL),
               if(avg(CAST(orphan AS INT)) > 5e-4, 'referential_integrity:customer_id→customer_id', NULL),
               if(avg(CAST(NOT compliant AS INT)) > 1e-3, 'schema_compliance', NULL),
               if(count(*) NOT BETWEEN 20 AND 30000, 'volume_check', NULL)
           ], lambda name: name IS NOT NULL) AS failed_checks,
           list_has_all(['volume_check'], failed_checks) AS promoted
    FROM (SELECT *, {is_orphan()} AS orphan FROM typed) GROUP BY load_date
), admitted AS (
    SELECT typed.*, NULL AS channel, NULL AS event_type
    FROM typed JOIN loads USING (load_date) WHERE promoted AND compliant
)
SELECT load_date, bronze_rows, failed_checks, promoted, count(event_id) AS silver_rows,
       {money_sum("amount")} AS silver_amount
FROM loads LEFT JOIN {latest_valid_events("admitted", "landed_at DESC, file_path DESC, line_no DESC")} USING (load_date)
GROUP BY ALL
"""

DRIFT_PROMOTION_STATUS = f"""
WITH days AS (
    SELECT event_date, {TOTALS}, avg(amount) AS mean, stddev_samp(amount) AS spread FROM {CLEAN_TRANSACTIONS} GROUP BY event_date
), measured(event_date, check_name, severity, statistic) AS (
    SELECT event_date, 'mean_drift:amount', 'critical', mean FROM days
    UNION ALL SELECT event_date, 'stddev_drift:amount', 'warning', spread FROM days
    UNION ALL SELECT event_date, 'volume_spike', 'warning', transactions FROM days
), scored AS (
    SELECT own.event_date, own.check_name, own.severity,
           CASE WHEN count(past.statistic) >= 7 AND min(past.statistic) < max(past.statistic)
                THEN (own.statistic - avg(past.statistic)) / stddev_samp(past.statistic) END AS metric_value,
           coalesce(abs(metric_value) <= 3, true) AS passed
    FROM measured own
    LEFT JOIN measured past ON past.check_name = own.check_name AND own.event_date - past.event_date BETWEEN 1 AND 14
    GROUP BY own.event_date, own.check_name, own.severity, own.statistic
)
SELECT scored.*, bool_and(passed OR severity <> 'critical') OVER (PARTITION BY event_date) AS promoted,
       if(promoted, transactions, NULL) AS gold_transactions, if(promoted, revenue, NULL) AS gold_revenue
FROM scored JOIN days USING (event_date)
"""

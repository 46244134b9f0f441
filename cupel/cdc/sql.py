"""DuckDB SQL equivalents of the CDC queries."""

from cupel.silver.sql import CLEAN_TRANSACTIONS

LATEST_CHANGES = """(
    SELECT * FROM customer_cdc QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lsn DESC) = 1
)"""

# The union of snapshot rows and deduplicated changes, each with its resulting state.
_STATES = """(
    SELECT DISTINCT customer_id, lsn, op, ts_ms, "before", if(op = 'd', NULL, "after") AS state FROM customer_cdc
    UNION ALL
    SELECT customer_id, NULL, 'snapshot', NULL, NULL, struct_pack(full_name, email, phone, segment, country, balance)
    FROM customer_snapshot
)"""

_LSN_WINDOW = "in_order AS (PARTITION BY customer_id ORDER BY lsn NULLS FIRST)"

CURRENT_CUSTOMERS = f"""
SELECT customer_id, state.*, lsn, op = 'd' AS is_deleted
FROM {_STATES}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lsn DESC NULLS LAST) = 1
"""

CUSTOMER_VERSIONS = f"""
WITH tracked AS (
    SELECT customer_id, lsn, make_timestamp(ts_ms * 1000) AS valid_from,
           struct_pack(segment := state.segment, country := state.country, is_deleted := op = 'd') AS now
    FROM {_STATES}
), starts AS (
    SELECT * FROM tracked WINDOW {_LSN_WINDOW} QUALIFY now IS DISTINCT FROM lag(now) OVER in_order
)
SELECT customer_id, CAST(row_number() OVER in_order AS INT) AS version, now.*, valid_from,
       lead(valid_from) OVER in_order AS valid_to, lead(customer_id) OVER in_order IS NULL AS is_current
FROM starts WINDOW {_LSN_WINDOW}
"""

ATTRIBUTES_AT_ORDER_TIME = """
WITH timeline AS (
    SELECT DISTINCT customer_id, ts_ms * 1000 AS micros, max(lsn) OVER (PARTITION BY customer_id ORDER BY ts_ms) AS lsn
    FROM customer_cdc
), matched AS (
    SELECT order_id, placed.customer_id, lsn
    FROM retail_orders placed
    ASOF LEFT JOIN timeline ON placed.customer_id = timeline.customer_id AND epoch_us(order_ts) >= micros
)
SELECT order_id, matched.customer_id,
       CASE WHEN op = 'd' THEN 'deleted' WHEN op IS NOT NULL THEN 'change'
            WHEN snapshot.customer_id IS NOT NULL THEN 'snapshot' ELSE 'unknown' END AS basis,
       lsn,
       CASE basis WHEN 'change' THEN "after".segment WHEN 'snapshot' THEN snapshot.segment END AS segment,
       CASE basis WHEN 'change' THEN "after".country WHEN 'snapshot' THEN snapshot.country END AS country
FROM matched
LEFT JOIN (SELECT DISTINCT lsn, op, "after" FROM customer_cdc) USING (lsn)
LEFT JOIN customer_snapshot snapshot ON snapshot.customer_id = matched.customer_id
"""

CHANGE_LOG_GAPS = f"""
WITH linked AS (
    SELECT *, coalesce(lag(op) OVER in_order <> 'd', false) AS live, lag(state) OVER in_order AS prior_state,
           lag(lsn) OVER in_order AS previous_lsn
    FROM {_STATES} WINDOW {_LSN_WINDOW}
)
SELECT lsn, customer_id, op,
       CASE WHEN op = 'c' AND live THEN 'already_exists'
            WHEN op IN ('u', 'd') AND NOT live THEN 'missing_row'
            WHEN op IN ('u', 'd') AND "before" IS NOT NULL AND "before" IS DISTINCT FROM prior_state
                THEN 'before_mismatch' END AS fault,
       previous_lsn
FROM linked WHERE fault IS NOT NULL
"""

ANONYMIZED_SALES = f"""
SELECT record_id, event_id, event_date, amount, if(erased, NULL, customer_id) AS customer_id,
       if(erased, NULL, note) AS note, erased
FROM (
    SELECT *, coalesce(customer_id IN (SELECT customer_id FROM {LATEST_CHANGES} WHERE op = 'd'), false) AS erased
    FROM {CLEAN_TRANSACTIONS}
)
"""

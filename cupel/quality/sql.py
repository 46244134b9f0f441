"""DuckDB SQL equivalents of the data quality queries."""

from cupel.functions.sql import midnight, utc_date
from cupel.silver.sql import CLEAN_TRANSACTIONS


def _divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides integers exactly and rounds to ``scale`` decimal places, with ties away from zero."""
    scaled = f"(2 * abs(CAST({numerator} AS HUGEINT)) * {10**scale} + {denominator}) // (2 * {denominator})"
    return f"(sign({numerator}) * ({scaled}) / {10**scale})"


def _age(latest_ts: str) -> str:
    return f"(epoch_us({midnight('2024-03-01')}) - epoch_us({latest_ts}))"


def _staleness_hours(latest_ts: str) -> str:
    return f"coalesce({_divide_half_up(_age(latest_ts), '3600000000', 2)}, CAST('inf' AS DOUBLE))"


def _is_fresh(latest_ts: str) -> str:
    return f"coalesce({_age(latest_ts)} <= 86400000000, false)"


def is_orphan(
    foreign_key: str = "customer_id", parent_table: str = "customer_snapshot"
) -> str:
    """Build a SQL predicate matching rows whose foreign key is null or missing from the parent table."""
    return f"NOT coalesce({foreign_key} IN (SELECT {foreign_key} FROM {parent_table}), false)"


def _date_spine(relation: str, group_col: str = "") -> str:
    """Build a subquery listing every date from the first to the last ``load_date``, optionally per group."""
    dates = "CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date"
    return (
        f"(SELECT {group_col}, {dates} FROM {relation} GROUP BY {group_col})"
        if group_col
        else f"(SELECT {dates} FROM {relation})"
    )


_LOADS = f"(SELECT *, {utc_date('landed_at')} AS load_date FROM raw_transactions)"
_IS_BLOCKING = "NOT passed AND severity = 'critical'"

ORPHAN_ORDERS = f"SELECT order_id, customer_id, order_ts, total_amount FROM retail_orders WHERE {is_orphan()}"

SCHEMA_CHECKS = """
WITH expected("table", column_name, expected_type) AS (VALUES
    ('raw_transactions', 'event_id', 'VARCHAR'), ('raw_transactions', 'timestamp', 'BIGINT'),
    ('raw_transactions', 'amount', 'DOUBLE'), ('retail_orders', 'order_id', 'BIGINT'),
    ('retail_orders', 'customer_id', 'INTEGER'), ('retail_orders', 'total_amount', 'DOUBLE'),
    ('customer_snapshot', 'customer_id', 'BIGINT'), ('customer_snapshot', 'Email', 'VARCHAR'),
    ('customer_snapshot', 'tier', 'VARCHAR'), ('customer_cdc', 'op', 'VARCHAR'), ('customer_cdc', 'lsn', 'BIGINT')
), actual AS (
    SELECT 'raw_transactions' AS "table", * FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'retail_orders', * FROM (DESCRIBE retail_orders)
    UNION ALL SELECT 'customer_snapshot', * FROM (DESCRIBE customer_snapshot)
    UNION ALL SELECT 'customer_cdc', * FROM (DESCRIBE customer_cdc)
)
SELECT "table", 'schema_compliance' AS check_name, bool_and(column_type IS NOT DISTINCT FROM expected_type) AS passed,
       'critical' AS severity, CAST(passed AS DOUBLE) AS metric_value, 1e0 AS threshold,
       coalesce(list(column_name ORDER BY column_name) FILTER (column_type IS NULL), []) AS missing,
       coalesce(list(column_name ORDER BY column_name) FILTER (column_type <> expected_type), []) AS mismatched
FROM expected LEFT JOIN actual USING ("table", column_name)
GROUP BY "table"
"""

DAILY_NULL_RATES = f"""
WITH counts AS (
    SELECT load_date, count(record_id) AS n, unnest(['event_id', 'timestamp', 'customer_id', 'amount']) AS name,
           n - unnest([count(event_id), count("timestamp"), count(customer_id), count(amount)]) AS missing
    FROM {_date_spine(_LOADS)} LEFT JOIN {_LOADS} USING (load_date)
    GROUP BY load_date
), limited AS (
    SELECT *, if(name = 'amount', 1e-2, 1e-4) AS threshold, nullif(n, 0) AS total FROM counts
)
SELECT load_date, 'null_rate:' || name AS check_name, coalesce(missing / total <= threshold, false) AS passed,
       if(name = 'amount', 'warning', 'critical') AS severity,
       coalesce({_divide_half_up("missing", "total", 6)}, 1) AS metric_value, threshold,
       coalesce(
           printf('%d/%d nulls (%.3f%%)', missing, total, {_divide_half_up("missing * 100", "total", 3)}),
           'Empty table — possible upstream failure'
       ) AS details
FROM limited
"""

DAILY_VOLUMES = f"""
SELECT load_date, 'volume_check' AS check_name, count(record_id) BETWEEN 20 AND 30000 AS passed,
       'warning' AS severity, CAST(count(record_id) AS DOUBLE) AS metric_value, 3e4 AS threshold,
       printf('Row count %d vs expected [20, 30000]', count(record_id)) AS details
FROM {_date_spine(_LOADS)} LEFT JOIN {_LOADS} USING (load_date)
GROUP BY load_date
"""

_EXPECTATIONS = " UNION ALL ".join(
    f"""SELECT load_date, '{name}' AS check_name, '{severity}' AS severity, CAST({threshold} AS DOUBLE) AS threshold,
               '{violation_label}' AS fault, count(*) AS n, {violation_count} AS faulty
        FROM {_LOADS} GROUP BY load_date"""
    for name, severity, threshold, violation_label, violation_count in (
        (
            "unique:event_id,timestamp",
            "warning",
            0.05,
            "duplicate",
            'n - count(DISTINCT (event_id, "timestamp"))',
        ),
        (
            "rule:plausible_amount",
            "critical",
            0.01,
            "failing",
            "count(*) FILTER (amount < 0 OR amount > 100000)",
        ),
        (
            "rule:positive_quantity",
            "critical",
            0,
            "failing",
            "count(*) FILTER (quantity <= 0)",
        ),
        (
            "rule:not_from_the_future",
            "critical",
            0.01,
            "failing",
            'count(*) FILTER ("timestamp" > epoch_us(landed_at) // 1000)',
        ),
        (
            "rule:known_channel",
            "warning",
            0.01,
            "failing",
            "count(*) FILTER (lower(trim(channel, ' ')) NOT IN ('till', 'web', 'app', 'kiosk', 'téléphone'))",
        ),
    )
)

DAILY_EXPECTATIONS = f"""
SELECT load_date, check_name, faulty / n <= threshold AS passed, severity, {_divide_half_up("faulty", "n", 6)} AS metric_value,
       threshold, printf('%d %s records (%.3f%%)', faulty, fault, {_divide_half_up("faulty * 100", "n", 3)}) AS details
FROM ({_EXPECTATIONS})
"""

SAVED_DAILY_RESULTS = f"""
SELECT CAST(load_date AS VARCHAR) AS scope, check_name, 'raw_transactions' AS "table", 'bronze' AS layer, passed,
       severity, metric_value, threshold, details, '2024-03-01T00:00:00.000000' AS run_ts
FROM (SELECT * FROM ({DAILY_NULL_RATES}) UNION ALL {DAILY_VOLUMES})
"""

_ORPHAN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child, '{key}' AS name, greatest(count(*), 1) AS n,
               count(*) FILTER ({is_orphan(key, parent)}) AS orphans
        FROM {child}"""
    for child, key, parent in (
        ("retail_orders", "customer_id", "customer_snapshot"),
        ("retail_orders", "store_id", "stores"),
        ("raw_transactions", "customer_id", "customer_snapshot"),
        ("raw_transactions", "order_id", "retail_orders"),
        ("raw_transactions", "product_id", "products"),
    )
)

ORPHAN_RATES = f"""
SELECT child AS "table", 'referential_integrity:' || name || '→' || name AS check_name, orphans / n <= 5e-4 AS passed,
       'critical' AS severity, {_divide_half_up("orphans", "n", 6)} AS metric_value, 5e-4 AS threshold,
       printf('%d orphan records (%.3f%%)', orphans, {_divide_half_up("orphans * 100", "n", 3)}) AS details
FROM ({_ORPHAN_COUNTS})
"""

STORE_FRESHNESS = f"""
SELECT store_id, 'freshness:order_ts' AS check_name, {_is_fresh("newest")} AS passed, 'critical' AS severity,
       {_staleness_hours("newest")} AS metric_value, 24e0 AS threshold,
       'Latest event ' || coalesce(printf('%.1f', {_divide_half_up(_age("newest"), "3600000000", 1)}), 'inf')
           || 'h ago (SLA: 24h)' AS details
FROM (SELECT store_id, max(order_ts) AS newest FROM stores LEFT JOIN retail_orders USING (store_id) GROUP BY store_id)
"""


def _standard_suite(table: str, time_column: str) -> str:
    return f"""
SELECT '{table}' AS "table", 'null_rate:' || name AS check_name, coalesce(missing / n <= 1e-4, false) AS passed,
       if(ends_with(name, '_id'), 'critical', 'warning') AS severity,
       coalesce({_divide_half_up("missing", "n", 6)}, 1) AS metric_value, 1e-4 AS threshold
FROM (
    UNPIVOT (SELECT nullif(count(*), 0) AS n, count(*) - count(COLUMNS(*)) FROM {table})
    ON COLUMNS(* EXCLUDE n) INTO NAME name VALUE missing
)
UNION ALL
SELECT '{table}', 'volume_check', count(*) BETWEEN 1000 AND 100000000, 'warning', count(*), 1e8 FROM {table}
UNION ALL
SELECT '{table}', 'freshness:{time_column}', {_is_fresh(f"max({time_column})")}, 'critical', {_staleness_hours(f"max({time_column})")}, 24
FROM {table}
"""


STANDARD_SUITES = " UNION ALL ".join(
    [
        _standard_suite("raw_transactions", "landed_at"),
        _standard_suite("retail_orders", "order_ts"),
        _standard_suite("customer_snapshot", "created_at"),
    ]
)

SILVER_CHECKS = f"""
WITH measured AS (
    SELECT count(*) AS total, nullif(count(*), 0) AS n, count(*) - count(event_id) AS no_event,
           count(*) - count(customer_id) AS no_customer, count(*) FILTER ({is_orphan()}) AS orphans,
           max(event_time) AS newest
    FROM {CLEAN_TRANSACTIONS}
), results(check_name, passed, severity, metric_value, threshold) AS (
    SELECT 'schema_compliance', true, 'critical', 1e0, 1e0
    UNION ALL SELECT 'null_rate:event_id', coalesce(no_event / n <= 1e-4, false), 'critical',
                     coalesce({_divide_half_up("no_event", "n", 6)}, 1), 1e-4 FROM measured
    UNION ALL SELECT 'null_rate:customer_id', coalesce(no_customer / n <= 1e-4, false), 'critical',
                     coalesce({_divide_half_up("no_customer", "n", 6)}, 1), 1e-4 FROM measured
    UNION ALL SELECT 'referential_integrity:customer_id→customer_id', coalesce(orphans / n <= 5e-4, true), 'critical',
                     coalesce({_divide_half_up("orphans", "n", 6)}, 0), 5e-4 FROM measured
    UNION ALL SELECT 'volume_check', total BETWEEN 1000 AND 100000000, 'warning', total, 1e8 FROM measured
    UNION ALL SELECT 'freshness:event_time', {_is_fresh("newest")}, 'critical', {_staleness_hours("newest")}, 24 FROM measured
)
SELECT check_name, 'transactions' AS "table", 'silver' AS layer, passed, severity, metric_value, threshold,
       bool_or({_IS_BLOCKING}) OVER () AS gate_closed
FROM results
"""

DAILY_SUMMARY = f"""
SELECT "table", layer, left(run_ts, 10) AS run_day, count(*) AS total_checks, count(*) FILTER (saved.passed) AS passed,
       count(*) FILTER (NOT saved.passed) AS failed, count(*) FILTER (blocks) AS critical_failures,
       avg(CAST(saved.passed AS INT)) AS pass_rate,
       coalesce(list(details ORDER BY run_ts, check_name, details) FILTER (blocks), []) AS critical_failure_details
FROM (SELECT DISTINCT *, {_IS_BLOCKING} AS blocks FROM check_history) saved
GROUP BY ALL
"""

CURRENT_GATE_STATUS = f"""
SELECT "table", layer, count(DISTINCT check_name) AS checks,
       coalesce(list(DISTINCT check_name ORDER BY check_name) FILTER ({_IS_BLOCKING}), []) AS blocking_checks,
       bool_or({_IS_BLOCKING}) AS blocked
FROM (SELECT * FROM check_history QUALIFY run_ts = max(run_ts) OVER (PARTITION BY "table", layer, check_name))
GROUP BY ALL
"""

DAILY_TREND = f"""
SELECT *, lag(pass_rate) OVER (PARTITION BY "table", layer, check_name ORDER BY run_day) AS previous_pass_rate
FROM (
    SELECT "table", layer, check_name, left(run_ts, 10) AS run_day, count(*) AS results,
           avg(CAST(passed AS INT)) AS pass_rate, count(*) FILTER ({_IS_BLOCKING}) AS critical_failures,
           max(metric_value) FILTER (isfinite(metric_value)) AS max_metric
    FROM (SELECT DISTINCT * FROM check_history)
    GROUP BY ALL
)
"""

INCIDENTS = f"""
WITH observations AS (
    SELECT "table", layer, check_name, run_ts, bool_or(NOT passed) AS failed, bool_or({_IS_BLOCKING}) AS critical
    FROM check_history GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS spell, lead(run_ts) OVER in_order AS next_ts
    FROM observations WINDOW in_order AS (PARTITION BY "table", layer, check_name ORDER BY run_ts)
)
SELECT "table", layer, check_name, min(run_ts) AS opened_ts, max(run_ts) AS last_failed_ts, count(*) AS failures,
       last(next_ts ORDER BY run_ts) AS resolved_ts, bool_or(critical) AS critical
FROM numbered WHERE failed
GROUP BY "table", layer, check_name, spell
"""


def _z_score(column: str) -> str:
    has_valid_baseline = f"count({column}) OVER earlier >= 7 AND min({column}) OVER earlier < max({column}) OVER earlier"
    return f"CASE WHEN {has_valid_baseline} THEN ({column} - avg({column}) OVER earlier) / stddev_samp({column}) OVER earlier END"


AMOUNT_DRIFT = f"""
SELECT *, coalesce(abs(mean_z) > 3 OR abs(stddev_z) > 3, false) AS drifted
FROM (
    SELECT *, {_z_score("mean_amount")} AS mean_z, {_z_score("stddev_amount")} AS stddev_z
    FROM (
        SELECT event_date, count(*) AS amounts, avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount
        FROM {CLEAN_TRANSACTIONS} WHERE amount IS NOT NULL GROUP BY event_date
    )
    WINDOW earlier AS (ORDER BY event_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
"""

VOLUME_SPIKES = f"""
WITH arrivals AS (
    SELECT 'raw_transactions' AS source, {utc_date("landed_at")} AS load_date, 1 AS one FROM raw_transactions
    UNION ALL SELECT 'topic_messages', {utc_date('"timestamp"')}, 1 FROM topic_messages
    UNION ALL SELECT 'retail_orders', {utc_date("order_ts")}, 1 FROM retail_orders
), days AS (
    SELECT source, load_date, count(one) AS row_count
    FROM {_date_spine("arrivals", "source")} LEFT JOIN arrivals USING (source, load_date)
    GROUP BY ALL
), scored AS (
    SELECT *, CASE WHEN count(*) OVER earlier >= 7 THEN avg(row_count) OVER earlier END AS baseline_mean,
           {_z_score("row_count")} AS z_score
    FROM days WINDOW earlier AS (PARTITION BY source ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN z_score IS NULL THEN 'unknown' WHEN z_score > 3 THEN 'spike' WHEN z_score < -3 THEN 'drop'
               ELSE 'normal' END AS verdict
FROM scored
"""

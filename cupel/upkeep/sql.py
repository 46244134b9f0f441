"""DuckDB reference SQL for the table maintenance queries."""

from cupel.functions.sql import utc_date
from cupel.silver.sql import CLEAN_TRANSACTIONS

RETENTION_PASSES = f"""
WITH stored AS (
    SELECT 'bronze' AS layer, {utc_date("landed_at")} AS dated FROM raw_transactions
    UNION ALL SELECT 'silver', event_date FROM {CLEAN_TRANSACTIONS}
    UNION ALL SELECT DISTINCT 'gold', event_date FROM {CLEAN_TRANSACTIONS}
), passes AS (
    SELECT as_of, layer,
           CASE layer WHEN 'bronze' THEN as_of - INTERVAL 90 DAYS WHEN 'silver' THEN as_of - INTERVAL 2 YEARS
                      ELSE TIMESTAMP '-infinity' END AS cutoff,
           lag(cutoff, 1, TIMESTAMP '-infinity') OVER (PARTITION BY layer ORDER BY as_of) AS earlier_cutoff
    FROM (VALUES (DATE '2024-04-20'), (DATE '2026-02-01')) days(as_of),
         (VALUES ('bronze'), ('silver'), ('gold')) layers(layer)
)
SELECT as_of, layer, count(*) FILTER (dated >= earlier_cutoff AND dated < cutoff) AS expired_rows,
       count(*) FILTER (dated >= cutoff) AS kept_rows, min(dated) FILTER (dated >= cutoff) AS oldest_kept
FROM passes LEFT JOIN stored USING (layer)
GROUP BY as_of, layer
"""

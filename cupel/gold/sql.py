"""DuckDB SQL reference implementations of the Gold queries."""

from cupel.bronze.sql import MESSAGES
from cupel.cdc.sql import LATEST_CHANGES
from cupel.functions.sql import label, money_sum, utc_date
from cupel.quality.sql import is_orphan
from cupel.silver.sql import CLEAN_TRANSACTIONS, latest_valid_events

SEGMENT = f"coalesce({label('segment')}, 'UNKNOWN')"
REGION = "coalesce(sales_region, 'UNKNOWN')"
TOTALS = f"count(*) AS transactions, {money_sum('amount')} AS revenue"
GRAINS = "(VALUES ('day'), ('week'), ('month')) grains(grain)"

STAR_FACTS = f"""
SELECT record_id, event_date, customers.customer_id, {SEGMENT} AS segment,
       stores.store_id, coalesce(nullif(sales_region, ''), 'UNKNOWN') AS sales_region,
       products.product_id, coalesce(nullif(product_name, ''), 'UNKNOWN') AS product_name, quantity, amount
FROM {CLEAN_TRANSACTIONS} clean
LEFT JOIN customer_snapshot customers ON customers.customer_id = clean.customer_id
LEFT JOIN stores ON stores.store_id = clean.store_id
LEFT JOIN products ON products.product_id = clean.product_id
"""

EARLY_ARRIVING_ORDERS = f"""
SELECT order_id, customer_id, total_amount, coalesce(op <> 'd', false) AS repaired,
       if(repaired, "after".segment, 'UNKNOWN') AS segment, if(repaired, "after".country, 'UNKNOWN') AS country
FROM (SELECT * FROM retail_orders WHERE {is_orphan()}) LEFT JOIN {LATEST_CHANGES} USING (customer_id)
"""

SEGMENT_METRICS = f"""
SELECT grain, CAST(date_trunc(grain, event_date) AS DATE) AS period_start, {SEGMENT} AS segment, {TOTALS},
       avg(amount) AS mean_amount, count(DISTINCT customer_id) AS customers
FROM {CLEAN_TRANSACTIONS} LEFT JOIN customer_snapshot USING (customer_id), {GRAINS}
GROUP BY ALL
"""

SALES_CUBE = f"""
SELECT event_month, region AS sales_region, sales_channel AS channel, {TOTALS}, count(DISTINCT order_id) AS order_count
FROM (
    SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS event_month, {REGION} AS region,
           coalesce(channel, 'UNKNOWN') AS sales_channel
    FROM {CLEAN_TRANSACTIONS} LEFT JOIN stores USING (store_id)
)
GROUP BY CUBE (event_month, region, sales_channel)
HAVING count(*) > 0
"""

REVENUE_TREND = f"""
WITH daily AS (SELECT store_id, event_date, {TOTALS} FROM {CLEAN_TRANSACTIONS} GROUP BY ALL)
SELECT today.store_id, today.event_date, today.revenue,
       {money_sum("if(today.event_date - past.event_date < 7, past.revenue, 0)")} AS revenue_7d,
       {money_sum("if(past.event_date >= date_trunc('month', today.event_date), past.revenue, 0)")} AS month_to_date,
       CAST(today.revenue AS DOUBLE) / nullif(sum(past.revenue) FILTER (today.event_date - past.event_date = 7), 0)
           AS weekly_ratio
FROM daily today
JOIN daily past ON past.store_id IS NOT DISTINCT FROM today.store_id AND past.event_date <= today.event_date
GROUP BY today.store_id, today.event_date, today.revenue
"""

TOP_PRODUCTS = f"""
SELECT week_start, region AS sales_region,
       CAST(row_number() OVER (market ORDER BY revenue DESC, product_id) AS INT) AS position,
       product_id, product_name, transactions, revenue,
       CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM (
    SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, {REGION} AS region, product_id, product_name,
           {TOTALS}
    FROM {CLEAN_TRANSACTIONS} JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY week_start, region)
QUALIFY position <= 10
"""

CATEGORY_ROLLUP = f"""
WITH RECURSIVE walk AS (
    SELECT category_id, parent_id AS ancestor FROM categories
    UNION
    SELECT walk.category_id, parent_id FROM walk JOIN categories ON categories.category_id = ancestor
), above AS (
    SELECT * FROM walk WHERE ancestor IN (SELECT category_id FROM categories)
), own AS (
    SELECT category_id AS owner, sum(amount) AS revenue FROM {CLEAN_TRANSACTIONS} JOIN products USING (product_id) GROUP BY ALL
)
SELECT category_id, category_name,
       (SELECT CAST(count(*) AS INT) FROM above WHERE category_id = c.category_id AND ancestor <> category_id) AS depth,
       EXISTS (FROM above WHERE category_id = c.category_id AND ancestor = category_id) AS in_loop,
       (SELECT {money_sum("revenue")} FROM own WHERE owner = c.category_id) AS own_revenue,
       (
           SELECT {money_sum("revenue")} FROM own
           WHERE owner = c.category_id OR owner IN (SELECT category_id FROM above WHERE ancestor = c.category_id)
       ) AS total_revenue
FROM categories c
"""

BASKET_PAIRS = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, count(DISTINCT order_id) OVER () AS n
    FROM (SELECT DISTINCT order_id, product_id FROM {CLEAN_TRANSACTIONS} WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.n AS support, count(*) * a.n / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.n
HAVING count(*) >= 2
"""

CUSTOMER_VALUE = f"""
SELECT customer_id, min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(DATE '2024-03-01' - max(event_date) AS INT) AS recency_days, count(*) AS transactions,
       count(DISTINCT order_id) AS order_count, {money_sum("amount")} AS revenue,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM {CLEAN_TRANSACTIONS} WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, CAST(date_trunc('week', {utc_date("order_ts")}) AS DATE) AS order_week
    FROM retail_orders WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(order_week) AS cohort_week, count(*) OVER (PARTITION BY min(order_week)) AS cohort_size
    FROM dated GROUP BY customer_id
)
SELECT cohort_week, CAST((order_week - cohort_week) // 7 AS INT) AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention_rate,
       {money_sum("total_amount")} AS revenue
FROM dated JOIN cohorts USING (customer_id)
GROUP BY cohort_week, weeks_since, cohort_size
"""

_REFUNDS = latest_valid_events(
    f"(SELECT * EXCLUDE event_time FROM {MESSAGES} WHERE topic = 'refunds')",
    'kafka_ts DESC, "partition" DESC, "offset" DESC',
)

NET_REVENUE = f"""
WITH entries AS (
    SELECT event_date, store_id, amount, true AS is_sale FROM {CLEAN_TRANSACTIONS}
    UNION ALL
    SELECT sale.event_date, sale.store_id, refund.amount, false
    FROM {_REFUNDS} refund LEFT JOIN {CLEAN_TRANSACTIONS} sale
      ON sale.order_id = refund.order_id AND sale.product_id = refund.product_id
     AND sale.event_time <= refund.event_time
    QUALIFY row_number() OVER (
        PARTITION BY refund.event_id, refund.event_time ORDER BY sale.event_time DESC, sale.record_id DESC
    ) = 1
)
SELECT event_date, store_id, count(*) FILTER (is_sale) AS sales, count(*) FILTER (NOT is_sale) AS refunds,
       {money_sum("if(is_sale, amount, NULL)")} AS gross_revenue,
       {money_sum("if(is_sale, NULL, amount)")} AS refunded_amount,
       {money_sum("if(is_sale, amount, -amount)")} AS net_revenue
FROM entries GROUP BY event_date, store_id
"""

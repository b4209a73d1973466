"""Equivalent DuckDB queries used to cross-check the report results."""

from starhouse.cleaning.duckdb_sql import WITH_LABELLED_SOURCES
from starhouse.plans.duckdb_sql import WITH_EACH_TABLE_LOADED

_ORDER_TOTALS = """
count(*) AS orders, sum(amount)::DECIMAL(38, 2) AS revenue,
count(DISTINCT customer_id) AS unique_customers
"""

REVENUE_BY_CATEGORY = """
SELECT category, count(order_id) AS order_count, sum(amount) AS total_revenue,
       (sign(total_revenue) * (((abs(total_revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)))
        ::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_order_value
FROM fact_orders JOIN dim_products USING (product_id)
GROUP BY category
"""

REVENUE_BY_COUNTRY = """
SELECT country, count(order_id) AS orders, sum(amount) AS revenue
FROM fact_orders JOIN dim_customers USING (customer_id)
GROUP BY country
"""

TOP_CUSTOMERS = """
SELECT customer_id, name, country, count(order_id) AS order_count, sum(amount) AS lifetime_value,
       max(order_date) AS last_order_date
FROM fact_orders JOIN dim_customers USING (customer_id)
GROUP BY ALL ORDER BY lifetime_value DESC, customer_id LIMIT 10
"""

DAILY_ORDER_TREND = (
    f"SELECT order_date, {_ORDER_TOTALS} FROM fact_orders GROUP BY order_date"
)

ORDER_STATUS_BREAKDOWN = """
SELECT status, count(*) AS "count", sum(amount) AS "value" FROM fact_orders GROUP BY status
"""

REJECTS_SUMMARY = """
SELECT reject_table AS "table", reason, count(*) AS "rows" FROM stored_rejects GROUP BY ALL
"""

REPORT_TABLES = f"""
SELECT 'revenue_by_category' AS section,
       (row_number() OVER (ORDER BY total_revenue DESC, category))::INT AS position,
       category AS label, order_count AS row_count, total_revenue AS amount
    FROM ({REVENUE_BY_CATEGORY})
UNION ALL SELECT 'top_customers',
    (row_number() OVER (ORDER BY lifetime_value DESC, customer_id))::INT,
    customer_id, order_count, lifetime_value FROM ({TOP_CUSTOMERS})
UNION ALL SELECT 'daily_order_trend', (row_number() OVER (ORDER BY order_date))::INT,
    order_date::VARCHAR, orders, revenue FROM ({DAILY_ORDER_TREND})
UNION ALL SELECT 'revenue_by_country', (row_number() OVER (ORDER BY revenue DESC, country))::INT,
    country, orders, revenue FROM ({REVENUE_BY_COUNTRY})
UNION ALL SELECT 'order_status_breakdown', (row_number() OVER (ORDER BY "count" DESC, status))::INT,
    status, "count", "value" FROM ({ORDER_STATUS_BREAKDOWN})
UNION ALL SELECT 'rejects_summary', (row_number() OVER (ORDER BY "table" || ': ' || reason))::INT,
    "table" || ': ' || reason, "rows", NULL FROM ({REJECTS_SUMMARY})
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY sum(amount) DESC, product_id))::INT
           AS position,
       product_id, product_name, {_ORDER_TOTALS}
FROM fact_orders JOIN dim_products USING (product_id)
GROUP BY category, product_id, product_name
QUALIFY position <= 10
"""

CUSTOMER_ACTIVITY_SUMMARY = """
SELECT c.customer_id, country, count(amount) AS orders,
       coalesce(sum(amount), 0) AS lifetime_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (SELECT count(*) FROM fct_web_events WHERE user_id = c.customer_id) AS event_count,
       (SELECT max(event_ts) FROM fct_web_events WHERE user_id = c.customer_id) AS last_event_ts
FROM dim_customers c LEFT JOIN fact_orders o ON o.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id, country
"""

REVENUE_CUBE_FROM_RAW = f"""
{WITH_LABELLED_SOURCES}
SELECT coalesce(period, 'ALL') AS order_month, coalesce(o.country, 'ALL') AS country,
       coalesce(o.category, 'ALL') AS category, {_ORDER_TOTALS}
FROM (SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS period FROM clean_orders) o
GROUP BY CUBE (period, o.country, o.category) HAVING count(*) > 0
"""

REFRESH_DAILY_TREND = f"""
{WITH_EACH_TABLE_LOADED}
SELECT order_date, coalesce(n.orders, 0) AS orders, coalesce(n.revenue, 0) AS revenue,
       coalesce(n.unique_customers, 0) AS unique_customers,
       CASE WHEN o.orders IS NULL THEN 'new'
            WHEN n.orders IS NULL THEN 'emptied'
            WHEN o.orders = n.orders AND o.revenue = n.revenue
                 AND o.unique_customers = n.unique_customers THEN 'same'
            ELSE 'restated' END AS change
FROM ({DAILY_ORDER_TREND}) o
FULL JOIN (SELECT order_date, {_ORDER_TOTALS} FROM new_fact_orders GROUP BY order_date) n
    USING (order_date)
"""

ORDER_DETAILS = """
SELECT *
FROM fact_orders
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
"""

_SESSIONIZED_EVENTS = """
SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_ts)
    AS visit
FROM (
    SELECT *, epoch_us(event_ts)
        - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM fct_web_events
)
"""

WEB_SESSIONS = f"""
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_count, count(DISTINCT page) AS page_count
FROM ({_SESSIONIZED_EVENTS})
GROUP BY user_id, visit
"""

WEB_CONVERSION_FUNNEL = f"""
WITH steps (step_no, step, path) AS (
    VALUES (1, 'view', '%1%'), (2, 'add_to_cart', '%1%2%'), (3, 'checkout', '%1%2%3%'),
           (4, 'purchase', '%1%2%3%4%')
), trails AS (
    SELECT user_id, make_timestamp(epoch_us(min(event_ts)))::DATE AS session_date,
           string_agg(coalesce(step_no, 0), '' ORDER BY event_ts, id) AS trail
    FROM ({_SESSIONIZED_EVENTS}) LEFT JOIN steps ON event = step
    GROUP BY user_id, visit
)
SELECT session_date, step_no, step, count(*) FILTER (trail LIKE path) AS sessions,
       count(DISTINCT user_id) FILTER (trail LIKE path) AS users,
       sessions / nullif(count(*) FILTER (trail LIKE path[:-3]), 0) AS conversion
FROM trails, steps
GROUP BY session_date, step_no, step
"""

CUSTOMER_COHORT_RETENTION = """
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM fact_orders
), calendar AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(order_date) FROM fact_orders))
    ))::INT AS month_no
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
)
SELECT *, active_customers / cohort_size AS retention,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no) AS cumulative_revenue
FROM (
    SELECT cohort_month, month_no, cohort_size, count(DISTINCT customer_id) AS active_customers,
           count(customer_id) AS orders, coalesce(sum(amount), 0) AS revenue
    FROM calendar
    LEFT JOIN (SELECT *, date_diff('month', cohort_month, order_date) AS month_no FROM dated)
        USING (cohort_month, month_no)
    GROUP BY ALL
)
"""

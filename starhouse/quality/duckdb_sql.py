"""Equivalent DuckDB queries for cross-checking the results of the quality gates and audits."""

from starhouse.cleaning.duckdb_sql import WITH_LABELLED_SOURCES, labelled_orders
from starhouse.config import STATUSES
from starhouse.functions import duckdb_sql as sql
from starhouse.schemas import ENTITIES, ORDER_FIELDS


def build_gate_results_sql(prefix: str, rejects_table: str) -> str:
    """Build the SQL for all gate checks on the four warehouse tables with the given ``prefix``."""
    customers = f"{prefix}dim_customers"
    products = f"{prefix}dim_products"
    orders = f"{prefix}fact_orders"
    events = f"{prefix}fct_web_events"
    return f"""
    SELECT position, gate, observed::DECIMAL(38, 2) AS observed, passed,
           coalesce(position = min(position) FILTER (NOT passed) OVER (), false) AS halts
    FROM (
        SELECT *, CASE WHEN position IN (1, 3) THEN observed >= 10
                       WHEN position = 2 THEN observed >= 5
                       WHEN position > 13 THEN coalesce(observed > 0, false)
                       ELSE observed = 0 END AS passed
        FROM (
            SELECT 1 AS position, 'min_rows_customers' AS gate, count(*) AS observed
                FROM {customers}
            UNION ALL SELECT 2, 'min_rows_products', count(*) FROM {products}
            UNION ALL SELECT 3, 'min_rows_orders', count(*) FROM {orders}
            UNION ALL SELECT 4, 'no_null_primary_keys', count(*)
                FROM {customers} WHERE customer_id IS NULL
            UNION ALL SELECT 5, 'no_null_primary_keys', count(*)
                FROM {products} WHERE product_id IS NULL
            UNION ALL SELECT 6, 'no_null_primary_keys', count(*)
                FROM {orders} WHERE order_id IS NULL
            UNION ALL SELECT 7, 'no_orphan_foreign_keys', count(*)
                FROM {orders} WHERE customer_id NOT IN (SELECT customer_id FROM {customers})
            UNION ALL SELECT 8, 'no_orphan_foreign_keys', count(*)
                FROM {orders} WHERE product_id NOT IN (SELECT product_id FROM {products})
            UNION ALL SELECT 9, 'no_orphan_foreign_keys', count(*)
                FROM {events} WHERE user_id NOT IN (SELECT customer_id FROM {customers})
            UNION ALL SELECT 10, 'amounts_positive', count(*) FROM {orders} WHERE amount <= 0
            UNION ALL SELECT 11, 'quantity_positive', count(*) FROM {orders} WHERE quantity < 1
            UNION ALL SELECT 12, 'no_duplicate_order_ids', count(*)
                FROM (SELECT order_id FROM {orders} GROUP BY order_id HAVING count(*) > 1)
            UNION ALL SELECT 13, 'status_values', count(DISTINCT status)
                FROM {orders} WHERE status NOT IN {sql.listed(STATUSES)}
            UNION ALL SELECT 14, 'totals_reconcile', sum(amount) FROM {orders}
            UNION ALL SELECT 15, 'rejects_have_rows', count(*) FROM {rejects_table}
        )
    )
    """


GATE_SUITE = build_gate_results_sql("", "stored_rejects")

GATE_VIOLATIONS = f"""
SELECT 'no_null_primary_keys' AS gate, 'dim_customers' AS table_name,
       'customer_id' AS column_name, customer_id AS record_key, customer_id AS bad_value
    FROM dim_customers WHERE customer_id IS NULL
UNION ALL SELECT 'no_null_primary_keys', 'dim_products', 'product_id', NULL, NULL
    FROM dim_products WHERE product_id IS NULL
UNION ALL SELECT 'no_null_primary_keys', 'fact_orders', 'order_id', NULL, NULL
    FROM fact_orders WHERE order_id IS NULL
UNION ALL SELECT 'no_orphan_foreign_keys', 'fact_orders', 'customer_id', order_id, customer_id
    FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
UNION ALL SELECT 'no_orphan_foreign_keys', 'fact_orders', 'product_id', order_id, product_id
    FROM fact_orders ANTI JOIN dim_products USING (product_id)
UNION ALL SELECT 'no_orphan_foreign_keys', 'fct_web_events', 'user_id', id::VARCHAR, user_id
    FROM fct_web_events ANTI JOIN dim_customers ON user_id = customer_id
UNION ALL SELECT 'amounts_positive', 'fact_orders', 'amount', order_id, amount::VARCHAR
    FROM fact_orders WHERE amount <= 0
UNION ALL SELECT 'quantity_positive', 'fact_orders', 'quantity', order_id, quantity::VARCHAR
    FROM fact_orders WHERE quantity < 1
UNION ALL SELECT 'no_duplicate_order_ids', 'fact_orders', 'order_id', order_id, order_id
    FROM fact_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1
UNION ALL SELECT 'status_values', 'fact_orders', 'status', order_id, status
    FROM fact_orders WHERE status NOT IN {sql.listed(STATUSES)}
"""

SCREEN_BACKFILL_FILES = f"""
{WITH_LABELLED_SOURCES}
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (reason IS NULL) AS clean_rows,
       count(*) FILTER (reason IS NULL AND order_date IS NULL) AS null_dates,
       count(*) FILTER (reason IS NULL AND order_id IS NULL) AS null_ids,
       count(*) FILTER (reason IS NULL AND amount <= 0) AS non_positive_amounts,
       CASE WHEN clean_rows = 0 THEN 'empty'
            WHEN null_dates > 0 THEN 'fails_load'
            WHEN null_ids > 0 OR non_positive_amounts > 0 THEN 'fails_gate'
            ELSE 'ok' END AS verdict
FROM ({labelled_orders("backfill_orders", unique="source_file, order_id")})
GROUP BY source_file
"""

ORDER_FILE_SCORECARD = f"""
{WITH_LABELLED_SOURCES},
files AS (SELECT source_file FROM raw_orders UNION SELECT filename FROM file_ledger),
top_reasons AS (
    SELECT source_file, reason AS top_reason FROM labelled_orders WHERE reason IS NOT NULL
    GROUP BY source_file, reason
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, reason) = 1
)
SELECT source_file, loaded_at, count(row_no) AS row_count,
       count(row_no) - count(reason) AS clean_rows, count(reason) AS rejected_rows,
       count(*) FILTER (imputed) AS imputed_rows,
       coalesce(sum(amount) FILTER (reason IS NULL), 0)::DECIMAL(38, 2) AS revenue, top_reason
FROM files
LEFT JOIN labelled_orders USING (source_file)
LEFT JOIN top_reasons USING (source_file)
LEFT JOIN file_ledger ON filename = source_file
GROUP BY source_file, loaded_at, top_reason
"""

RECONCILE_SOURCE_TO_WAREHOUSE = f"""
{WITH_LABELLED_SOURCES},
stored AS (
    SELECT *, count(*) OVER same_id AS copies, sum(amount) OVER same_id AS total
    FROM fact_orders
    WINDOW same_id AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date) = 1
)
SELECT if(s.row_no IS NULL, w.order_date, s.order_date) AS order_date,
       CASE WHEN s.row_no IS NULL THEN 'warehouse_only'
            WHEN copies IS NULL THEN 'source_only'
            WHEN copies > 1 THEN 'repeated'
            WHEN s.customer_id = w.customer_id AND s.product_id = w.product_id
                 AND s.quantity = w.quantity AND s.order_date = w.order_date
                 AND s.amount = w.amount AND s.status = w.status THEN 'equal'
            ELSE 'different' END AS state,
       count(*) AS id_count,
       coalesce(sum(s.amount), 0)::DECIMAL(38, 2) AS source_amount,
       coalesce(sum(total), 0)::DECIMAL(38, 2) AS warehouse_amount
FROM clean_orders s FULL JOIN stored w ON s.order_id IS NOT DISTINCT FROM w.order_id
GROUP BY 1, 2
"""

CUSTOMER_SNAPSHOT_CHANGES = f"""
{WITH_LABELLED_SOURCES},
compared AS (
    SELECT coalesce(o.customer_id, s.customer_id) AS id, taker.customer_id AS taken_by,
           concat_ws(',', if(o.name IS DISTINCT FROM s.name, 'name', NULL),
                     if(o.email <> s.email, 'email', NULL),
                     if(o.country <> s.country, 'country', NULL),
                     if(o.signup_date IS DISTINCT FROM s.signup_date, 'signup_date', NULL)
           ) AS differing,
           CASE WHEN s.customer_id IS NULL THEN 'new'
                WHEN o.customer_id IS NULL THEN if(taker.email IS NULL, 'left', 'evicted')
                ELSE if(differing = '', 'same', 'changed') END AS change
    FROM clean_customers o
    FULL JOIN dim_customers s ON o.customer_id = s.customer_id
    LEFT JOIN clean_customers taker ON taker.email = s.email
)
SELECT id AS customer_id, change, if(change = 'changed', differing, NULL) AS changed_columns,
       if(change = 'evicted', taken_by, NULL) AS evicted_by,
       (SELECT count(*) FROM fact_orders f WHERE f.customer_id = id AND change = 'evicted')
           AS orphaned_orders
FROM compared WHERE id IS NOT NULL
"""

REJECT_ROOT_CAUSES = f"""
{WITH_LABELLED_SOURCES},
offenders AS (
    SELECT 'orders' AS entity, reason, 'customer' AS kind, customer_id AS id, amount
        FROM labelled_orders WHERE reason = 'unknown customer_id'
    UNION ALL SELECT 'orders', reason, 'product', product_id, amount
        FROM labelled_orders WHERE reason = 'unknown product_id'
    UNION ALL SELECT 'web_events', reason, 'customer', user_id, NULL
        FROM labelled_web_events WHERE reason IS NOT NULL
),
first_rows AS (
    FROM (SELECT 'customer' AS kind, customer_id AS id, reason AS fate, row_no
              FROM labelled_customers
          UNION ALL SELECT 'product', product_id, reason, row_no FROM labelled_products)
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY row_no) = 1
)
SELECT entity, reason, if(id IS NULL, 'null key', coalesce(fate, 'not in source')) AS root_cause,
       count(*) AS row_count, count(DISTINCT id) AS key_count,
       if(entity = 'orders', coalesce(sum(amount), 0), NULL)::DECIMAL(38, 6) AS lost_amount
FROM offenders LEFT JOIN first_rows USING (kind, id)
GROUP BY 1, 2, 3
"""

REJECT_REASON_DRIFT = f"""
{WITH_LABELLED_SOURCES},
counts AS (
    SELECT reject_table, reason, count(*) FILTER (NOT today) AS previous_rows,
           count(*) FILTER (today) AS current_rows
    FROM (SELECT reject_table, reason, false AS today FROM stored_rejects
          UNION ALL SELECT 'rej_' || entity, reason, true FROM verdicts WHERE reason IS NOT NULL)
    GROUP BY ALL
)
SELECT *, previous_rows / nullif(sum(previous_rows) OVER same_table, 0) AS previous_share,
       current_rows / nullif(sum(current_rows) OVER same_table, 0) AS current_share
FROM counts WINDOW same_table AS (PARTITION BY reject_table)
"""

RECHECK_ORDERS_ON_NEW_DIMENSIONS = f"""
{WITH_LABELLED_SOURCES}
SELECT row_no, n.order_id, n.customer_id, n.product_id,
       coalesce(o.reason, 'clean') AS old_outcome, coalesce(n.reason, 'clean') AS new_outcome,
       CASE WHEN n.reason IS NULL THEN 'admitted'
            WHEN o.reason IS NULL THEN 'dropped'
            ELSE 'other_reason' END AS change
FROM labelled_orders n
JOIN ({labelled_orders(customers="dim_customers", products="dim_products")}) o USING (row_no)
WHERE o.reason IS DISTINCT FROM n.reason
"""

AUDIT_SUPPLIED_AMOUNTS = f"""
{WITH_LABELLED_SOURCES}
SELECT *, (amount - expected_amount)::DECIMAL(38, 2) AS difference
FROM (SELECT row_no, order_id, product_id, amount::DECIMAL(18, 2) AS amount,
             {sql.line_total("price", "exact_quantity")}::DECIMAL(38, 2) AS expected_amount
      FROM clean_orders WHERE NOT imputed)
WHERE amount > 2 * expected_amount OR 2 * amount < expected_amount
"""

RESTATE_IMPUTED_AMOUNTS = f"""
{WITH_LABELLED_SOURCES}
SELECT product_id, d.price AS old_price, o.price AS new_price, count(*) AS order_count,
       sum({sql.line_total("d.price", "exact_quantity")})::DECIMAL(38, 2) AS old_revenue,
       sum(amount)::DECIMAL(38, 2) AS new_revenue, new_revenue - old_revenue AS difference
FROM clean_orders o JOIN dim_products d USING (product_id)
WHERE imputed AND d.price <> o.price
GROUP BY 1, 2, 3
"""

FLAG_MISREAD_DATES = f"""
SELECT *
FROM (SELECT row_no, order_id, {sql.parse_date_by_format("source_file[8:17]")["Y-M-D"]} AS file_date,
             {sql.parse_date_by_format("order_date")["M/D/Y"]} AS read_date,
             {sql.parse_date_by_format("order_date")["D/M/Y"]} AS suggested_date
      FROM {sql.clean_text_columns("raw_orders", ["order_id", "order_date"])}
      WHERE regexp_full_match(source_file, 'orders_.{{10}}[.]csv'))
WHERE abs(suggested_date - file_date) < abs(read_date - file_date)
"""

PRELOAD_CHECKS = WITH_LABELLED_SOURCES + " UNION ALL ".join(
    f"""
    SELECT '{entity.name}' AS entity, '{check_name}' AS check_name, count(*) AS observed,
           observed {pass_condition} AS passed
    FROM {entity.clean_table} WHERE {row_filter}
    """
    for entity in ENTITIES
    for check_name, row_filter, pass_condition in (
        ("preload_non_empty", "true", "> 0"),
        *(
            (f"required_{column}", f"{column} IS NULL", "= 0")
            for column in entity.required
        ),
    )
)

REJECTED_SOURCE_VALUES = WITH_LABELLED_SOURCES + " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, reason, r.{field} AS source_value, count(*) AS row_count,
           min(row_no) AS first_row_no
    FROM labelled_{entity} JOIN raw_{entity} r USING (row_no)
    WHERE reason = '{reason}' GROUP BY ALL
    """
    for entity, reason, field in (
        ("customers", "malformed email", "email"),
        ("customers", "unknown country", "country"),
        ("products", "invalid price", "price"),
        ("products", "unrecognised category", "category"),
        ("orders", "invalid quantity", "quantity"),
        ("orders", "unknown status", "status"),
    )
)

_CORRECTED_FIELDS = ", ".join(
    f"if(k.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)"
    for name in ORDER_FIELDS.names[1:]
)

IGNORED_ORDER_CORRECTIONS = f"""
{WITH_LABELLED_SOURCES}, judged AS MATERIALIZED (
    SELECT * REPLACE (coalesce({sql.to_cents("amount")}, try_cast(
               {sql.line_total("price", "quantity")} AS DECIMAL(18, 2))) AS amount),
           coalesce(reason, 'clean') AS outcome
    FROM ({labelled_orders(unique="row_no")})
)
SELECT order_id, kind, versions, k.row_no AS kept_row_no, l.row_no AS latest_row_no,
       l.source_file AS latest_file, k.outcome AS kept_outcome, l.outcome AS latest_outcome,
       concat_ws(',', {_CORRECTED_FIELDS}) AS changed_columns, k.status AS kept_status,
       l.status AS latest_status,
       if(kind = 'correction', l.amount::DECIMAL(38, 6) - k.amount, NULL) AS amount_change
FROM (
    SELECT order_id, count(*) AS versions,
           if(count(DISTINCT customer_id) > 1, 'shared id', 'correction') AS kind
    FROM judged GROUP BY order_id
)
JOIN (FROM judged QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)) k USING (order_id)
JOIN (FROM judged QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)) l USING (order_id)
WHERE changed_columns <> ''
"""

REDELIVERED_ORDER_FILES = f"""
WITH lines AS (
    SELECT source_file, row_no, [{", ".join(ORDER_FIELDS.names)}] AS record
    FROM {sql.clean_text_columns("outlet_orders", ORDER_FIELDS.names)}
), files AS (
    SELECT source_file, min(row_no) AS arrival, count(DISTINCT record) AS records
    FROM lines GROUP BY source_file
), held AS (
    SELECT DISTINCT source_file, arrival, records, record FROM lines JOIN files USING (source_file)
)
SELECT l.source_file, e.source_file AS earlier_file, l.records, e.records AS earlier_records,
       count(*) AS shared_records,
       CASE WHEN count(*) = l.records AND count(*) = e.records THEN 'same'
            WHEN count(*) = l.records THEN 'part'
            WHEN count(*) = e.records THEN 'extended' ELSE 'overlap' END AS relation
FROM held l JOIN held e ON l.record IS NOT DISTINCT FROM e.record AND l.arrival > e.arrival
GROUP BY l.source_file, e.source_file, l.records, e.records
HAVING 2 * count(*) >= least(l.records, e.records)
"""

ORDER_FILE_CALENDAR = f"""
WITH named_days AS (
    SELECT {sql.parse_date_by_format("filename[8:17]")["Y-M-D"]} AS named_day
    FROM (SELECT filename FROM file_ledger UNION SELECT source_file FROM raw_orders)
    WHERE regexp_full_match(filename, 'orders_.{{10}}[.]csv')
), calendar AS (
    SELECT file_date, 'orders_' || file_date || '.csv' AS expected
    FROM (SELECT unnest(generate_series(min(named_day), max(named_day), INTERVAL 1 DAY))::DATE
              AS file_date FROM named_days)
)
SELECT file_date, loaded_at, count(row_no) AS row_count,
       ((loaded_at AT TIME ZONE 'UTC')::DATE - file_date)::INT AS days_to_load,
       CASE WHEN loaded_at IS NULL THEN if(row_count = 0, 'missing', 'waiting')
            WHEN row_count = 0 THEN 'empty'
            ELSE if(days_to_load > 1, 'late', 'on_time') END AS state
FROM calendar
LEFT JOIN file_ledger ON filename = expected
LEFT JOIN raw_orders ON source_file = expected
GROUP BY file_date, loaded_at
"""

"""Equivalent DuckDB queries for cross-checking the output of the cleaning jobs."""

from starhouse.config import CATEGORY_SYNONYMS, COUNTRY_SYNONYMS, STATUS_SYNONYMS
from starhouse.functions import duckdb_sql as sql
from starhouse.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS

NORMALISED_CUSTOMERS = f"""
SELECT row_no, customer_id, name, lower(email) AS email,
       {sql.map_synonyms("country", COUNTRY_SYNONYMS)} AS country,
       {sql.parse_date("signup_date")} AS signup_date
FROM {sql.clean_text_columns("raw_customers", CUSTOMER_FIELDS.names)}
"""

NORMALISED_PRODUCTS = f"""
SELECT row_no, product_id, product_name,
       {sql.map_synonyms("category", CATEGORY_SYNONYMS)} AS category, {sql.parse_money("price")} AS price
FROM {sql.clean_text_columns("raw_products", PRODUCT_FIELDS.names)}
"""

EVENT_TIME = """
CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999
     THEN make_timestamp((ts_ms - (ts_ms % 1000 + 1000) % 1000) * 1000) AT TIME ZONE 'UTC' END
"""

CLEAN_CUSTOMERS = f"""
WITH validated AS (
    SELECT *, CASE WHEN NOT {sql.is_email("email")} THEN 'malformed email'
                   WHEN country IS NULL THEN 'unknown country' END AS invalid
    FROM ({NORMALISED_CUSTOMERS})
), by_id AS (
    SELECT *, coalesce(invalid, if(
        row_number() OVER (PARTITION BY invalid, customer_id ORDER BY row_no) > 1,
        'duplicate customer_id', NULL)) AS lost
    FROM validated
)
SELECT row_no, customer_id, name, email, country, signup_date, coalesce(lost, if(
    row_number() OVER (PARTITION BY lost, email ORDER BY row_no) > 1,
    'duplicate email', NULL)) AS reason
FROM by_id
"""

CLEAN_PRODUCTS = f"""
WITH validated AS (
    SELECT *, CASE WHEN price IS NULL OR price <= 0 THEN 'invalid price'
                   WHEN category IS NULL THEN 'unrecognised category' END AS invalid
    FROM ({NORMALISED_PRODUCTS})
)
SELECT row_no, product_id, product_name, category, price, coalesce(invalid, if(
    row_number() OVER (PARTITION BY invalid, product_id ORDER BY row_no) > 1,
    'duplicate product_id', NULL)) AS reason
FROM validated
"""


def normalised_orders(source: str = "raw_orders") -> str:
    """Return SQL that parses the orders in ``source`` into typed columns."""
    return f"""
    SELECT * REPLACE ({sql.number("quantity")} AS quantity, {sql.parse_date("order_date")} AS order_date,
                      {sql.parse_money("amount")} AS amount,
                      {sql.map_synonyms("status", STATUS_SYNONYMS)} AS status)
    FROM {sql.clean_text_columns(source, ORDER_FIELDS.names)}
    """


def labelled_orders(
    source: str = "raw_orders",
    order_by: str = "row_no",
    unique: str = "order_id",
    customers: str = "clean_customers",
    products: str = "clean_products",
) -> str:
    """Return SQL that validates orders against the given dimensions and adds a reject reason."""
    return f"""
    SELECT * EXCLUDE (settled) REPLACE (
               if(reason IS NULL, floor(quantity), quantity)::DECIMAL(18, 6) AS quantity,
               if(reason IS NULL, settled, amount)::DECIMAL(22, 6) AS amount),
           quantity AS exact_quantity, reason IS NULL AND amount IS NULL AS imputed
    FROM (
        SELECT o.*, c.country, p.category, p.price,
               coalesce({sql.to_cents("o.amount")}, try_cast(
                   {sql.line_total("p.price", "o.quantity")} AS DECIMAL(18, 2))) AS settled,
               CASE WHEN row_number() OVER (PARTITION BY {unique} ORDER BY {order_by}) > 1
                        THEN 'duplicate order_id'
                    WHEN o.quantity IS NULL OR o.quantity < 1 THEN 'invalid quantity'
                    WHEN c.customer_id IS NULL THEN 'unknown customer_id'
                    WHEN p.product_id IS NULL THEN 'unknown product_id'
                    WHEN o.status IS NULL THEN 'unknown status'
                    WHEN settled IS NULL THEN 'missing amount after recompute' END AS reason
        FROM ({normalised_orders(source)}) o
        LEFT JOIN (SELECT customer_id, country FROM {customers}) c ON c.customer_id = o.customer_id
        LEFT JOIN (SELECT product_id, category, price FROM {products}) p
            ON p.product_id = o.product_id
    )
    """


WITH_LABELLED_SOURCES = f"""
WITH labelled_customers AS ({CLEAN_CUSTOMERS}),
clean_customers AS (FROM labelled_customers WHERE reason IS NULL),
labelled_products AS ({CLEAN_PRODUCTS}),
clean_products AS (FROM labelled_products WHERE reason IS NULL),
labelled_orders AS ({labelled_orders()}),
clean_orders AS (FROM labelled_orders WHERE reason IS NULL),
labelled_web_events AS (
    SELECT e.row_no, user_id, event, {EVENT_TIME} AS event_ts, page,
           if(c.customer_id IS NULL, 'unknown user_id', NULL) AS reason
    FROM raw_web_events e LEFT JOIN clean_customers c ON c.customer_id = e.user_id
),
clean_web_events AS (FROM labelled_web_events WHERE reason IS NULL),
verdicts AS (
    SELECT 'customers' AS entity, reason FROM labelled_customers
    UNION ALL SELECT 'products', reason FROM labelled_products
    UNION ALL SELECT 'orders', reason FROM labelled_orders
    UNION ALL SELECT 'web_events', reason FROM labelled_web_events
)
"""

CLEAN_ORDER_COLUMNS = """
row_no, order_id, customer_id, product_id, quantity, order_date, amount, status, source_file, reason
"""

CLEAN_ORDERS = (
    f"{WITH_LABELLED_SOURCES} SELECT {CLEAN_ORDER_COLUMNS} FROM labelled_orders"
)

CLEAN_WEB_EVENTS = f"{WITH_LABELLED_SOURCES} SELECT * FROM labelled_web_events"

IMPUTE_ORDER_AMOUNTS = f"""
SELECT *, if(amount IS NULL, 'missing amount after recompute', NULL) AS reason
FROM (
    SELECT row_no, order_id, product_id, quantity, price,
           try_cast({sql.line_total("price", "quantity")} AS DECIMAL(18, 2)) AS amount
    FROM ({normalised_orders()}) o LEFT JOIN dim_products USING (product_id)
    WHERE o.amount IS NULL AND quantity >= 1
)
"""

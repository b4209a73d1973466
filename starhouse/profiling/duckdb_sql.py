"""Equivalent DuckDB queries for cross-checking the results of the exact profiles."""

from starhouse.cleaning.duckdb_sql import (
    NORMALISED_CUSTOMERS,
    NORMALISED_PRODUCTS,
    normalised_orders,
)
from starhouse.config import CATEGORY_SYNONYMS, COUNTRY_SYNONYMS, STATUS_SYNONYMS
from starhouse.functions import duckdb_sql as sql
from starhouse.schemas import (
    CUSTOMER_FIELDS,
    ENTITIES,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    WEB_EVENTS,
)

_WITH_NORMALISED_SOURCES = f"""
WITH tidy_customers AS (
    SELECT * REPLACE (lower(email) AS email)
    FROM {sql.clean_text_columns("raw_customers", CUSTOMER_FIELDS.names)}
),
tidy_products AS {sql.clean_text_columns("raw_products", PRODUCT_FIELDS.names)},
tidy_orders AS {sql.clean_text_columns("raw_orders", ORDER_FIELDS.names)}
"""

PROFILE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{entity.raw_table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS missing_count,
           missing_count / nullif(row_count, 0) AS missing_share,
           count(DISTINCT v) AS distinct_count,
           count(*) FILTER (v <> {sql.trim("v")}) AS padded_count, max(length(v))::INT AS max_length
    FROM (SELECT {f"{name}::VARCHAR" if entity is WEB_EVENTS else sql.null_if_missing(name)} AS v
          FROM {entity.raw_table})
    """ for entity in ENTITIES for name in entity.fields.names)

PROFILE_VALUE_VARIANTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, variant,
           {sql.map_synonyms(sql.trim("variant"), synonyms)} AS canonical,
           count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT {sql.null_if_missing(column)} AS variant FROM {table}) GROUP BY variant
    """
    for table, column, synonyms in (
        ("raw_customers", "country", COUNTRY_SYNONYMS),
        ("raw_products", "category", CATEGORY_SYNONYMS),
        ("raw_orders", "status", STATUS_SYNONYMS),
    )
)

_FORMAT_CASES = " ".join(
    f"WHEN {parse_expr} IS NOT NULL THEN '{name}'"
    for name, parse_expr in sql.parse_date_by_format("v").items()
)

PROFILE_DATE_FORMATS = f"""
{_WITH_NORMALISED_SOURCES}
SELECT column_name, date_format, count(*) AS row_count,
       count(*) FILTER (date_format = 'M/D/Y' AND day_first <> read_date) AS ambiguous_count,
       min(read_date) AS first_date, max(read_date) AS last_date
FROM (
    SELECT column_name, {sql.parse_date("v")} AS read_date,
           {sql.parse_date_by_format("v")["D/M/Y"]} AS day_first,
           CASE WHEN v IS NULL THEN 'missing' {_FORMAT_CASES} ELSE 'unreadable' END AS date_format
    FROM (SELECT 'signup_date' AS column_name, signup_date AS v FROM tidy_customers
          UNION ALL SELECT 'order_date', order_date FROM tidy_orders)
)
GROUP BY column_name, date_format
"""

PROFILE_NUMBER_FORMATS = f"""
{_WITH_NORMALISED_SOURCES}
SELECT column_name,
       CASE WHEN v IS NULL THEN 'missing' WHEN n IS NULL THEN 'unreadable'
            WHEN contains(v, '$') THEN 'dollar' ELSE 'plain' END AS number_format,
       count(*) AS row_count, count(*) FILTER (n <= 0) AS non_positive_count,
       min(n) AS min_value, max(n) AS max_value, sum(n) AS total
FROM (SELECT 'price' AS column_name, price AS v, {sql.parse_money("price")} AS n FROM tidy_products
      UNION ALL SELECT 'amount', amount, {sql.parse_money("amount")} FROM tidy_orders
      UNION ALL SELECT 'quantity', quantity, {sql.number("quantity")} FROM tidy_orders)
GROUP BY 1, 2
"""

_ORDER_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS v, in_feed FROM deliveries"
    for name in ORDER_FIELDS.names
)

PROFILE_VALUE_SHAPES = f"""
{_WITH_NORMALISED_SOURCES},
deliveries AS (
    SELECT *, true AS in_feed FROM tidy_orders
    UNION ALL SELECT *, false FROM {sql.clean_text_columns("backfill_orders", ORDER_FIELDS.names)}
)
SELECT column_name,
       v.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
        .regexp_replace('[a-z]', 'a', 'g') AS shape,
       count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS backfill_rows,
       min(v) AS example
FROM ({_ORDER_CELLS}) GROUP BY 1, 2
"""

PROFILE_DUPLICATE_KEYS = _WITH_NORMALISED_SOURCES + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT ({", ".join(fields.names)})) AS version_count,
           min(row_no) AS first_row_no, max(row_no) AS last_row_no
    FROM {table} GROUP BY {key} HAVING count(*) > 1
    """
    for table, fields, key in (
        ("tidy_customers", CUSTOMER_FIELDS, "customer_id"),
        ("tidy_customers", CUSTOMER_FIELDS, "email"),
        ("tidy_products", PRODUCT_FIELDS, "product_id"),
        ("tidy_orders", ORDER_FIELDS, "order_id"),
    )
)

PROFILE_ORPHAN_KEYS = _WITH_NORMALISED_SOURCES + " UNION ALL ".join(
    f"""
    SELECT '{entity}.{foreign_key}' AS link, r.{foreign_key} AS key_value, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM {table}) AS share
    FROM {table} r ANTI JOIN {parent_table} t ON r.{foreign_key} = t.{parent_key} GROUP BY r.{foreign_key}
    """
    for entity, table, foreign_key, parent_table, parent_key in (
        ("orders", "tidy_orders", "customer_id", "tidy_customers", "customer_id"),
        ("orders", "tidy_orders", "product_id", "tidy_products", "product_id"),
        ("web_events", "raw_web_events", "user_id", "tidy_customers", "customer_id"),
    )
)

PROFILE_ISSUE_SUMMARY = f"""
WITH c AS ({NORMALISED_CUSTOMERS}), p AS ({NORMALISED_PRODUCTS}), o AS ({normalised_orders()})
""" + " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, '{issue}' AS issue, count(*) AS row_count FROM (FROM {from_clause})"
    for entity, issue, from_clause in (
        ("customers", "malformed email", f"c WHERE NOT {sql.is_email('email')}"),
        ("customers", "unknown country", "c WHERE country IS NULL"),
        ("customers", "no date", "c WHERE signup_date IS NULL"),
        (
            "customers",
            "duplicate id",
            "c QUALIFY row_number() OVER (PARTITION BY customer_id) > 1",
        ),
        (
            "customers",
            "duplicate email",
            "c QUALIFY row_number() OVER (PARTITION BY email) > 1",
        ),
        ("products", "invalid price", "p WHERE price IS NULL OR price <= 0"),
        ("products", "unrecognised category", "p WHERE category IS NULL"),
        (
            "products",
            "duplicate id",
            "p QUALIFY row_number() OVER (PARTITION BY product_id) > 1",
        ),
        (
            "orders",
            "duplicate id",
            "o QUALIFY row_number() OVER (PARTITION BY order_id) > 1",
        ),
        ("orders", "invalid quantity", "o WHERE quantity IS NULL OR quantity < 1"),
        ("orders", "no amount", "o WHERE amount IS NULL"),
        ("orders", "no date", "o WHERE order_date IS NULL"),
        ("orders", "unknown status", "o WHERE status IS NULL"),
        ("orders", "unknown customer", "o ANTI JOIN c USING (customer_id)"),
        ("orders", "unknown product", "o ANTI JOIN p USING (product_id)"),
        (
            "web_events",
            "unknown customer",
            "raw_web_events ANTI JOIN c ON user_id = customer_id",
        ),
    )
)

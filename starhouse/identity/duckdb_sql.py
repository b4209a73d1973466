"""Brute-force DuckDB reference queries used to verify the output of the identity jobs."""

from starhouse.cleaning.duckdb_sql import NORMALISED_CUSTOMERS, WITH_LABELLED_SOURCES
from starhouse.functions import duckdb_sql as sql

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE addresses AS MATERIALIZED (
    SELECT DISTINCT customer_id, if({sql.is_email("email")}, email, NULL) AS email
    FROM ({NORMALISED_CUSTOMERS}) WHERE customer_id IS NOT NULL
), shared AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS other
    FROM addresses WHERE email IS NOT NULL
), links AS MATERIALIZED (
    FROM shared UNION SELECT other, customer_id FROM shared
), reach AS (
    SELECT customer_id, customer_id AS origin FROM addresses
    ANTI JOIN (FROM links WHERE other < customer_id) USING (customer_id)
    UNION SELECT other, origin FROM reach JOIN links USING (customer_id)
), members AS (
    SELECT customer_id, min(origin) AS cluster_id FROM reach GROUP BY customer_id
)
SELECT customer_id, cluster_id, cluster_size, email_count
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_size,
           count(DISTINCT email) AS email_count
    FROM members JOIN addresses USING (customer_id) GROUP BY cluster_id
) USING (cluster_id)
"""

RECOVER_ORDERS_BY_IDENTITY = f"""
{WITH_LABELLED_SOURCES},
clusters AS ({CUSTOMER_IDENTITY_CLUSTERS}),
survivors AS (
    SELECT cluster_id, customer_id AS proposed_customer_id
    FROM clusters SEMI JOIN clean_customers USING (customer_id)
    QUALIFY count(*) OVER (PARTITION BY cluster_id) = 1
)
SELECT row_no, order_id, customer_id, proposed_customer_id, cluster_size
FROM labelled_orders JOIN clusters USING (customer_id) JOIN survivors USING (cluster_id)
WHERE reason = 'unknown customer_id'
"""

# DuckDB's built-in edit distance counts bytes, so check single edits explicitly on code points.
NEAR_DUPLICATE_CUSTOMERS = f"""
{WITH_LABELLED_SOURCES},
people AS (
    SELECT customer_id, country, signup_date, lower(name) AS n FROM clean_customers WHERE name <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, country, signup_date,
       (a.n <> b.n)::INT AS distance
FROM people a JOIN people b USING (country, signup_date)
WHERE a.customer_id < b.customer_id AND abs(length(a.n) - length(b.n)) <= 1
  AND list_bool_or([
      left(a.n, i - 1) = left(b.n, i - 1) AND (
          substr(a.n, i + 1) IN (substr(b.n, i), substr(b.n, i + 1))
          OR substr(a.n, i) = substr(b.n, i + 1))
      FOR i IN generate_series(1, length(a.n) + 1)])
"""

"""DuckDB reference queries used to cross-check the output of each pipeline stage."""

from starhouse.cleaning.duckdb_sql import WITH_LABELLED_SOURCES
from starhouse.functions import duckdb_sql as sql
from starhouse.quality.duckdb_sql import build_gate_results_sql
from starhouse.schemas import ENTITIES, ORDER_FIELDS

_WAREHOUSE = [entity.warehouse_table for entity in ENTITIES]

EMPTY_WAREHOUSE_CTES = ", ".join(
    f"empty_{table} AS (FROM {table} LIMIT 0)" for table in _WAREHOUSE
)


def build_load_ctes(
    out_prefix: str,
    in_prefix: str = "",
    orders_table: str = "clean_orders",
    proceed: str = "outcome = 'loaded'",
) -> str:
    """Build the CTEs for a warehouse load, with names prefixed by ``out_prefix``.

    Defines ``loads`` and the four tables. A table is updated if its load satisfies ``proceed``.
    """

    def build_source_cte(table: str, source: str) -> str:
        load_condition = (
            f"(SELECT {proceed} FROM {out_prefix}loads WHERE table_name = '{table}')"
        )
        return f"{out_prefix}offered_{table} AS (FROM {source} WHERE {load_condition})"

    def build_upsert_cte(table: str, select_list: str, *keys: str) -> str:
        anti_joins = " ".join(
            f"ANTI JOIN {out_prefix}offered_{table} by_{key} USING ({key})"
            for key in keys
        )
        target_keys = f"SELECT {keys[0]} FROM {in_prefix}{table}"
        return f"""{out_prefix}{table} AS MATERIALIZED (
            SELECT {select_list}, 'kept' AS origin FROM {in_prefix}{table} {anti_joins}
            UNION ALL SELECT {select_list}, if({keys[0]} IN ({target_keys}), 'updated', 'inserted')
                FROM {out_prefix}offered_{table})"""

    order_cols = """order_id, customer_id, product_id, quantity::BIGINT AS quantity, order_date,
                      amount::DECIMAL(18, 2) AS amount, status"""
    customer_cols = "customer_id, name, email, country, signup_date"
    return f"""
    {out_prefix}loads AS MATERIALIZED (
        SELECT table_name, offered_rows, blocking_rows,
               CASE WHEN sum(blocking_rows) OVER (ORDER BY step) > blocking_rows THEN 'skipped'
                    WHEN blocking_rows > 0 THEN 'refused' ELSE 'loaded' END AS outcome
        FROM (
            SELECT 1 AS step, 'dim_customers' AS table_name, count(*) AS offered_rows,
                   count(*) FILTER (name IS NULL) AS blocking_rows FROM clean_customers
            UNION ALL SELECT 2, 'dim_products', count(*), count(*) FILTER (product_name IS NULL)
                FROM clean_products
            UNION ALL SELECT 3, 'fact_orders', count(*), count(*) FILTER (order_date IS NULL)
                FROM {orders_table}
            UNION ALL SELECT 4, 'fct_web_events', count(*),
                count(*) FILTER (event IS NULL OR event_ts IS NULL) FROM clean_web_events
        )
    ),
    {build_source_cte("dim_customers", "clean_customers")},
    {build_source_cte("dim_products", "clean_products")},
    {build_source_cte("fact_orders", orders_table)},
    {build_source_cte("fct_web_events", "clean_web_events")},
    {build_upsert_cte("dim_customers", customer_cols, "customer_id", "email")},
    {build_upsert_cte("dim_products", "product_id, product_name, category, price", "product_id")},
    {build_upsert_cte("fact_orders", order_cols, "order_id")},
    {out_prefix}fct_web_events AS MATERIALIZED (
        SELECT (SELECT greatest(max(id), 0) FROM {in_prefix}fct_web_events)
                   + row_number() OVER (ORDER BY row_no) AS id, user_id, event, event_ts, page
            FROM {out_prefix}offered_fct_web_events
        UNION ALL FROM {in_prefix}fct_web_events WHERE NOT EXISTS (FROM {out_prefix}offered_fct_web_events)
    )
    """


def build_row_counts_sql(prefix: str, count_col: str) -> str:
    """Build a query for the row counts of the four warehouse tables with the given ``prefix``."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, count(*) AS {count_col} FROM {prefix}{table}"
        for table in _WAREHOUSE
    )


def _build_publish_trial_sql(trial: str, in_prefix: str, out_prefix: str) -> str:
    gates_sql = build_gate_results_sql(
        out_prefix, "(FROM verdicts WHERE reason IS NOT NULL)"
    )
    return f"""
    SELECT '{trial}' AS trial, table_name, candidate_rows,
           if(loaded AND gate IS NULL, candidate_rows, rows_before) AS visible_rows,
           loaded AND gate IS NULL AS published, if(loaded, gate, NULL) AS failed_gate
    FROM (
        SELECT *, (SELECT bool_and(outcome = 'loaded') FROM {out_prefix}loads) AS loaded,
               (SELECT gate FROM ({gates_sql}) WHERE halts) AS gate
        FROM ({build_row_counts_sql(out_prefix, "candidate_rows")})
        JOIN ({build_row_counts_sql(in_prefix, "rows_before")}) USING (table_name)
    )
    """


def _build_country_summary_sql(phase: str, prefix: str) -> str:
    customers = (
        f"(SELECT customer_id FROM {prefix}dim_customers WHERE country = c.country)"
    )
    orders = f"""{prefix}fact_orders SEMI JOIN {prefix}dim_products USING (product_id)
                 WHERE customer_id IN {customers}"""
    return f"""
    SELECT '{phase}' AS phase, country, customers, (SELECT count(*) FROM {orders}) AS orders,
           (SELECT coalesce(sum(amount), 0) FROM {orders}) AS revenue,
           (SELECT count(*) FROM {prefix}fct_web_events WHERE user_id IN {customers}) AS event_count
    FROM (SELECT country, count(*) AS customers FROM {prefix}dim_customers GROUP BY country) c
    """


WITH_LOADED_WAREHOUSE = f"{WITH_LABELLED_SOURCES}, {build_load_ctes('new_')}"
WITH_EACH_TABLE_LOADED = (
    f"{WITH_LABELLED_SOURCES}, {build_load_ctes('new_', proceed='blocking_rows = 0')}"
)

TRANSFORM_ALL = f"""
{WITH_LABELLED_SOURCES}
SELECT entity, coalesce(reason, 'clean') AS outcome, count(*) AS row_count
FROM verdicts GROUP BY ALL
"""

UPSERT_CUSTOMERS = f"{WITH_EACH_TABLE_LOADED} SELECT * FROM new_dim_customers"

UPSERT_PRODUCTS = f"{WITH_EACH_TABLE_LOADED} SELECT * FROM new_dim_products"

UPSERT_ORDERS = f"{WITH_EACH_TABLE_LOADED} SELECT * FROM new_fact_orders"

REPLACE_WEB_EVENTS = f"{WITH_EACH_TABLE_LOADED} SELECT * FROM new_fct_web_events"

LOAD_STAR_SCHEMA = f"""
{WITH_LOADED_WAREHOUSE}
SELECT * FROM new_loads
JOIN ({build_row_counts_sql("", "rows_before")}) USING (table_name)
JOIN ({build_row_counts_sql("new_", "rows_after")}) USING (table_name)
"""

PUBLISH_AFTER_GATES = f"""
{WITH_LOADED_WAREHOUSE}, {EMPTY_WAREHOUSE_CTES}, {build_load_ctes("first_", "empty_")}
{_build_publish_trial_sql("empty", "empty_", "first_")} UNION ALL {_build_publish_trial_sql("stored", "", "new_")}
"""

QUERY_WAREHOUSE_BY_NAME = f"""
{WITH_LOADED_WAREHOUSE} {_build_country_summary_sql("before", "")} UNION ALL {_build_country_summary_sql("after", "new_")}
"""

_FIELDS_BY_HEADER = ", ".join(
    sql.null_if_missing(f"fields[list_position(header, '{name}')]") + f" AS {name}"
    for name in ORDER_FIELDS.names
)

CONFORM_ORDER_FILES = f"""
WITH texts AS (
    SELECT source_file, row_no, if(row_no = min(row_no) OVER (PARTITION BY source_file),
               regexp_replace(line_text, '^\\x{{FEFF}}', ''), line_text) AS text
    FROM order_csv_lines WHERE source_file GLOB 'orders_*.csv' AND line_text <> ''
), lines AS (
    SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1 AS line_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM texts WHERE text <> ''
), files AS (
    SELECT source_file, header,
           CASE WHEN len(list_intersect(header, {ORDER_FIELDS.names})) < len(header)
                    THEN 'bad header'
                WHEN widest > len(header) THEN 'too many fields' END AS error
    FROM (SELECT *, [lower({sql.trim("f")}) FOR f IN fields] AS header,
                 max(len(fields)) OVER (PARTITION BY source_file) AS widest FROM lines)
    WHERE line_no = 0
)
SELECT source_file, line_no, {_FIELDS_BY_HEADER}, error
FROM lines JOIN files USING (source_file) WHERE error IS NULL AND line_no > 0
UNION ALL BY NAME SELECT source_file, 0 AS line_no, error FROM files WHERE error IS NOT NULL
"""

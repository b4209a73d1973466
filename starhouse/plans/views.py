"""Query the warehouse with Spark SQL through temporary views named after its tables."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans.load import open_warehouse
from starhouse.sources.store import Store

CUSTOMERS_BY_COUNTRY = """
WITH bought AS (
    SELECT customer_id, count(*) AS orders, sum(amount) AS revenue
    FROM fact_orders
    WHERE product_id IN (SELECT product_id FROM dim_products)
    GROUP BY customer_id
), browsed AS (
    SELECT user_id AS customer_id, count(*) AS event_count FROM fct_web_events GROUP BY user_id
)
SELECT country, count(*) AS customers,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS revenue,
       CAST(coalesce(sum(event_count), 0) AS BIGINT) AS event_count
FROM dim_customers
LEFT JOIN bought USING (customer_id)
LEFT JOIN browsed USING (customer_id)
GROUP BY country
"""

_VIEW_LOCK = Lock()


def register_views(store: Store) -> None:
    """Register the current snapshot of each table in the store as a temporary view."""
    for table in store.schemas:
        store.read(table).createOrReplaceTempView(table)


def query_warehouse(spark: SparkSession, path: str, sql: str) -> DataFrame:
    """Run ``sql`` against the latest committed version of the warehouse at ``path``.

    Each call re-registers the views. The result is pinned to the version that was queried, so
    later loads and queries do not affect it.
    """
    warehouse = open_warehouse(spark, path)
    with _VIEW_LOCK:
        register_views(warehouse)
        return spark.sql(sql)

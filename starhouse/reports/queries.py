"""Report and data mart queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.cleaning.queries import clean_entity, label_sources
from starhouse.operators.frames import is_small
from starhouse.operators.rules import filter_accepted
from starhouse.operators.sessions import sessionize
from starhouse.plans.load import load, open_warehouse, order_month
from starhouse.reports import estimates, report, retention, sales, trend
from starhouse.schemas import ORDERS
from starhouse.sources.scratch import new_scratch_path
from starhouse.sources.store import Store
from starhouse.sources.tables import read_table, read_tables


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per product category."""
    return sales.revenue_by_category(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per customer country."""
    return sales.revenue_by_country(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers")
    )


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime value."""
    return sales.top_customers(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers"), n
    )


def daily_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and distinct customer count per day."""
    return sales.daily_order_trend(read_table(spark, data_dir, "fact_orders"))


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and total value per status."""
    return sales.order_status_breakdown(read_table(spark, data_dir, "fact_orders"))


def rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per reject table and reason."""
    return report.rejects_summary(read_table(spark, data_dir, "stored_rejects"))


def report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the six analytics report tables and return their rows as one DataFrame."""
    store = report.open_report(spark, output_dir or new_scratch_path(spark, "report"))
    input_tables = ("dim_customers", "dim_products", "fact_orders", "stored_rejects")
    report.write_report(store, *read_tables(spark, data_dir, *input_tables))
    return report.flatten_report(store)


def top_products_per_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue in each category."""
    orders, products = read_tables(spark, data_dir, "fact_orders", "dim_products")
    return sales.top_products_per_category(orders, products, n)


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their order count, lifetime value and web activity."""
    input_tables = ("dim_customers", "fact_orders", "fct_web_events")
    return sales.customer_activity(*read_tables(spark, data_dir, *input_tables))


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema to one row per order, for tools that cannot join."""
    input_tables = ("fact_orders", "dim_customers", "dim_products")
    return sales.order_details(*read_tables(spark, data_dir, *input_tables))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stored web events; the batch equivalent of the session stream."""
    return sessionize(read_table(spark, data_dir, "fct_web_events"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts based on first-order month."""
    return retention.cohort_retention(read_table(spark, data_dir, "fact_orders"))


def web_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily sessions that reach each step: view, add to cart, checkout and purchase."""
    return retention.conversion_funnel(read_table(spark, data_dir, "fct_web_events"))


def revenue_cube_from_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the sources and overwrite the mart of revenue by month, country and category."""
    cube = sales.revenue_cube(filter_accepted(label_sources(spark, data_dir).orders))
    return _overwrite_and_read("revenue_cube", cube, output_dir)


def refresh_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load today's orders, incrementally refresh a stored daily trend, and return the diff."""
    trend_dir = new_scratch_path(spark, "trend")
    fact_before = read_table(spark, data_dir, ORDERS.warehouse_table)
    trend_before = _overwrite_and_read(
        "daily_order_trend", sales.daily_totals(fact_before), trend_dir
    )

    warehouse = open_warehouse(spark, new_scratch_path(spark, "warehouse"))
    is_small_fact = is_small(fact_before)
    warehouse.replace_keys(
        ORDERS.warehouse_table, (), fact_before, order_month(), gather=is_small_fact
    )
    parts_before = warehouse.parts(ORDERS.warehouse_table)
    load(clean_entity(spark, data_dir, ORDERS), warehouse, [ORDERS])

    refreshed = trend.refresh_trend(trend_before, parts_before, warehouse)
    return trend.trend_changes(
        trend_before, _overwrite_and_read("daily_order_trend", refreshed, trend_dir)
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct customers per day, week, month and overall."""
    sketches = estimates.build_daily_customer_sketches(
        read_table(spark, data_dir, "fact_orders")
    )
    return estimates.estimate_customers_per_period(
        _overwrite_and_read("daily_customers", sketches, output_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order amounts per category, which averages hide."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def _overwrite_and_read(
    table: str, rows: DataFrame, output_dir: str | None
) -> DataFrame:
    """Overwrite a table under ``output_dir``, or a scratch path if unset, and read it back."""
    spark = rows.sparkSession
    store = Store(
        spark, output_dir or new_scratch_path(spark, table), {table: rows.schema}
    )
    store.replace(table, rows)
    store.commit()
    return store.read(table)

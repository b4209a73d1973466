"""The analytics report: six result tables, committed together and independently of the load."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.frames import alias_columns, union_all
from starhouse.reports import sales
from starhouse.schemas import BIGINT, DATE, MONEY, MONEY_TOTAL, TEXT, columns
from starhouse.session import run_concurrently
from starhouse.sources.store import Store

DAILY_TREND_SCHEMA = columns(
    order_date=DATE, orders=BIGINT, revenue=MONEY_TOTAL, unique_customers=BIGINT
)
REPORT_TABLES = {
    "revenue_by_category": columns(
        category=TEXT,
        order_count=BIGINT,
        total_revenue=MONEY_TOTAL,
        avg_order_value=MONEY,
    ),
    "top_customers": columns(
        customer_id=TEXT,
        name=TEXT,
        country=TEXT,
        order_count=BIGINT,
        lifetime_value=MONEY_TOTAL,
        last_order_date=DATE,
    ),
    "daily_order_trend": DAILY_TREND_SCHEMA,
    "revenue_by_country": columns(country=TEXT, orders=BIGINT, revenue=MONEY_TOTAL),
    "order_status_breakdown": columns(status=TEXT, count=BIGINT, value=MONEY_TOTAL),
    "rejects_summary": columns(table=TEXT, reason=TEXT, rows=BIGINT),
}


def open_report(spark: SparkSession, path: str) -> Store:
    """Open the store that holds the six report tables."""
    return Store(spark, path, REPORT_TABLES)


def rejects_summary(rejects: DataFrame) -> DataFrame:
    """Count quarantined ``rows`` per reject ``table`` and ``reason``."""
    table_col = F.col("reject_table").alias("table")
    return rejects.groupBy(table_col, "reason").agg(F.count("*").alias("rows"))


def write_report(
    store: Store,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    rejects: DataFrame,
) -> None:
    """Overwrite all six report tables in a single commit.

    Each query scans only the few fact columns that it needs, which is cheaper than caching them.
    """
    tables = {
        "revenue_by_category": sales.revenue_by_category(orders, products),
        "top_customers": sales.top_customers(orders, customers),
        "daily_order_trend": sales.daily_order_trend(orders),
        "revenue_by_country": sales.revenue_by_country(orders, customers),
        "order_status_breakdown": sales.order_status_breakdown(orders),
        "rejects_summary": rejects_summary(rejects),
    }
    writes = {name: partial(store.replace, name, df) for name, df in tables.items()}
    run_concurrently(store.spark, writes)
    store.commit()


def flatten_report(store: Store) -> DataFrame:
    """Union the report tables into a common schema, with each row's position in its section."""

    def read_section(
        section: str, label: Column, count_col: str, amount_expr: str, sort_expr: str
    ) -> DataFrame:
        return store.read(section).select(
            *alias_columns(
                section=F.lit(section),
                label=label,
                row_count=F.col(count_col),
                amount=F.expr(amount_expr).cast(MONEY_TOTAL),
                highest_first=F.expr(sort_expr).cast(MONEY_TOTAL),
            )
        )

    reject_label = F.concat_ws(": ", "table", "reason")
    sections = [
        (
            "revenue_by_category",
            F.col("category"),
            "order_count",
            "total_revenue",
            "total_revenue",
        ),
        (
            "top_customers",
            F.col("customer_id"),
            "order_count",
            "lifetime_value",
            "lifetime_value",
        ),
        (
            "daily_order_trend",
            F.col("order_date").cast(TEXT),
            "orders",
            "revenue",
            "NULL",
        ),
        ("revenue_by_country", F.col("country"), "orders", "revenue", "revenue"),
        ("order_status_breakdown", F.col("status"), "count", "value", "count"),
        ("rejects_summary", reject_label, "rows", "NULL", "NULL"),
    ]
    section_window = Window.partitionBy("section").orderBy(
        F.desc("highest_first"), "label"
    )
    position = F.row_number().over(section_window).alias("position")
    return union_all(read_section(*section) for section in sections).select(
        "section", position, "label", "row_count", "amount"
    )

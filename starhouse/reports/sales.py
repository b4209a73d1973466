"""Sales metrics over all stored orders, including cancelled ones.

Orders are pre-aggregated by customer or product before being joined to a dimension. Each join is
then one-to-one, and a hot customer or product key is reduced to a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import average_money, sum_money
from starhouse.operators.frames import alias_columns
from starhouse.operators.joins import skew_join
from starhouse.operators.numbering import top_per_group
from starhouse.schemas import MONEY, MONEY_TOTAL, TEXT


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value per category, highest revenue first."""
    agg_exprs = alias_columns(
        order_count=F.sum("order_count"),
        total_revenue=sum_money("revenue"),
        avg_order_value=average_money(F.sum("revenue"), F.sum("rows")),
    )
    return (
        _order_totals(orders, "product_id")
        .join(products, "product_id")
        .groupBy("category")
        .agg(*agg_exprs)
        .orderBy(F.desc("total_revenue"), "category")
    )


def revenue_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order count and revenue per customer country, highest revenue first."""
    return (
        _order_totals(orders, "customer_id")
        .join(customers, "customer_id")
        .groupBy("country")
        .agg(*alias_columns(orders=F.sum("order_count"), revenue=sum_money("revenue")))
        .orderBy(F.desc("revenue"), "country")
    )


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime value, breaking ties by lowest id."""
    lifetime_value = F.col("revenue").alias("lifetime_value")
    return (
        _order_totals(orders, "customer_id")
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "name",
            "country",
            "order_count",
            lifetime_value,
            "last_order_date",
        )
        .orderBy(F.desc("lifetime_value"), "customer_id")
        .limit(n)
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and exact distinct customer count per order date, unsorted."""
    return _totals_with_customers(orders, "order_date")


def daily_order_trend(orders: DataFrame) -> DataFrame:
    """Return :func:`daily_totals` sorted by date."""
    return daily_totals(orders).orderBy("order_date")


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Return order count and total value per status as stored, most frequent first."""
    return (
        orders.groupBy("status")
        .agg(*alias_columns(count=F.count("*"), value=sum_money("amount")))
        .orderBy(F.desc("count"), "status")
    )


def top_products_per_category(
    orders: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue in each category, breaking ties by lowest id."""
    product_sales = _totals_with_customers(orders, "product_id").join(
        products, "product_id"
    )
    ranked = top_per_group(
        product_sales, "position", ["category"], [F.desc("revenue"), "product_id"], n
    )
    metric_cols = ["orders", "revenue", "unique_customers"]
    return ranked.select(
        "category", "position", "product_id", "product_name", *metric_cols
    )


def customer_activity(
    customers: DataFrame, orders: DataFrame, web_events: DataFrame
) -> DataFrame:
    """Return order totals and web activity for every customer, including inactive ones."""
    web_activity = web_events.groupBy(F.col("user_id").alias("customer_id")).agg(
        *alias_columns(event_count=F.count("*"), last_event_ts=F.max("event_ts"))
    )
    return (
        customers.where(F.col("customer_id").isNotNull())
        .join(_order_totals(orders, "customer_id"), "customer_id", "left")
        .join(web_activity, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            F.zeroifnull("rows").alias("orders"),
            F.zeroifnull("revenue").cast(MONEY_TOTAL).alias("lifetime_value"),
            "first_order_date",
            "last_order_date",
            F.zeroifnull("event_count").alias("event_count"),
            "last_event_ts",
        )
    )


def order_details(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich every order with its customer and product columns, which are null if unmatched."""
    with_customers = skew_join(orders, customers, "customer_id", salt_by=["order_id"])
    enriched = skew_join(
        with_customers, products, "product_id", keys_like=orders, salt_by=["order_id"]
    )
    return enriched.select(*dict.fromkeys([*orders.columns, *enriched.columns]))


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of order count, revenue and distinct customers by month, country and category.

    ``orders`` must include ``country`` and ``category``. Subtotals show 'ALL' for each rolled-up
    dimension. The cube expands its input eightfold, so orders are pre-aggregated to one row per
    customer and cell.
    """
    month = F.coalesce(F.col("order_date").cast(TEXT).substr(1, 7), F.lit("unknown"))
    dimensions = ["order_month", "country", "category"]
    agg_exprs = alias_columns(
        orders=F.sum("orders"),
        revenue=sum_money("revenue"),
        unique_customers=F.count_distinct("customer_id"),
    )
    return (
        orders.withColumn("order_month", month)
        .groupBy(*dimensions, "customer_id")
        .agg(
            *alias_columns(
                orders=F.count("*"), revenue=F.sum(F.col("amount").cast(MONEY))
            )
        )
        .cube(*dimensions)
        .agg(*agg_exprs)
        .fillna("ALL", dimensions)
    )


def _order_totals(orders: DataFrame, group_key: str) -> DataFrame:
    """Aggregate orders by ``group_key``. Unlike ``rows``, ``order_count`` excludes null ids."""
    return orders.groupBy(group_key).agg(
        *alias_columns(
            rows=F.count("*"),
            order_count=F.count("order_id"),
            revenue=sum_money("amount"),
            first_order_date=F.min("order_date"),
            last_order_date=F.max("order_date"),
        )
    )


def _totals_with_customers(orders: DataFrame, group_key: str) -> DataFrame:
    return orders.groupBy(group_key).agg(
        *alias_columns(
            orders=F.count("*"),
            revenue=sum_money("amount"),
            unique_customers=F.count_distinct("customer_id"),
        )
    )

"""Count data quality issues in the sources, independently of cleaning rule order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.cleaning.entities import (
    normalise_customers,
    normalise_orders,
    normalise_products,
)
from starhouse.config import Synonyms
from starhouse.functions.numbers import sum_counts
from starhouse.functions.text import is_valid_email
from starhouse.operators.frames import union_all
from starhouse.operators.joins import find_unmatched_keys
from starhouse.sources.tables import ShopTables


def summarise_issues(raw: ShopTables, synonyms: Synonyms = Synonyms()) -> DataFrame:
    """Return the ``row_count`` per ``entity`` and ``issue``; a row can have several issues."""
    customers = normalise_customers(raw.customers, synonyms.countries)
    products = normalise_products(raw.products, synonyms.categories)
    orders = normalise_orders(raw.orders, synonyms.statuses)
    customer_checks = {
        "malformed email": is_valid_email(F.col("email")),
        "unknown country": F.isnotnull("country"),
        "no date": F.isnotnull("signup_date"),
    }
    product_checks = {
        "invalid price": F.col("price") > 0,
        "unrecognised category": F.isnotnull("category"),
    }
    order_checks = {
        "invalid quantity": F.col("quantity") >= 1,
        "no amount": F.isnotnull("amount"),
        "no date": F.isnotnull("order_date"),
        "unknown status": F.isnotnull("status"),
    }
    counts_by_entity = {
        "customers": [
            _count_failures(customers, customer_checks),
            _count_duplicates("duplicate id", customers, "customer_id"),
            _count_duplicates("duplicate email", customers, "email"),
        ],
        "products": [
            _count_failures(products, product_checks),
            _count_duplicates("duplicate id", products, "product_id"),
        ],
        "orders": [
            _count_failures(orders, order_checks),
            _count_duplicates("duplicate id", orders, "order_id"),
            _count_orphans(
                "unknown customer", orders, "customer_id", customers, "customer_id"
            ),
            _count_orphans(
                "unknown product", orders, "product_id", products, "product_id"
            ),
        ],
        "web_events": [
            _count_orphans(
                "unknown customer", raw.web_events, "user_id", customers, "customer_id"
            )
        ],
    }
    return union_all(
        df.unpivot([], None, "issue", "row_count").select(
            F.lit(entity).alias("entity"), "*"
        )
        for entity, count_dfs in counts_by_entity.items()
        for df in count_dfs
    )


def _count_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    failure_counts = (
        (F.count("*") - F.count_if(check)).alias(issue)
        for issue, check in checks.items()
    )
    return df.agg(*failure_counts)


def _count_duplicates(issue: str, df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().agg(sum_counts(F.col("count") - 1).alias(issue))


def _count_orphans(
    issue: str, df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    return find_unmatched_keys(df, foreign_key, parent_df, parent_key).agg(
        sum_counts("row_count").alias(issue)
    )

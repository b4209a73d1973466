"""Key profiles: duplicate keys, orphan foreign keys and hot keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.sketches import approx_most_frequent
from starhouse.operators.frames import alias_columns, clean_columns, union_all
from starhouse.operators.joins import find_unmatched_keys
from starhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, WEB_EVENTS, Entity
from starhouse.sources.tables import LazyShopTables, ShopTables


def normalise_sources(raw: ShopTables) -> ShopTables:
    """Clean the CSV text fields and lowercase emails, leaving web events unchanged."""

    def normalise_table(entity: Entity) -> DataFrame:
        df = getattr(raw, entity.name)
        if entity is not WEB_EVENTS:
            df = clean_columns(df, entity.fields.names)
        return df.withColumn("email", F.lower("email")) if entity is CUSTOMERS else df

    return LazyShopTables(normalise_table)


def find_duplicate_keys(raw: ShopTables) -> DataFrame:
    """Return duplicate ids and emails. A ``version_count`` of 1 means the rows are identical."""
    tables = normalise_sources(raw)
    keys = [
        (tables.customers, CUSTOMERS.fields, "customer_id"),
        (tables.customers, CUSTOMERS.fields, "email"),
        (tables.products, PRODUCTS.fields, "product_id"),
        (tables.orders, ORDERS.fields, "order_id"),
    ]
    version_metrics = alias_columns(
        rows=F.count("*"), first=F.min("row_no"), last=F.max("row_no")
    )
    key_metrics = alias_columns(
        row_count=F.sum("rows"),
        version_count=F.count("*"),
        first_row_no=F.min("first"),
        last_row_no=F.max("last"),
    )
    return union_all(
        df.groupBy(*fields.names)
        .agg(*version_metrics)
        .groupBy(*alias_columns(key_name=F.lit(key), key_value=F.col(key)))
        .agg(*key_metrics)
        for df, fields, key in keys
    ).where(F.col("row_count") > 1)


def find_orphan_keys(raw: ShopTables) -> DataFrame:
    """Return foreign keys in orders and events that match no snapshot row, valid or invalid."""
    customers, products, orders, web_events = normalise_sources(raw)
    relationships = [
        ("orders.customer_id", orders, "customer_id", customers, "customer_id"),
        ("orders.product_id", orders, "product_id", products, "product_id"),
        ("web_events.user_id", web_events, "user_id", customers, "customer_id"),
    ]
    return union_all(
        find_unmatched_keys(df, foreign_key, parent_df, parent_key).select(
            F.lit(relationship).alias("link"),
            "key_value",
            "row_count",
            (F.col("row_count") / df.groupBy().count().scalar()).alias("share"),
        )
        for relationship, df, foreign_key, parent_df, parent_key in relationships
    )


def estimate_hot_keys(raw: ShopTables, min_share: float = 0.01) -> DataFrame:
    """Use sketches to find key values in at least ``min_share`` of their column's non-null rows.

    The threshold is lowered by 25% so that estimation error does not cause false negatives.
    """
    tables = normalise_sources(raw)
    keys = [
        (tables.orders, "order_id"),
        (tables.orders, "customer_id"),
        (tables.orders, "product_id"),
        (tables.customers, "email"),
        (tables.web_events, "user_id"),
    ]
    threshold = 0.75 * min_share
    estimates_df = union_all(
        df.agg(
            *alias_columns(
                key_name=F.lit(key),
                frequent=approx_most_frequent(F.col(key), math.ceil(1 / threshold) + 1),
                total_rows=F.count(key),
            )
        )
        for df, key in keys
    )
    return estimates_df.select(
        "key_name",
        F.inline("frequent").alias("key_value", "rows_estimate"),
        "total_rows",
    ).where(
        F.col("key_value").isNotNull()
        & (F.col("rows_estimate") >= threshold * F.col("total_rows"))
    )

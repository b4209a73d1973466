"""Incremental refresh of the stored daily trend from the orders fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.merge import compare_versions
from starhouse.plans.load import order_month
from starhouse.reports.report import DAILY_TREND_SCHEMA
from starhouse.reports.sales import daily_totals
from starhouse.schemas import ORDERS
from starhouse.sources.store import Part, Store


def refresh_trend(
    trend: DataFrame, previous_parts: Sequence[Part], warehouse: Store
) -> DataFrame:
    """Refresh ``trend``, computed from ``previous_parts``, to match the current fact table.

    A load rewrites only the month partitions that it changes, so diffing the parts identifies the
    months to recompute. Days with no remaining orders are dropped.
    """
    table = ORDERS.warehouse_table
    changed_months = {
        part.key for part in {*previous_parts} ^ {*warehouse.parts(table)}
    }
    if None in changed_months or not warehouse.is_divided(table):
        return daily_totals(warehouse.read(table))
    recomputed = daily_totals(warehouse.read_keys(table, changed_months))
    return trend.where(~order_month().isin(sorted(changed_months))).unionByName(
        recomputed
    )


def trend_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each day's current metrics and change type: 'new', 'emptied', 'restated' or 'same'."""
    metric_cols = (
        F.zeroifnull(f"after.{field.name}").cast(field.dataType).alias(field.name)
        for field in DAILY_TREND_SCHEMA[1:]
    )
    change_type = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("after").isNull(), "emptied")
        .when(F.col("before") != F.col("after"), "restated")
        .otherwise("same")
    )
    versions = compare_versions(before, after, "order_date")
    return versions.select("order_date", *metric_cols, change_type.alias("change"))

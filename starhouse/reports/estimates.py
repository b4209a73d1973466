"""Approximate sales metrics from sketches, whose size is fixed regardless of order volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.sketches import distinct_sketch, quantile_sketch
from starhouse.operators.frames import alias_columns
from starhouse.operators.joins import skew_join
from starhouse.schemas import BIGINT, MONEY

PERCENTILES = (1, 25, 50, 75, 95, 99)


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HLL sketch of customer ids for each day."""
    sketch = distinct_sketch(F.col("customer_id"))
    return orders.groupBy("order_date").agg(
        *alias_columns(orders=F.count("*"), customers=sketch)
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week, month and overall by merging daily sketches."""
    periods = F.create_map(
        *(F.lit("day"), F.col("order_date")),
        *(F.lit("week"), F.trunc("order_date", "week")),
        *(F.lit("month"), F.trunc("order_date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    metrics = alias_columns(
        period_start=F.coalesce("period", F.min("order_date")),
        orders=F.sum("orders"),
        customers_estimate=F.hll_sketch_estimate(F.hll_union_agg("customers")),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(*metrics)
        .drop("period")
    )


def estimate_amount_quantiles(
    orders: DataFrame, products: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order amount percentiles per category; each estimate is an observed amount.

    The sketch stores integer cents because large amounts would lose precision as doubles.
    """
    order_cents = orders.select(
        "product_id", (F.col("amount") * 100).cast(BIGINT).alias("cents")
    )
    matched = skew_join(
        order_cents, products.select("product_id", "category"), "product_id", "inner"
    )
    category_sketches = matched.groupBy("category").agg(
        *alias_columns(orders=F.count("*"), sketch=quantile_sketch(F.col("cents")))
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.map_from_arrays(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    estimate = (F.col("cents").cast("decimal(19,0)") / 100).cast(MONEY)
    return category_sketches.select(
        "*", F.explode(quantiles).alias("percentile", "cents")
    ).select("category", "percentile", "orders", estimate.alias("amount_estimate"))

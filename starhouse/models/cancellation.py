"""Predict which recent orders will be cancelled, since reported revenue includes them."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import sum_counts
from starhouse.operators.joins import skew_join
from starhouse.reports.sales import order_details
from starhouse.sources.scratch import materialize

_ATTRIBUTES = ("country", "category")
_FEATURES = (*(f"{name}_effect" for name in _ATTRIBUTES), "log_amount")
# Smoothing prior: each country or category gets this many pseudo-orders at the overall rate.
_PRIOR_ORDERS = 20


def score_recent_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, recent_days: int = 28
) -> DataFrame:
    """Return the orders from the last ``recent_days`` with their cancellation ``probability``.

    Trains a logistic regression on the country, category and amount of all earlier orders. These
    are pre-aggregated by combination of values, so each iteration reads a small weighted table.
    """
    last_day = orders.agg(F.max(F.unix_date("order_date"))).first()[0] or 0
    is_recent = F.col("order_date") > F.date_from_unix_date(
        F.lit(last_day - recent_days)
    )
    history_df = _get_order_attributes(orders.where(~is_recent), customers, products)
    recent_df = _get_order_attributes(orders.where(is_recent), customers, products)

    aggregated_df = history_df.groupBy(*_ATTRIBUTES, "log_amount", "cancelled").count()
    counts_df = materialize(aggregated_df, "cancellation-cells")
    overall_rate = (
        counts_df.agg(_count_cancellations() / F.sum("count")).first()[0] or 0.0
    )
    probability = F.lit(overall_rate)
    if 0 < overall_rate < 1:
        probability = _fitted_probability(
            _add_log_odds_effects(counts_df, counts_df, overall_rate)
        )
        recent_df = _add_log_odds_effects(
            materialize(recent_df, "recent-orders"), counts_df, overall_rate
        )
    return recent_df.select(
        "order_id",
        "order_date",
        "amount",
        "cancelled",
        probability.alias("probability"),
    )


def _get_order_attributes(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    countries = customers.select("customer_id", "country")
    return order_details(
        orders, countries, products.select("product_id", "category")
    ).select(
        *("order_id", "order_date", "amount", *_ATTRIBUTES),
        (F.col("status") == "Cancelled").alias("cancelled"),
        F.round(F.log1p(F.abs("amount")), 1).alias("log_amount"),
    )


def _add_log_odds_effects(
    df: DataFrame, counts_df: DataFrame, overall_rate: float
) -> DataFrame:
    """Target-encode each attribute as its cancellation log-odds minus the overall log-odds."""
    smoothed_rate = (_count_cancellations() + _PRIOR_ORDERS * overall_rate) / (
        F.sum("count") + _PRIOR_ORDERS
    )
    effect = F.log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        overall_rate / (1 - overall_rate)
    )
    encoded_df = df
    for name in _ATTRIBUTES:
        effects_df = counts_df.groupBy(name).agg(effect.alias(f"{name}_effect"))
        encoded_df = skew_join(encoded_df, effects_df, name, keys_like=df)
    return encoded_df.fillna(0.0, _FEATURES)


def _fitted_probability(counts_df: DataFrame) -> Column:
    training_df = counts_df.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("cancelled").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(training_df)
    feature_weights = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in feature_weights),
        F.lit(model.intercept),
    )
    return F.round(1 / (1 + F.exp(-log_odds)), 6)


def _count_cancellations() -> Column:
    return sum_counts(F.when(F.col("cancelled"), F.col("count")))

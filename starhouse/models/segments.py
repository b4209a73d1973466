"""Segment customers with orders by recency, order count and lifetime value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import sum_money
from starhouse.operators.frames import alias_columns
from starhouse.sources.scratch import materialize

_MEASURES = ("recency_days", "orders", "lifetime_value")


def segment_buyers(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return one row per customer with their RFM metrics and a zero-based k-means ``segment``.

    The metrics are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    aggregations = alias_columns(
        last_order=F.max("order_date"),
        orders=F.count("*"),
        lifetime_value=sum_money("amount"),
    )
    recency = F.datediff(orders.agg(F.max("order_date")).scalar(), "last_order")
    rfm_df = (
        orders.groupBy("customer_id")
        .agg(*aggregations)
        .withColumn("recency_days", recency)
    )
    rfm_df = materialize(rfm_df.select("customer_id", *_MEASURES), "buyers")

    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES]
    feature_stats = rfm_df.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return rfm_df.withColumn("segment", F.lit(0))
    scaled_cols = (
        _standardise(col, *stats)
        for col, stats in zip(log_cols, feature_stats, strict=True)
    )
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)

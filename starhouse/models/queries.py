"""Model jobs that run on a data directory. Each holds rows out of training for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.cleaning.entities import normalise_products
from starhouse.cleaning.queries import label_sources
from starhouse.models.cancellation import score_recent_orders
from starhouse.models.categories import suggest_categories
from starhouse.models.forecast import backtest_forecast
from starhouse.models.segments import segment_buyers
from starhouse.models.unusual_files import score_files
from starhouse.sources.tables import read_table, read_tables


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for uncategorised products, and for every fifth row as a holdout set."""
    products = normalise_products(read_table(spark, data_dir, "raw_products"))
    is_training = F.isnotnull("category") & (F.col("row_no") % 5 != 0)
    predictions_df = suggest_categories(
        products.where(is_training), products.where(~is_training)
    )
    known_category = F.col("category").alias("known_category")
    return predictions_df.select(
        "row_no", "product_id", known_category, "predicted_category", "confidence"
    )


def predict_order_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order from the last four weeks."""
    table_names = ("fact_orders", "dim_customers", "dim_products")
    return score_recent_orders(*read_tables(spark, data_dir, *table_names))


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for the last two weeks."""
    return backtest_forecast(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with orders into five segments by recency, frequency and lifetime value."""
    return segment_buyers(read_table(spark, data_dir, "fact_orders"))


def detect_unusual_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score order files for anomalies in volume, missing values, formats and reject rates."""
    return score_files(label_sources(spark, data_dir))

"""Profiling queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.profiling import columns, formats, issues, keys
from starhouse.sources.tables import read_raw, read_tables


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, distinct and padded value counts and maximum length per source column."""
    return columns.compute_column_profile(read_raw(spark, data_dir))


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's distinct count; cheap enough to run daily at any scale."""
    return columns.estimate_distinct_counts(read_raw(spark, data_dir))


def profile_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spelling of country, category and status to reveal gaps in the synonym maps."""
    return formats.count_value_variants(read_raw(spark, data_dir))


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of date formats, including unparseable and ambiguous dates."""
    return formats.summarise_date_formats(read_raw(spark, data_dir))


def profile_number_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the formats and parsed values of prices, amounts and quantities."""
    return formats.summarise_number_formats(read_raw(spark, data_dir))


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare character patterns in the backfill and the daily feed to detect new formats."""
    return formats.count_value_patterns(
        *read_tables(spark, data_dir, "raw_orders", "backfill_orders")
    )


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and emails, distinguishing exact duplicates from conflicting versions."""
    return keys.find_duplicate_keys(read_raw(spark, data_dir))


def profile_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids in orders and events that are missing from the snapshots."""
    return keys.find_orphan_keys(read_raw(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate the hot keys that skew the feeds, such as bulk accounts and placeholder ids."""
    return keys.estimate_hot_keys(read_raw(spark, data_dir), min_share)


def profile_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each data quality issue, independently of other issues."""
    return issues.summarise_issues(read_raw(spark, data_dir))

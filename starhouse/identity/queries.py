"""Customer identity resolution jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.cleaning.queries import label_sources
from starhouse.identity import matching
from starhouse.operators.rules import filter_accepted
from starhouse.sources.tables import read_table


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared emails."""
    return matching.build_identity_clusters(
        read_table(spark, data_dir, "raw_customers")
    )


def recover_orders_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a linked surviving customer for orders whose customer id was dropped in cleaning."""
    return matching.propose_customer_matches(label_sources(spark, data_dir))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of clean customers that are likely duplicate signups."""
    return matching.find_duplicate_signups(
        filter_accepted(label_sources(spark, data_dir).customers)
    )

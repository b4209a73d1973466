"""Streaming upserts from a customer change feed into the customer dimension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.cleaning.entities import customer_validity_rules, normalise_customers
from starhouse.cleaning.quarantine import quarantine
from starhouse.config import COUNTRY_SYNONYMS
from starhouse.operators.frames import distinct_values
from starhouse.operators.merge import apply_changes
from starhouse.operators.rules import Require, filter_accepted, apply_rules
from starhouse.schemas import BIGINT, CUSTOMERS, columns, with_rejection_columns
from starhouse.sources.store import Store
from starhouse.streaming.runner import start_stream

CUSTOMER_TABLES = {
    "dim_customers": columns(CUSTOMERS.warehouse_schema, row_no=BIGINT),
    "rej_customers": with_rejection_columns(CUSTOMERS.clean_schema),
}


def upsert_customers(
    raw_customers: DataFrame,
    output_dir: str,
    country_synonyms: Mapping[str, str] = COUNTRY_SYNONYMS,
    every: str | None = None,
    num_partitions: int = 32,
) -> StreamingQuery:
    """Upsert each valid record into the dimension, replacing any row with the same id or email.

    The input is a change feed rather than a snapshot, so the latest record wins. Each dimension row
    keeps the ``row_no`` of its source record. Invalid records are quarantined.

    The dimension is hash-partitioned by id into ``num_partitions``, fixed by the first batch. A
    batch rewrites only the partitions that contain one of its ids or a row with one of its emails.
    """
    rules = [
        *customer_validity_rules(),
        Require("missing customer_id", F.isnotnull("customer_id")),
        Require("missing name", F.isnotnull("name")),
    ]

    def upsert_batch(batch_df: DataFrame, store: Store) -> None:
        quarantine(batch_df, store, "rej_customers")
        changes = filter_accepted(batch_df)
        partition_count = store.notes.setdefault("customer_parts", num_partitions)
        partition_key = F.pmod(F.xxhash64("customer_id"), F.lit(partition_count)).cast(
            "string"
        )
        email_matches = store.read("dim_customers").join(
            changes[["email"]].distinct(), "email", "semi"
        )
        affected_ids = changes.select("customer_id").union(
            email_matches.select("customer_id")
        )
        if affected_partitions := distinct_values(affected_ids, partition_key):
            existing_df = store.read_keys("dim_customers", affected_partitions)
            merged_df = apply_changes(existing_df, changes, CUSTOMERS.unique)
            store.replace_keys(
                "dim_customers", affected_partitions, merged_df, partition_key
            )

    labelled_df = apply_rules(
        normalise_customers(raw_customers, country_synonyms), rules
    )
    return start_stream(labelled_df, output_dir, CUSTOMER_TABLES, upsert_batch, every)

"""Customer record linkage by shared email and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.cleaning.entities import UNKNOWN_CUSTOMER, normalise_customers
from starhouse.cleaning.labelled import LabelledSources
from starhouse.functions.text import is_valid_email
from starhouse.operators.components import connected_components
from starhouse.operators.frames import alias_columns, union_all
from starhouse.operators.joins import skew_join
from starhouse.operators.similarity import pairs_within_one_edit
from starhouse.sources.scratch import materialize


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster customer ids into connected components linked by shared valid emails.

    ``cluster_id`` is the cluster's minimum id. Each id is linked only to the minimum id for its
    email, so a placeholder address on a million accounts produces a million edges, not all pairs.
    """
    customers = normalise_customers(raw_customers).where(F.isnotnull("customer_id"))
    valid_emails = customers.where(is_valid_email(F.col("email"))).select(
        "email", "customer_id", "row_no"
    )
    email_owners = valid_emails.groupBy("email").agg(
        F.min("customer_id").alias("owner")
    )
    edges = skew_join(valid_emails, email_owners, "email", "inner").select(
        "customer_id", "owner"
    )
    components = connected_components(edges).toDF("customer_id", "root")

    owned_emails = email_owners.select(F.col("owner").alias("customer_id"), "email")
    members = (
        union_all([customers.select("customer_id"), owned_emails])
        .groupBy("customer_id")
        .agg(F.count("email").alias("emails"))
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            "emails",
            F.coalesce("root", "customer_id").alias("cluster_id"),
        )
    )
    members = materialize(members, "cluster-members")
    cluster_stats = members.groupBy("cluster_id").agg(
        *alias_columns(cluster_size=F.count("*"), email_count=F.sum("emails"))
    )
    return skew_join(members, cluster_stats, "cluster_id", "inner").select(
        "customer_id", "cluster_id", "cluster_size", "email_count"
    )


def propose_customer_matches(sources: LabelledSources) -> DataFrame:
    """Match unknown-customer orders to their cluster's clean customer, if there is exactly one."""
    clusters = build_identity_clusters(sources.raw.customers).where(
        F.col("cluster_size") > 1
    )
    linked_customers = materialize(clusters.drop("email_count"), "linked-customers")
    surviving_customers = (
        linked_customers.join(sources.known_customers, "customer_id", "left_semi")
        .groupBy("cluster_id")
        .agg(
            *alias_columns(
                proposed_customer_id=F.min("customer_id"), survivors=F.count("*")
            )
        )
        .where(F.col("survivors") == 1)
    )
    proposals = skew_join(linked_customers, surviving_customers, "cluster_id", "inner")
    order_columns = ["row_no", "order_id", "customer_id"]
    orphan_orders = sources.orders.where(F.col("reason") == UNKNOWN_CUSTOMER).select(
        order_columns
    )
    matched_orders = skew_join(
        orphan_orders, proposals, "customer_id", "inner", keys_like=sources.order_keys
    )
    return matched_orders.select(*order_columns, "proposed_customer_id", "cluster_size")


def find_duplicate_signups(clean_customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same country and signup date and names within one edit."""
    named_customers = clean_customers.where(
        F.isnotnull("customer_id") & F.isnotnull("signup_date") & (F.col("name") != "")
    ).withColumn("name", F.lower("name"))
    return pairs_within_one_edit(
        named_customers, "customer_id", "name", ["country", "signup_date"]
    )

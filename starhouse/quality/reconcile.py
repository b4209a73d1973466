"""Read-only reconciliation of the current clean rows against the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import sum_money
from starhouse.operators.frames import cast_to_schema, alias_columns
from starhouse.operators.merge import changed_columns, compare_versions
from starhouse.schemas import DIM_CUSTOMERS, FACT_ORDERS


def reconcile_orders(clean_orders: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Count order ids and sum amounts by date and match state; all null ids count as one id.

    An id is 'source_only', 'warehouse_only', 'repeated' in the warehouse, 'equal' or 'different'.
    It takes its source date, or its earliest warehouse date if absent from the source. The inputs
    are unioned rather than joined, so duplicate ids are partially aggregated before one shuffle.
    """
    source = cast_to_schema(clean_orders, FACT_ORDERS).withColumn(
        "stored", F.lit(False)
    )
    combined = source.unionByName(fact_orders.withColumn("stored", F.lit(True)))
    is_stored = F.col("stored")
    payload = F.struct(*FACT_ORDERS.names[1:])
    per_order_id = combined.groupBy("order_id").agg(
        *alias_columns(
            source=F.max(F.when(~is_stored, payload)),
            warehouse=F.max(F.when(is_stored, payload)),
            stored_rows=F.count_if(is_stored),
            stored_amount=F.sum(F.when(is_stored, F.col("amount"))),
            earliest=F.min("order_date"),
        )
    )
    in_source = F.col("source").isNotNull()
    order_date = F.when(in_source, F.col("source.order_date")).otherwise(
        F.col("earliest")
    )
    state = (
        F.when(~in_source, "warehouse_only")
        .when(F.col("stored_rows") == 0, "source_only")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(F.col("source") == F.col("warehouse"), "equal")
        .otherwise("different")
    )
    return per_order_id.groupBy(*alias_columns(order_date=order_date, state=state)).agg(
        *alias_columns(
            id_count=F.count("*"),
            source_amount=sum_money("source.amount"),
            warehouse_amount=sum_money("stored_amount"),
        )
    )


def preview_customer_load(
    clean_customers: DataFrame, dim_customers: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Preview a load's effect on each customer id: 'new', 'changed', 'same', 'left' or 'evicted'.

    A stored customer absent from the source is evicted when an incoming row has the same email,
    which orphans their orders.
    """
    versions = compare_versions(dim_customers, clean_customers, "customer_id")
    is_changed = F.col("before") != F.col("after")
    incoming = versions.where(F.col("after").isNotNull()).select(
        "customer_id",
        *alias_columns(
            change=F.when(is_changed, "changed")
            .when(~is_changed, "same")
            .otherwise("new"),
            changed_columns=F.when(
                is_changed, changed_columns(DIM_CUSTOMERS.names[1:])
            ),
        ),
    )

    incoming_emails = clean_customers.select(
        "email", *alias_columns(evicted_by=F.col("customer_id"), evicted=F.lit(True))
    )
    order_counts = fact_orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    warehouse_only = (
        versions.where(F.col("after").isNull())
        .select("customer_id", "before.email")
        .join(order_counts, "customer_id", "left")
        .join(incoming_emails, "email", "left")
        .select(
            "customer_id",
            F.when(F.col("evicted"), "evicted").otherwise("left").alias("change"),
            "evicted_by",
            F.when(F.col("evicted"), F.col("orders")).alias("orphaned_orders"),
        )
    )
    return incoming.unionByName(warehouse_only, allowMissingColumns=True).fillna(
        {"orphaned_orders": 0}
    )

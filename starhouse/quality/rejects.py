"""Quarantine analysis: why rows are rejected and how rejects change between runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.cleaning import entities
from starhouse.cleaning.labelled import LabelledSources
from starhouse.functions.numbers import sum_counts
from starhouse.operators.frames import alias_columns, clean_columns, union_all
from starhouse.operators.merge import changed_columns
from starhouse.operators.rules import (
    Attach,
    Require,
    filter_accepted,
    apply_rules,
    rejected,
)
from starhouse.schemas import (
    CUSTOMERS,
    ENTITIES,
    NUMBER_TOTAL,
    ORDERS,
    PRODUCTS,
    WEB_EVENTS,
)
from starhouse.sources.scratch import materialize

_FIELDS_BY_REJECT_REASON = {
    CUSTOMERS.name: {
        entities.MALFORMED_EMAIL: "email",
        entities.UNKNOWN_COUNTRY: "country",
    },
    PRODUCTS.name: {
        entities.INVALID_PRICE: "price",
        entities.UNKNOWN_CATEGORY: "category",
    },
    ORDERS.name: {
        entities.INVALID_QUANTITY: "quantity",
        entities.UNKNOWN_STATUS: "status",
    },
}


def trace_root_causes(labelled: LabelledSources) -> DataFrame:
    """Trace rows rejected for an unknown key to the reason the customer or product is missing.

    The ``root_cause`` is 'null key', 'not in source', or the reject reason of the id's first row.
    ``lost_amount`` is the total amount of the affected orders.
    """
    is_unknown_product = F.col("reason") == entities.UNKNOWN_PRODUCT
    is_unknown_customer = F.col("reason") == entities.UNKNOWN_CUSTOMER
    orders = labelled.orders.where(is_unknown_customer | is_unknown_product).select(
        "reason",
        "amount",
        *alias_columns(
            entity=F.lit(ORDERS.name),
            dimension=F.when(is_unknown_product, PRODUCTS.name).otherwise(
                CUSTOMERS.name
            ),
            key=F.when(is_unknown_product, F.col("product_id")).otherwise(
                F.col("customer_id")
            ),
        ),
    )
    events = rejected(labelled.web_events).select(
        "reason",
        F.col("user_id").alias("key"),
        *alias_columns(entity=F.lit(WEB_EVENTS.name), dimension=F.lit(CUSTOMERS.name)),
    )
    per_key = (
        union_all([orders, events])
        .groupBy("entity", "reason", "dimension", "key")
        .agg(*alias_columns(rows=F.count("*"), amount=F.sum("amount")))
    )
    dimension_reasons = (
        union_all(
            df.select(F.lit(entity.name), entity.record_key, "reason", "row_no").toDF(
                "dimension", "key", "reason", "row_no"
            )
            for entity, df in (
                (CUSTOMERS, labelled.customers),
                (PRODUCTS, labelled.products),
            )
        )
        .groupBy("dimension", "key")
        .agg(F.min_by("reason", "row_no").alias("fate"))
    )
    root_cause = F.when(F.col("key").isNull(), "null key").otherwise(
        F.coalesce("fate", F.lit("not in source"))
    )
    lost_amount = F.when(
        F.col("entity") == ORDERS.name, F.coalesce(F.sum("amount"), F.lit(0))
    )
    totals = alias_columns(
        row_count=F.sum("rows"),
        key_count=F.count("key"),
        lost_amount=lost_amount.cast(NUMBER_TOTAL),
    )
    return (
        per_key.join(dimension_reasons, ["dimension", "key"], "left")
        .groupBy("entity", "reason", root_cause.alias("root_cause"))
        .agg(*totals)
    )


def compute_reason_drift(
    previous_rejects: DataFrame, labelled: LabelledSources
) -> DataFrame:
    """Return each reason's previous and current row count and share of its reject table."""
    previous = previous_rejects.select(
        "reject_table", "reason", F.lit(1).alias("previous_rows")
    )
    current = (
        rejected(getattr(labelled, entity.name)).select(
            "reason",
            *alias_columns(
                reject_table=F.lit(entity.reject_table), current_rows=F.lit(1)
            ),
        )
        for entity in ENTITIES
    )
    runs = ("previous", "current")
    counts = (
        union_all([previous, *current])
        .groupBy("reject_table", "reason")
        .agg(*(sum_counts(f"{run}_rows").alias(f"{run}_rows") for run in runs))
    )
    totals = counts.groupBy("reject_table").agg(
        *(F.sum(f"{run}_rows").alias(run) for run in runs)
    )
    shares = (F.try_divide(f"{run}_rows", run).alias(f"{run}_share") for run in runs)
    return counts.join(totals, "reject_table").select(*counts.columns, *shares)


def find_changed_outcomes(
    labelled: LabelledSources, old_customers: DataFrame, old_products: DataFrame
) -> DataFrame:
    """Find orders whose validation outcome differs between the old and current dimensions.

    Both versions of each dimension are combined first, so orders are ranked and joined only once.
    """

    def join_versions(
        old: DataFrame, new: DataFrame, key: str, *value_columns: str
    ) -> DataFrame:
        old, new = (
            df.where(F.isnotnull(key)).select(
                key, F.struct(key, *value_columns).alias(f"{version}_{key}")
            )
            for version, df in (("old", old), ("new", new))
        )
        return old.join(new, key, "full")

    customers, products = labelled.dimensions
    steps = [
        entities.DEDUPLICATE_BY_ORDER_ID,
        Attach("customer_id", join_versions(old_customers, customers, "customer_id")),
        Attach(
            "product_id", join_versions(old_products, products, "product_id", "price")
        ),
    ]
    orders = filter_accepted(
        apply_rules(entities.normalise_orders(labelled.raw.orders), steps)
    )
    for version in ("old", "new"):
        customer = F.col(f"{version}_customer_id")
        product = F.col(f"{version}_product_id")
        match_flags = customer.isNotNull(), product.isNotNull()
        rules = entities.order_validity_rules(*match_flags, product["price"])
        orders = apply_rules(orders, rules).withColumn(f"{version}_outcome", _outcome())
    id_columns = ["row_no", "order_id", "customer_id", "product_id"]
    change_type = (
        F.when(F.col("new_outcome") == "clean", "admitted")
        .when(F.col("old_outcome") == "clean", "dropped")
        .otherwise("other_reason")
    )
    changed_orders = orders.where(F.col("old_outcome") != F.col("new_outcome"))
    return changed_orders.select(
        *id_columns, "old_outcome", "new_outcome", change_type.alias("change")
    )


def count_rejected_values(labelled: LabelledSources) -> DataFrame:
    """Count the raw source values that caused rows to be rejected as invalid.

    Quarantined rows are normalised, so an unknown country is already null. Joining back on
    ``row_no`` recovers the raw value, which shows the synonym or format that is missing.
    """
    entity_counts = []
    for entity, field_by_reason in _FIELDS_BY_REJECT_REASON.items():
        rejects = getattr(labelled, entity).where(
            F.col("reason").isin(*field_by_reason)
        )
        value = F.coalesce(
            *(
                F.when(F.col("reason") == r, F.col(f))
                for r, f in field_by_reason.items()
            )
        )
        entity_counts.append(
            getattr(labelled.raw, entity)
            .join(rejects.select("row_no", "reason"), "row_no")
            .groupBy(
                F.lit(entity).alias("entity"), "reason", value.alias("source_value")
            )
            .agg(*alias_columns(row_count=F.count("*"), first_row_no=F.min("row_no")))
        )
    return union_all(entity_counts)


def find_ignored_corrections(labelled: LabelledSources) -> DataFrame:
    """Find order ids whose latest row differs from the first, which is the one deduplication keeps.

    Rows are compared as they would be loaded: normalised, with missing amounts imputed from the
    price. ``kept_outcome`` shows whether the first row reached the warehouse, and
    ``latest_outcome`` whether the latest would. If the id's ``versions`` span multiple customers,
    as with a placeholder id, ``kind`` is 'shared id' and ``amount_change`` is null. Otherwise
    ``kind`` is 'correction'.
    """
    raw_orders = labelled.raw.orders
    ids = clean_columns(raw_orders, ["order_id", "customer_id"]).where(
        F.isnotnull("order_id")
    )
    customer_hash = F.when(F.isnotnull("customer_id"), F.xxhash64("customer_id"))
    has_multiple_customers = F.min(customer_hash) != F.max(customer_hash)
    first_and_latest = (
        ids.groupBy("order_id")
        .agg(
            *alias_columns(
                kept=F.min("row_no"), latest=F.max("row_no"), versions=F.count("*")
            ),
            F.when(has_multiple_customers, "shared id")
            .otherwise("correction")
            .alias("kind"),
        )
        .where("versions > 1")
        .select(
            F.explode(F.array("kept", "latest")).alias("row_no"), "versions", "kind"
        )
    )
    versions = materialize(
        raw_orders.join(first_and_latest, "row_no"), "order-versions"
    )
    allow_duplicates = Require(entities.DUPLICATE_ORDER, F.lit(True))
    labelled_versions = entities.label_orders(
        versions, *labelled.dimensions, labelled.synonyms.statuses, allow_duplicates
    ).withColumns(
        {"outcome": _outcome(), "amount": entities.resolve_amount(F.col("price"))}
    )

    fields = ORDERS.fields.names[1:]
    version = F.struct("row_no", "source_file", "outcome", *fields)
    amount_change = F.expr(
        "if(kind = 'correction', after.amount - before.amount, NULL)"
    )
    return (
        labelled_versions.groupBy("order_id", "kind", "versions")
        .agg(*alias_columns(before=F.min(version), after=F.max(version)))
        .select(
            *("order_id", "kind", "versions"),
            *alias_columns(
                kept_row_no=F.col("before.row_no"),
                latest_row_no=F.col("after.row_no"),
                latest_file=F.col("after.source_file"),
                kept_outcome=F.col("before.outcome"),
                latest_outcome=F.col("after.outcome"),
                changed_columns=changed_columns(fields),
                kept_status=F.col("before.status"),
                latest_status=F.col("after.status"),
                amount_change=amount_change.cast(NUMBER_TOTAL),
            ),
        )
        .where(F.col("changed_columns") != "")
    )


def _outcome() -> Column:
    return F.coalesce("reason", F.lit("clean"))

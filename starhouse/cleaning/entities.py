"""Normalisation and validation for customers, products, orders and web events.

The ``label_*`` functions write only scratch tables. Each returns every input row, normalised,
with a reject ``reason`` that is null for clean rows. Rule order affects the result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.config import CATEGORY_SYNONYMS, COUNTRY_SYNONYMS, STATUS_SYNONYMS
from starhouse.functions.dates import epoch_ms_to_timestamp, read_date
from starhouse.functions.numbers import line_total, parse_money, parse_number, to_cents
from starhouse.functions.text import canonical, is_valid_email, clean_text_column
from starhouse.operators.frames import is_small, clean_columns, union_all
from starhouse.operators.joins import detect_hot_keys, skew_join
from starhouse.operators.key_filter import KeyMembership, build_duplicate_key_filter
from starhouse.operators.rules import (
    Attach,
    Derive,
    KeepFirst,
    Require,
    Rule,
    apply_rules,
)
from starhouse.schemas import (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    CUSTOMER_FIELDS,
    MONEY,
    NUMBER,
    NUMBER_OR_MONEY,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
)
from starhouse.sources.scratch import materialize

MALFORMED_EMAIL = "malformed email"
UNKNOWN_COUNTRY = "unknown country"
DUPLICATE_CUSTOMER = "duplicate customer_id"
DUPLICATE_EMAIL = "duplicate email"
INVALID_PRICE = "invalid price"
UNKNOWN_CATEGORY = "unrecognised category"
DUPLICATE_PRODUCT = "duplicate product_id"
DUPLICATE_ORDER = "duplicate order_id"
INVALID_QUANTITY = "invalid quantity"
UNKNOWN_CUSTOMER = "unknown customer_id"
UNKNOWN_PRODUCT = "unknown product_id"
UNKNOWN_STATUS = "unknown status"
MISSING_AMOUNT = "missing amount after recompute"
UNKNOWN_USER = "unknown user_id"

DEDUPLICATE_BY_ORDER_ID = KeepFirst(DUPLICATE_ORDER, ("order_id",))

# Amounts matching this pattern always parse, so their orders need no price lookup.
_PLAIN_AMOUNT = r"^[ $]*+-?\d{1,12}+(?:\.\d{1,6}+)?+ *+\z"


def normalise_customers(
    raw_df: DataFrame, countries: Mapping[str, str] = COUNTRY_SYNONYMS
) -> DataFrame:
    """Clean text fields, lowercase the email, map country synonyms and parse the sign-up date."""
    return clean_columns(raw_df, CUSTOMER_FIELDS.names).withColumns(
        {
            "email": F.lower("email"),
            "country": canonical(F.col("country"), countries),
            "signup_date": read_date(F.col("signup_date")),
        }
    )


def normalise_products(
    raw_df: DataFrame, categories: Mapping[str, str] = CATEGORY_SYNONYMS
) -> DataFrame:
    """Clean text fields, map category synonyms and parse the price without rounding to cents."""
    return clean_columns(raw_df, PRODUCT_FIELDS.names).withColumns(
        {
            "category": canonical(F.col("category"), categories),
            "price": parse_money(F.col("price")),
        }
    )


def normalise_orders(
    raw_df: DataFrame, statuses: Mapping[str, str] = STATUS_SYNONYMS
) -> DataFrame:
    """Clean text fields, parse the quantity, date and amount, and map status synonyms."""
    return clean_columns(raw_df, ORDER_FIELDS.names).withColumns(
        {
            "quantity": parse_number(F.col("quantity")),
            "order_date": read_date(F.col("order_date")),
            "amount": parse_money(F.col("amount")),
            "status": canonical(F.col("status"), statuses),
        }
    )


def customer_validity_rules() -> list[Rule]:
    """Return the row-level customer validation rules, excluding uniqueness checks."""
    return [
        Require(MALFORMED_EMAIL, is_valid_email(F.col("email"))),
        Require(UNKNOWN_COUNTRY, F.col("country").isNotNull()),
    ]


def label_customers(
    raw_df: DataFrame,
    countries: Mapping[str, str] = COUNTRY_SYNONYMS,
    keys_first: bool = False,
) -> DataFrame:
    """Validate customers, then deduplicate by id and then by email, keeping the first row.

    A later duplicate can pass if the first row is invalid, and an id can end up with no clean row.
    ``keys_first`` pre-scans for duplicate ids and emails and shuffles only the matching rows.
    """
    all_rules = [
        *customer_validity_rules(),
        KeepFirst(DUPLICATE_CUSTOMER, ["customer_id"]),
        KeepFirst(DUPLICATE_EMAIL, ["email"]),
    ]

    def normalise_and_label(df: DataFrame, rules: list[Rule]) -> DataFrame:
        normalised_df = normalise_customers(df, countries).select(CLEAN_CUSTOMERS.names)
        return apply_rules(normalised_df, rules)

    if not keys_first or is_small(raw_df):
        return normalise_and_label(raw_df, all_rules)
    flagged_df = raw_df
    for flag_name, key in (
        ("shares_id", clean_text_column("customer_id")),
        ("shares_email", F.lower(clean_text_column("email"))),
    ):
        flagged_df = build_duplicate_key_filter(raw_df, F.hash(key)).mark(
            flagged_df, F.hash(key), flag_name
        )
    may_be_duplicate = F.col("shares_id") | F.col("shares_email")
    unique_df = normalise_and_label(
        flagged_df.where(~may_be_duplicate), customer_validity_rules()
    )
    return normalise_and_label(
        flagged_df.where(may_be_duplicate), all_rules
    ).unionByName(unique_df)


def label_products(
    raw_df: DataFrame, categories: Mapping[str, str] = CATEGORY_SYNONYMS
) -> DataFrame:
    """Validate price and category, then keep the first valid row per id."""
    rules = [
        Require(INVALID_PRICE, F.col("price") > 0),
        Require(UNKNOWN_CATEGORY, F.col("category").isNotNull()),
        KeepFirst(DUPLICATE_PRODUCT, ["product_id"]),
    ]
    return apply_rules(
        normalise_products(raw_df, categories).select(CLEAN_PRODUCTS.names), rules
    )


def order_validity_rules(
    has_customer: Column, has_product: Column, price: Column
) -> list[Rule]:
    """Return row-level order rules, which also add the supplied or imputed ``settled`` amount."""
    return [
        Require(INVALID_QUANTITY, F.col("quantity") >= 1),
        Require(UNKNOWN_CUSTOMER, has_customer),
        Require(UNKNOWN_PRODUCT, has_product),
        Require(UNKNOWN_STATUS, F.isnotnull("status")),
        Derive(MISSING_AMOUNT, "settled", resolve_amount(price)),
    ]


def resolve_amount(price: Column) -> Column:
    """Return the order amount rounded to cents, falling back to price times quantity."""
    imputed_amount = line_total(price, F.col("quantity")).try_cast(MONEY)
    return F.coalesce(to_cents(F.col("amount")), imputed_amount)


def match_indicator(name: str) -> Column:
    """Return a flag column for a dimension that identifies matched rows after a left join."""
    return F.lit(True).alias(name)


def label_orders(
    raw_df: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    statuses: Mapping[str, str] = STATUS_SYNONYMS,
    uniqueness: Rule = DEDUPLICATE_BY_ORDER_ID,
    described: bool = True,
) -> DataFrame:
    """Keep the first row per order id, validate it, and impute a missing amount from the price.

    Unlike dimensions, orders are deduplicated before validation, so a later file never corrects an
    order. Supplied amounts are trusted. Clean rows have quantity floored and amount rounded to cents.

    To save audits and marts another join, rows also include ``country``, ``category``, ``price``,
    ``exact_quantity`` (before flooring) and ``imputed``. ``described=False`` omits the first
    three, which lets most rows skip all shuffles.
    """
    product_lookup = products.select(
        "product_id", "category", "price", match_indicator("has_product")
    )
    shuffle_rules = [
        uniqueness,
        Attach(
            "customer_id",
            customers.select("customer_id", "country", match_indicator("has_customer")),
        ),
        Attach("product_id", product_lookup),
    ]
    validity_rules = order_validity_rules(
        F.col("has_customer"), F.col("has_product"), F.col("price")
    )
    output_columns = {
        "exact_quantity": F.col("quantity"),
        "imputed": F.expr("reason IS NULL AND amount IS NULL"),
        "quantity": F.expr("if(reason IS NULL, floor(quantity), quantity)").cast(
            NUMBER
        ),
        "amount": F.expr("if(reason IS NULL, settled, amount)").cast(NUMBER_OR_MONEY),
    }
    if described or uniqueness is not DEDUPLICATE_BY_ORDER_ID or is_small(raw_df):
        labelled_df = apply_rules(normalise_orders(raw_df, statuses), shuffle_rules)
    else:
        labelled_df = _apply_shuffle_rules_selectively(raw_df, statuses, *shuffle_rules)
    for rule in validity_rules:
        labelled_df = rule.apply(labelled_df, hot=[])
    labelled_df = labelled_df.withColumns(output_columns).drop(
        "settled", "has_customer", "has_product"
    )
    return (
        labelled_df if described else labelled_df.drop("country", "category", "price")
    )


def label_web_events(
    raw_df: DataFrame, customers: DataFrame, keys_first: bool = False
) -> DataFrame:
    """Add ``event_ts`` and reject events from unknown users. Nothing is trimmed or deduplicated.

    ``keys_first`` checks user ids in a separate pass, which lets most rows skip the shuffle.
    """
    timestamped_df = raw_df.withColumn(
        "event_ts", epoch_ms_to_timestamp(F.col("ts_ms"))
    )
    users = customers.select(
        F.col("customer_id").alias("user_id"), match_indicator("has_user")
    )
    known_user_rule = Require(UNKNOWN_USER, F.col("has_user"))
    if not keys_first or is_small(users) or is_small(raw_df):
        return apply_rules(
            timestamped_df, [Attach("user_id", users), known_user_rule]
        ).drop("has_user")
    membership = KeyMembership(raw_df.select("user_id"), users.select("user_id"))
    flagged_df = membership.mark(timestamped_df, F.col("user_id"), "has_user")
    unresolved_df = flagged_df.where("has_user IS NULL").drop("has_user")
    joined_df = skew_join(unresolved_df, users, "user_id", keys_like=raw_df)
    events = joined_df.unionByName(flagged_df.where("has_user IS NOT NULL"))
    return apply_rules(events, [known_user_rule]).drop("has_user")


def label_missing_amounts(raw_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Return orders with a valid quantity but no parseable amount, imputing it from ``prices``.

    ``prices`` must be unique on ``product_id``. Orders whose amount cannot be imputed are rejected.
    """
    missing_amount_df = normalise_orders(raw_orders).where(
        "amount IS NULL AND quantity >= 1"
    )
    imputed_df = skew_join(
        missing_amount_df, prices.select("product_id", "price"), "product_id"
    ).withColumn(
        "amount", line_total(F.col("price"), F.col("quantity")).try_cast(MONEY)
    )
    return apply_rules(
        imputed_df, [Require(MISSING_AMOUNT, F.col("amount").isNotNull())]
    )


def _apply_shuffle_rules_selectively(
    raw_df: DataFrame,
    statuses: Mapping[str, str],
    dedup_rule: Rule,
    customer_join: Attach,
    product_join: Attach,
) -> DataFrame:
    """Normalise orders and apply deduplication and both dimension joins only where needed.

    For most orders, a key-only scan establishes that the id is unique and whether the customer and
    product exist. Each remaining order enters the rule chain at the first rule it needs.
    """
    key_columns = ["order_id", customer_join.key, product_join.key]
    keys_df = clean_columns(raw_df.select(key_columns), key_columns)
    hot_order_ids, hot_customer_ids, hot_product_ids = detect_hot_keys(
        keys_df, *([name] for name in key_columns)
    )

    flagged_df = build_duplicate_key_filter(keys_df, F.col("order_id")).mark(
        raw_df, clean_text_column("order_id"), "repeated"
    )
    for rule, flag_name in (
        (customer_join, "has_customer"),
        (product_join, "has_product"),
    ):
        membership = KeyMembership(
            keys_df.select(rule.key), rule.table.select(rule.key)
        )
        flagged_df = membership.mark(flagged_df, clean_text_column(rule.key), flag_name)
    has_plain_amount = F.coalesce(F.col("amount").rlike(_PLAIN_AMOUNT), F.lit(False))
    may_need_price = F.col("has_product") & F.col("has_customer") & ~has_plain_amount
    needs_all_rules = F.col("repeated") | F.isnull("has_customer")
    needs_any_rule = F.when(needs_all_rules | F.isnull("has_product"), True).otherwise(
        may_need_price
    )
    unresolved_df = materialize(flagged_df.where(needs_any_rule), "doubtful-orders")

    def prepare_for_rules(df: DataFrame, *flags_to_drop: str) -> DataFrame:
        return apply_rules(
            normalise_orders(df.drop("repeated", *flags_to_drop), statuses), []
        )

    full_check_df = prepare_for_rules(
        unresolved_df.where(needs_all_rules), "has_customer", "has_product"
    )
    labelled_df = customer_join.apply(
        dedup_rule.apply(full_check_df, hot_order_ids), hot_customer_ids
    )
    labelled_df = union_all(
        [
            labelled_df,
            prepare_for_rules(unresolved_df.where(~needs_all_rules), "has_product"),
        ]
    )
    return union_all(
        [
            product_join.apply(labelled_df, hot_product_ids),
            prepare_for_rules(flagged_df.where(~needs_any_rule)),
        ]
    )

"""Tests for the cleaning rules and their precedence, using synthetic customers and orders."""

import re
from datetime import date
from decimal import Decimal

import pytest

from starhouse import schemas
from starhouse.cleaning import entities
from starhouse.cleaning.quarantine import open_cleaned, read_rejects, write_entity
from starhouse.cleaning.queries import label_sources
from starhouse.operators.rules import filter_accepted
from tests.support import (
    to_multiset,
    create_df,
    session_conf,
    create_staging_df,
    values,
)


def make_customer_row(customer_id, email, country="uk"):
    return (customer_id, "Ann", email, country, "2024-01-01")


def order(
    order_id,
    customer_id="C1",
    product_id="P1",
    quantity="1",
    amount="5",
    status="pending",
):
    return (
        order_id,
        customer_id,
        product_id,
        quantity,
        "2024-01-01",
        amount,
        status,
        "f.csv",
    )


@pytest.fixture
def label_orders(spark):
    customers_df = create_df(
        spark, "customer_id string, country string", [("C1", "India"), (None, "")]
    )
    prices = [
        ("P1", Decimal(10)),
        ("UNPRICED", None),
        ("DEAR", Decimal(10**11)),
        (None, 1),
    ]
    products_df = create_df(
        spark, schemas.DIM_PRODUCTS, [(p, "", "Toys", price) for p, price in prices]
    )

    def label_rows(*rows, **options):
        raw_df = create_staging_df(spark, schemas.RAW_ORDERS, *rows)
        return entities.label_orders(raw_df, customers_df, products_df, **options)

    return label_rows


def test_normalises_accepted_and_rejected_customers(spark):
    raw_df = create_staging_df(
        spark,
        schemas.RAW_CUSTOMERS,
        (" C1\t", " Ann ", " ANN@Shop.Test", "u.s.a ", "28/03/2024"),
        (None, "NA", "bo@shop.test", "DE", "never"),
        ("C3", "  ", "cy@shop.test", "France", "1-Feb-2024"),
    )
    assert set(to_multiset(entities.label_customers(raw_df))) == {
        (0, "C1", "Ann", "ann@shop.test", "United States", date(2024, 3, 28), None),
        (1, None, None, "bo@shop.test", "Germany", None, None),
        (2, "C3", "", "cy@shop.test", None, date(2024, 2, 1), "unknown country"),
    }


@pytest.mark.parametrize(
    ("rows", "reasons"),
    [
        pytest.param(
            [
                make_customer_row("A", "broken", "nowhere"),
                make_customer_row("A", "x@shop.test"),
            ],
            ["malformed email", None],
            id="an invalid first row lets a later copy through",
        ),
        pytest.param(
            [
                make_customer_row("A", "x@s.test"),
                make_customer_row("B", "X@s.test"),
                make_customer_row("B", "y@s.test"),
            ],
            [None, "duplicate email", "duplicate customer_id"],
            id="an id can win on id and then lose on email",
        ),
        pytest.param(
            [
                make_customer_row("A", "x@s.test"),
                make_customer_row("A", "y@s.test"),
                make_customer_row("a", "y@s.test"),
            ],
            [None, "duplicate customer_id", None],
            id="a rejected row does not hold its email",
        ),
        pytest.param(
            [
                make_customer_row(None, "x@s.test"),
                make_customer_row("NULL", "y@s.test"),
            ],
            [None, "duplicate customer_id"],
            id="null ids count as one id",
        ),
    ],
)
def test_customer_rule_precedence(spark, rows, reasons):
    raw_df = create_staging_df(spark, schemas.RAW_CUSTOMERS, *rows).repartition(3)
    assert values(entities.label_customers(raw_df), "reason") == reasons


def test_products_are_validated_before_deduplication(spark):
    rows = [("garden", "0"), ("garden", "5"), ("TOYS", "$5.125"), ("toys", "6")]
    raw_df = create_staging_df(
        spark, schemas.RAW_PRODUCTS, *(("P1", "Kite", *row) for row in rows)
    )
    labelled_df = entities.label_products(raw_df)
    assert values(labelled_df, "reason") == [
        "invalid price",
        "unrecognised category",
        None,
        "duplicate product_id",
    ]
    assert values(labelled_df, "price")[2] == Decimal("5.125")


def test_synonym_mappings_can_be_overridden(spark, label_orders):
    customers_df = create_staging_df(
        spark, schemas.RAW_CUSTOMERS, make_customer_row("A", "x@shop.test", "FR")
    )
    products_df = create_staging_df(
        spark, schemas.RAW_PRODUCTS, ("P1", "Rake", "yard", "5")
    )
    assert values(
        entities.label_customers(customers_df, {"fr": "France"}), "country"
    ) == ["France"]
    assert values(
        entities.label_products(products_df, {"yard": "Home"}), "category"
    ) == ["Home"]
    orders_df = label_orders(order("O1", status="sent"), statuses={"sent": "Shipped"})
    assert values(orders_df, "status") == ["Shipped"]


def test_order_reject_reason_comes_from_first_failing_rule(label_orders):
    labelled_df = label_orders(
        order("O1", "nobody", "nothing", quantity="0.5", status="lost"),
        order("O1"),
        order("O2", None, "nothing", status="lost"),
        order("O3", "C1", None, status="lost"),
        order("O4", product_id="UNPRICED", amount=None, status="lost"),
        order("O5", product_id="UNPRICED", amount=None),
        order("O6", product_id="DEAR", quantity="100000", amount=None),
        order(None),
    )
    assert values(labelled_df, "reason") == [
        "invalid quantity",
        "duplicate order_id",
        "unknown customer_id",
        "unknown product_id",
        "unknown status",
        "missing amount after recompute",
        "missing amount after recompute",
        None,
    ]


def test_only_accepted_orders_are_imputed_truncated_and_rounded(label_orders):
    labelled_df = label_orders(
        order("O1", quantity="2.7", amount=None),
        order("O2", amount="1,000"),
        order("O3", amount="-5"),
        order("O4", amount="$2.665"),
        order("O5", quantity="2.7", amount="2.665", status="lost"),
        order("O6", amount=None, status="lost"),
    )
    assert values(labelled_df, "amount") == [
        27,
        10,
        -5,
        Decimal("2.66"),
        Decimal("2.665"),
        None,
    ]
    assert values(labelled_df, "quantity") == [2, 1, 1, 1, Decimal("2.7"), 1]
    assert values(labelled_df, "imputed") == [True, True, False, False, False, False]


def test_web_events_require_exact_user_id_match(spark):
    user_ids = ["C1", "C1", " C1", "c1", None]
    raw_df = create_staging_df(
        spark,
        schemas.RAW_WEB_EVENTS,
        *((user_id, None, None, None) for user_id in user_ids)
    )
    customers_df = create_df(spark, "customer_id string", [("C1",), (None,)])
    reasons = values(entities.label_web_events(raw_df, customers_df), "reason")
    assert reasons == [None, None, *["unknown user_id"] * 3]


def test_quarantine_is_overwritten_even_without_new_rejects(
    spark, tmp_path, label_orders
):
    store = open_cleaned(spark, str(tmp_path))
    write_entity(
        label_orders(order("O1"), order("O2", quantity="0")), store, schemas.ORDERS
    )
    (rejected_row,) = store.read("rej_orders").collect()
    assert (rejected_row.order_id, rejected_row.source_file) == ("O2", "f.csv")
    assert (
        rejected_row.reason == "invalid quantity"
        and rejected_row.rejected_at is not None
    )

    write_entity(label_orders(order("O3")), store, schemas.ORDERS)
    assert read_rejects(store).isEmpty()
    assert values(store.read("clean_orders"), "order_id") == ["O3"]


@pytest.mark.parametrize("entity", [entity.name for entity in schemas.ENTITIES])
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, data_folder, capsys, entity
):
    """The JVM skips JIT compilation of methods over 8,000 bytes, making them several times slower."""
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        labelled_df = getattr(label_sources(spark, data_folder("sf0.001")), entity)
        for df in (labelled_df, filter_accepted(labelled_df)):
            df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000

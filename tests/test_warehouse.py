"""Tests for monthly fact_orders partitions, SQL views and repairs, using synthetic data."""

from datetime import date
from decimal import Decimal

import pytest

from starhouse.cleaning.quarantine import open_cleaned
from starhouse.config import GateLimits
from starhouse.plans.load import load, open_warehouse, order_month
from starhouse.plans.repair import open_for_repair, repair
from starhouse.plans.views import query_warehouse
from starhouse.reports.sales import daily_totals
from starhouse.reports.trend import refresh_trend
from starhouse.schemas import (
    CLEAN_ORDERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    ORDERS,
)
from starhouse.sources.scratch import materialize
from tests.support import to_multiset, create_df, values


def order(order_id, month, amount=5, status="Pending"):
    return (order_id, "C1", "P1", 1, date(2025, month, 1), Decimal(amount), status)


@pytest.fixture
def warehouse(spark, tmp_path):
    store = open_warehouse(spark, str(tmp_path / "warehouse"))
    seed_rows = [order("A", 1), order("B", 2), order("C", 3), order(None, 3)]
    seed_rows += [order("D", 4), order("D", 5)]
    store.replace_keys(
        "fact_orders", (), create_df(spark, FACT_ORDERS, seed_rows), order_month()
    )
    store.commit()
    return store


@pytest.fixture
def offer(spark, tmp_path, warehouse):
    """Upsert orders and return the months whose partitions were written or dropped."""

    def load_orders(*orders):
        parts_before = warehouse.parts("fact_orders")
        cleaned_store = open_cleaned(spark, str(tmp_path / "cleaned"))
        cleaned_store.replace(
            "clean_orders",
            create_df(spark, CLEAN_ORDERS, [(1, *o, "f") for o in orders]),
        )
        load(cleaned_store, warehouse, [ORDERS])
        return {
            int(part.key[5:])
            for part in {*parts_before} ^ {*warehouse.parts("fact_orders")}
        }

    return load_orders


def test_unchanged_orders_write_nothing(warehouse, offer):
    assert offer(order("A", 1), order("C", 3)) == set()
    assert (warehouse.unused_folders(), warehouse.row_count("fact_orders")) == ([], 6)


def test_order_month_change_rewrites_two_partitions_and_trend_reads_only_those(
    warehouse, offer
):
    parts_before = warehouse.parts("fact_orders")
    trend_df = materialize(daily_totals(warehouse.read("fact_orders")), "trend")
    assert offer(order("A", 3, amount=7), order("B", 2)) == {1, 3}
    refreshed_df = refresh_trend(trend_df, parts_before, warehouse)
    assert to_multiset(refreshed_df) == to_multiset(
        daily_totals(warehouse.read("fact_orders"))
    )
    assert all(
        "2025-03" in path for path in refreshed_df.inputFiles() if "fact_orders" in path
    )


def test_upsert_replaces_all_duplicates_and_never_matches_null_ids(warehouse, offer):
    assert offer(order("D", 4), order(None, 3)) == {3, 4, 5}
    order_ids = values(warehouse.read("fact_orders"), "order_id", "order_id")
    assert order_ids == [None, None, "A", "B", "C", "D"]


def test_sql_query_reads_snapshot_as_of_query_creation(spark, warehouse, offer):
    sql = "SELECT count(*), sum(amount) FROM fact_orders"
    snapshot_df = query_warehouse(spark, warehouse.path, sql)
    offer(order("A", 1, amount=6), order("E", 1))
    assert tuple(query_warehouse(spark, warehouse.path, sql).first()) == (7, 36)
    assert tuple(snapshot_df.first()) == (6, 30)


def test_repair_quarantines_rows_per_quality_gate_without_data_loss(
    spark, warehouse, offer
):
    offer(order("E", 2, status="lost"), order("F", 6, status="Shipped "))
    customer = ("C1", "Ann", "ann@s.test", "India", None)
    warehouse.replace("dim_customers", create_df(spark, DIM_CUSTOMERS, [customer]))
    warehouse.replace(
        "dim_products", create_df(spark, DIM_PRODUCTS, [("P1", "Kite", "Toys", 1)])
    )
    warehouse.commit()
    rows_before = to_multiset(warehouse.read("fact_orders"))
    january_part = warehouse.parts("fact_orders")[0]

    repair_store = open_for_repair(spark, warehouse.path)
    empty_rejects_df = create_df(spark, "reason STRING", [])
    steps = repair(repair_store, empty_rejects_df, GateLimits(1, 1, 1))
    assert [step[:8] for step in steps] == [
        (1, 1, 7, 35, 6, "no_null_primary_keys", 1, None),
        (2, 2, 5, 25, 12, "no_duplicate_order_ids", 1, None),
        (3, 2, 3, 15, 13, "status_values", 2, "Shipped ,lost"),
        (4, 0, 3, 15, None, None, None, None),
    ]
    assert "status_values" in steps[2].error and "'Shipped ', 'lost'" in steps[2].error
    committed_store = repair_store.reopen()
    rejected_df = committed_store.read("rej_fact_orders").where(
        "rejected_at IS NOT NULL"
    )
    assert (
        to_multiset(committed_store.read("fact_orders"))
        + to_multiset(rejected_df.select(FACT_ORDERS.names))
        == rows_before
    )
    assert january_part in committed_store.parts("fact_orders")
    (final_step,) = repair(repair_store, empty_rejects_df, GateLimits(1, 1, 4))
    assert (final_step.gate, final_step.moved_rows) == ("min_rows_orders", 0)

"""Check scan and shuffle counts of expensive steps, mainly with broadcast joins disabled."""

import re

import pytest
from pyspark.sql import functions as F

from starhouse.cleaning.entities import label_orders
from starhouse.cleaning.queries import clean_products, label_sources
from starhouse.operators.merge import upsert
from starhouse.operators.numbering import number_rows
from starhouse.quality.queries import gate_violations, recheck_orders_on_new_dimensions
from starhouse.reports.sales import order_details
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import read_table, read_tables, table_path
from tests.support import NO_BROADCAST, get_physical_plan, session_conf


@pytest.fixture
def folder(spark, data_folder):
    with session_conf(
        spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield data_folder("sf0.001")


def count_scans_and_shuffles(df, table):
    plan = get_physical_plan(df)
    return len(re.findall(f"FileScan.*/{table}", plan)), plan.count(
        "Exchange hashpartitioning"
    )


def test_orders_are_scanned_once_and_shuffled_once_per_key(spark, folder):
    tables = read_tables(spark, folder, "raw_orders", "dim_customers", "dim_products")
    assert count_scans_and_shuffles(label_orders(*tables), "raw_orders") == (1, 3 + 2)


def test_recheck_on_new_dimensions_adds_no_order_scans_or_shuffles(spark, folder):
    rechecked_df = recheck_orders_on_new_dimensions(spark, folder)
    scans, shuffles = count_scans_and_shuffles(rechecked_df, "raw_orders")
    assert scans == 1 and shuffles <= 3 + 6


def test_small_orders_table_is_repartitioned_and_deduplicated_in_one_shuffle(
    spark, data_folder
):
    orders = label_sources(spark, data_folder("sf0.001")).orders
    assert count_scans_and_shuffles(orders, "raw_orders") == (1, 1)


def test_number_rows_joins_offsets_with_shuffled_hash_join(spark, data_folder):
    events = read_table(spark, data_folder("sf0.001"), "raw_web_events")
    last_join = re.search(r"\w+Join .*", get_physical_plan(number_rows(events, "id")))[
        0
    ]
    assert last_join.startswith("ShuffledHashJoin") and "BuildRight" in last_join


def test_upsert_uses_a_single_join(spark, folder):
    target_df = read_table(spark, folder, "fact_orders")
    merged_df = upsert(target_df, materialize(target_df, "offered"), ["order_id"]).drop(
        "origin"
    )
    assert count_scans_and_shuffles(merged_df, "fact_orders") == (1, 2)


def test_row_level_order_checks_share_one_scan(spark, folder):
    assert (
        count_scans_and_shuffles(gate_violations(spark, folder), "fact_orders")[0]
        == 1 + 4
    )


def test_salting_hot_customer_key_preserves_column_pruning(spark, folder):
    orders, *dimensions = read_tables(
        spark, folder, "fact_orders", "dim_customers", "dim_products"
    )
    replicated_df = orders.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(40)))
    ).select(orders.columns)
    skewed_df = materialize(
        replicated_df.withColumn("customer_id", F.lit("C1")), "skewed"
    )
    plan = get_physical_plan(order_details(skewed_df, *dimensions).select("country"))
    assert "_salt" in plan and "amount" not in plan


def test_job_requires_only_its_input_tables(spark, data_folder, tmp_path):
    products = read_table(spark, data_folder("sf0.001"), "raw_products")
    products.write.parquet(table_path(str(tmp_path), "raw_products"))
    assert clean_products(spark, str(tmp_path)).count() == products.count()

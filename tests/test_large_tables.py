"""Large-table code paths match small-table results and shuffle few rows. All data is synthetic."""

import gzip
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from starhouse.cleaning import entities
from starhouse.cleaning.quarantine import open_cleaned
from starhouse.cleaning.queries import clean_orders, label_sources
from starhouse.config import GateLimits
from starhouse.operators import key_filter, numbering
from starhouse.operators.merge import label_changes, filter_changed_rows
from starhouse.plans.load import load, open_warehouse, order_month
from starhouse.plans.repair import open_for_repair, repair
from starhouse.reports.queries import refresh_daily_trend
from starhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, ORDERS
from starhouse.sources.scratch import materialize
from starhouse.sources.store import Store
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    create_df,
    get_physical_plan,
    values,
)

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def large(spark):
    """A session with Spark defaults and broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    for key, value in NO_BROADCAST.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def fact(large):
    orders = large.range(ROW_COUNT, numPartitions=2).selectExpr(
        "concat('O', id) AS order_id",
        "if(id = 7, 'C2', 'C1') AS customer_id",
        "'P1' AS product_id",
        "1L AS quantity",
        "make_date(2025, 1 + int(id % 2), 1) AS order_date",
        "CAST(id + 1 AS decimal(18,2)) AS amount",
        "'Pending' AS status",
    )
    return materialize(orders, "fact")


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""

    def count_in_plan(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_plan(node.plan())
        children = node.children()
        total = sum(count_in_plan(children.apply(i)) for i in range(children.size()))
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return count_in_plan(df._jdf.queryExecution().executedPlan())


@contextmanager
def capture_writes(table: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written to the table's data folders within the ``with`` block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, *args, **kwargs):
        if f"/data/{table}-" in path:
            written_dfs.append(writer._df)
        original_write(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield written_dfs


def test_undersized_key_filter_keeps_all_rows_and_never_misclassifies(large):
    probe_keys = large.range(2000).selectExpr("nullif(id, 3) AS key")
    lookup_keys = large.range(0, 2000, 3).selectExpr("nullif(id, 3) AS key")
    with patch.object(key_filter, "MAX_WORDS", 40):
        marked = (
            key_filter.KeyMembership(probe_keys, lookup_keys)
            .mark(probe_keys, F.col("key"), "known")
            .collect()
        )
    assert {is_member for _, is_member in marked} == {True, False, None} and len(
        marked
    ) == 2000
    assert all(
        is_member in (None, key is not None and key % 3 == 0)
        for key, is_member in marked
    )


@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS])
def test_key_prefiltering_does_not_change_labels(large, data_folder, words):
    sources = label_sources(large, data_folder("awkward"))
    raw, (customers, products) = sources.raw, sources.dimensions
    with patch.object(key_filter, "MAX_WORDS", words):
        labelled_orders = entities.label_orders(
            raw.orders, customers, products, described=False
        )
        labelled_events = entities.label_web_events(
            raw.web_events, customers, keys_first=True
        )
        labelled_customers = entities.label_customers(raw.customers, keys_first=True)
    assert to_multiset(labelled_orders) == to_multiset(
        sources.orders.select(labelled_orders.columns)
    )
    assert to_multiset(labelled_events) == to_multiset(
        sources.web_events.select(labelled_events.columns)
    )
    assert to_multiset(labelled_customers) == to_multiset(sources.customers)


def test_label_orders_shuffles_only_potentially_invalid_rows(large, fact):
    string_df = fact.select(*(F.col(name).cast("string") for name in fact.columns))
    raw_df = string_df.withColumn("row_no", F.substring("order_id", 2, 9).cast("long"))
    raw_df = materialize(raw_df.replace({"O2": "O1", "6.00": "NA"}), "raw")
    customers = create_df(
        large, DIM_CUSTOMERS, [("C1", "Ann", "ann@s.test", "India", None)]
    )
    products = create_df(large, DIM_PRODUCTS, [("P1", "Kite", "Toys", 1)])
    labelled_df = entities.label_orders(raw_df, customers, products, described=False)
    assert 0 < count_shuffled_rows(labelled_df, "amount") < ROW_COUNT / 10
    flagged_df = labelled_df.where("reason IS NOT NULL OR imputed")
    assert values(flagged_df, "reason") == [
        "duplicate order_id",
        None,
        "unknown customer_id",
    ]


def test_tables_are_compressed_with_zstd(fact):
    assert all(path.endswith(".zstd.parquet") for path in fact.inputFiles())


def test_label_changes_shuffles_only_changed_rows(fact):
    before_df = fact.replace({"O1": None})
    after_df = before_df.replace({"O2": "new", "C2": "C3"})
    labelled_df = label_changes(before_df, after_df, "order_id")
    assert 0 < count_shuffled_rows(labelled_df, "amount") < ROW_COUNT / 10
    assert to_multiset(labelled_df.select("change")) == {
        ("same",): ROW_COUNT - 3,
        ("added",): 2,
        ("changed",): 1,
    }


def test_unchanged_source_orders_are_not_shuffled(fact):
    target_df = fact.replace({"O1": None}).union(fact.where("order_id = 'O3'"))
    source_df = fact.replace({"O1": None, "O2": "new", "C2": "C3"})
    changed_df = filter_changed_rows(target_df, source_df, "order_id", order_month())
    assert 0 < count_shuffled_rows(changed_df, "amount") < ROW_COUNT / 10
    assert values(changed_df, "order_id", "order_id") == [None, "O3", "O7", "new"]


def test_initial_load_partitions_fact_table_without_shuffle(large, fact, tmp_path):
    cleaned = open_cleaned(large, str(tmp_path / "cleaned"))
    cleaned.replace(
        "clean_orders", fact.selectExpr("*", "1 AS row_no", "'f' AS source_file")
    )
    warehouse = open_warehouse(large, str(tmp_path / "warehouse"))
    with capture_writes("fact_orders") as written_dfs:
        load(cleaned, warehouse, [ORDERS])
    assert [count_shuffled_rows(df, "amount") for df in written_dfs] == [0]
    assert [part.key for part in warehouse.parts("fact_orders")] == [
        "2025-01",
        "2025-02",
    ]
    assert to_multiset(warehouse.read("fact_orders")) == to_multiset(fact)


def test_bitmap_numbering_does_not_shuffle_rows(large):
    positions = [
        -(2**63),
        *range(-130, 130),
        *range(200, 900, 7),
        2**33 + 63,
        2**63 - 1,
    ]
    df = create_df(
        large,
        "row_no long, page string",
        [(position, "/") for position in reversed(positions)],
    )
    expected = list(range(1, len(positions) + 1))
    numbered_df = numbering.number_rows_by_bitmap(df, "id")
    assert (count_shuffled_rows(numbered_df, "page"), values(numbered_df, "id")) == (
        0,
        expected,
    )
    with patch.object(numbering, "MAX_BITMAP_WORDS", 2):
        numbered_df = numbering.number_rows_by_bitmap(df, "id")
    assert (
        "Broadcast" not in get_physical_plan(numbered_df)
        and values(numbered_df, "id") == expected
    )


def test_repair_shuffles_only_potentially_invalid_rows(large, fact, tmp_path):
    warehouse = open_for_repair(large, str(tmp_path / "warehouse"))
    customer = ("C1", "Ann", "ann@s.test", "India", None)
    warehouse.replace("dim_customers", create_df(large, DIM_CUSTOMERS, [customer]))
    warehouse.replace(
        "dim_products", create_df(large, DIM_PRODUCTS, [("P1", "Kite", "Toys", 1)])
    )
    warehouse.replace("fact_orders", fact.replace({"O2": "O1"}))
    with capture_writes("fact_orders") as written_dfs, patch(
        "starhouse.plans.repair.scratch_scope"
    ):
        steps = repair(
            warehouse, create_df(large, "reason STRING", []), GateLimits(1, 1, 1)
        )
    assert [step[1:3] for step in steps] == [
        (1, ROW_COUNT - 1),
        (2, ROW_COUNT - 3),
        (0, ROW_COUNT - 3),
    ]
    assert (
        0
        < sum(count_shuffled_rows(df, "amount") for df in written_dfs)
        < ROW_COUNT / 10
    )


def test_write_split_avoids_sort_and_restores_session_conf(large, fact, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(*args, **kwargs):
        writer_limits.append(int(large.conf.get(conf_key)))
        original_write(*args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        Store(large, str(tmp_path), {}).write_split("both", fact, F.col("amount") < 9)
    assert min(writer_limits) >= 2 and large.conf.get(conf_key, None) is None


def test_clean_orders_shuffles_only_a_subset_of_rows(large, data_folder):
    with capture_writes("clean_orders") as written_dfs:
        order_count = clean_orders(large, data_folder("sf0.001")).count()
    assert count_shuffled_rows(written_dfs[0], "amount") < order_count


def test_trend_refresh_does_not_rebalance_large_fact_table(spark, large, data_folder):
    with capture_writes("fact_orders") as written_dfs:
        refreshed_df = refresh_daily_trend(large, data_folder("awkward"))
    plans = [df._jdf.queryExecution().analyzed().toString() for df in written_dfs]
    assert ["Rebalance" in plan for plan in plans] == [False, False]
    assert to_multiset(refreshed_df) == to_multiset(
        refresh_daily_trend(spark, data_folder("awkward"))
    )


def test_load_does_not_shuffle_unchanged_target_orders(large, fact, tmp_path):
    warehouse = open_warehouse(large, str(tmp_path / "warehouse"))
    warehouse.replace("fact_orders", fact)
    source_df = fact.where("order_id = 'O7'").replace({"C2": "C3"})
    cleaned = open_cleaned(large, str(tmp_path / "cleaned"))
    cleaned.replace(
        "clean_orders", source_df.selectExpr("*", "1 AS row_no", "'f' AS source_file")
    )
    with capture_writes("fact_orders") as written_dfs, patch(
        "starhouse.plans.load.scratch_scope"
    ):
        load(cleaned, warehouse, [ORDERS])
    assert count_shuffled_rows(written_dfs[0], "amount") < ROW_COUNT / 10
    assert to_multiset(warehouse.read("fact_orders")) == to_multiset(
        fact.replace({"C2": "C3"})
    )

"""Streaming order jobs: cleaning, daily trend aggregation and quality gate monitoring."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType

from starhouse.cleaning.entities import DUPLICATE_ORDER, label_orders
from starhouse.cleaning.quarantine import write_clean_and_rejects
from starhouse.config import STATUS_SYNONYMS, GateLimits
from starhouse.functions.text import clean_text_column
from starhouse.operators.frames import alias_columns
from starhouse.operators.merge import merge_additive_measures
from starhouse.operators.rules import KeepRows
from starhouse.quality import gates
from starhouse.reports.report import DAILY_TREND_SCHEMA
from starhouse.schemas import (
    CLEAN_ORDERS,
    MONEY_TOTAL,
    TEXT,
    columns,
    with_rejection_columns,
)
from starhouse.sources.store import Store
from starhouse.streaming.key_history import (
    get_batch_rows,
    get_key_history,
    with_key_history,
)
from starhouse.streaming.runner import start_stream

CLEAN_ORDER_TABLES = {
    "clean_orders": CLEAN_ORDERS,
    "rej_orders": with_rejection_columns(CLEAN_ORDERS),
}
TREND_TABLES = {"daily_order_trend": DAILY_TREND_SCHEMA}
GATE_TABLES = {
    "order_gates": columns(
        position=IntegerType(),
        gate=TEXT,
        measure=TEXT,
        observed=MONEY_TOTAL,
        passed=BooleanType(),
    ),
    "unknown_statuses": columns(status=TEXT),
}


def clean_orders(
    raw_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    status_synonyms: Mapping[str, str] = STATUS_SYNONYMS,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming orders to the clean or quarantine table, using the batch job's rules.

    A row is a duplicate if its id appeared on any earlier row, valid or not, with no time limit.
    """

    def clean_batch(batch_df: DataFrame, store: Store) -> None:
        first_rows = get_key_history(batch_df, ["id"], row_no=F.min("row_no")).where(
            "rows_before = 0"
        )
        dedup_rule = KeepRows(DUPLICATE_ORDER, first_rows)
        labelled_df = label_orders(
            get_batch_rows(batch_df), customers, products, status_synonyms, dedup_rule
        )
        write_clean_and_rejects(
            labelled_df, store, "clean_orders", "rej_orders", append=True
        )

    stream_df = with_key_history(
        raw_orders.withColumn("id", clean_text_column("order_id")), ["id"]
    )
    return start_stream(stream_df, output_dir, CLEAN_ORDER_TABLES, clean_batch, every)


def track_daily_trend(
    orders: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily order counts, revenue and exact distinct customer counts."""
    key_cols = ["order_date", "customer_id"]

    def update_trend(batch_df: DataFrame, store: Store) -> None:
        increments = get_key_history(
            batch_df, key_cols, revenue=F.sum("amount")
        ).select(
            "order_date",
            "revenue",
            *alias_columns(
                orders=F.col("rows_after") - F.col("rows_before"),
                unique_customers=(F.col("rows_before") == 0).cast("long"),
            ),
        )
        trend = merge_additive_measures(
            store.read("daily_order_trend"), increments, ["order_date"]
        )
        store.replace("daily_order_trend", trend)

    stream_df = with_key_history(orders.select(*key_cols, "amount"), key_cols)
    return start_stream(
        stream_df, output_dir, TREND_TABLES, update_trend, every, cache_batches=False
    )


def monitor_order_gates(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    limits: GateLimits = GateLimits(),
    every: str | None = None,
) -> StreamingQuery:
    """Store the order quality gate results after each batch. Failed gates do not stop the stream.

    Each batch's measures are added to the totals stored with the previous results.
    """

    def update_gates(batch_df: DataFrame, store: Store) -> None:
        batch_orders = get_batch_rows(batch_df)
        unknown_df = (
            batch_orders.where(gates.is_unknown_status(limits))
            .select("status")
            .distinct()
        )
        store.append(
            "unknown_statuses", unknown_df.subtract(store.read("unknown_statuses"))
        )
        new_duplicates = get_key_history(batch_df, ["order_id"]).where(
            "rows_before < 2 AND rows_after > 1"
        )
        measures = [
            store.read("order_gates").where("measure <> 'unknown_statuses'"),
            *gates.additive_order_measures(batch_orders, customers, products),
            gates.measure(new_duplicates, repeated_order_ids=F.count("*")),
            gates.measure(
                store.read("unknown_statuses"), unknown_statuses=F.count("*")
            ),
        ]
        store.replace("order_gates", gates.judge(measures, limits))

    stream_df = with_key_history(orders, ["order_id"])
    return start_stream(stream_df, output_dir, GATE_TABLES, update_gates, every)

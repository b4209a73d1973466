"""Streaming output matches batch output regardless of batch boundaries, restarts and replays."""

import os
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from starhouse import schemas
from starhouse.cleaning.entities import label_orders
from starhouse.cleaning.quarantine import read_labelled
from starhouse.reports.sales import daily_totals
from starhouse.sources.store import Store
from starhouse.sources.tables import read_table, read_tables
from starhouse.streaming import customers, ingest, orders, web_events
from starhouse.streaming.runner import BATCH_ID
from tests.support import to_multiset, create_df, session_conf, values

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
HEADER = ",".join(schemas.ORDER_FIELDS.names)


def crash_after_commit(start_query):
    """Run a query that fails after committing its next batch, before Spark checkpoints it."""
    original_commit = Store.commit

    def commit_and_crash(store):
        original_commit(store)
        raise OSError("power cut")

    with patch.object(Store, "commit", commit_and_crash):
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query().awaitTermination()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def feed(spark, tmp_path):
    """Process batches in order, restarting the query for each and crashing once on the second."""

    def process_batches(batches, start_query):
        input_dir = str(tmp_path / "inbox")
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.parquet(input_dir, mode="append")
            stream = spark.readStream.schema(batch_df.schema).parquet(input_dir)
            if batch_index == 1:
                crash_after_commit(lambda stream=stream: start_query(stream))
            start_query(stream).awaitTermination()

    return process_batches


def split_into_thirds(df):
    table = df.toArrow()
    offsets = [len(table) * i // 3 for i in range(4)]
    return [
        df.sparkSession.createDataFrame(table[a:b], df.schema)
        for a, b in pairwise(offsets)
    ]


def test_order_files_are_staged_exactly_once_regardless_of_age_or_name(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in box"
    (input_dir / "orders_2.csv").mkdir(parents=True)
    (input_dir / "orders_2.csv" / "part-9").write_text(f'{HEADER}\nA\n"B\nb"\n')
    (input_dir / "orders_2.csv" / "part-10").write_text(f"{HEADER}\nC\nN/A\n")
    (input_dir / "customers.csv").write_text("customer_id\nK1\n")
    (input_dir / "orders_3.csv.tmp").write_text("still,being,written")

    def start_query():
        return ingest.ingest_orders(spark, str(input_dir), output)

    crash_after_commit(start_query)
    (input_dir / "orders_1 [a+b].csv").write_text(f"{HEADER}\nD\n")
    os.utime(input_dir / "orders_1 [a+b].csv", (0, 0))
    for _ in range(2):
        start_query().awaitTermination()

    staged_df = Store(spark, output, ingest.INGEST_TABLES).read(ingest.STREAMED_ORDERS)
    assert values(ingest.as_raw_orders(staged_df), "order_id") == [
        "A",
        "B\nb",
        "C",
        None,
        "D",
    ]
    assert sorted(
        to_multiset(
            ingest.with_line_numbers(staged_df)["source_file", "line_no"]
        ).elements()
    ) == [
        ("orders_1 [a+b].csv", 1),
        *(("orders_2.csv", line_no) for line_no in (1, 2, 3, 4)),
    ]


def test_reordered_header_fails_stream_instead_of_swapping_columns(
    spark, tmp_path, output
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders_1.csv").write_text(
        ",".join(sorted(HEADER.split(","))) + "\n5\n"
    )
    with pytest.raises(StreamingQueryException):
        ingest.ingest_orders(spark, str(tmp_path / "in"), output).awaitTermination()
    assert Store(spark, output, ingest.INGEST_TABLES).version == 0


def test_empty_file_fails_running_stream_and_is_staged_once_populated(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    query = ingest.ingest_orders(spark, str(input_dir), output, every="1 second")
    (input_dir / "orders_1.csv").touch()
    try:
        with pytest.raises(
            StreamingQueryException, match="orders_1.csv is still empty"
        ):
            query.awaitTermination(60)
    finally:
        query.stop()

    (input_dir / "orders_1.csv").write_text(f"{HEADER}\nA\nB\n")
    ingest.ingest_orders(spark, str(input_dir), output).awaitTermination()
    staged_df = Store(spark, output, ingest.INGEST_TABLES).read(ingest.STREAMED_ORDERS)
    assert values(ingest.as_raw_orders(staged_df), "order_id") == ["A", "B"]


def test_running_stream_splits_large_files_and_preserves_row_order(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    order_ids = [str(i) for i in range(3000)]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        query = ingest.ingest_orders(
            spark,
            str(input_dir),
            output,
            quoted_line_breaks=False,
            every="100 milliseconds",
        )
        try:
            for filename in ("orders_2.csv", "orders_1.csv"):
                (tmp_path / filename).write_text("\n".join([HEADER, *order_ids]))
                (tmp_path / filename).rename(input_dir / filename)
                # Wait twice: the first call may return on a listing started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    staged_df = Store(spark, output, ingest.INGEST_TABLES).read(ingest.STREAMED_ORDERS)
    assert staged_df.select("split").distinct().count() > 5
    assert values(ingest.as_raw_orders(staged_df), "order_id") == order_ids * 2


def test_missing_checkpoint_fails_stream_instead_of_skipping_batches(
    spark, feed, output
):
    store = Store(spark, output, web_events.SESSION_TABLES)
    store.notes[BATCH_ID] = 5
    store.commit()
    events_df = create_df(
        spark, schemas.FCT_WEB_EVENTS, [(1, "C1", "view", NOON, None)]
    )
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        feed([events_df], lambda stream: web_events.track_sessions(stream, output))


def test_streaming_order_cleaning_matches_batch(spark, data_folder, feed, output):
    table_names = ("raw_orders", "dim_customers", "dim_products")
    raw_df, *dim_dfs = read_tables(spark, data_folder("unloadable"), *table_names)
    feed(
        split_into_thirds(raw_df.orderBy("row_no")),
        lambda s: orders.clean_orders(s, *dim_dfs, output),
    )
    store = Store(spark, output, orders.CLEAN_ORDER_TABLES)
    streamed_df = read_labelled(store, "clean_orders", "rej_orders")
    assert to_multiset(streamed_df) == to_multiset(
        label_orders(raw_df, *dim_dfs).select(streamed_df.columns)
    )


def test_streaming_trend_counts_distinct_customers_per_day(
    spark, data_folder, feed, output
):
    fact_df = read_table(spark, data_folder("awkward"), "fact_orders")
    feed(
        split_into_thirds(fact_df),
        lambda stream: orders.track_daily_trend(stream, output),
    )
    trend_df = Store(spark, output, orders.TREND_TABLES).read("daily_order_trend")
    assert to_multiset(trend_df) == to_multiset(daily_totals(fact_df))


def test_customer_upsert_keeps_latest_record_and_does_not_restore_evicted(
    spark, feed, output
):
    # Synthetic records: (ID, name, email, country, row number).
    batches = [
        [("A", "n", "a@s.test", "uk", 1), ("B", "n", "b@s.test", "uk", 2)],
        [("C", "n", "A@s.test", "uk", 3), ("C", "n", "c@s.test", "uk", 4)],
        [("B", "n", "b", "uk", 5), ("B", None, "x@s.test", "uk", 6)],
        [(None, "n", "b@s.test", "uk", 7)],
    ]
    raw_batches = ([(*row[:4], None, row[4]) for row in batch] for batch in batches)
    batch_dfs = [create_df(spark, schemas.RAW_CUSTOMERS, rows) for rows in raw_batches]
    feed(batch_dfs, lambda stream: customers.upsert_customers(stream, output))
    store = Store(spark, output, customers.CUSTOMER_TABLES)
    assert values(store.read("dim_customers"), "row_no") == [2, 4]
    reasons = values(store.read("rej_customers"), "reason")
    assert reasons == ["malformed email", "missing name", "missing customer_id"]


def test_customer_upsert_rewrites_only_partitions_of_new_and_evicted_rows(
    spark, feed, output
):
    def upsert_batch(*records):
        rows = [
            (f"C{key}", "n", f"{email}@s.test", "uk", None, key)
            for key, email in records
        ]
        batch_df = create_df(spark, schemas.RAW_CUSTOMERS, rows)
        feed([batch_df], lambda stream: customers.upsert_customers(stream, output))
        return Store(spark, output, customers.CUSTOMER_TABLES)

    parts_before = upsert_batch(*((i, i) for i in range(300))).parts("dim_customers")
    store = upsert_batch((300, 7))
    assert (
        len(parts_before) == 32
        and len({*parts_before} - {*store.parts("dim_customers")}) <= 2
    )
    assert values(store.read("dim_customers"), "row_no") == [*range(7), *range(8, 301)]


def test_late_event_does_not_rewrite_later_daily_partitions(spark, feed, output):
    def process_events(*timestamps):
        events_df = create_df(
            spark,
            schemas.FCT_WEB_EVENTS,
            [(0, "u", "view", t, "/") for t in timestamps],
        )
        feed([events_df], lambda stream: web_events.track_sessions(stream, output))
        return Store(spark, output, web_events.SESSION_TABLES)

    parts_before = process_events(*(NOON + timedelta(days) for days in range(5))).parts(
        "sessions"
    )
    store = process_events(NOON + timedelta(minutes=30))
    assert {*parts_before} - {*store.parts("sessions")} == {parts_before[0]}
    assert values(store.read("sessions"), "event_count", "session_start") == [
        2,
        1,
        1,
        1,
        1,
    ]


def test_events_are_counted_exactly_once_in_their_hourly_window(spark, feed, output):
    noon_ms = int(NOON.timestamp() * 1000)
    batches = [
        [("C1", "view", noon_ms, None, 1), (None, None, None, None, 2)],
        [
            ("C1", "view", noon_ms + 3_599_999, None, 3),
            (" C1", "view", noon_ms, None, 4),
        ],
        [("C1", "view", -1, None, 5), ("C1", None, 2**62, None, 6)],
    ]
    customers_df = create_df(spark, "customer_id string", [("C1",), (None,)])
    batch_dfs = [create_df(spark, schemas.RAW_WEB_EVENTS, rows) for rows in batches]
    feed(
        batch_dfs,
        lambda stream: web_events.count_hourly_events(stream, customers_df, output),
    )
    store = Store(spark, output, web_events.COUNT_TABLES)
    assert to_multiset(store.read("hourly_events")) == {
        (NOON, "view", 2, 1): 1,
        (None, None, 1, 1): 1,
        (datetime(1969, 12, 31, 23, tzinfo=UTC), "view", 1, 0): 1,
    }
    assert values(store.read("rej_web_events"), "row_no") == [2, 4]


def test_late_events_extend_and_merge_closed_sessions(spark, feed, output):
    rng = random.Random(1)

    def make_events(start_hour, end_hour):
        quarter_hours = range(start_hour * 4, end_hour * 4)
        offsets = (
            timedelta(seconds=rng.choice(quarter_hours) * 900 + rng.choice([0, 1]))
            for _ in range(40)
        )
        pages = [*"abcdef", None]
        return [
            (0, rng.choice("uvw"), "view", NOON + offset, rng.choice(pages))
            for offset in offsets
        ]

    def process_batches(batches):
        batch_dfs = [create_df(spark, schemas.FCT_WEB_EVENTS, rows) for rows in batches]
        feed(batch_dfs, lambda stream: web_events.track_sessions(stream, output))
        return Store(spark, output, web_events.SESSION_TABLES)

    batches = [
        make_events(0, 8),
        make_events(8, 16),
        make_events(16, 24),
        [],
        make_events(2, 20),
        make_events(24, 26),
    ]
    closed_part = process_batches(batches[:2]).parts("sessions")[0]
    assert closed_part in process_batches(batches[2:4]).parts("sessions")

    sessions = []
    for _, user, _, ts, page in sorted(sum(batches, []), key=lambda event: event[:4]):
        if (
            not sessions
            or sessions[-1][0] != user
            or ts - sessions[-1][1][-1] > timedelta(minutes=30)
        ):
            sessions.append((user, [], set()))
        sessions[-1][1].append(ts)
        sessions[-1][2].update({page} - {None})
    assert to_multiset(process_batches(batches[4:]).read("sessions")) == Counter(
        (user, timestamps[0], timestamps[-1], len(timestamps), len(pages))
        for user, timestamps, pages in sessions
    )

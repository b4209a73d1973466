"""Streaming web event jobs: hourly counts, and sessionisation that handles late events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.cleaning.entities import label_web_events
from starhouse.cleaning.quarantine import quarantine
from starhouse.functions.dates import MS_PER_HOUR, epoch_ms_to_timestamp
from starhouse.operators import sessions
from starhouse.operators.frames import distinct_values, alias_columns
from starhouse.operators.merge import merge_additive_measures
from starhouse.schemas import (
    BIGINT,
    CLEAN_WEB_EVENTS,
    TEXT,
    TIMESTAMP,
    columns,
    with_rejection_columns,
)
from starhouse.sources.scratch import temporary_table
from starhouse.sources.store import Store
from starhouse.streaming.runner import start_stream

COUNT_TABLES = {
    "hourly_events": columns(
        hour_start=TIMESTAMP, event=TEXT, accepted=BIGINT, rejected=BIGINT
    ),
    "rej_web_events": with_rejection_columns(CLEAN_WEB_EVENTS),
}
SESSION_TABLES = {
    "sessions": sessions.SESSIONS_SCHEMA,
    "page_visits": sessions.PAGE_VISITS_SCHEMA,
}

_DAY = timedelta(days=1)


def count_hourly_events(
    raw_events: DataFrame,
    customers: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Quarantine events from unknown users, and count accepted and rejected events per UTC hour."""

    def update_counts(batch_df: DataFrame, store: Store) -> None:
        labelled_df = label_web_events(batch_df, customers)
        quarantine(labelled_df, store, "rej_web_events")
        increments = labelled_df.select(
            "event",
            *alias_columns(
                hour_start=epoch_ms_to_timestamp(F.col("ts_ms"), MS_PER_HOUR),
                accepted=F.isnull("reason").cast(BIGINT),
                rejected=F.isnotnull("reason").cast(BIGINT),
            ),
        )
        counts = merge_additive_measures(
            store.read("hourly_events"), increments, ["hour_start", "event"]
        )
        store.replace("hourly_events", counts)

    return start_stream(raw_events, output_dir, COUNT_TABLES, update_counts, every)


def track_sessions(
    events: DataFrame,
    output_dir: str,
    gap: timedelta = sessions.SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of user sessions; inactivity longer than ``gap`` starts a new session.

    Sessions are never finalised, but a batch's cost depends only on what it changes. The table is
    partitioned by UTC session end date. A batch reopens only the sessions that its events can
    extend, and rewrites only the partitions where a session is added or removed.
    """

    def update_sessions(batch_df: DataFrame, store: Store) -> None:
        visits = sessions.page_visits(batch_df, gap)
        stats = store.append(
            "page_visits", visits, first=F.min("slot"), last=F.max("slot")
        )
        if stats["rows"]:
            new_visits = store.read("page_visits", store.parts("page_visits")[-1:])
            candidates = _read_sessions_between(
                store, stats["first"] - 1, stats["last"] + 1, gap
            )
            adjacent_df = sessions.find_adjacent_sessions(candidates, new_visits, gap)
            with temporary_table(adjacent_df, "reopened-sessions") as reopened_df:
                _merge_sessions(store, reopened_df, new_visits, gap)

    return start_stream(
        events, output_dir, SESSION_TABLES, update_sessions, every, cache_batches=False
    )


def _read_sessions_between(
    store: Store, first_slot: int, last_slot: int, gap: timedelta
) -> DataFrame:
    """Read the sessions that may overlap the slot range.

    Earlier day partitions are pruned, and Parquet statistics skip sessions that start later.
    """
    stored_days = (part.key for part in store.parts("sessions") if part.key)
    days = {day for day in stored_days if int(day) >= first_slot * gap // _DAY}
    upper_bound = F.timestamp_micros(
        F.lit((last_slot + 1) * gap // timedelta(microseconds=1))
    )
    return store.read_keys("sessions", days).where(F.col("session_start") < upper_bound)


def _merge_sessions(
    store: Store, reopened_df: DataFrame, visits: DataFrame, gap: timedelta
) -> None:
    with temporary_table(
        sessions.extend_sessions(reopened_df, visits, gap), "sessions"
    ) as extended_df:
        start_slot, end_slot = (
            sessions.time_slot(name, gap) for name in ("session_start", "session_end")
        )
        in_range = F.col("slot").between(
            *extended_df.agg(F.min(start_slot), F.max(end_slot)).first()
        )
        updated_df = sessions.count_pages(
            extended_df, store.read("page_visits").where(in_range), gap
        )
        days = distinct_values(
            reopened_df.unionByName(extended_df), _end_day_partition_key()
        )
        existing_df = store.read_keys("sessions", days)
        unchanged_df = existing_df.join(
            reopened_df, ["user_id", "session_start"], "left_anti"
        )
        store.replace_keys(
            "sessions",
            days,
            unchanged_df.unionByName(updated_df),
            _end_day_partition_key(),
        )


def _end_day_partition_key() -> Column:
    return sessions.time_slot("session_end", _DAY).cast(TEXT)

"""Sessionization that avoids sorting all of a user's events in one task.

Timestamps are bucketed into slots the length of the session gap. A user's events in the same slot
always belong to one session, so they can be pre-aggregated before sorting. Each user's window then
has one row per slot (48 per day for a 30-minute gap), even if that user has most of the events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.frames import from_records, alias_columns
from starhouse.operators.joins import skew_join
from starhouse.schemas import BIGINT, TEXT, TIMESTAMP, columns
from starhouse.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)

_SPAN_SCHEMA = columns(
    user_id=TEXT, session_start=TIMESTAMP, session_end=TIMESTAMP, event_count=BIGINT
)
SESSIONS_SCHEMA = columns(_SPAN_SCHEMA, page_count=BIGINT)
PAGE_VISITS_SCHEMA = columns(_SPAN_SCHEMA, slot=BIGINT, page=TEXT)


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session; inactivity longer than ``gap`` starts a new session."""
    visits = materialize(page_visits(events, gap), "page-visits")
    empty_sessions = from_records(events.sparkSession, [], SESSIONS_SCHEMA)
    return count_pages(
        materialize(extend_sessions(empty_sessions, visits, gap), "sessions"),
        visits,
        gap,
    )


def time_slot(timestamp_col: str, gap: timedelta) -> Column:
    """Return the index of the time slot that contains the timestamp."""
    micros = F.unix_micros(timestamp_col)
    width = F.lit(gap // timedelta(microseconds=1))
    return F.call_function("div", micros - F.pmod(micros, width), width)


def page_visits(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events by user, time slot and page."""
    return events.groupBy(
        "user_id", time_slot("event_ts", gap).alias("slot"), "page"
    ).agg(
        *alias_columns(
            session_start=F.min("event_ts"),
            session_end=F.max("event_ts"),
            event_count=F.count("*"),
        )
    )


def number_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add a per-user ``session_no`` that increments whenever inactivity exceeds ``gap``."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(previous_end)
    return (
        spans.withColumn("_opens", idle_micros > gap // timedelta(microseconds=1))
        .withColumn("session_no", F.count_if("_opens").over(user_window))
        .drop("_opens")
    )


def find_adjacent_sessions(
    sessions: DataFrame, visits: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that ``visits`` may extend: same user, overlapping or adjacent slot."""
    slots = F.sequence(
        time_slot("session_start", gap) - 1, time_slot("session_end", gap) + 1
    )
    visit_keys = visits.select("user_id", "slot").distinct()
    matched = sessions.withColumn("slot", F.explode(slots)).join(
        visit_keys, visit_keys.columns, "semi"
    )
    return matched.select(sessions.columns).distinct()


def extend_sessions(
    sessions: DataFrame, visits: DataFrame, gap: timedelta
) -> DataFrame:
    """Apply new ``visits`` to ``sessions``, creating, extending or merging sessions as needed.

    ``page_count`` is null for sessions with new events; :func:`count_pages` recomputes it.
    """
    span_aggs = alias_columns(
        session_start=F.min("session_start"),
        session_end=F.max("session_end"),
        event_count=F.sum("event_count"),
    )
    new_spans = visits.groupBy("user_id", "slot").agg(*span_aggs).drop("slot")
    is_unchanged = F.bool_and(F.isnotnull("page_count"))
    return (
        number_sessions(sessions.unionByName(new_spans, allowMissingColumns=True), gap)
        .groupBy("user_id", "session_no")
        .agg(*span_aggs, F.when(is_unchanged, F.max("page_count")).alias("page_count"))
        .drop("session_no")
    )


def count_pages(sessions: DataFrame, visits: DataFrame, gap: timedelta) -> DataFrame:
    """Fill each null ``page_count`` with the session's distinct page count from ``visits``."""
    slots = F.sequence(time_slot("session_start", gap), time_slot("session_end", gap))
    uncounted = sessions.where(F.isnull("page_count")).drop("page_count")
    session_slots = uncounted.withColumn("slot", F.explode(slots))
    counted = (
        skew_join(
            visits.select("user_id", "slot", "page"),
            session_slots,
            ["user_id", "slot"],
            "inner",
        )
        .groupBy(*uncounted.columns)
        .agg(F.count_distinct("page").alias("page_count"))
    )
    return sessions.where(F.isnotnull("page_count")).unionByName(counted)

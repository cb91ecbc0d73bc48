"""Derive visitor activity from clicks: page views, sessions and devices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    timestamp_millis,
)

from spillway.functions.payloads import strip_query_and_fragment
from spillway.functions.times import to_micros, micros_between, period_index, utc_hour
from spillway.operators.clicks.records import deduplicate_clicks
from spillway.operators.ordered import last_non_null_before, with_window_measures
from spillway.schemas import DEVICE_COLUMNS
from spillway.scratch import materialize

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("topic", "msg_key")

# A signed-in user's event key is this prefix followed by the user ID.
MEMBER_PREFIX = "member-"


def page_views(clicks: DataFrame) -> DataFrame:
    """Return each click's event-time `hour_start`, `page` and ID, dropping clicks that lack any of them."""
    hour_start = utc_hour(timestamp_millis("time_ms"))
    views = clicks.dropna(subset=["message_id", "time_ms", "link"])
    return views.select(
        "topic",
        hour_start.alias("hour_start"),
        strip_query_and_fragment("link").alias("page"),
        "message_id",
    )


def extract_session_clicks(clicks: DataFrame) -> DataFrame:
    """Return each click's key, ID and event time, dropping clicks that lack any of them."""
    clicked_at = timestamp_millis("time_ms").alias("clicked_at")
    return clicks.select(
        "topic", col("event_key").alias("msg_key"), "message_id", clicked_at
    ).dropna()


def build_partial_sessions(
    distinct_clicks: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate clicks per key into tumbling windows of length `gap`, within which they always share a session.

    With the default gap, this reduces even a hot key to a few dozen rows per day.
    """
    period_groups = distinct_clicks.groupBy(
        *SESSION_KEY, period_index("clicked_at", gap).alias("period")
    )
    return period_groups.agg(
        F.min("clicked_at").alias("started_at"),
        F.max("clicked_at").alias("ended_at"),
        count("*").alias("click_count"),
    ).drop("period")


def merge_sessions(
    stored_sessions: DataFrame,
    partial_sessions: DataFrame,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Merge new partial sessions into the stored sessions and return the changes.

    The result contains new and updated sessions, plus stored sessions flagged as `absorbed` because they were
    merged into a session that starts earlier. Unaffected sessions are omitted.
    """
    intervals = partial_sessions.withColumn("is_new", lit(True)).unionByName(
        stored_sessions.withColumn("is_new", lit(False))
    )
    key_window = Window.partitionBy(*SESSION_KEY).orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = coalesce(
        micros_between(max_previous_end, "started_at") > to_micros(gap), lit(True)
    )
    sessionized = intervals.withColumn("opens", starts_session).withColumn(
        "session_no", count_if("opens").over(key_window)
    )

    session_window = Window.partitionBy(*SESSION_KEY, "session_no")
    starts_later = col("started_at") > F.min("started_at").over(session_window)
    merged = sessionized.select(
        *SESSION_KEY,
        "started_at",
        F.max("ended_at").over(session_window).alias("ended_at"),
        F.sum("click_count").over(session_window).alias("click_count"),
        (~col("is_new") & starts_later).alias("absorbed"),
        bool_or("is_new").over(session_window).alias("touched"),
        "opens",
    )
    return merged.filter(col("touched") & (col("opens") | col("absorbed"))).drop(
        "touched", "opens"
    )


def count_clicks_by_device(clicks: DataFrame, visits: DataFrame) -> DataFrame:
    """Count distinct clicks per topic and device, using the user's latest visit at or before each click.

    This as-of join unions clicks and visits into one timeline per user and forward-fills the device, which
    avoids a many-to-many join of each user's clicks and visits.
    """
    visit_events = visits.filter(col("user_id").isNotNull()).select(
        concat(lit(MEMBER_PREFIX), col("user_id").cast("string")).alias("event_key"),
        col("visit_time").alias("at"),
        lit(False).alias("is_click"),
        "visit_id",
        struct(*DEVICE_COLUMNS).alias("device"),
    )
    click_events = deduplicate_clicks(clicks).select(
        "event_key",
        timestamp_millis("time_ms").alias("at"),
        lit(True).alias("is_click"),
        "topic",
        "log_offset",
    )
    timeline = with_window_measures(
        materialize(click_events.unionByName(visit_events, allowMissingColumns=True)),
        ["event_key"],
        ["at", "is_click", "visit_id", "log_offset"],
        last_device=last_non_null_before(col("device")),
    )
    return (
        timeline.filter("is_click")
        .select(
            "topic", col("last_device").isNotNull().alias("matched"), "last_device.*"
        )
        .groupBy("topic", "matched", *DEVICE_COLUMNS)
        .agg(count("*").alias("click_count"))
    )

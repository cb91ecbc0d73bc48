"""Reconstruct the source table's current and historical state from a baseline dump and subsequent changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    countDistinct,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    session_window,
    struct,
    timestamp_micros,
    when,
)

from spillway.functions.columns import struct_fields
from spillway.functions.times import (
    timestamp_literal,
    is_on_date,
    utc_date,
    utc_midnight,
)
from spillway.operators.ordered import (
    count_before,
    next_row,
    previous_row,
    with_window_measures,
)
from spillway.operators.skew import first_per_key
from spillway.schemas import (
    DEVICE_COLUMNS,
    POSITION_COLUMNS,
    ROW_KEY,
    ROW_VALUE_COLUMNS,
)
from spillway.scratch import materialize

# Minimum epoch microsecond, used as the timestamp of baseline rows because session windows drop null timestamps.
_BASELINE_DAY_SENTINEL = -(2**63)


def build_timeline(
    baseline: DataFrame,
    changes: DataFrame,
    columns: Sequence[str] = (*ROW_KEY, *ROW_VALUE_COLUMNS),
) -> DataFrame:
    """Union baseline rows and changes, adding the resulting `state` of the row's `columns` (null if deleted).

    Baseline rows have no op. Those from `merge_change_records` also have an LSN and may be marked as deleted.
    """
    lsn = (
        col("last_lsn") if "last_lsn" in baseline.columns else lit(None).cast("bigint")
    )
    is_live = ~col("deleted") if "deleted" in baseline.columns else lit(True)
    row_state = when(is_live, struct(*columns))
    baseline_states = baseline.select(
        *ROW_KEY, lsn.alias("lsn"), row_state.alias("state")
    )
    change_states = changes.withColumn(
        "state", when(col("op") != "d", struct(*struct_fields("after", columns)))
    )
    return change_states.unionByName(baseline_states, allowMissingColumns=True)


def latest_first_order(lsn_column: str = "lsn") -> list[Column]:
    """Return the sort order that puts a row key's latest change first, ahead of its redeliveries."""
    return [desc_nulls_last(lsn_column), *map(asc_nulls_first, POSITION_COLUMNS)]


def merge_change_records(baseline: DataFrame, records: DataFrame) -> DataFrame:
    """Merge change records into the baseline, returning each key's latest row with `last_lsn` and a `deleted` flag.

    The result can be the baseline of a later call, where stale changes cannot overwrite or restore a row.
    """
    latest = first_per_key(
        build_timeline(baseline, records), ROW_KEY, latest_first_order()
    )
    return latest.select(
        *ROW_KEY,
        *struct_fields("state", ROW_VALUE_COLUMNS),
        col("lsn").alias("last_lsn"),
        isnull("state").alias("deleted"),
    )


def drop_deleted_rows(merged: DataFrame) -> DataFrame:
    return merged.filter(~col("deleted")).drop("deleted")


def live_rows(baseline: DataFrame, records: DataFrame) -> DataFrame:
    """Apply change records and return non-deleted rows with their `last_lsn`. The input may contain redeliveries."""
    return drop_deleted_rows(merge_change_records(baseline, records))


def rows_as_of(baseline: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table's state at `as_of`, based on commit time regardless of when changes reached the log."""
    return live_rows(
        baseline, changes.filter(col("committed_at") <= timestamp_literal(as_of))
    )


def row_history(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every row version with its validity period (SCD Type 2). No-op changes do not create a version."""
    events = materialize(
        build_timeline(baseline, changes).select(
            *ROW_KEY, "lsn", "committed_at", "state"
        )
    )
    transitions = with_window_measures(
        events, ROW_KEY, ["lsn"], prior=previous_row("state")
    )
    transitions = materialize(
        transitions.filter(~col("state").eqNullSafe(col("prior.state"))).drop("prior")
    )

    starts_version = col("state").isNotNull()
    versions = with_window_measures(
        transitions,
        ROW_KEY,
        ["lsn"],
        earlier=count_before(starts_version),
        closer=next_row("lsn", "committed_at"),
    )
    return versions.filter(starts_version).select(
        *ROW_KEY,
        (col("earlier") + 1).cast("int").alias("version_no"),
        *struct_fields("state", ROW_VALUE_COLUMNS),
        col("lsn").alias("from_lsn"),
        col("closer.lsn").alias("to_lsn"),
        col("committed_at").alias("valid_from"),
        col("closer.committed_at").alias("valid_to"),
        col("closer").isNull().alias("is_current"),
    )


def day_end_states(
    baseline: DataFrame, changes: DataFrame, columns: Sequence[str] = ROW_VALUE_COLUMNS
) -> DataFrame:
    """Return the end-of-day `state` and `previous_state` of `columns` for each row key and UTC `day` with a change.

    Baseline rows have a null day. Map-side aggregation reduces each key to one row per day, so each task's
    shuffle output and the window's input are bounded by the number of days, however often a row changes.
    """
    baseline_time = timestamp_micros(lit(_BASELINE_DAY_SENTINEL))
    # Use one session window per day. Spark excludes it from the shuffle key, unlike a date column, so the
    # aggregation and the window functions share a single shuffle by row key.
    day_session = session_window(
        coalesce(utc_midnight("committed_at"), baseline_time), "1 second"
    )
    key_window = Window.partitionBy(*ROW_KEY).orderBy("session_window")
    # Commit times are not monotonic in LSN, so a day's last change may be superseded by one from an earlier day.
    latest_change = F.max("last_change").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    previous_change = F.max("last_change").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_groups = build_timeline(baseline, changes, columns).groupBy(
        *ROW_KEY, day_session
    )
    return daily_groups.agg(F.max(struct("lsn", "state")).alias("last_change")).select(
        *ROW_KEY,
        utc_date(nullif("session_window.start", baseline_time)).alias("day"),
        latest_change["state"].alias("state"),
        previous_change["state"].alias("previous_state"),
    )


def daily_net_changes(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Return at most one net `insert`, `update` or `delete` per row and day. Deletes include the removed values."""
    state = col("state")
    previous_state = col("previous_state")
    action = (
        when(previous_state.isNull(), "insert")
        .when(state.isNull(), "delete")
        .otherwise("update")
    )
    changed_rows = day_end_states(baseline, changes).filter(
        col("day").isNotNull() & ~state.eqNullSafe(previous_state)
    )
    return changed_rows.select(
        col("day").alias("change_date"),
        *ROW_KEY,
        action.alias("action"),
        *struct_fields(coalesce(state, previous_state), ROW_VALUE_COLUMNS),
    )


def rollback_plan(changes: DataFrame, day: date) -> DataFrame:
    """Return the actions that roll back the changes committed on one UTC day, based on their before images.

    `restorable` is false if a required image is missing. `conflict` is true if the row has changed since.
    """
    lsn_on_day = when(is_on_date("committed_at", day), col("lsn"))
    change_bounds = (
        changes.filter(col("op") != "r")
        .groupBy(*ROW_KEY)
        .agg(
            min_by(struct("op", "before"), lsn_on_day).alias("first"),
            max_by(struct("op", "after"), lsn_on_day).alias("last"),
            (F.max("lsn") > F.max(lsn_on_day)).alias("conflict"),
        )
    )
    existed_before = col("first.op") != "c"
    exists_after = col("last.op") != "d"
    before_image = col("first.before")
    action = (
        when(existed_before & ~exists_after, "insert")
        .when(~existed_before & exists_after, "delete")
        .when(
            existed_before & exists_after & ~before_image.eqNullSafe(col("last.after")),
            "update",
        )
    )
    return change_bounds.filter(action.isNotNull()).select(
        *ROW_KEY,
        action.alias("action"),
        *struct_fields(when(existed_before, before_image), ROW_VALUE_COLUMNS),
        (~existed_before | before_image.isNotNull()).alias("restorable"),
        "conflict",
    )


def visit_summaries(mirror_rows: DataFrame) -> DataFrame:
    """Summarize each visit's non-deleted rows. `page_views` is 0 if all of its rows are deleted."""
    is_live = ~col("deleted")
    live_time = when(is_live, col("visit_time"))
    exit_fields = struct(
        col("visited_page").alias("exit_page"), "user_id", *DEVICE_COLUMNS
    )
    summaries = mirror_rows.groupBy("visit_id").agg(
        count_if(is_live).alias("page_views"),
        countDistinct(when(is_live, col("visited_page"))).alias("distinct_pages"),
        F.min(live_time).alias("first_time"),
        F.max(live_time).alias("last_time"),
        min_by("visited_page", live_time).alias("entry_page"),
        max_by(exit_fields, live_time).alias("latest"),
    )
    return summaries.select("*", "latest.*").drop("latest")

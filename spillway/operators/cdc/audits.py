"""Change log audits: record counts, missing changes, duplicate deliveries and the effects of compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from spillway.functions.columns import all_not_null, struct_fields
from spillway.functions.times import utc_date
from spillway.operators.cdc import envelopes, state
from spillway.operators.ordered import (
    max_before,
    next_row,
    previous_row,
    with_window_measures,
)
from spillway.operators.skew import first_per_key, no_broadcast
from spillway.schemas import POSITION_COLUMNS, ROW_KEY
from spillway.scratch import materialize

# The broker compacts each partition independently and compares keys as bytes.
_COMPACTION_KEY = ("log_partition", "msg_key")


def count_records_by_kind(log: DataFrame) -> DataFrame:
    """Count records and bytes per day and kind, including kinds that consumers silently drop."""
    return (
        envelopes.with_envelope(log, envelopes.OP_ENVELOPE)
        .groupBy(
            utc_date("log_time").alias("log_date"),
            envelopes.record_kind().alias("kind"),
        )
        .agg(
            count("*").alias("record_count"),
            F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
        )
    )


def find_inconsistent_changes(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Find changes that conflict with their row's previous state, indicating lost changes or a stale baseline."""
    op = col("op")
    expected = when(op == "r", col("after")).otherwise(col("before"))
    events = state.build_timeline(baseline, changes).select(
        *ROW_KEY, "lsn", "op", "state", expected.alias("claimed")
    )
    with_prior = with_window_measures(
        materialize(events), ROW_KEY, ["lsn"], prior=previous_row("lsn", "state")
    )

    was_live = col("prior.state").isNotNull()
    problem = (
        when(op == "c", when(was_live, "already_live"))
        .when(~was_live, "unknown_row")
        .when(col("claimed").isNull(), "no_before")
        .when(col("claimed") != col("prior.state"), "mismatch")
    )
    return with_prior.filter(op.isNotNull() & problem.isNotNull()).select(
        *ROW_KEY,
        "lsn",
        "op",
        problem.alias("problem"),
        col("prior.lsn").alias("previous_lsn"),
    )


def stale_records(records: DataFrame) -> DataFrame:
    """Find duplicate (`redelivered`) and out-of-order (`overtaken`) changes, both unsafe to apply in offset order."""
    records = materialize(records.select(*POSITION_COLUMNS, *ROW_KEY, "lsn", "op"))
    ordered = with_window_measures(
        records, ROW_KEY, POSITION_COLUMNS, highest_earlier_lsn=max_before(col("lsn"))
    )
    first_deliveries = envelopes.deduplicate_changes(records).select(
        *POSITION_COLUMNS, lit(True).alias("is_first")
    )
    return (
        ordered.filter(col("lsn") <= col("highest_earlier_lsn"))
        .join(no_broadcast(first_deliveries), list(POSITION_COLUMNS), "left")
        .withColumn(
            "problem", when(col("is_first"), "overtaken").otherwise("redelivered")
        )
        .drop("is_first")
    )


def miskeyed_records(log: DataFrame) -> DataFrame:
    """Find changes whose message key does not match the row key: `no_key`, `unreadable_key` or `other_key`."""
    records = envelopes.with_record_key(envelopes.decode(log).filter("is_change"))
    problem = (
        when(col("msg_key").isNull(), "no_key")
        .when(
            ~all_not_null(*(f"record_key.{name}" for name in ROW_KEY)), "unreadable_key"
        )
        .otherwise("other_key")
    )
    return records.filter(col("record_key") != struct(*ROW_KEY)).select(
        *POSITION_COLUMNS,
        *ROW_KEY,
        "lsn",
        problem.alias("problem"),
        *struct_fields("record_key", ROW_KEY, prefix="key_"),
    )


def unpaired_tombstones(log: DataFrame) -> DataFrame:
    """Find deletes not directly followed by a tombstone for the same key, and tombstones not preceded by a delete."""
    keyed = envelopes.with_envelope(
        log.filter(col("msg_key").isNotNull()), envelopes.OP_ENVELOPE
    )
    kinds = materialize(
        keyed.select(
            *POSITION_COLUMNS,
            "log_time",
            "msg_key",
            envelopes.record_kind().alias("kind"),
        )
    )
    ordered = with_window_measures(
        kinds,
        _COMPACTION_KEY,
        ["log_offset"],
        before=previous_row("kind"),
        after=next_row("kind"),
    )

    is_missing_tombstone = (col("kind") == "d") & ~col("after.kind").eqNullSafe(
        "tombstone"
    )
    is_orphan_tombstone = (col("kind") == "tombstone") & ~col("before.kind").eqNullSafe(
        "d"
    )
    return ordered.filter(is_missing_tombstone | is_orphan_tombstone).select(
        *POSITION_COLUMNS,
        "log_time",
        when(is_missing_tombstone, "missing_tombstone")
        .otherwise("orphan_tombstone")
        .alias("problem"),
        col("after").isNull().alias("is_last"),
    )


def compaction_survivors(log: DataFrame) -> DataFrame:
    """Return the latest record per compaction key, unless it is a tombstone, with a count of superseded records."""
    latest = max_by(struct("log_offset", "log_time", "msg_value"), "log_offset")
    return (
        log.filter(col("msg_key").isNotNull())
        .groupBy(*_COMPACTION_KEY)
        .agg(latest.alias("newest"), (count("*") - 1).alias("superseded_count"))
        .select("*", "newest.*")
        .filter(col("msg_value").isNotNull())
        .select(
            *POSITION_COLUMNS, "log_time", "msg_key", "msg_value", "superseded_count"
        )
    )


def find_compaction_errors(log: DataFrame) -> DataFrame:
    """Find rows that would be `lost`, `revived` or `stale` if a new consumer replayed the compacted log.

    Compaction uses key and offset, so a late, corrupt or miskeyed record can supersede a row's latest change.
    """

    def get_latest_changes(records: DataFrame, prefix: str) -> DataFrame:
        latest = first_per_key(
            envelopes.change_records(envelopes.decode(records)),
            ROW_KEY,
            state.latest_first_order(),
        )
        row = when(col("op") != "d", col("after"))
        return latest.select(
            *ROW_KEY, col("lsn").alias(f"{prefix}_lsn"), row.alias(f"{prefix}_row")
        )

    compacted = get_latest_changes(compaction_survivors(log), "kept")
    joined = get_latest_changes(log, "last").join(
        no_broadcast(compacted), list(ROW_KEY), "left"
    )
    expected = col("last_row")
    actual = col("kept_row")
    problem = (
        when(actual.isNull(), "lost")
        .when(expected.isNull(), "revived")
        .otherwise("stale")
    )
    return joined.filter(~expected.eqNullSafe(actual)).select(
        *ROW_KEY, problem.alias("problem"), "last_lsn", "kept_lsn"
    )

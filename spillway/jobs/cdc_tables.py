"""Batch jobs that build tables from the CDC log and publish table changes to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, size, when

from spillway.operators.cdc import audits, capture, envelopes, state, validation
from spillway.schemas import POSITION_COLUMNS, ROW_KEY, ROW_VALUE_COLUMNS
from spillway.scratch import materialize
from spillway.sources.keyed_log import KeyedLog
from spillway.sources.outputs import SnapshotTable, write_concurrently

_RAW_CONTENT = ("msg_key", "msg_value")
_RAW_RECORD = (*POSITION_COLUMNS, "log_time", *_RAW_CONTENT)


def write_changes(
    log: DataFrame, table: SnapshotTable, quarantine: SnapshotTable
) -> DataFrame:
    """Write the changes as a flat table. Records that are neither changes nor tombstones are quarantined."""
    is_malformed = ~col("is_change") & (col("kind") != "tombstone")
    raw_if_malformed = {name: when(is_malformed, col(name)) for name in _RAW_CONTENT}
    decoded = materialize(envelopes.decode(log).withColumns(raw_if_malformed))

    reason = (
        when(~col("kind").isin(*envelopes.OPS), col("kind"))
        .when(col("lsn").isNull(), "no_lsn")
        .otherwise("no_row_key")
    )
    changes = envelopes.deduplicate_changes(envelopes.change_records(decoded))
    write_concurrently(
        log.sparkSession,
        lambda: table.replace(envelopes.flatten(changes)),
        lambda: quarantine.replace(
            decoded.filter(is_malformed).select(*_RAW_RECORD, reason.alias("reason"))
        ),
    )
    return table.read()


def write_valid_rows(
    log: DataFrame, table: SnapshotTable, quarantine: SnapshotTable
) -> DataFrame:
    """Write after-images that satisfy the source table's constraints, quarantine the rest, and return the violations."""
    has_violations = size("violations") > 0
    raw_if_invalid = [
        when(has_violations, col(name)).alias(name) for name in _RAW_CONTENT
    ]
    validated = validation.validate_images(log)
    validated = materialize(
        validated.select(
            *POSITION_COLUMNS,
            "log_time",
            *raw_if_invalid,
            "op",
            "lsn",
            "after",
            "violations",
        )
    )
    write_concurrently(
        log.sparkSession,
        lambda: table.replace(
            validated.filter(~has_violations).select(
                *POSITION_COLUMNS, "op", "lsn", "after.*"
            )
        ),
        lambda: quarantine.replace(
            validated.filter(has_violations).select(*_RAW_RECORD, "violations")
        ),
    )
    return validation.explode_violations(quarantine.read())


def merge_into_mirror(
    baseline: DataFrame, log: DataFrame, mirror: SnapshotTable
) -> DataFrame:
    """Apply the log's inserts, updates and deletes to `mirror`, initializing it from `baseline` if it does not exist.

    Returns the active rows. The stored table retains soft-deleted rows with their LSN, so neither replaying the
    log nor a late redelivery changes a row.
    """
    if not mirror.exists():
        mirror.replace(
            baseline.select(
                *ROW_KEY, *ROW_VALUE_COLUMNS, lit(None).cast("bigint").alias("last_lsn")
            )
        )
    merged = state.merge_change_records(
        mirror.read(), envelopes.change_records(envelopes.decode(log))
    )
    return state.drop_deleted_rows(mirror.replace(merged))


def write_history(
    baseline: DataFrame, log: DataFrame, table: SnapshotTable
) -> DataFrame:
    """Write the full version history of every row."""
    return table.replace(state.row_history(baseline, envelopes.read_changes(log)))


def write_daily_net_changes(
    baseline: DataFrame, log: DataFrame, table: SnapshotTable
) -> DataFrame:
    """Write net changes partitioned by `change_date`. Late data can affect any day, so all partitions are overwritten."""
    net_changes = state.daily_net_changes(baseline, envelopes.read_changes(log))
    return table.replace(
        net_changes.hint("rebalance", "change_date"), partition_by=["change_date"]
    )


def write_compacted_log(log: DataFrame, table: SnapshotTable) -> DataFrame:
    """Write the compacted log, partitioned by `log_partition` and sorted by offset within and across files."""
    return table.replace(
        audits.compaction_survivors(log).orderBy(*POSITION_COLUMNS),
        partition_by=["log_partition"],
    )


def capture_from_dumps(
    old_dump: DataFrame, new_dump: DataFrame, log: KeyedLog, topic: str, lsn: int
) -> None:
    """Publish the diff from `old_dump` to `new_dump` as change records. Safe to rerun with the same `lsn`."""
    records = capture.as_log_records(
        capture.diff_snapshots(old_dump, new_dump), topic, lsn, current_timestamp()
    )
    log.send(records, f"capture-{topic}-{lsn}")

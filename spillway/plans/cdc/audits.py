"""Profiling and data quality audits for the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.jobs.cdc_tables import write_valid_rows
from spillway.operators.cdc import activity, audits, envelopes, validation
from spillway.plans.workspace import Workspace


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("visit_change_log")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.read_changes(_read_change_log(spark, data_dir))


def cdc_op_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change log records by day and kind, including tombstones and malformed records."""
    return audits.count_records_by_kind(_read_change_log(spark, data_dir))


def cdc_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate after images against the source table's constraints and quarantine invalid records."""
    workspace = Workspace(spark, data_dir)
    return write_valid_rows(
        workspace.read("visit_change_log"),
        workspace.table("valid"),
        workspace.table("quarantine"),
    )


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns and types in the change stream that the declared schema would drop."""
    return validation.detect_schema_drift(_read_change_log(spark, data_dir))


def cdc_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes and a stale baseline by checking each change against its row's previous state."""
    return audits.find_inconsistent_changes(
        Workspace(spark, data_dir).read("visit_baseline"), _changes(spark, data_dir)
    )


def cdc_tombstone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes without a tombstone and tombstones without a delete, before log compaction."""
    return audits.unpaired_tombstones(_read_change_log(spark, data_dir))


def cdc_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the change records that were redelivered or arrived out of order."""
    return audits.stale_records(
        envelopes.change_records(envelopes.decode(_read_change_log(spark, data_dir)))
    )


def cdc_record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the change records whose message key does not match the changed row's primary key."""
    return audits.miskeyed_records(_read_change_log(spark, data_dir))


def cdc_compaction_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that log compaction would drop, restore after deletion or leave stale."""
    return audits.find_compaction_errors(_read_change_log(spark, data_dir))


def cdc_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each update changed, with old and new values."""
    return activity.update_diff(_changes(spark, data_dir))


def cdc_device_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the device-to-device transitions caused by updates."""
    return activity.device_transitions(_changes(spark, data_dir))


def cdc_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions from changes across log partitions."""
    return activity.transactions(_changes(spark, data_dir))


def cdc_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows whose key was updated back to their original key."""
    return activity.key_lineage(_changes(spark, data_dir))


def cdc_capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the capture lag between the source database and the change log."""
    return activity.capture_lag(_changes(spark, data_dir))

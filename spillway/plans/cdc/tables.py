"""Rebuild the source table and its history from the change log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spillway.jobs import cdc_tables as jobs
from spillway.operators.cdc import envelopes, state
from spillway.plans.workspace import Workspace
from spillway.schemas import POSITION_COLUMNS
from spillway.streaming import cdc_tables as streams


def cdc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the change log into a typed, deduplicated table of changes with old and new values."""
    workspace = Workspace(spark, data_dir)
    return jobs.write_changes(
        workspace.read("visit_change_log"),
        workspace.table("changes"),
        workspace.table("quarantine"),
    )


def cdc_mirror_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a mirror of the source table."""
    workspace = Workspace(spark, data_dir)
    baseline = workspace.read("visit_baseline")
    log = workspace.read("visit_change_log")
    return jobs.merge_into_mirror(baseline, log, workspace.table("mirror"))


def cdc_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a mirror of the source table from the change stream, using soft deletes."""
    workspace = Workspace(spark, data_dir)
    mirror = streams.mirror_table(spark, workspace.path("mirror"))
    baseline = workspace.read("visit_baseline")
    log = workspace.stream("visit_change_log")
    streams.maintain_mirror(baseline, log, mirror, workspace.run()).awaitTermination()
    return mirror.read().drop(*POSITION_COLUMNS)


def cdc_visit_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one summary row per visit from the change stream."""
    workspace = Workspace(spark, data_dir)
    mirror = streams.mirror_table(spark, workspace.path("mirror"))
    summaries = streams.summary_table(spark, workspace.path("summaries"))
    baseline = workspace.read("visit_baseline")
    log = workspace.stream("visit_change_log")
    streams.maintain_visit_summaries(
        baseline, log, mirror, summaries, workspace.run()
    ).awaitTermination()
    return summaries.read()


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table with every version of each source row and its validity period."""
    workspace = Workspace(spark, data_dir)
    baseline = workspace.read("visit_baseline")
    log = workspace.read("visit_change_log")
    return jobs.write_history(baseline, log, workspace.table("history"))


def cdc_state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 3, 14, 15)
) -> DataFrame:
    """Return a point-in-time snapshot of the source table as of `moment`."""
    workspace = Workspace(spark, data_dir)
    changes = envelopes.read_changes(workspace.read("visit_change_log"))
    return state.rows_as_of(workspace.read("visit_baseline"), changes, moment)


def cdc_daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the change log to at most one net change per row and day, for daily loads."""
    workspace = Workspace(spark, data_dir)
    baseline = workspace.read("visit_baseline")
    log = workspace.read("visit_change_log")
    return jobs.write_daily_net_changes(baseline, log, workspace.table("net_changes"))


def cdc_rollback_plan(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 19)
) -> DataFrame:
    """Derive the inserts, updates and deletes that roll back one day's changes."""
    return state.rollback_plan(
        envelopes.read_changes(Workspace(spark, data_dir).read("visit_change_log")), day
    )


def cdc_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the latest record per key, dropping keys whose latest record is a tombstone."""
    workspace = Workspace(spark, data_dir)
    return jobs.write_compacted_log(
        workspace.read("visit_change_log"), workspace.table("compacted")
    )

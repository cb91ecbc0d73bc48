"""Replay and maintenance queries for an archived fallback store, provided as a table with one row per file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from spillway.functions.times import timestamp_literal
from spillway.jobs import store_upkeep
from spillway.operators.clicks.records import parse_clicks
from spillway.operators.replay import backlog, lines, ordering
from spillway.plans.workspace import Workspace
from spillway.schemas import CLICK_KEY, PORTION_COLUMN
from spillway.sources.fallback_store import FILES_PER_BATCH
from spillway.sources.keyed_log import get_header
from spillway.streaming.replay import PORTIONS_AHEAD, replay
from spillway.streaming.runs import iter_batch_progress


def _replay_available_files(
    workspace: Workspace, files: DataFrame, writers: int
) -> int | None:
    """Replay the available files and return the last micro-batch ID, or None if no batch ran."""
    query = replay(
        lines.explode_lines(files),
        workspace.log(),
        workspace.quarantine(),
        workspace.run(),
        writers,
    )
    return max(
        (progress.batchId for progress in iter_batch_progress(query)), default=None
    )


def fallback_replay(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    writers: int = ordering.DEFAULT_NUM_WRITERS,
    portions_ahead: int = PORTIONS_AHEAD,
) -> DataFrame:
    """Replay the store into a keyed log, oldest files first, and return the records read back from the log.

    Files are sent in portions of `files_per_batch`. Up to `portions_ahead` portions are prepared at a time.
    """
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("fallback_files", lines.FILE_ORDER, files_per_batch)
    feed.add(workspace.read("fallback_files"))
    _replay_available_files(workspace, feed.stream_ahead(portions_ahead), writers)
    return parse_clicks(workspace.log().read()).select(
        get_header("file_path"),
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "time_ms",
        get_header(PORTION_COLUMN, "bigint").alias("round_no"),
        col("log_offset").alias("send_no"),
    )


def fallback_replay_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 3, 12),
    files_per_batch: int = FILES_PER_BATCH,
    writers: int = ordering.DEFAULT_NUM_WRITERS,
    portions_ahead: int = PORTIONS_AHEAD,
) -> DataFrame:
    """Simulate replay restarts and count the logged records per file and run.

    The first run processes the files written before `stop_at`, the second the rest, and the third has no new input.
    """
    workspace = Workspace(spark, data_dir)
    files = workspace.read("fallback_files")
    feed = workspace.feed("fallback_files", lines.FILE_ORDER, files_per_batch)
    before_stop = col("written_at") < timestamp_literal(stop_at)

    run_no_exprs = []
    for run_no, new_files in enumerate(
        [files.filter(before_stop), files.filter(~before_stop), None], start=1
    ):
        if new_files is not None:
            feed.add(new_files)
        last_batch_id = _replay_available_files(
            workspace, feed.stream_ahead(portions_ahead), writers
        )
        run_no_exprs.append(
            when(get_header("batch_no", "bigint") <= last_batch_id, run_no)
        )
    groups = (
        workspace.log()
        .read()
        .groupBy(
            get_header("file_path"), "topic", coalesce(*run_no_exprs).alias("run_no")
        )
    )
    return groups.agg(count("*").alias("sent_count"))


def replay_send_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored record a micro-batch and a send rank within its key."""
    return ordering.with_send_rank(
        ordering.assign_micro_batches(Workspace(spark, data_dir).read("fallback_files"))
    )


def replay_cross_batch_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks per key that a replay would send out of time order across micro-batches."""
    batched_df = ordering.assign_micro_batches(
        Workspace(spark, data_dir).read("fallback_files")
    )
    return ordering.count_cross_batch_inversions(batched_df)


def replay_batch_load(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Compute the load and key skew of each micro-batch without running the replay."""
    files = Workspace(spark, data_dir).read("fallback_files")
    return ordering.compute_batch_load(
        ordering.assign_micro_batches(files, files_per_batch)
    )


def replay_missing_only(
    spark: SparkSession, data_dir: str, writers: int = ordering.DEFAULT_NUM_WRITERS
) -> DataFrame:
    """Replay only the stored clicks missing from the log, deduplicated and without a checkpoint."""
    workspace = Workspace(spark, data_dir)
    files = workspace.read("fallback_files")
    click_log = workspace.read("click_log")
    sent_df = store_upkeep.replay_missing(
        files, click_log, workspace.log(), workspace.quarantine(), writers
    )
    return sent_df.select(
        *CLICK_KEY, "file_path", "line_no", "msg_key", "msg_value", "time_ms"
    )


def fallback_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store's small files into a few large files per topic and day."""
    workspace = Workspace(spark, data_dir)
    return store_upkeep.compact(
        workspace.read("fallback_files"), workspace.store(), workspace.quarantine()
    )


def fallback_file_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is safe to delete, meaning all of its clicks are in the log."""
    workspace = Workspace(spark, data_dir)
    return backlog.evaluate_file_retention(
        workspace.read("fallback_files"), workspace.read("click_log")
    )

"""Row counts per device."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spillway.functions.times import timestamp_literal
from spillway.operators.cdc import counts, envelopes, state
from spillway.operators.cdc.forecast import forecast_inserts
from spillway.plans.workspace import Workspace
from spillway.schemas import DEVICE_COLUMNS
from spillway.streaming import cdc_tables, insert_counter


def cdc_insert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts in the full change log by device type and operating system."""
    return counts.insert_counts(Workspace(spark, data_dir).read("visit_change_log"))


def cdc_insert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming insert counter over the change log and return its final counts."""
    workspace = Workspace(spark, data_dir)
    table = insert_counter.counts_table(spark, workspace.path("counts"))
    insert_counter.count_inserts(
        workspace.stream("visit_change_log"), workspace.run(), table
    ).awaitTermination()
    return table.read().drop("batch_no")


def cdc_insert_counts_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2025, 3, 16)
) -> DataFrame:
    """Simulate restarts of the insert counter and return the counts emitted by each run.

    The first run reads the records logged before `stop_at`, the second reads the rest, and the third has no new input.
    """
    workspace = Workspace(spark, data_dir)
    log = workspace.read("visit_change_log").select("log_time", "msg_value")
    input_dir = workspace.folder("arrived")
    table = insert_counter.counts_table(spark, workspace.path("counts"))
    is_before_stop = col("log_time") < timestamp_literal(stop_at)

    run_outputs = []
    for run_no, new_records in enumerate(
        [log.filter(is_before_stop), log.filter(~is_before_stop), None], start=1
    ):
        if new_records is not None:
            input_dir.append(new_records, f"run-{run_no}")
        stream = input_dir.stream(log.schema.toDDL())
        query = insert_counter.count_inserts(stream, workspace.run(), table)
        batch_numbers = [
            progress.batch_no for progress in insert_counter.monitor_progress(query)
        ]
        updated_counts = table.read().filter(col("batch_no").isin(batch_numbers))
        run_outputs.append(
            updated_counts.select(lit(run_no).alias("run_no"), *DEVICE_COLUMNS, "count")
        )
    return reduce(DataFrame.unionByName, run_outputs)


def cdc_stream_progress(
    spark: SparkSession, data_dir: str, files_per_batch: int = 100
) -> DataFrame:
    """Return input, backlog and state metrics for each micro-batch as the insert counter catches up."""
    workspace = Workspace(spark, data_dir)
    table = insert_counter.counts_table(spark, workspace.path("counts"))
    backlog = workspace.read("visit_change_log").count()
    log = workspace.stream("visit_change_log", files_per_batch)
    progress = insert_counter.monitor_progress(
        insert_counter.count_inserts(log, workspace.run(), table), backlog
    )
    # Skip micro-batches whose input files had no records.
    return spark.createDataFrame(
        [batch for batch in progress if batch.records_read],
        insert_counter.PROGRESS_SCHEMA,
    )


def cdc_insert_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily counts that the insert counter would have emitted, in a single batch."""
    return counts.insert_counts_by_day(
        Workspace(spark, data_dir).read("visit_change_log")
    )


def cdc_unwrapped_insert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts with and without the payload wrapper, to show what the insert counter misses."""
    return counts.insert_counts_by_wrapping(
        Workspace(spark, data_dir).read("visit_change_log")
    )


def cdc_current_counts_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain row counts per device by applying signed deltas from the change stream to the baseline."""
    workspace = Workspace(spark, data_dir)
    row_counts = cdc_tables.row_count_table(spark, workspace.path("row_counts"))
    applied_changes = cdc_tables.applied_change_table(spark, workspace.path("applied"))
    baseline = workspace.read("visit_baseline")
    log = workspace.stream("visit_change_log")
    cdc_tables.maintain_row_counts(
        baseline, log, row_counts, applied_changes, workspace.run()
    ).awaitTermination()
    return row_counts.read().drop("contributions")


def cdc_current_counts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source table's current rows, visits and users per device, using each row's latest change."""
    workspace = Workspace(spark, data_dir)
    records = envelopes.change_records(
        envelopes.decode(workspace.read("visit_change_log"))
    )
    return counts.live_counts(
        state.live_rows(workspace.read("visit_baseline"), records)
    )


def cdc_daily_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live rows per device at the end of every day."""
    workspace = Workspace(spark, data_dir)
    changes = envelopes.read_changes(workspace.read("visit_change_log"))
    return counts.daily_live_counts(workspace.read("visit_baseline"), changes)


def cdc_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the insert-only, signed-delta and latest-change counts per device."""
    workspace = Workspace(spark, data_dir)
    return counts.reconcile(
        workspace.read("visit_baseline"), workspace.read("visit_change_log")
    )


def insert_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 3),
    training_hours: int = 336,
    forecast_hours: int = 168,
) -> DataFrame:
    """Forecast hourly inserts per device type. By default, train on two weeks and forecast the third."""
    changes = envelopes.read_changes(
        Workspace(spark, data_dir).read("visit_change_log")
    )
    return forecast_inserts(changes, start, training_hours, forecast_hours)

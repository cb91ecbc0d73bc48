"""Running counts of inserted rows per device, with progress monitoring."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import SourceProgress, StreamingQueryProgress

from spillway.operators.cdc.counts import insert_counts
from spillway.schemas import DEVICE_COLUMNS
from spillway.sources.upsert_table import UpsertTable
from spillway.streaming.runs import MicroBatch, StreamRun, iter_batch_progress

_OBSERVATION_NAME = "change_records"

PROGRESS_SCHEMA = (
    "batch_no bigint, records_read bigint, records_dropped bigint, backlog_records bigint, "
    "groups_emitted bigint, state_rows bigint, state_bytes bigint, duration_ms bigint"
)


class BatchProgress(NamedTuple):
    """Metrics for one micro-batch of the insert counter."""

    batch_no: int
    records_read: int
    records_dropped: int
    backlog_records: int | None
    groups_emitted: int
    state_rows: int
    state_bytes: int
    duration_ms: int


def counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the latest `count` per device, with the micro-batch that emitted it."""
    return UpsertTable(
        spark,
        path,
        "device_type string, device_os string, count bigint, batch_no bigint",
        DEVICE_COLUMNS,
    )


def count_inserts(
    log: DataFrame, run: StreamRun, table: UpsertTable | None = None
) -> StreamingQuery:
    """Write cumulative counts for the groups updated in each micro-batch to `table` or the console."""
    counts_df = insert_counts(log, observe_as=_OBSERVATION_NAME)
    if table is None:
        console_options = {"truncate": "false", "numRows": str(2**31 - 2)}
        return run.start(
            counts_df,
            lambda writer: writer.format("console").options(**console_options),
            "update",
        )

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(
            batch.rows.withColumn("batch_no", lit(batch.number).cast("bigint")),
            batch.label,
        )

    return run.each_batch(counts_df, process_batch, "update", keeps=[table])


def monitor_progress(
    query: StreamingQuery, pending_records: int | None = None
) -> Iterator[BatchProgress]:
    """Yield metrics for each micro-batch of a running insert counter until it terminates.

    Kafka reports its own backlog. For file sources, it is the initial `pending_records` minus the records read.
    """
    for query_progress in iter_batch_progress(query):
        batch_progress = _summarize_progress(query_progress, pending_records)
        pending_records = batch_progress.backlog_records
        yield batch_progress


def _summarize_progress(
    progress: StreamingQueryProgress, pending_records: int | None
) -> BatchProgress:
    records_read, records_kept = progress.observedMetrics.get(_OBSERVATION_NAME, (0, 0))
    state_metrics = progress.stateOperators[0]
    backlog = get_kafka_backlog(progress.sources[0])
    if backlog is None and pending_records is not None:
        backlog = pending_records - records_read
    return BatchProgress(
        batch_no=progress.batchId,
        records_read=records_read,
        records_dropped=records_read - records_kept,
        backlog_records=backlog,
        groups_emitted=state_metrics.numRowsUpdated,
        state_rows=state_metrics.numRowsTotal,
        state_bytes=state_metrics.memoryUsedBytes,
        duration_ms=progress.batchDuration,
    )


def get_kafka_backlog(source: SourceProgress) -> int | None:
    """Return the total offset lag of a Kafka source, or None for any other source."""
    if "avgOffsetsBehindLatest" not in source.metrics:
        return None
    progress = json.loads(source.json)
    latest_offset_sum, end_offset_sum = (
        sum(
            sum(partition_offsets.values())
            for partition_offsets in progress[name].values()
        )
        for name in ("latestOffset", "endOffset")
    )
    return latest_offset_sum - end_offset_sum

"""Streaming query setup: checkpoints, triggers, state stores and retryable micro-batches."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from spillway.sources.locations import Location
from spillway.sources.upsert_table import UpsertTable

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Keep state that grows with traffic in RocksDB rather than on the executor heap.
_LARGE_STATE_CONF = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """The rows and identifiers of a single micro-batch."""

    rows: DataFrame
    number: int
    label: str
    """Idempotency key: stable across retries of this micro-batch, and unique across queries and checkpoints."""


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. By default, the job processes all available data and stops.

    Offsets and state are stored under `checkpoint`, so the next run resumes where this one ended. With
    `until_stopped`, the job keeps running and triggers at most one micro-batch per `interval`. Deduplication
    state is retained indefinitely unless `forget_after` sets a retention period. A new checkpoint partitions its
    state across `state_stores` stores, defaulting to the session's number of shuffle partitions.
    """

    checkpoint: str
    until_stopped: bool = False
    interval: str = "0 seconds"
    forget_after: str | None = None
    state_stores: int | None = None

    def state_path(self, spark: SparkSession, name: str) -> str:
        """Return the path of a checkpoint subdirectory for job-managed state."""
        return (Location(spark, self.checkpoint).current() / name).path

    def reset(self, spark: SparkSession, *tables: UpsertTable) -> None:
        """Reset a stopped job so that its next run starts from the earliest record and rebuilds `tables`.

        Locations are unchanged and nothing is deleted. The checkpoint is reset first so that, after an
        interruption, the job rejects any tables that were not reset.
        """
        Location(spark, self.checkpoint).start_anew()
        for table in tables:
            table.reset()

    def start(
        self,
        stream_df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query on `stream_df` in `output_mode`, using `configure_sink` to finish setting up the writer."""
        spark = stream_df.sparkSession
        checkpoint = Location(spark, self.checkpoint).current()
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint.path
        )
        if self.until_stopped:
            writer = writer.trigger(processingTime=self.interval)
        else:
            writer = writer.trigger(availableNow=True)

        default_conf = dict(_LARGE_STATE_CONF) if large_state else {}
        if spark.sparkContext.master.startswith("local"):
            # Stateful queries do not coalesce partitions, and 200 state stores is excessive in local mode.
            default_conf[_SHUFFLE_PARTITIONS_CONF] = str(
                spark.sparkContext.defaultParallelism
            )
        with _temporary_conf(
            spark,
            default_conf,
            (
                {_SHUFFLE_PARTITIONS_CONF: str(self.state_stores)}
                if self.state_stores
                else {}
            ),
        ):
            return configure_sink(writer).start()

    def each_batch(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
        large_state: bool = False,
        keeps: Sequence[UpsertTable] = (),
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` for each micro-batch. A failed batch is retried on restart.

        The query fails before writing anything if a table in `keeps` was built under a different checkpoint.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if not query_id:
                raise RuntimeError(
                    "Cannot tell which query this micro-batch is of; keep PYSPARK_PIN_THREAD on."
                )
            for table in keeps:
                table.claim(query_id)
            batch_handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

        return self.start(
            stream_df,
            lambda writer: writer.foreachBatch(process_batch),
            output_mode,
            large_state,
        )


def iter_batch_progress(
    query: StreamingQuery, poll_seconds: float = 1.0
) -> Iterator[StreamingQueryProgress]:
    """Yield the progress of each micro-batch until the query terminates. Query failures are propagated."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            # Idle queries also report progress, using the id of the next micro-batch.
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
                last_batch_id = progress.batchId
                yield progress


@contextmanager
def _temporary_conf(
    spark: SparkSession, defaults: Mapping[str, str], chosen: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `chosen` overrides, and `defaults` for unset keys, so a starting query inherits them."""
    with _query_start_lock:
        original_conf = {
            name: spark.conf.get(name, None) for name in (*defaults, *chosen)
        }
        overrides = {
            name: value
            for name, value in defaults.items()
            if original_conf[name] is None
        } | dict(chosen)
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in overrides:
                if original_conf[name] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_conf[name])

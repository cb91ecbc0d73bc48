"""Reset consumers and rebuild their tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from spillway.functions.times import timestamp_literal
from spillway.plans.workspace import Workspace
from spillway.sources.upsert_table import UpsertTable
from spillway.streaming import click_tables, insert_counter
from spillway.streaming.runs import iter_batch_progress

_SCHEMA = "consumer string, run_no int, records_read bigint, row_count bigint, total_count bigint"

# Consumer name -> (source log, table factory, count column, streaming job).
_CONSUMERS = {
    "insert_counts": (
        "visit_change_log",
        insert_counter.counts_table,
        "count",
        insert_counter.count_inserts,
    ),
    "sessions": (
        "click_log",
        click_tables.session_table,
        "click_count",
        click_tables.keep_sessions,
    ),
}


def consumer_reset_rebuild(
    spark: SparkSession, data_dir: str, reset_at: datetime = datetime(2025, 3, 12)
) -> DataFrame:
    """Simulate a reset of the insert counter and session tracker, and return each run's input and table counts.

    The first run reads the records logged before `reset_at`. The second reads all records after the reset,
    and the third resumes from the second run's checkpoint.
    """
    runs = [
        (name, *metrics)
        for name, consumer in _CONSUMERS.items()
        for metrics in _run_reset_scenario(
            spark, Workspace(spark, data_dir), reset_at, *consumer
        )
    ]
    return spark.createDataFrame(runs, _SCHEMA)


def _run_reset_scenario(
    spark: SparkSession,
    space: Workspace,
    reset_at: datetime,
    source: str,
    open_table: Callable[[SparkSession, str], UpsertTable],
    count_column: str,
    consume: Callable[..., StreamingQuery],
) -> Iterator[tuple[int, int, int, int]]:
    log = space.read(source)
    input_dir = space.folder("arrived")
    table = open_table(spark, space.path("table"))
    is_before_reset = col("log_time") < timestamp_literal(reset_at)

    def run_consumer(run_no: int) -> tuple[int, int, int, int]:
        query = consume(
            log=input_dir.stream(log.schema.toDDL()), table=table, run=space.run()
        )
        records_read = sum(
            progress.numInputRows for progress in iter_batch_progress(query)
        )
        row_count, total_count = (
            table.read().agg(count("*"), F.sum(count_column)).first()
        )
        return run_no, records_read, row_count, total_count or 0

    input_dir.append(log.filter(is_before_reset), "early")
    yield run_consumer(1)
    space.run().reset(spark, table)
    input_dir.append(log.filter(~is_before_reset), "late")
    yield run_consumer(2)
    yield run_consumer(3)

"""Streaming replay of the fallback store into the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spillway.operators.replay import lines
from spillway.operators.replay.ordering import (
    DEFAULT_NUM_WRITERS,
    repartition_by_key,
    sort_by_key_and_time,
)
from spillway.schemas import PORTION_COLUMN
from spillway.sources.keyed_log import FileLog, KeyedLog, build_headers
from spillway.sources.outputs import Quarantine, write_concurrently
from spillway.streaming.runs import MicroBatch, StreamRun

# Portions read ahead to amortize Spark job startup, which takes far longer than sending one portion of small files.
PORTIONS_AHEAD = 100


def replay(
    lines_df: DataFrame,
    log: KeyedLog,
    quarantine: Quarantine,
    run: StreamRun,
    writers: int = DEFAULT_NUM_WRITERS,
) -> StreamingQuery:
    """Send records from a stream of fallback store lines to their topics, and malformed lines to `quarantine`.

    Within a micro-batch, a single writer sends all records for a key in time order. Across micro-batches, file
    order is preserved. The checkpoint tracks processed files, so a restart reprocesses at most the last
    micro-batch. Each record gets `file_path` and `batch_no` headers.

    The source may read ahead and supply several sets of files at once, numbered by the `portion` column. They
    are parsed and sorted together but sent separately, each with its number in the `portion` header. This
    requires a `FileLog`, which skips already written portions after a restart.
    """
    if PORTION_COLUMN in lines_df.columns and not isinstance(log, FileLog):
        raise ValueError(
            "After a stop, this log would get all portions that were read ahead again; stream one by one."
        )

    def process_batch(batch: MicroBatch) -> None:
        write_concurrently(
            batch.rows.sparkSession,
            lambda: send_in_key_order(
                lines.filter_valid_records(batch.rows),
                log,
                batch.label,
                batch_no=lit(batch.number),
            ),
            lambda: quarantine.append(
                lines.filter_malformed_lines(batch.rows), batch.label
            ),
        )

    # The shuffle is part of the streaming plan, so both writes reuse its output and files are parsed only once.
    decoded_df = (
        lines.decode(lines_df).filter(col("kind") != "blank").drop("message_id", "link")
    )
    # Salt by `line`, which is set only for malformed lines. They have no key and would otherwise skew one task.
    return run.each_batch(
        repartition_by_key(decoded_df, writers, "line"), process_batch
    )


def send_in_key_order(
    records_df: DataFrame, log: KeyedLog, label: str, **extra_headers: Column
) -> None:
    """Sort and send records partitioned by `repartition_by_key`, with `file_path` and `extra_headers` as headers."""
    key = col("msg_key").alias("key")
    value = col("msg_value").alias("value")
    sorted_df = sort_by_key_and_time(records_df)
    headers = {"file_path": col("file_path"), **extra_headers}
    if PORTION_COLUMN in records_df.columns:
        portion_headers = build_headers(**headers, portion=col(PORTION_COLUMN))
        log.send_portions(
            sorted_df.select("topic", key, value, portion_headers, PORTION_COLUMN),
            label,
        )
    else:
        log.send(sorted_df.select("topic", key, value, build_headers(**headers)), label)

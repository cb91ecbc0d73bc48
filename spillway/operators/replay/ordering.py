"""Partition and order stored records for replay.

A replay reads a fixed number of files per micro-batch, oldest first. Each key's records are sorted by time only
within a micro-batch. The `round_no` column holds the 0-based micro-batch number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    lit,
    octet_length,
)

from spillway.functions.columns import floor_div
from spillway.operators.ordered import count_before, max_before, with_window_measures
from spillway.operators.replay import lines
from spillway.operators.skew import no_broadcast
from spillway.scratch import materialize
from spillway.sources.fallback_store import FILES_PER_BATCH

# Default number of parallel writer tasks for a replay.
DEFAULT_NUM_WRITERS = 20

LOG_KEY = ("topic", "msg_key")


def repartition_by_key(
    records: DataFrame, num_writers: int = DEFAULT_NUM_WRITERS, *salt_columns: str
) -> DataFrame:
    """Repartition so that records with the same key go to the same task. Supports streaming DataFrames.

    Splitting a key across writers would break its ordering, so pass a bounded number of records at a time:
    a micro-batch, or one wave from `with_waves`. Use `salt_columns` to distribute rows that need no ordering.
    """
    return records.repartition(num_writers, *LOG_KEY, *salt_columns)


def sort_by_key_and_time(records: DataFrame) -> DataFrame:
    """Sort each partition by key and ascending time, nulls first."""
    return records.sortWithinPartitions(*LOG_KEY, "time_ms")


def with_waves(records: DataFrame, max_records_per_key: int) -> DataFrame:
    """Add a 0-based `wave` that splits each key into time-ordered chunks of at most `max_records_per_key`."""
    ranked = with_window_measures(
        records, LOG_KEY, ["time_ms", *lines.STORE_ORDER], wave=count_before()
    )
    return ranked.withColumn("wave", floor_div(col("wave"), max_records_per_key))


def assign_micro_batches(
    files: DataFrame, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return the stored records with the number of the micro-batch that would replay them."""
    ranked_files = with_window_measures(
        files.select(*lines.FILE_ORDER), [], lines.FILE_ORDER, ahead=count_before()
    )
    schedule = ranked_files.select(
        "file_path", floor_div(col("ahead"), files_per_batch).alias("round_no")
    )
    return lines.filter_valid_records(lines.decode_files(files)).join(
        no_broadcast(schedule), "file_path"
    )


def with_send_rank(batched_records: DataFrame) -> DataFrame:
    """Compute `send_rank` by time within each key and micro-batch. The per-batch file limit bounds the window."""
    rank = F.rank().over(
        Window.partitionBy("round_no", *LOG_KEY).orderBy(asc_nulls_first("time_ms"))
    )
    columns = "file_path", "line_no", "topic", "round_no", "msg_key", "time_ms"
    return batched_records.select(*columns, rank.cast("bigint").alias("send_rank"))


def count_cross_batch_inversions(batched_records: DataFrame) -> DataFrame:
    """Count out-of-order records per key and report their maximum lag.

    A record is out of order if an earlier micro-batch contains a later click for the same key.
    """
    event_times = materialize(
        batched_records.select(*LOG_KEY, "round_no", "time_ms").dropna()
    )
    batch_max = materialize(
        event_times.groupBy(*LOG_KEY, "round_no").agg(F.max("time_ms").alias("peak"))
    )
    prior_max = with_window_measures(
        batch_max, LOG_KEY, ["round_no"], already_sent=max_before(col("peak"))
    )
    lag_ms = col("already_sent") - col("time_ms")
    return (
        event_times.join(no_broadcast(prior_max), [*LOG_KEY, "round_no"])
        .groupBy(*LOG_KEY)
        .agg(
            count("*").alias("record_count"),
            countDistinct("round_no").alias("round_count"),
            count_if(lag_ms > 0).alias("inverted_count"),
            greatest(F.max(lag_ms), lit(0)).alias("max_behind_ms"),
        )
    )


def compute_batch_load(batched_records: DataFrame) -> DataFrame:
    """Compute record, byte and key counts per micro-batch.

    Also report the record count of the largest key, since a single writer must send all its records.
    """
    key_totals = batched_records.groupBy("round_no", *LOG_KEY).agg(
        count("*").alias("records"), F.sum(octet_length("msg_value")).alias("bytes")
    )
    return key_totals.groupBy("round_no").agg(
        F.sum("records").alias("record_count"),
        coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
        count("*").alias("key_count"),
        F.max("records").alias("largest_key_records"),
    )

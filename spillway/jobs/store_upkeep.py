"""Fallback store maintenance: compaction, and replay after checkpoint loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    octet_length,
    struct,
    substring_index,
    when,
)

from spillway.functions.times import utc_date
from spillway.operators.replay import backlog, lines, ordering
from spillway.scratch import materialize, materialized
from spillway.sources.fallback_store import FallbackStore
from spillway.sources.keyed_log import KeyedLog
from spillway.sources.outputs import Quarantine, new_write_label, write_concurrently
from spillway.streaming.replay import send_in_key_order

# Maximum number of records per key that a writer sends in a single wave.
RECORDS_PER_KEY_AND_WAVE = 1_000_000

_STORE_DAY = ("topic", "store_date")


def compact(
    files: DataFrame,
    target: FallbackStore,
    quarantine: Quarantine,
    label: str = "compaction",
) -> DataFrame:
    """Compact `files` into the new store `target` and return a summary of the target per topic and day.

    Writes one file per topic and day, or several if the data is too large for one task. The source is not modified.
    A rerun only resumes an interrupted run, so it fails if the source has changed in the meantime.
    """
    decoded = lines.decode_files(files).drop("message_id", "time_ms", "link")
    with materialized(
        decoded.withColumn("store_date", utc_date("written_at"))
    ) as source_lines:
        records = lines.filter_valid_records(source_lines).select(
            *_STORE_DAY, col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        daily_counts = source_lines.groupBy(*_STORE_DAY).agg(
            count_if(col("line_no") == 1).alias("source_files"),
            count_if(col("kind") == "broken").alias("broken_lines"),
            count_if(col("kind") == "record").alias("source_records"),
        )
        source_counts, *_ = write_concurrently(
            files.sparkSession,
            lambda: materialize(daily_counts),
            lambda: target.append_grouped(
                records.hint("rebalance", *_STORE_DAY), label, "store_date"
            ),
            lambda: quarantine.append(
                lines.filter_malformed_lines(source_lines).drop("store_date"), label
            ),
        )
    report = source_counts.join(_summarize_by_day(target), list(_STORE_DAY), "full")
    count_columns = [
        "source_records",
        "record_count",
        "key_count",
        "value_bytes",
        "output_files",
    ]
    report = materialize(report.fillna(0, count_columns))
    if not report.filter("record_count != source_records").isEmpty():
        raise RuntimeError(
            "The target does not hold exactly the source's records; compact into a new folder"
        )
    return report.drop("source_records")


def _summarize_by_day(store: FallbackStore) -> DataFrame:
    topic_relative_path = substring_index("file_path", "/", -2)
    store_date = substring_index(topic_relative_path, "_", 1).try_cast("date")
    return (
        lines.filter_valid_records(lines.decode(store.read_lines()))
        .groupBy("topic", store_date.alias("store_date"))
        .agg(
            count("*").alias("record_count"),
            countDistinct("msg_key").alias("key_count"),
            F.sum(octet_length("msg_value")).alias("value_bytes"),
            F.min("time_ms").alias("min_time_ms"),
            F.max("time_ms").alias("max_time_ms"),
            countDistinct("file_path").alias("output_files"),
        )
    )


def replay_missing(
    files: DataFrame,
    log_records: DataFrame,
    log: KeyedLog,
    quarantine: Quarantine,
    num_writers: int = ordering.DEFAULT_NUM_WRITERS,
    wave_size_per_key: int = RECORDS_PER_KEY_AND_WAVE,
) -> DataFrame:
    """Deduplicate, send and return the stored clicks that are missing from `log_records`.

    Records without an id cannot be matched, so they are quarantined along with malformed lines. Hot keys with
    more than `wave_size_per_key` records are sent in sequential waves to limit task size and preserve time order.
    """
    label = new_write_label()
    with materialized(lines.decode_files(files).drop("link")) as decoded:
        invalid_lines = decoded.filter(
            (col("kind") != "blank") & col("message_id").isNull()
        )
        reason = when(col("kind") == "broken", "broken").otherwise("no_id")
        quarantine.append(
            invalid_lines.withColumn("reason", reason).drop(
                "kind", "message_id", "time_ms"
            ),
            label,
        )
        missing = materialize(
            backlog.find_missing_records(
                lines.filter_valid_records(decoded), log_records
            )
        )

    key = struct(*ordering.LOG_KEY)
    hot_keys = materialize(
        missing.groupBy(key.alias("busy"))
        .count()
        .filter(col("count") > wave_size_per_key)
    )
    regular_df, hot_df = (
        missing.join(hot_keys, key == col("busy"), how)
        for how in ("left_anti", "left_semi")
    )
    send_in_key_order(ordering.repartition_by_key(regular_df, num_writers), log, label)
    if not hot_keys.isEmpty():
        _send_in_waves(
            ordering.with_waves(hot_df, wave_size_per_key), log, num_writers, label
        )
    return missing


def _send_in_waves(
    records: DataFrame, log: KeyedLog, num_writers: int, label: str
) -> None:
    with materialized(records, partition_by=["wave"]) as waves:
        (last_wave,) = waves.agg(F.max("wave")).first()
        for wave in range(last_wave + 1):
            send_in_key_order(
                ordering.repartition_by_key(
                    waves.filter(col("wave") == wave), num_writers
                ),
                log,
                f"{label}-{wave}",
            )

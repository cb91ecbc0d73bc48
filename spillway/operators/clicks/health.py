"""Log health checks: offset gaps, out-of-order events, lateness, ID collisions, volume and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    min_by,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from spillway.functions.columns import floor_div
from spillway.functions.times import to_micros, utc_date
from spillway.operators.clicks.records import deduplicate_clicks, filter_clicks_with_id
from spillway.operators.ordered import max_before, previous_row, with_window_measures
from spillway.schemas import CLICK_KEY, POSITION_COLUMNS
from spillway.scratch import materialize

# A click's lateness band is the number of thresholds its delay reaches. Band 0 means the client clock is ahead.
LATENESS_THRESHOLDS = (
    timedelta(0),
    timedelta(minutes=1),
    timedelta(minutes=10),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
)

_OFFSETS_PER_BLOCK = 10_000

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14

# The frequent-items sketch's error is at most 3.5 / _MAX_TRACKED_KEYS of a group's record count.
_MAX_TRACKED_KEYS = 6_000


def find_offset_gaps(records: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Return the ranges of missing offsets between adjacent records in each partition.

    Each block of offsets is first reduced to contiguous runs, so only the runs need sorting across the partition.
    """
    blocks = records.withColumn(
        "block", floor_div(col("log_offset"), _OFFSETS_PER_BLOCK)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns, "block").orderBy("log_offset")
    )
    runs = (
        blocks.withColumn("run", col("log_offset") - row_number)
        .groupBy(*partition_columns, "block", "run")
        .agg(
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            min_by("log_time", "log_offset").alias("first_time"),
            max_by("log_time", "log_offset").alias("last_time"),
        )
    )
    adjacent_runs = with_window_measures(
        materialize(runs),
        partition_columns,
        ["first"],
        lower=previous_row("last", "last_time"),
    )
    missing_count = col("first") - col("lower.last") - 1
    return adjacent_runs.filter(missing_count > 0).select(
        *partition_columns,
        (col("lower.last") + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        col("lower.last_time").alias("time_before"),
        col("first_time").alias("time_after"),
    )


def audit_click_order(clicks: DataFrame) -> DataFrame:
    """Return the number of out-of-order records and their maximum event-time lag per partition and key."""
    group_columns = ["topic", "log_partition", "msg_key"]
    timestamped_clicks = clicks.select(
        "topic", *POSITION_COLUMNS, col("event_key").alias("msg_key"), "time_ms"
    ).dropna()
    with_max_time = with_window_measures(
        materialize(timestamped_clicks),
        group_columns,
        ["log_offset"],
        latest=max_before(col("time_ms")),
    )
    lag_ms = col("latest") - col("time_ms")
    return with_max_time.groupBy(*group_columns).agg(
        count("*").alias("record_count"),
        count_if(lag_ms > 0).alias("out_of_order_count"),
        greatest(F.max(lag_ms), lit(0)).alias("max_behind_ms"),
    )


def compute_lateness_histogram(clicks: DataFrame) -> DataFrame:
    """Count clicks per topic and `LATENESS_THRESHOLDS` band, based on each click's first arrival in the log."""
    delay_us = unix_micros("log_time") - col("time_ms") * 1_000
    band = sum(
        (delay_us >= to_micros(threshold)).cast("int")
        for threshold in LATENESS_THRESHOLDS
    )
    timestamped_clicks = deduplicate_clicks(clicks).filter(col("time_ms").isNotNull())
    histogram = timestamped_clicks.groupBy("topic", band.alias("band")).agg(
        count("*").alias("click_count")
    )
    topic_window = Window.partitionBy("topic")
    cumulative_share = F.sum("click_count").over(topic_window.orderBy("band")) / F.sum(
        "click_count"
    ).over(topic_window)
    return histogram.withColumn("cumulative_share", cumulative_share)


def find_id_collisions(clicks: DataFrame) -> DataFrame:
    """Return IDs shared by clicks that differ in key, link or time. Deduplication keeps only one click per ID."""
    versions = (
        filter_clicks_with_id(clicks)
        .groupBy(*CLICK_KEY, "msg_key", "link", "time_ms")
        .agg(
            count("*").alias("records"),
            F.min("log_time").alias("first_at"),
            F.max("log_time").alias("last_at"),
        )
    )
    id_stats = versions.groupBy(*CLICK_KEY).agg(
        count("*").alias("click_count"),
        F.sum("records").alias("record_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return id_stats.filter(col("click_count") > 1)


def estimate_distinct_counts(clicks: DataFrame) -> DataFrame:
    """Estimate distinct IDs and keys per topic and day, plus distinct keys over the trailing seven days.

    The log is read once and only HyperLogLog sketches are shuffled. Weekly counts union the daily sketches.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty values, which the sketch would otherwise ignore, are counted.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        )

    daily_sketches = clicks.groupBy(
        "topic", utc_date("log_time").alias("log_date")
    ).agg(
        count("*").alias("record_count"),
        build_sketch("message_id").alias("ids"),
        build_sketch("msg_key").alias("keys"),
    )
    week_window = (
        Window.partitionBy("topic").orderBy(unix_date("log_date")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "topic",
        "log_date",
        "record_count",
        hll_sketch_estimate("ids").alias("distinct_ids"),
        hll_sketch_estimate("keys").alias("distinct_keys"),
        hll_sketch_estimate(hll_union_agg("keys", True).over(week_window)).alias(
            "distinct_keys_7d"
        ),
    )


def find_hot_keys(
    records: DataFrame, group_columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the string keys (`msg_key`) that account for at least `min_share` of their group's keyed records.

    Uses a single-pass frequent-items sketch, so the long tail of keys is never shuffled. There are no false
    negatives, but keys below the threshold by no more than the sketch's error may be included.
    """
    max_error = 3.5 / _MAX_TRACKED_KEYS
    if min_share <= 2 * max_error:
        raise ValueError(
            f"Shares of {2 * max_error:.2%} or less are beyond the sketch's precision"
        )
    max_hot_keys = int(1 / (min_share - max_error)) + 1
    top_keys = (
        records.filter(col("msg_key").isNotNull())
        .groupBy(*group_columns)
        .agg(
            count("*").alias("total_records"),
            expr(f"approx_top_k(msg_key, {max_hot_keys}, {_MAX_TRACKED_KEYS})").alias(
                "frequent"
            ),
        )
    )
    candidates = top_keys.select(*group_columns, "total_records", inline("frequent"))
    return candidates.filter(
        col("count") >= (min_share - max_error / 2) * col("total_records")
    ).select(
        *group_columns,
        col("item").alias("msg_key"),
        "total_records",
        col("count").alias("estimated_records"),
    )

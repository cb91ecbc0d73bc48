"""Analyze the broker's delivery reports for errors, latency, duplicate deliveries and unmatched reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    when,
    window,
)

from spillway.functions.times import micros_between, utc_date
from spillway.operators.ingest import batches
from spillway.operators.ingest.settlement import MESSAGE_KEY, is_late, is_on_time
from spillway.operators.quantiles import quantile_columns
from spillway.operators.skew import salted_join, no_broadcast
from spillway.schemas import CLICK_KEY, POSITION_COLUMNS
from spillway.scratch import materialize


def with_delay(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate reports and add `delay_us` and the matching request's `received_at` and `request_topic`.

    All three are null if the request is unknown.
    """
    request_lookup = requests.select(
        "request_id", "received_at", col("topic").alias("request_topic")
    ).distinct()
    joined = salted_join(
        reports.distinct(),
        no_broadcast(request_lookup),
        ["request_id"],
        "left",
        sample_from=reports,
    )
    return joined.withColumn("delay_us", micros_between("received_at", "reported_at"))


def summarize_errors(reports: DataFrame) -> DataFrame:
    """Count distinct reports per day, topic and error text (null for successes), with their daily share per topic."""
    counts_by_error = (
        reports.distinct()
        .groupBy(utc_date("reported_at").alias("report_date"), "topic", "error_text")
        .agg(
            count("*").alias("report_count"),
            countDistinct("request_id").alias("request_count"),
            F.min("reported_at").alias("first_at"),
            F.max("reported_at").alias("last_at"),
        )
    )
    daily_window = Window.partitionBy("report_date", "topic")
    return counts_by_error.withColumn(
        "share", col("report_count") / F.sum("report_count").over(daily_window)
    )


def error_rates(
    distinct_reports: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Compute the error rate per topic over sliding windows of report time. Supports batch and streaming input."""
    windows = distinct_reports.groupBy(
        "topic", window("reported_at", window_duration, slide_duration)
    )
    return windows.agg(
        count("*").alias("report_count"), count("error_text").alias("error_count")
    ).select(
        "topic",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "report_count",
        "error_count",
        (col("error_count") / col("report_count")).alias("error_rate"),
    )


def compute_ack_latency(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute request-to-success latency quantiles and the number of late successes per day and topic."""
    successes = with_delay(reports.filter(col("error_text").isNull()), requests)
    return (
        successes.filter(col("received_at").isNotNull())
        .groupBy(
            utc_date("received_at").alias("request_date"),
            col("request_topic").alias("topic"),
        )
        .agg(
            count("*").alias("report_count"),
            count_if(is_late(col("delay_us"))).alias("late_count"),
            F.max("delay_us").alias("max_us"),
            *quantile_columns("delay_us", "us"),
        )
    )


def duplicate_deliveries(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Find clicks written to more than one log position, with the likely `cause`.

    The cause is `same_batch` if the duplicates came from a single request, `late_ack` if a success arrived
    after the caller had been told to retry, and `resent` otherwise.
    """
    delivered = reports.filter(col("error_text").isNull()).dropna(
        subset=["message_id", *POSITION_COLUMNS]
    )
    # Duplicates are rare, so filter to them before the more expensive distinct counts. Both sides of the semi
    # join are read directly from files, so adaptive execution can split partitions skewed by identical reports.
    position_differs = [F.min(name) < F.max(name) for name in POSITION_COLUMNS]
    clicks = delivered.groupBy(*CLICK_KEY).agg(
        greatest(*position_differs).alias("repeated")
    )
    duplicate_keys = materialize(clicks.filter("repeated").select(*CLICK_KEY))
    duplicate_deliveries = materialize(
        salted_join(delivered, duplicate_keys, CLICK_KEY, "left_semi")
    )

    request_count = countDistinct("request_id")
    cause = (
        when(request_count == 1, "same_batch")
        .when(bool_or(is_late(col("delay_us"))), "late_ack")
        .otherwise("resent")
    )
    return (
        with_delay(duplicate_deliveries, requests)
        .groupBy(*CLICK_KEY)
        .agg(
            countDistinct(*POSITION_COLUMNS).alias("copies"),
            request_count.alias("request_count"),
            F.min("reported_at").alias("first_at"),
            F.max("reported_at").alias("last_at"),
            cause.alias("cause"),
        )
    )


def find_unmatched_reports(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Find distinct reports with no sent message, and successes outside the ack window, with `reason` and delay."""
    sent = no_broadcast(
        batches.explode_attempted_ids(requests).withColumnRenamed(
            "received_at", "sent_at"
        )
    )
    joined = salted_join(
        reports.distinct(), sent, MESSAGE_KEY, "left", sample_from=reports
    )
    outside_ack_window = col("error_text").isNull() & ~is_on_time(
        micros_between("sent_at", "reported_at")
    )
    unmatched = materialize(joined.filter(col("sent_at").isNull() | outside_ack_window))
    reason = (
        when(col("received_at").isNull(), "unknown_request")
        .when(col("message_id").isNull(), "no_id")
        .when(col("sent_at").isNull(), "not_sent")
        .otherwise("untimely")
    )
    return with_delay(unmatched, requests).select(
        *reports.columns, reason.alias("reason"), "delay_us"
    )

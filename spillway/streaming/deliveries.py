"""Streaming delivery monitoring: error rates and unacknowledged messages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spillway.functions.columns import all_not_null
from spillway.functions.times import micros_between, periods_between, add_duration
from spillway.operators.ingest import batches
from spillway.operators.ingest.reports import error_rates
from spillway.operators.ingest.settlement import ACK_TIMEOUT, MESSAGE_KEY, is_on_time
from spillway.operators.skew import first_per_key, salted_join, no_broadcast
from spillway.schemas import SENDER_KEY, TABLE_SCHEMAS
from spillway.scratch import materialized
from spillway.sources.upsert_table import UpsertTable
from spillway.streaming.dedupe import drop_copies
from spillway.streaming.runs import MicroBatch, StreamRun

_JOURNAL_BLOCK = timedelta(hours=1)


def error_rate_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of report counts, error counts and error rates per topic and window."""
    schema = (
        "topic string, window_start timestamp, window_end timestamp, report_count bigint, error_count bigint, "
        "error_rate double"
    )
    return UpsertTable(spark, path, schema, ["topic", "window_start"])


def maintain_error_rates(
    reports_df: DataFrame,
    table: UpsertTable,
    run: StreamRun,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> StreamingQuery:
    """Upsert the sliding windows changed by each micro-batch. Late reports update the windows they belong to."""
    rates_df = error_rates(
        drop_copies(reports_df, forget_after=run.forget_after),
        window_duration,
        slide_duration,
    )
    return run.each_batch(
        rates_df,
        lambda batch: table.upsert(batch.rows, batch.label),
        "update",
        large_state=True,
        keeps=[table],
    )


def unacknowledged_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of messages to retry, with keys and payloads. Each may still be acked until its `deadline`."""
    schema = (
        "request_id bigint, message_id string, topic string, event_key string, deadline timestamp, "
        "reason string, error_text string, payload string"
    )
    return UpsertTable(spark, path, schema, MESSAGE_KEY)


def journal_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the journal of distinct requests and reports, each with the micro-batch that first read it.

    A stream-stream join would either drop late rows at the watermark or keep unbounded state on the executors.
    The journal is partitioned by the hour of `happened_at`, and `recall` reads only a few partitions.
    """
    schema = (
        f"{TABLE_SCHEMAS['ingest_requests']}, message_id string, reported_at timestamp, error_text string, "
        "happened_at timestamp, batch_no bigint"
    )
    table = UpsertTable(
        spark,
        path,
        schema,
        [*MESSAGE_KEY, "reported_at", "error_text"],
        precedence=["batch_no"],
    )
    return table.filed_by(periods_between("happened_at", "happened_at", _JOURNAL_BLOCK))


def union_requests_and_reports(
    requests_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Union the request and report streams into the input for `recall`."""
    valid_reports_df = reports_df.filter(isnotnull("message_id")).select(
        *MESSAGE_KEY, "reported_at", "error_text"
    )
    events_df = requests_df.unionByName(valid_reports_df, allowMissingColumns=True)
    return events_df.withColumn("happened_at", coalesce("received_at", "reported_at"))


@contextmanager
def recall(
    batch: MicroBatch, journal: UpsertTable
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Upsert a micro-batch into `journal` and yield the affected requests with all their on-time reports.

    `is_new` is true only in the micro-batch that first read the request, including retries of that batch. A report
    appears twice if an earlier micro-batch also read it.
    """
    journal.upsert(
        batch.rows.distinct().withColumn("batch_no", lit(batch.number)), batch.label
    )
    batch_df = journal.written_by(batch.label)
    hours_df = batch_df.select(
        periods_between(
            "happened_at", "happened_at", _JOURNAL_BLOCK, ACK_TIMEOUT
        ).alias("hours")
    )
    is_new = col("batch_no") == batch.number
    with materialized(
        journal.in_blocks(
            hours_df, batch_df.select("request_id").distinct(), before=batch.label
        )
    ) as history_df:
        if history_df.isEmpty():
            events_df = batch_df
            requests_df = batches.deduplicate_requests(_filter_requests(batch_df))
        else:
            events_df = batch_df.unionByName(history_df)
            requests_df = first_per_key(
                _filter_requests(events_df), ["request_id"], ["batch_no"]
            )
            requests_df = requests_df.join(
                _find_affected_requests(history_df, batch_df), "request_id", "left"
            ).filter(is_new | col("touched"))
        yield requests_df.select(
            *batches.RAW_COLUMNS, is_new.alias("is_new")
        ), _filter_reports(events_df)


def _filter_requests(events_df: DataFrame) -> DataFrame:
    return events_df.filter(all_not_null("request_id", "received_at"))


def _filter_reports(events_df: DataFrame) -> DataFrame:
    return events_df.filter(all_not_null("request_id", "reported_at")).select(
        *MESSAGE_KEY, "reported_at", "error_text"
    )


def _find_affected_requests(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the ids of earlier requests with an incoming event inside their ack window, flagged as `touched`."""
    # A request's on-time reports are only guaranteed to be fully loaded if an incoming event is in its ack window.
    event_times_df = batch_df.select("request_id", "happened_at").distinct()
    request_times_df = _filter_requests(history_df).select("request_id", "received_at")
    joined_df = salted_join(
        event_times_df, request_times_df, ["request_id"], sample_from=batch_df
    )
    on_time_df = joined_df.filter(
        is_on_time(micros_between("received_at", "happened_at"))
    )
    return on_time_df.select("request_id").distinct().withColumn("touched", lit(True))


def track_unacknowledged(
    requests_df: DataFrame,
    reports_df: DataFrame,
    table: UpsertTable,
    journal: UpsertTable,
    run: StreamRun,
) -> StreamingQuery:
    """Track unacknowledged messages by matching requests to reports, regardless of arrival order or delay.

    Each micro-batch reconciles the affected requests using `journal`. A message is deleted from `table` when its
    ack is read.
    """

    def process_batch(batch: MicroBatch) -> None:
        with recall(batch, journal) as (affected_df, related_reports_df):
            statuses_df = _resolve_delivery_statuses(affected_df, related_reports_df)
            table.upsert(
                statuses_df.filter(~(col("acked") & col("is_new"))),
                batch.label,
                remove=col("acked"),
            )

    return run.each_batch(
        union_requests_and_reports(requests_df, reports_df),
        process_batch,
        keeps=[table, journal],
    )


def _resolve_delivery_statuses(
    requests_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Return one status per sent message id, preferring an ack, then the earliest error, then a timeout."""
    attempted_df = batches.parse_requests(requests_df).filter(
        batches.has_status("attempted")
    )
    sent_df = attempted_df.select(
        "request_id",
        *SENDER_KEY,
        "received_at",
        "is_new",
        inline(batches.last_message_per_id()),
    )
    reported_df = salted_join(reports_df, no_broadcast(sent_df), MESSAGE_KEY)
    reported_df = reported_df.filter(
        is_on_time(micros_between("received_at", "reported_at"))
    )

    is_acked = col("reported_at").isNotNull() & col("error_text").isNull()
    candidates_df = reported_df.unionByName(
        sent_df, allowMissingColumns=True
    ).withColumns(
        {
            "acked": is_acked,
            "deadline": add_duration("received_at", ACK_TIMEOUT),
            "reason": when(col("error_text").isNull(), "timeout").otherwise("error"),
            "payload": when(~is_acked, col("payload")),
        }
    )
    priority_order = desc("acked"), asc_nulls_last("reported_at"), asc("error_text")
    return first_per_key(candidates_df, MESSAGE_KEY, priority_order)

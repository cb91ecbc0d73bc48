"""Parse and validate the message batches in the request log.

A request's `status` describes how the gateway handles it:

``rejected``
    The body is not a JSON array, or a message that requires delivery tracking has no id.
``bypassed``
    The endpoint has a fallback store and the broker is known to be down, so the batch is stored directly.
``attempted``
    Its messages are sent to the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    concat,
    exists,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from spillway.functions import strict_json
from spillway.functions.columns import bind, with_column_once
from spillway.functions.payloads import read_batch
from spillway.operators.skew import first_per_key
from spillway.schemas import SENDER_KEY
from spillway.sources.keyed_log import build_headers

# The endpoint backed by a fallback store.
FALLBACK_ENDPOINT = "fallback"

REQUEST_COLUMNS = ("request_id", "received_at", "endpoint", *SENDER_KEY)
RAW_COLUMNS = (*REQUEST_COLUMNS, "broker_reachable", "body")


def has_fallback_store() -> Column:
    """Return whether a request's endpoint has a fallback store."""
    return col("endpoint") == FALLBACK_ENDPOINT


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate the request log by `request_id`. Rows that share an id are copies of the same request."""
    return first_per_key(requests, ["request_id"], ["received_at"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add each request's `messages` array, `message_count` and `status`. Supports streaming DataFrames."""
    messages = col("messages")
    status = (
        when(messages.isNull(), "rejected")
        .when(has_fallback_store() & ~col("broker_reachable"), "bypassed")
        .when(
            exists(messages, lambda message: message["click"]["message_id"].isNull()),
            "rejected",
        )
        .otherwise("attempted")
    )
    parsed = with_column_once(requests, "messages", read_batch(col("body")))
    return parsed.withColumns(
        {"message_count": array_size(messages).cast("bigint"), "status": status}
    )


def parse_distinct_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and parse a request log."""
    return parse_requests(deduplicate_requests(requests))


def has_status(*statuses: str) -> Column:
    """Return whether a parsed request has one of the given statuses."""
    return col("status").isin(*statuses)


def distinct_ids() -> Column:
    """Return the distinct message ids of a parsed request, in order of first appearance."""
    return array_distinct(array_compact("messages.click.message_id"))


def last_message_per_id(except_ids: Column | None = None) -> Column:
    """Return the last message per id in an attempted request, as an array of `(message_id, pos, payload)`.

    Deduplicates by sorting, because pairwise comparison would be quadratic in the batch size.
    """

    def message_struct(message_id: Column, pos: Column, payload: Column) -> Column:
        return struct(
            message_id.alias("message_id"), pos.alias("pos"), payload.alias("payload")
        )

    def keep_last_per_id(sorted_messages: Column) -> Column:
        return F.filter(
            sorted_messages,
            lambda msg, i: ~msg["message_id"].eqNullSafe(
                get(sorted_messages, i + 1)["message_id"]
            ),
        )

    messages = transform(
        "messages",
        lambda msg: message_struct(
            msg["click"]["message_id"], msg["pos"], msg["payload"]
        ),
    )
    if except_ids is None:
        return bind(sort_array(messages), keep_last_per_id)
    # A tombstone positioned past the end of the batch supersedes every message with the same id.
    tombstones = transform(
        except_ids,
        lambda message_id: message_struct(message_id, size("messages"), lit(None)),
    )
    deduplicated = bind(sort_array(concat(messages, tombstones)), keep_last_per_id)
    return F.filter(deduplicated, lambda msg: msg["payload"].isNotNull())


def explode_attempted_ids(requests: DataFrame) -> DataFrame:
    """Return one row per attempted request and distinct `message_id`, with the request's `received_at`."""
    attempted = parse_distinct_requests(requests).filter(has_status("attempted"))
    return attempted.select(
        "request_id", "received_at", explode(distinct_ids()).alias("message_id")
    )


def explode_messages(batches: DataFrame) -> DataFrame:
    """Return one row per message with its request's columns, `pos`, `form`, `payload` and the click's fields."""
    exploded = batches.select("*", inline("messages"))
    return exploded.select("*", "click.*").drop("body", "messages", "click")


def validation_errors() -> Column:
    """Return a parsed request's validation errors as an array of `(pos, reason, fatal)`.

    Body-level errors have position -1. An error is fatal if it causes the request to be rejected.
    """

    def error_struct(pos: Column, reason: Column, fatal: Column) -> Column:
        return struct(pos.alias("pos"), reason.alias("reason"), fatal.alias("fatal"))

    def validate_message(message: Column) -> Column:
        click = message["click"]
        reason = (
            when(click.isNull(), "not_object")
            .when(click["message_id"].isNull(), "no_id")
            .when(click["time_ms"].isNull(), "bad_time")
            .when(click["link"].isNull(), "no_link")
        )
        return error_struct(
            message["pos"],
            reason,
            click["message_id"].isNull() & has_status("rejected"),
        )

    body_reason = (
        when(col("body").isNull(), "no_body")
        .when(strict_json.is_valid(col("body")), "not_array")
        .otherwise("invalid_json")
    )
    body_errors = array(error_struct(lit(-1), body_reason, lit(True)))
    message_errors = F.filter(
        transform("messages", validate_message),
        lambda error: error["reason"].isNotNull(),
    )
    return when(col("messages").isNull(), body_errors).otherwise(message_errors)


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per validation error in the requests' `faults` column."""
    errors = validated.select("request_id", *SENDER_KEY, inline("faults"))
    return errors.select("request_id", "pos", *SENDER_KEY, "reason", "fatal")


def rejection_struct() -> Column:
    """Return a parsed request's quarantine record as a struct, or null if the request was not rejected."""
    return when(
        has_status("rejected"),
        struct(*RAW_COLUMNS, validation_errors().alias("faults")),
    )


def extract_rejections(df: DataFrame) -> DataFrame:
    """Extract the quarantine records from the `rejection` column."""
    return df.filter(col("rejection").isNotNull()).select("rejection.*")


def to_records(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert messages to `topic`, `key` and `value` records for a log or the fallback store."""
    return messages.select(
        "topic",
        col("event_key").alias("key"),
        col("payload").alias("value"),
        *extra_columns,
    )


def origin(**extra_headers: Column) -> Column:
    """Build headers that let a consumer restore the order in which a key's messages reached the gateway."""
    position_headers = {name: col(name) for name in ("request_id", "pos")}
    return build_headers(
        received_at=unix_micros("received_at"), **position_headers, **extra_headers
    )

"""Reconcile sent messages with the broker's delivery reports and determine each request's outcome.

An *ack* is a success report that arrives within the gateway's ack timeout. It covers every message with its id
in that request. The other distinct ids of an attempted request have *failed*. A request's `outcome` is:

``rejected``
    Nothing was sent or stored.
``delivered``
    No id failed.
``stored``
    The whole batch was written to the fallback store, and the caller receives a success response.
``returned``
    The failed ids are returned to the caller to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spillway.functions.columns import with_column_once
from spillway.functions.times import to_micros, micros_between
from spillway.operators.ingest import batches
from spillway.operators.ingest.batches import has_status
from spillway.operators.skew import find_skewed_keys, salted_join, no_broadcast
from spillway.schemas import SENDER_KEY
from spillway.scratch import materialize

# How long the gateway waits for the broker's reports before responding to a request.
ACK_TIMEOUT = timedelta(seconds=20)

MESSAGE_KEY = ("request_id", "message_id")

# Predicates for storing an attempted request with failed ids instead of returning it, strictest first.
# `all_messages` counts duplicates, so a fully failed batch that contains a duplicate id is returned.
STORE_POLICIES: dict[str, Callable[[], Column]] = {
    "never": lambda: lit(False),
    "all_messages": lambda: col("failed_count") == col("message_count"),
    "all_ids": lambda: col("failed_count") == col("id_count"),
    "any_id": lambda: lit(True),
}
DEFAULT_POLICY = "all_messages"


def is_on_time(delay_us: Column) -> Column:
    """Return whether a report's delay is between zero and the ack timeout, inclusive."""
    return delay_us.between(0, to_micros(ACK_TIMEOUT))


def is_late(delay_us: Column) -> Column:
    """Return whether a report's delay exceeds the ack timeout."""
    return delay_us > to_micros(ACK_TIMEOUT)


def has_outcome(*outcomes: str) -> Column:
    """Return whether a reconciled request has one of the given outcomes."""
    return col("outcome").isin(*outcomes)


def reconcile_requests(
    requests: DataFrame, reports: DataFrame, policy: str = DEFAULT_POLICY
) -> DataFrame:
    """Return one parsed row per distinct request, with its delivery outcome.

    Extends the columns of `batches.parse_requests` with `acks` as `(message_id, reported_at)`, `failed_ids` in
    order of first appearance, `id_count`, `failed_count` and `outcome`. Each table is shuffled once, by
    request, and bodies are parsed after the shuffle.
    """

    def is_within_timeout(success: Column) -> Column:
        return is_on_time(micros_between("received_at", success["reported_at"]))

    joined = batches.deduplicate_requests(requests).join(
        no_broadcast(_collect_successes(requests, reports)), "request_id", "left"
    )
    acks = F.filter(coalesce("successes", array()), is_within_timeout)
    parsed = batches.parse_requests(joined.withColumn("acks", acks).drop("successes"))
    unacked_ids = array_except(batches.distinct_ids(), "acks.message_id")
    return (
        with_column_once(
            parsed,
            "failed_ids",
            when(has_status("attempted"), unacked_ids).otherwise(array()),
        )
        .withColumn("failed_count", size("failed_ids").cast("bigint"))
        .withColumn("id_count", array_size(batches.distinct_ids()).cast("bigint"))
        .withColumn("outcome", _outcome(policy))
    )


def _collect_successes(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Collect a `successes` array per request that contains at least the first ack of each sent id.

    A request normally has about as many reports as messages. Skewed requests with too many reports to collect
    are first reduced to one report per sent id, so the array is bounded by the size of the request body.
    """
    successes = (
        reports.filter(col("error_text").isNull())
        .select(*MESSAGE_KEY, "reported_at")
        .dropna()
    )
    skewed_keys = find_skewed_keys(successes, ["request_id"])
    if not skewed_keys.isEmpty():
        skewed_keys = materialize(skewed_keys)
        acks = _get_first_acks(
            *(
                df.join(skewed_keys, "request_id", "left_semi")
                for df in (requests, successes)
            )
        )
        successes = successes.join(skewed_keys, "request_id", "left_anti").unionByName(
            acks
        )
    return successes.groupBy("request_id").agg(
        collect_list(struct("message_id", "reported_at")).alias("successes")
    )


def _get_first_acks(requests: DataFrame, successes: DataFrame) -> DataFrame:
    matched = salted_join(
        successes.distinct(),
        batches.explode_attempted_ids(requests),
        MESSAGE_KEY,
        sample_from=successes,
    )
    acks = matched.filter(is_on_time(micros_between("received_at", "reported_at")))
    return acks.groupBy(*MESSAGE_KEY).agg(F.min("reported_at").alias("reported_at"))


def _outcome(policy: str) -> Column:
    return (
        when(has_status("rejected"), "rejected")
        .when(has_status("bypassed"), "stored")
        .when(col("failed_count") == 0, "delivered")
        .when(batches.has_fallback_store() & STORE_POLICIES[policy](), "stored")
        .otherwise("returned")
    )


def explode_sent_messages(reconciled: DataFrame) -> DataFrame:
    """Return one row per attempted request and distinct id, with its last message's `payload`, `link` and `time_ms`.

    `copies` and `first_pos` describe the id's occurrences in the batch; `delivered` and `acked_at` its delivery.
    """
    # Concatenate messages and acks instead of joining them, so the aggregation stays within the request's partition.
    messages = transform(
        "messages",
        lambda msg: _message_struct(msg["click"]["message_id"], msg, lit(None)),
    )
    acks = transform(
        "acks",
        lambda ack: _message_struct(ack["message_id"], lit(None), ack["reported_at"]),
    )
    request_columns = "request_id", *SENDER_KEY, "message_count"
    entries = reconciled.filter(has_status("attempted")).select(
        *request_columns, inline(concat(messages, acks))
    )
    return (
        entries.groupBy(*request_columns, "message_id")
        .agg(
            count("copy").alias("copies"),
            F.min("copy.pos").alias("first_pos"),
            max_by("copy.payload", "copy.pos").alias("payload"),
            max_by("copy.click.link", "copy.pos").alias("link"),
            max_by("copy.click.time_ms", "copy.pos").alias("time_ms"),
            F.min("acked_at").alias("acked_at"),
        )
        .filter(col("copies") > 0)
        .withColumn("delivered", col("acked_at").isNotNull())
    )


def _message_struct(message_id: Column, message: Column, acked_at: Column) -> Column:
    return struct(
        message_id.alias("message_id"),
        message.alias("copy"),
        acked_at.alias("acked_at"),
    )


def acked_messages() -> Column:
    """Return the last message per acked id of a reconciled request, as `(message_id, pos, payload)`."""
    return when(
        has_status("attempted"),
        batches.last_message_per_id(except_ids=col("failed_ids")),
    )


def prune_unreturned_details(reconciled: DataFrame) -> DataFrame:
    """Null out the `messages` and `acks` that `get_returned_messages` does not need, to shrink a shuffle or write."""
    return reconciled.withColumns(
        {
            name: when(has_outcome("returned"), col(name))
            for name in ("messages", "acks")
        }
    )


def get_returned_messages(reconciled: DataFrame) -> DataFrame:
    """Select the rows of `explode_sent_messages` that are returned to their callers to retry."""
    return explode_sent_messages(reconciled.filter(has_outcome("returned"))).filter(
        ~col("delivered")
    )


def answers(reconciled: DataFrame, *extra_columns: str) -> DataFrame:
    """Build each request's response, with a `success` flag and the keys and payloads to retry in `failed`.

    Responses are computed per row, so no shuffle is needed. `extra_columns` lists additional columns to keep.
    """
    is_returned = has_outcome("returned")
    return reconciled.select(
        "request_id",
        *SENDER_KEY,
        "outcome",
        has_outcome("delivered", "stored").alias("success"),
        when(~has_outcome("rejected"), col("message_count")).alias("total_count"),
        when(has_outcome("stored"), col("message_count"))
        .otherwise(0)
        .alias("stored_count"),
        when(is_returned, col("failed_ids")).otherwise(array()).alias("failed_ids"),
        when(is_returned, _retry_messages()).otherwise(array()).alias("failed"),
        *extra_columns,
    )


def _retry_messages() -> Column:
    """Return the `(key, payload)` of each failed id's last message, in the order of `failed_ids`.

    Ids and messages are sorted by id and zipped, because a lookup per id would be quadratic in the batch size.
    """
    indexed_ids = sort_array(
        transform(
            "failed_ids", lambda failed_id, i: struct(failed_id, i.alias("place"))
        )
    )
    failed_messages = batches.last_message_per_id(except_ids=col("acks.message_id"))

    def build_indexed_retry(indexed_id: Column, message: Column) -> Column:
        retry = struct(
            col("event_key").alias("key"), message["payload"].alias("payload")
        )
        return struct(indexed_id["place"].alias("place"), retry.alias("retry"))

    return sort_array(zip_with(indexed_ids, failed_messages, build_indexed_retry))[
        "retry"
    ]

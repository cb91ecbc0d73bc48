"""Build senders' next batches, group retried requests, and find lost clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, when

from spillway.functions.payloads import retry_element, text_element
from spillway.operators.graphs import connected_components
from spillway.operators.ingest import batches
from spillway.operators.ingest.settlement import (
    get_returned_messages,
    has_outcome,
    prune_unreturned_details,
)
from spillway.operators.ordered import count_all, count_before, with_window_measures
from spillway.operators.skew import first_per_key, salted_join, no_broadcast
from spillway.schemas import CLICK_KEY, SENDER_KEY
from spillway.scratch import materialize

# A browser posts once it has buffered this many clicks, or as soon as it has something to retry.
BUFFER_SIZE = 5

_CLICK_FIELDS = ("message_id", "link", "time_ms")


def build_next_batches(
    reconciled: DataFrame, buffered: DataFrame, buffer_size: int = BUFFER_SIZE
) -> DataFrame:
    """Return the elements of each batch that is ready to send, numbered by `pos`: retries first, then new clicks.

    Retries are the messages returned by the sender's latest accepted request; they keep their `payload`.
    """
    accepted = prune_unreturned_details(reconciled.filter(~has_outcome("rejected")))
    latest_requests = first_per_key(
        accepted, SENDER_KEY, [desc("received_at"), desc("request_id")]
    )
    retries = get_returned_messages(latest_requests).select(
        *SENDER_KEY, *_CLICK_FIELDS, "payload", "first_pos"
    )
    retries = retries.withColumn("is_new", lit(False))
    new_clicks = (
        buffered.select(*SENDER_KEY, *_CLICK_FIELDS)
        .distinct()
        .withColumn("is_new", lit(True))
    )

    elements = with_window_measures(
        materialize(retries.unionByName(new_clicks, allowMissingColumns=True)),
        SENDER_KEY,
        ["is_new", "first_pos", "time_ms", "message_id", "link"],
        pos=count_before(),
        retry_count=count_all(~col("is_new")),
        new_count=count_all(col("is_new")),
    )
    return elements.filter(
        (col("retry_count") > 0) | (col("new_count") >= buffer_size)
    ).select(
        *SENDER_KEY,
        col("pos").cast("int"),
        when(col("is_new"), "new").otherwise("retry").alias("origin"),
        *_CLICK_FIELDS,
        "payload",
    )


def serialize_elements(elements: DataFrame) -> DataFrame:
    """Serialize `build_next_batches` output as JSON. A sender's `element`s, ordered by `pos`, form the array to post.

    A shared key can have an unbounded number of pending elements, so they are kept as separate rows.
    """
    retry_json = retry_element(col("event_key"), col("payload"))
    new_click_json = text_element(col("message_id"), col("time_ms"), col("link"))
    element_json = when(col("origin") == "retry", retry_json).otherwise(new_click_json)
    return elements.select(*SENDER_KEY, "pos", element_json.alias("element"))


def find_retry_groups(requests: DataFrame) -> DataFrame:
    """Group requests that share clicks, directly or transitively, and number the attempts within each group.

    Each request is linked only to the first request containing the same click, so an id that appears in
    many requests adds one edge per request rather than one per pair.
    """
    parsed = batches.parse_distinct_requests(requests).filter(
        col("messages").isNotNull()
    )
    posted = materialize(
        parsed.select(
            "request_id", "received_at", "topic", batches.distinct_ids().alias("ids")
        )
    )

    request_clicks = posted.select(
        "request_id", "topic", explode("ids").alias("message_id")
    )
    resent_clicks = (
        request_clicks.groupBy(*CLICK_KEY)
        .agg(F.min("request_id").alias("other"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = salted_join(request_clicks, resent_clicks, CLICK_KEY).select(
        col("request_id").alias("one"), "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "request_id")

    members = posted.join(components, "request_id", "left").select(
        "request_id",
        "received_at",
        coalesce("component", "request_id").alias("group_id"),
    )
    numbered = with_window_measures(
        materialize(members),
        ["group_id"],
        ["received_at", "request_id"],
        group_size=count_all(),
        earlier=count_before(),
    )
    return numbered.select(
        "request_id", "group_id", "group_size", (col("earlier") + 1).alias("attempt_no")
    )


def find_lost_clicks(
    reconciled: DataFrame, reports: DataFrame, buffered: DataFrame
) -> DataFrame:
    """Return the latest message for each click missing from the log, the fallback store and browser buffers.

    A click with any success report counts as logged, however late the report arrived.
    """
    messages = batches.explode_messages(reconciled).filter(
        col("message_id").isNotNull()
    )
    priority_order = [
        desc(name) for name in ("is_stored", "received_at", "request_id", "pos")
    ]
    deduplicated = first_per_key(
        messages.withColumn("is_stored", has_outcome("stored")),
        CLICK_KEY,
        priority_order,
    )
    logged = reports.filter(col("error_text").isNull()).select(*CLICK_KEY)
    logged_or_buffered = logged.unionByName(buffered.select(*CLICK_KEY)).distinct()
    return (
        deduplicated.filter(~col("is_stored"))
        .join(no_broadcast(logged_or_buffered), list(CLICK_KEY), "left_anti")
        .select(*CLICK_KEY, "request_id", "event_key", "link", "time_ms", "payload")
    )

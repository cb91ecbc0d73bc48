"""Aggregate reconciled requests by hour, by click, and under alternative store policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from spillway.functions.columns import sum_if
from spillway.functions.times import utc_hour
from spillway.operators.ingest.batches import distinct_ids, has_status
from spillway.operators.ingest.settlement import STORE_POLICIES, has_outcome
from spillway.schemas import CLICK_KEY

_OUTCOMES = ("rejected", "delivered", "stored", "returned")


def message_count_aggs() -> list[Column]:
    """Return aggregates that count the submitted messages, failed ids and stored messages of reconciled requests."""
    return [
        sum_if(~has_outcome("rejected"), "message_count").alias("submitted_messages"),
        sum_if(has_status("attempted"), "failed_count").alias("failed_id_count"),
        sum_if(has_outcome("stored"), "message_count").alias("stored_messages"),
    ]


def request_count_aggs() -> list[Column]:
    """Return aggregates that count reconciled requests per outcome, named `<outcome>_requests`."""
    return [
        count_if(has_outcome(outcome)).alias(f"{outcome}_requests")
        for outcome in _OUTCOMES
    ]


def compute_hourly_metrics(reconciled: DataFrame) -> DataFrame:
    """Compute request and message totals per hour, topic and endpoint."""
    by_hour = reconciled.groupBy(
        utc_hour("received_at").alias("hour_start"), "topic", "endpoint"
    )
    return by_hour.agg(*request_count_aggs(), *message_count_aggs())


def compute_route_totals(reconciled: DataFrame) -> DataFrame:
    """Count requests and messages per gateway route (endpoint, status and outcome)."""
    by_route = reconciled.groupBy("endpoint", "status", "outcome")
    return by_route.agg(count("*").alias("request_count"), *message_count_aggs())


def compare_policies(reconciled: DataFrame) -> DataFrame:
    """For requests with failures, count the requests and ids each policy would store or return, per topic."""
    decisions = [
        struct(lit(name).alias("policy"), should_store().alias("stores"))
        for name, should_store in STORE_POLICIES.items()
    ]
    should_store = col("stores")
    return (
        reconciled.filter(col("failed_count") > 0)
        .select("topic", "failed_count", inline(array(*decisions)))
        .groupBy("policy", "topic")
        .agg(
            count_if(should_store).alias("stored_requests"),
            count_if(~should_store).alias("returned_requests"),
            sum_if(should_store, "failed_count").alias("stored_ids"),
            sum_if(~should_store, "failed_count").alias("returned_ids"),
        )
    )


def click_fates(reconciled: DataFrame) -> DataFrame:
    """Return each click's best outcome and the time of the first request in which it was acked or stored."""
    failed_ids_first = posexplode(array_union("failed_ids", distinct_ids())).alias(
        "place", "message_id"
    )
    request_clicks = reconciled.select(
        "topic", "received_at", "status", "outcome", "failed_count", failed_ids_first
    )
    is_acked = has_status("attempted") & (col("place") >= col("failed_count"))
    is_stored = has_outcome("stored")
    best_outcome = (
        when(bool_or(is_acked), "delivered")
        .when(bool_or(is_stored), "stored")
        .when(bool_or(has_status("attempted")), "returned")
        .otherwise("rejected")
    )
    return request_clicks.groupBy(*CLICK_KEY).agg(
        count("*").alias("request_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        best_outcome.alias("fate"),
        F.min(when(is_acked | is_stored, col("received_at"))).alias("safe_at"),
    )

"""Detect broker outages from the gateway's reachability probes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, count_if, min_by, struct, when

from spillway.functions.columns import as_column, sum_if
from spillway.functions.payloads import batch_size
from spillway.operators.ingest.batches import deduplicate_requests
from spillway.operators.ordered import count_before, with_window_measures
from spillway.scratch import materialize


def broker_outages(requests: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed probes, with its traffic and the next successful probe's time."""
    is_reachable = col("broker_reachable")

    def when_unreachable(value: Column | str) -> Column:
        return when(~is_reachable, as_column(value))

    probes = requests.filter(is_reachable.isNotNull()).select(
        "request_id",
        "received_at",
        "broker_reachable",
        when_unreachable("event_key").alias("event_key"),
        when_unreachable(batch_size(col("body"))).alias("batch_size"),
    )
    # Gaps and islands: a run of failures and the success that ends it share the same count of prior successes.
    order_by = ["received_at", "request_id"]
    runs = with_window_measures(
        materialize(deduplicate_requests(probes)),
        [],
        order_by,
        run=count_before(is_reachable),
    ).groupBy("run")
    outages = runs.agg(
        min_by("request_id", struct(*order_by)).alias("first_request_id"),
        F.min("received_at").alias("started_at"),
        F.max(when_unreachable("received_at")).alias("last_seen_at"),
        F.max(when(is_reachable, col("received_at"))).alias("recovered_at"),
        count_if(~is_reachable).alias("request_count"),
        countDistinct("event_key").alias("key_count"),
        sum_if(~is_reachable, "batch_size").alias("message_count"),
    )
    return outages.filter(col("request_count") > 0).drop("run")

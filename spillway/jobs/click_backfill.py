"""Backfill a single click table from the click log, fallback store and request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spillway.functions.times import utc_date
from spillway.operators.clicks.records import (
    ARRIVAL_ORDER,
    filter_clicks_with_id,
    parse_clicks,
)
from spillway.operators.ingest import batches
from spillway.operators.replay import lines
from spillway.operators.skew import first_per_key, no_broadcast
from spillway.schemas import CLICK_KEY
from spillway.sources.outputs import AppendOnlyDirectory, new_write_label

_SCHEMA = (
    "topic string, message_id string, origin string, event_key string, link string, time_ms bigint, "
    "arrived_at timestamp, arrival_date date"
)
_PARTITION_COLUMNS = ("topic", "arrival_date")


def backfill(
    click_log: DataFrame,
    files: DataFrame,
    requests: DataFrame,
    table: AppendOnlyDirectory,
) -> DataFrame:
    """Merge clicks from the log, store and accepted requests into `table`, in that order, and return its contents.

    Only missing clicks are inserted, so earlier sources take precedence and reruns are idempotent.
    """
    store_records = lines.filter_valid_records(
        lines.decode_files(files)
    ).withColumnRenamed("msg_key", "event_key")
    messages = batches.explode_messages(
        batches.parse_distinct_requests(requests).filter(
            ~batches.has_status("rejected")
        )
    )
    insert_missing_clicks(
        _deduplicate_clicks(parse_clicks(click_log), "log", ARRIVAL_ORDER), table
    )
    insert_missing_clicks(
        _deduplicate_clicks(store_records, "store", lines.STORE_ORDER), table
    )
    insert_missing_clicks(
        _deduplicate_clicks(messages, "request", ["received_at", "request_id", "pos"]),
        table,
    )
    return read_click_table(table)


def read_click_table(table: AppendOnlyDirectory) -> DataFrame:
    """Read the current contents of the click table."""
    # Spark writes empty partition values to the null partition, so restore the empty string.
    return table.read(_SCHEMA).fillna({"topic": ""})


def insert_missing_clicks(clicks: DataFrame, table: AppendOnlyDirectory) -> None:
    """Insert clicks not yet in `table`, partitioned by topic and arrival date. `clicks` must be deduplicated."""
    new_clicks = clicks.join(
        no_broadcast(read_click_table(table)), list(CLICK_KEY), "left_anti"
    )
    table.merge(
        new_clicks.hint("rebalance", *_PARTITION_COLUMNS),
        new_write_label(),
        partition_by=_PARTITION_COLUMNS,
    )


def _deduplicate_clicks(
    clicks: DataFrame, origin: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first record per click in the table schema. The first `order_by` column must be the arrival time."""
    return first_per_key(filter_clicks_with_id(clicks), CLICK_KEY, order_by).select(
        *CLICK_KEY,
        lit(origin).alias("origin"),
        "event_key",
        "link",
        "time_ms",
        col(order_by[0]).alias("arrived_at"),
        utc_date(order_by[0]).alias("arrival_date"),
    )

"""Parse and deduplicate click log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spillway.functions.columns import decode_key, with_column_once
from spillway.functions.payloads import read_click
from spillway.operators.skew import first_per_key
from spillway.schemas import CLICK_KEY, POSITION_COLUMNS

# Sort columns that order a click's duplicates by arrival in the log.
ARRIVAL_ORDER = ("log_time", *POSITION_COLUMNS)


def parse_clicks(log: DataFrame) -> DataFrame:
    """Add each record's decoded key (`event_key`) and its parsed `message_id`, `time_ms` and `link`.

    A field is null if it is missing or the value cannot be parsed. Also supports streaming DataFrames.
    """
    decoded = with_column_once(log, "click", read_click(col("msg_value")))
    return decoded.select(
        *log.columns, decode_key("msg_key").alias("event_key"), "click.*"
    )


def filter_clicks_with_id(clicks: DataFrame) -> DataFrame:
    """Return clicks with a non-null `message_id`."""
    return clicks.filter(col("message_id").isNotNull())


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Keep the earliest-arriving record for each click, dropping clicks without an ID."""
    return first_per_key(filter_clicks_with_id(clicks), CLICK_KEY, ARRIVAL_ORDER)

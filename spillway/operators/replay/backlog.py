"""Reconcile the fallback store with the click log to find records to replay and files that are safe to delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from spillway.operators.clicks.records import filter_clicks_with_id, parse_clicks
from spillway.operators.replay import lines
from spillway.operators.skew import first_per_key, salted_join, no_broadcast
from spillway.schemas import CLICK_KEY
from spillway.scratch import materialize


def _get_logged_ids(click_log: DataFrame) -> DataFrame:
    return no_broadcast(
        filter_clicks_with_id(parse_clicks(click_log)).select(*CLICK_KEY).distinct()
    )


def find_missing_records(records: DataFrame, click_log: DataFrame) -> DataFrame:
    """Return the earliest stored record for each click that is missing from its topic in the log."""
    deduplicated = first_per_key(
        filter_clicks_with_id(records), CLICK_KEY, lines.STORE_ORDER
    )
    return deduplicated.join(_get_logged_ids(click_log), list(CLICK_KEY), "left_anti")


def evaluate_file_retention(files: DataFrame, click_log: DataFrame) -> DataFrame:
    """Count the records in each file that are confirmed in the click log.

    A file is `removable` if all its records are confirmed and it has no malformed lines.
    """
    file_columns = "file_path", "topic", "written_at"
    decoded = materialize(
        lines.decode_files(files).select(*file_columns, "line_no", "kind", "message_id")
    )
    logged_ids = _get_logged_ids(click_log).withColumn("is_logged", lit(True))
    is_record = col("kind") == "record"
    counts = (
        salted_join(decoded, logged_ids, CLICK_KEY, "left")
        .groupBy(*file_columns)
        .agg(
            count_if(is_record).alias("record_count"),
            count_if(col("kind") == "broken").alias("broken_count"),
            count("is_logged").alias("confirmed_count"),
            count_if(is_record & col("message_id").isNull()).alias("no_id_count"),
        )
    )
    all_confirmed = col("confirmed_count") == col("record_count")
    return counts.withColumn("removable", all_confirmed & (col("broken_count") == 0))

"""Log health checks and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spillway.functions.columns import decode_key
from spillway.operators.clicks import health
from spillway.operators.clicks.records import parse_clicks
from spillway.operators.replay import lines
from spillway.plans.workspace import Workspace


def _load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_clicks(Workspace(spark, data_dir).read("click_log"))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the click log and the change log."""
    workspace = Workspace(spark, data_dir)
    clicks = workspace.read("click_log").withColumn("log_name", lit("click_log"))
    changes = workspace.read("visit_change_log").withColumn(
        "log_name", lit("visit_change_log")
    )
    combined = clicks.unionByName(changes.withColumn("topic", lit("")))
    return health.find_offset_gaps(combined, ["log_name", "topic", "log_partition"])


def click_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit per-key event-time ordering in the click log after retries and replays."""
    return health.audit_click_order(_load_clicks(spark, data_dir))


def click_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of click arrival delays to help consumers choose a watermark delay."""
    return health.compute_lateness_histogram(_load_clicks(spark, data_dir))


def click_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by different clicks, where deduplicating by ID would lose data."""
    return health.find_id_collisions(_load_clicks(spark, data_dir))


def click_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clicks and senders per topic, daily and over the trailing week."""
    return health.estimate_distinct_counts(_load_clicks(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys per topic in the log and the fallback store that would overload a partition or writer."""
    workspace = Workspace(spark, data_dir)
    logged_keys = workspace.read("click_log").select(
        lit("log"), "topic", decode_key("msg_key")
    )
    stored = lines.filter_valid_records(
        lines.decode_files(workspace.read("fallback_files"))
    )
    combined = logged_keys.union(stored.select(lit("store"), "topic", "msg_key")).toDF(
        "origin", "topic", "msg_key"
    )
    return health.find_hot_keys(combined, ["origin", "topic"])

"""Queries over the broker's delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.operators.ingest import reports
from spillway.plans.workspace import Workspace
from spillway.streaming import deliveries


def delivery_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delivery reports by day, topic and error."""
    return reports.summarize_errors(Workspace(spark, data_dir).read("delivery_reports"))


def delivery_error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the delivery error rate per topic over sliding windows."""
    workspace = Workspace(spark, data_dir)
    table = deliveries.error_rate_table(spark, workspace.path("error_rates"))
    deliveries.maintain_error_rates(
        workspace.stream("delivery_reports"), table, workspace.run()
    ).awaitTermination()
    return table.read()


def settle_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and report streams and return the messages not acknowledged within the timeout."""
    workspace = Workspace(spark, data_dir)
    table = deliveries.unacknowledged_table(spark, workspace.path("unacknowledged"))
    streams = workspace.stream("ingest_requests"), workspace.stream("delivery_reports")
    journal = deliveries.journal_table(spark, workspace.path("journal"))
    deliveries.track_unacknowledged(
        *streams, table, journal, workspace.run()
    ).awaitTermination()
    return table.read().drop("payload")


def ack_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency quantiles per day and topic to evaluate the gateway's ack timeout."""
    workspace = Workspace(spark, data_dir)
    return reports.compute_ack_latency(
        workspace.read("ingest_requests"), workspace.read("delivery_reports")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clicks that the gateway wrote to the log more than once, and the likely cause."""
    workspace = Workspace(spark, data_dir)
    return reports.duplicate_deliveries(
        workspace.read("ingest_requests"), workspace.read("delivery_reports")
    )


def unmatched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched delivery reports: unknown requests, unknown IDs and successes outside the ack window."""
    workspace = Workspace(spark, data_dir)
    return reports.find_unmatched_reports(
        workspace.read("ingest_requests"), workspace.read("delivery_reports")
    )

"""Outcomes, retries and recovery for failed batches and clicks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spillway.jobs.failure_model import train_and_evaluate
from spillway.jobs.ingest import prepare_next_batches, recover_dead_letters
from spillway.operators.ingest import outages, outcomes, retries, settlement
from spillway.plans.workspace import Workspace

_RETRY_TABLES = ("ingest_requests", "delivery_reports", "buffered_clicks")


def _load_reconciled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    return settlement.reconcile_requests(
        workspace.read("ingest_requests"), workspace.read("delivery_reports")
    )


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and messages by endpoint and route."""
    return outcomes.compute_route_totals(_load_reconciled_requests(spark, data_dir))


def returned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages returned to their callers, with the key and payload needed to retry."""
    returned = settlement.get_returned_messages(
        _load_reconciled_requests(spark, data_dir)
    )
    return returned.select(
        *settlement.MESSAGE_KEY, "first_pos", "topic", "event_key", "payload"
    )


def ingest_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report submitted, failed, stored and returned counts by hour, topic and endpoint."""
    return outcomes.compute_hourly_metrics(_load_reconciled_requests(spark, data_dir))


def fallback_policy_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many failed batches and clicks each fallback policy would store or return to the caller."""
    return outcomes.compare_policies(_load_reconciled_requests(spark, data_dir))


def click_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each click's final outcome across all attempts: delivered, stored or stranded."""
    return outcomes.click_fates(_load_reconciled_requests(spark, data_dir))


def retry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sender's next batch: messages returned for retry, followed by newly buffered clicks."""
    workspace = Workspace(spark, data_dir)
    return prepare_next_batches(
        *map(workspace.read, _RETRY_TABLES), workspace.table("outbox")
    )


def retry_chain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests connected by retried clicks to measure retry storms."""
    return retries.find_retry_groups(Workspace(spark, data_dir).read("ingest_requests"))


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lost clicks from the request log and queue them for replay."""
    workspace = Workspace(spark, data_dir)
    return recover_dead_letters(*map(workspace.read, _RETRY_TABLES), workspace.store())


def broker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broker outages from the gateway's probes and report the traffic affected by each."""
    return outages.broker_outages(Workspace(spark, data_dir).read("ingest_requests"))


def delivery_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 22)
) -> DataFrame:
    """Train a model on the batches before `cutoff` and predict the failure risk of each later batch."""
    workspace = Workspace(spark, data_dir)
    requests = workspace.read("ingest_requests")
    reports = workspace.read("delivery_reports")
    return train_and_evaluate(
        requests, reports, cutoff, workspace.path("failure_model")
    )

"""Queries that parse, validate and ingest the batches posted to the gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.jobs import ingest as jobs
from spillway.operators.ingest import batches, settlement
from spillway.operators.replay import lines
from spillway.operators.replay.ordering import DEFAULT_NUM_WRITERS
from spillway.plans.workspace import Workspace
from spillway.schemas import SENDER_KEY
from spillway.sources.fallback_store import FILES_PER_BATCH
from spillway.streaming import answers, deliveries, failover

_RESPONSE_COLUMNS = ("request_id", *SENDER_KEY, "outcome", "success", "total_count")
_CLICK_COLUMNS = ("message_id", "time_ms", "link")


def batch_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posted batches of mixed-format elements into one row per message, with its click fields."""
    parsed = batches.parse_distinct_requests(
        Workspace(spark, data_dir).read("ingest_requests")
    )
    return batches.explode_messages(parsed).select(
        "request_id", "pos", *SENDER_KEY, "form", "payload", *_CLICK_COLUMNS
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors for each posted batch and quarantine those the gateway cannot accept."""
    workspace = Workspace(spark, data_dir)
    return jobs.validate(
        workspace.read("ingest_requests"),
        workspace.table("accepted"),
        workspace.table("quarantine"),
    )


def message_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each sent batch by ID, keeping the last occurrence, and reconcile with the delivery reports."""
    workspace = Workspace(spark, data_dir)
    reconciled = settlement.reconcile_requests(
        workspace.read("ingest_requests"), workspace.read("delivery_reports")
    )
    columns = "copies", "first_pos", "link", "time_ms", "delivered", "acked_at"
    return settlement.explode_sent_messages(reconciled).select(
        *settlement.MESSAGE_KEY, *columns
    )


def ingest_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the batches posted to endpoints without a fallback store, returning all failures to the caller."""
    workspace = Workspace(spark, data_dir)
    requests = workspace.read("ingest_requests")
    reports = workspace.read("delivery_reports")
    result = jobs.ingest_primary(
        requests, reports, workspace.log(), workspace.path("output")
    )
    return result.answers.select(*_RESPONSE_COLUMNS, "failed_ids")


def ingest_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the batches posted to the fallback endpoint, which stores those that cannot be sent at all."""
    workspace = Workspace(spark, data_dir)
    requests = workspace.read("ingest_requests").filter(batches.has_fallback_store())
    reports = workspace.read("delivery_reports")
    result = jobs.ingest(
        requests, reports, workspace.log(), workspace.store(), workspace.path("output")
    )
    return result.answers.select(*_RESPONSE_COLUMNS, "stored_count", "failed_ids")


def fallback_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undeliverable batches to a fallback store and return the stored records."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    reconciled = settlement.reconcile_requests(
        workspace.read("ingest_requests"), workspace.read("delivery_reports")
    )
    jobs.store_undeliverable(reconciled, store)
    return lines.filter_valid_records(lines.decode(store.read_lines())).select(
        "topic", "msg_key", "msg_value", *_CLICK_COLUMNS
    )


def ingest_store_replay(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    writers: int = DEFAULT_NUM_WRITERS,
) -> DataFrame:
    """Run ingestion and fallback store replay end to end, and report each click's route to the log."""
    workspace = Workspace(spark, data_dir)
    log = workspace.log()
    jobs.ingest_and_replay(
        workspace.read("ingest_requests"),
        workspace.read("delivery_reports"),
        log,
        workspace.store(),
        workspace.quarantine(),
        workspace.path("checkpoint"),
        files_per_batch,
        writers,
    )
    return jobs.arrival_routes(log.read())


def ingest_failover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request stream with failover to the fallback store, and return each message's destination."""
    workspace = Workspace(spark, data_dir)
    receipts = workspace.folder("receipts")
    sinks = workspace.log(), workspace.store(), workspace.quarantine(), receipts
    failover.ingest_stream(
        workspace.stream("ingest_requests"), *sinks, workspace.run()
    ).awaitTermination()
    return receipts.read(failover.RECEIPT_SCHEMA)


def ingest_answers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gateway over the request and report streams, and return the response to each request."""
    workspace = Workspace(spark, data_dir)
    table = answers.answer_table(spark, workspace.path("answers"))
    journal = deliveries.journal_table(spark, workspace.path("journal"))
    outputs = answers.GatewayOutputs(
        workspace.log(),
        workspace.store(),
        workspace.quarantine(),
        workspace.folder("totals"),
        table,
        journal,
    )
    streams = workspace.stream("ingest_requests"), workspace.stream("delivery_reports")
    answers.ingest_and_respond(*streams, outputs, workspace.run()).awaitTermination()
    return table.read().drop("failed")


def ingest_ordered_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the messages of attempted requests and reconstruct per-key arrival order using only the log."""
    workspace = Workspace(spark, data_dir)
    jobs.send_with_origin(workspace.read("ingest_requests"), workspace.log())
    return jobs.arrival_order(workspace.log().read())

"""End-to-end streaming gateway: send or store each batch, reconcile it with acks, and respond to the caller."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from spillway.operators.ingest import batches, outcomes, settlement
from spillway.operators.ingest.batches import has_status
from spillway.operators.ingest.settlement import has_outcome
from spillway.scratch import materialized
from spillway.sources.fallback_store import FallbackStore
from spillway.sources.keyed_log import KeyedLog
from spillway.sources.outputs import AppendOnlyDirectory, Quarantine, write_concurrently
from spillway.sources.upsert_table import UpsertTable
from spillway.streaming.deliveries import recall, union_requests_and_reports
from spillway.streaming.failover import send_with_fallback
from spillway.streaming.runs import MicroBatch, StreamRun

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GatewayOutputs:
    """Sinks for the streaming gateway. Create `answers` with `answer_table` and `journal` with `journal_table`."""

    log: KeyedLog
    store: FallbackStore
    quarantine: Quarantine
    totals: AppendOnlyDirectory
    answers: UpsertTable
    journal: UpsertTable


def answer_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of current responses per request, with the keys and payloads of messages to resubmit."""
    schema = (
        "request_id bigint, topic string, event_key string, outcome string, success boolean, total_count bigint, "
        "failed_count bigint, stored_count bigint, failed_ids array<string>, "
        "failed array<struct<key: string, payload: string>>"
    )
    return UpsertTable(spark, path, schema, ["request_id"])


def ingest_and_respond(
    requests_df: DataFrame, reports_df: DataFrame, sinks: GatewayOutputs, run: StreamRun
) -> StreamingQuery:
    """Route and respond to each request when it is first read, then update the response as more acks arrive.

    Requests are reconciled against the reports read so far. If its acks are read later, a request may already be
    in the fallback store, so its clicks reach the log twice. No clicks are lost, and consumers deduplicate by id.
    `totals` gets one row per micro-batch, summarizing that batch's new requests.
    """

    def process_batch(batch: MicroBatch) -> None:
        with recall(batch, sinks.journal) as (affected_df, acks_df):
            output_df = (
                settlement.reconcile_requests(affected_df, acks_df)
                .withColumn("rejection", batches.rejection_struct())
                .drop("body")
            )
            with materialized(output_df) as reconciled_df:
                _route_requests(reconciled_df.filter("is_new"), sinks, batch)
                # Report success only after the messages are durably written.
                sinks.answers.upsert(
                    settlement.answers(reconciled_df, "failed_count"), batch.label
                )

    events_df = union_requests_and_reports(
        requests_df, reports_df.filter(isnull("error_text"))
    )
    return run.each_batch(
        events_df, process_batch, keeps=[sinks.answers, sinks.journal]
    )


def _route_requests(
    reconciled_df: DataFrame, sinks: GatewayOutputs, batch: MicroBatch
) -> None:
    messages_df = batches.explode_messages(reconciled_df)
    attempted_df = batches.to_records(
        messages_df.filter(has_status("attempted")), batches.origin()
    )
    totals_df = reconciled_df.agg(
        *outcomes.request_count_aggs(), *outcomes.message_count_aggs()
    )
    write_concurrently(
        reconciled_df.sparkSession,
        lambda: send_with_fallback(attempted_df, sinks.log, sinks.store, batch.label),
        lambda: sinks.store.append(
            batches.to_records(messages_df.filter(has_outcome("stored"))), batch.label
        ),
        lambda: sinks.quarantine.append(
            batches.extract_rejections(reconciled_df), batch.label
        ),
        lambda: sinks.totals.append(
            totals_df.withColumn("batch_no", lit(batch.number).cast("bigint")),
            batch.label,
        ),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Micro-batch %d: %s",
            batch.number,
            sinks.totals.read(totals_df.schema, batch.label).first().asDict(),
        )

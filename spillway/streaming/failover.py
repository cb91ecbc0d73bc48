"""Ingesting a stream of requests into the log, with the fallback store for when the log is unavailable."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from spillway.operators.ingest import batches
from spillway.operators.ingest.batches import has_status
from spillway.schemas import SENDER_KEY
from spillway.scratch import materialized
from spillway.sources.fallback_store import FallbackStore
from spillway.sources.keyed_log import KeyedLog
from spillway.sources.outputs import AppendOnlyDirectory, Quarantine, write_concurrently
from spillway.streaming.dedupe import drop_copies
from spillway.streaming.runs import MicroBatch, StreamRun

logger = logging.getLogger(__name__)

RECEIPT_SCHEMA = (
    "request_id bigint, pos int, destination string, topic string, event_key string, message_id string, "
    "time_ms bigint"
)


def ingest_stream(
    requests_df: DataFrame,
    log: KeyedLog,
    store: FallbackStore,
    quarantine: Quarantine,
    receipts: AppendOnlyDirectory,
    run: StreamRun,
) -> StreamingQuery:
    """Route attempted requests to `log`, bypassed requests to `store`, and rejected requests to `quarantine`.

    If writing a micro-batch to the log fails, its messages go to the store and the job continues. `receipts`
    records each message's destination. A partially failed Kafka send leaves some messages in both sinks, which
    consumers deduplicate by id.
    """

    def process_batch(batch: MicroBatch) -> None:
        with materialized(batch.rows) as batch_df:
            messages_df = batches.explode_messages(
                batch_df.filter(~has_status("rejected"))
            )
            attempted_df = batches.to_records(
                messages_df.filter(has_status("attempted")), batches.origin()
            )
            bypassed_df = batches.to_records(messages_df.filter(has_status("bypassed")))
            sent_to, *_ = write_concurrently(
                batch_df.sparkSession,
                lambda: send_with_fallback(attempted_df, log, store, batch.label),
                lambda: store.append(bypassed_df, batch.label),
                lambda: quarantine.append(
                    batches.extract_rejections(batch_df), batch.label
                ),
            )
            destination = (
                when(has_status("attempted"), sent_to)
                .otherwise("store")
                .alias("destination")
            )
            receipts_df = messages_df.select(
                "request_id", "pos", destination, *SENDER_KEY, "message_id", "time_ms"
            )
            receipts.append(receipts_df, batch.label)

    parsed_df = batches.parse_requests(
        drop_copies(requests_df, ["request_id"], run.forget_after)
    )
    return run.each_batch(
        parsed_df.withColumn("rejection", batches.rejection_struct()).drop("body"),
        process_batch,
        large_state=True,
    )


def send_with_fallback(
    records_df: DataFrame, log: KeyedLog, store: FallbackStore, label: str
) -> str:
    """Write `records_df` to the log, falling back to the store on failure, and return the destination used."""
    fallback_label = f"{label}-diverted"
    # A micro-batch that failed over before a crash must skip the log on retry, or replay would duplicate it.
    if not store.holds(fallback_label):
        try:
            log.send(records_df, label)
            return "log"
        except Exception:
            logger.exception(
                "The log did not take micro-batch %s; it goes to the fallback store",
                label,
            )
    store.append(records_df, fallback_label)
    return "store"

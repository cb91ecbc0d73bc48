"""Gateway ingest jobs that send or store a request log's messages, write responses and quarantine rejections."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    inline,
    lit,
    posexplode,
    timestamp_micros,
    when,
)

from spillway.operators.clicks.records import parse_clicks
from spillway.operators.ingest import batches, outcomes, retries, settlement
from spillway.operators.ingest.batches import has_status
from spillway.operators.ingest.settlement import has_outcome
from spillway.operators.ordered import count_before, with_window_measures
from spillway.operators.replay import lines
from spillway.operators.replay.ordering import DEFAULT_NUM_WRITERS
from spillway.operators.skew import no_broadcast
from spillway.schemas import CLICK_KEY, POSITION_COLUMNS, SENDER_KEY
from spillway.scratch import materialize, materialized
from spillway.sources.fallback_store import FILES_PER_BATCH, FallbackStore
from spillway.sources.keyed_log import KeyedLog, get_header
from spillway.sources.outputs import (
    AppendOnlyDirectory,
    Quarantine,
    SnapshotTable,
    new_write_label,
    write_concurrently,
)
from spillway.streaming.replay import replay
from spillway.streaming.runs import StreamRun

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The responses from an ingest run, with its request and message counts."""

    answers: DataFrame
    totals: dict[str, int]


def ingest(
    requests: DataFrame,
    reports: DataFrame,
    log: KeyedLog,
    store: FallbackStore | None,
    output: str,
    policy: str = settlement.DEFAULT_POLICY,
    label: str | None = None,
) -> IngestResult:
    """Send `attempted` requests to `log`, append `stored` ones to `store`, and write a response for every request.

    If `store` is None, all requests must target endpoints without a fallback store. Responses are appended to
    ``<output>/answers`` and rejected requests to ``<output>/quarantine``. Rerunning with the same `label`
    resumes an interrupted run without duplicating files.
    """
    spark, label = requests.sparkSession, label or new_write_label()
    settled = _materialize_settled_requests(requests, reports, policy)
    # An `Observation` would avoid this extra job, but in Spark 4.1 it leaves the session unable to apply ML models.
    totals = (
        settled.agg(*outcomes.request_count_aggs(), *outcomes.message_count_aggs())
        .first()
        .asDict()
    )
    writes = [
        lambda: log.send(
            _build_log_records(settled.filter(has_status("attempted"))), label
        ),
        lambda: Quarantine(spark, f"{output}/quarantine").append(
            batches.extract_rejections(settled), label
        ),
    ]
    if store is not None:
        writes.append(
            lambda: store.append(
                _build_log_records(settled.filter(has_outcome("stored"))), label
            )
        )
    elif totals["stored_requests"]:
        raise ValueError(
            f"{totals['stored_requests']} requests must be stored, but no store was given"
        )
    write_concurrently(spark, *writes)

    # Write responses last so that success is never reported before the messages are persisted.
    responses = settlement.answers(settled)
    response_dir = AppendOnlyDirectory(spark, f"{output}/answers")
    response_dir.append(responses, label)
    logger.info("Ingest run %s: %s", label, totals)
    return IngestResult(response_dir.read(responses.schema, label), totals)


def _materialize_settled_requests(
    requests: DataFrame, reports: DataFrame, policy: str
) -> DataFrame:
    """Materialize settled requests with `payloads` and `rejection` columns for reuse across writes."""
    settled = settlement.reconcile_requests(requests, reports, policy)
    to_write = settled.withColumns(
        {"rejection": batches.rejection_struct(), "payloads": col("messages.payload")}
    )
    return materialize(settlement.prune_unreturned_details(to_write).drop("body"))


def ingest_primary(
    requests: DataFrame,
    reports: DataFrame,
    log: KeyedLog,
    output: str,
    label: str | None = None,
) -> IngestResult:
    """Run `ingest` for endpoints without a fallback store, which return every failure to the caller."""
    return ingest(
        requests.filter(~batches.has_fallback_store()),
        reports,
        log,
        None,
        output,
        label=label,
    )


def store_undeliverable(
    settled: DataFrame, store: FallbackStore, label: str | None = None
) -> None:
    """Append all messages from requests with outcome `stored`, including duplicates and messages without an id."""
    store.append(
        _build_log_records(settled.filter(has_outcome("stored")), "messages.payload"),
        label or new_write_label(),
    )


def _build_log_records(
    requests: DataFrame, payloads_column: str = "payloads"
) -> DataFrame:
    messages = requests.select(
        *batches.REQUEST_COLUMNS, posexplode(payloads_column).alias("pos", "payload")
    )
    return batches.to_records(messages, batches.origin())


def ingest_and_replay(
    requests: DataFrame,
    reports: DataFrame,
    log: KeyedLog,
    store: FallbackStore,
    quarantine: Quarantine,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    num_writers: int = DEFAULT_NUM_WRITERS,
    label: str | None = None,
) -> None:
    """Rebuild a log from gateway records: send acked messages, append `stored` ones to `store`, then replay it."""
    label = label or new_write_label()
    is_stored = has_outcome("stored")
    to_write = settlement.reconcile_requests(requests, reports).select(
        *batches.REQUEST_COLUMNS,
        when(is_stored, col("messages.payload")).alias("payloads"),
        when(~is_stored, settlement.acked_messages()).alias("acked"),
    )
    with materialized(to_write) as settled:
        acked = settled.select(*batches.REQUEST_COLUMNS, inline("acked"))
        write_concurrently(
            requests.sparkSession,
            lambda: log.send(batches.to_records(acked, batches.origin()), label),
            lambda: store.append(_build_log_records(settled), label),
        )
    replay(
        store.stream_lines(files_per_batch),
        log,
        quarantine,
        StreamRun(checkpoint),
        num_writers,
    ).awaitTermination()


def arrival_routes(log_records: DataFrame) -> DataFrame:
    """Count directly sent and replayed log records per sender and click."""
    is_replayed = get_header("file_path").isNotNull()
    by_click = parse_clicks(log_records).groupBy(*SENDER_KEY, "message_id")
    return by_click.agg(
        count_if(~is_replayed).alias("direct_count"),
        count_if(is_replayed).alias("replayed_count"),
    )


def send_with_origin(
    requests: DataFrame, log: KeyedLog, label: str | None = None
) -> None:
    """Send all messages from attempted requests with `batches.origin` headers. Order is not guaranteed."""
    attempted = batches.parse_distinct_requests(requests).filter(
        has_status("attempted")
    )
    log.send(
        _build_log_records(attempted, "messages.payload"), label or new_write_label()
    )


def arrival_order(log_records: DataFrame) -> DataFrame:
    """Return directly sent records with `key_seq`, a 1-based sequence number per key in gateway arrival order."""
    direct_records = parse_clicks(
        log_records.filter(get_header("request_id").isNotNull())
    ).select(
        get_header("request_id", "bigint"),
        get_header("pos", "int"),
        "topic",
        col("event_key").alias("msg_key"),
        timestamp_micros(get_header("received_at", "bigint")).alias("received_at"),
        "message_id",
        col("msg_value").cast("string"),
    )
    key_columns = ["topic", "msg_key"]
    order_by = ["received_at", "request_id", "pos"]
    numbered = with_window_measures(
        materialize(direct_records), key_columns, order_by, earlier=count_before()
    )
    key_seq = (col("earlier") + 1).alias("key_seq")
    return numbered.select(
        "request_id",
        "pos",
        *key_columns,
        "received_at",
        key_seq,
        "message_id",
        "msg_value",
    )


def publish(requests: DataFrame, log: KeyedLog, label: str | None = None) -> DataFrame:
    """Send all messages from attempted requests and return their log positions.

    Spark's writers do not report positions, so messages are tagged with origin headers and read back.
    Raises `RuntimeError` if any sent message is missing from the log.
    """
    label = label or new_write_label()
    attempted = batches.parse_distinct_requests(requests).filter(
        has_status("attempted")
    )
    origin = batches.origin(run_label=lit(label), message_id=col("message_id"))
    records = materialize(
        batches.to_records(batches.explode_messages(attempted), origin)
    )
    published = log.send_and_read_back(records, label).filter(
        get_header("run_label") == label
    )
    positions = materialize(_positions(published))
    if (
        missing_count := records.count()
        - positions.select("request_id", "pos").distinct().count()
    ):
        raise RuntimeError(
            f"{missing_count} sent messages of run {label} were not found in the log"
        )
    return positions


def _positions(records: DataFrame) -> DataFrame:
    return records.select(
        get_header("request_id", "bigint"),
        get_header("pos", "int"),
        get_header("message_id"),
        "topic",
        col("msg_key").cast("string").alias("event_key"),
        *POSITION_COLUMNS,
    )


def validate(
    requests: DataFrame, accepted: SnapshotTable, quarantine: SnapshotTable
) -> DataFrame:
    """Write accepted requests unchanged, quarantine rejected ones with their errors, and return all errors."""
    validated = batches.parse_distinct_requests(requests).withColumn(
        "faults", batches.validation_errors()
    )
    validated = materialize(validated.select(*batches.RAW_COLUMNS, "faults", "status"))
    write_concurrently(
        requests.sparkSession,
        lambda: accepted.replace(
            validated.filter(~has_status("rejected")).select(*batches.RAW_COLUMNS)
        ),
        lambda: quarantine.replace(
            validated.filter(has_status("rejected")).drop("status")
        ),
    )
    return batches.explode_validation_errors(validated)


def prepare_next_batches(
    requests: DataFrame, reports: DataFrame, buffered: DataFrame, outbox: SnapshotTable
) -> DataFrame:
    """Write each sender's next batch to `outbox`, globally sorted across files, and return the batch elements."""
    elements = materialize(
        retries.build_next_batches(
            settlement.reconcile_requests(requests, reports), buffered
        )
    )
    outbox.replace(retries.serialize_elements(elements).orderBy(*SENDER_KEY, "pos"))
    return elements.drop("payload")


def recover_dead_letters(
    requests: DataFrame, reports: DataFrame, buffered: DataFrame, store: FallbackStore
) -> DataFrame:
    """Queue lost clicks for replay, skipping those already in `store`, and return all lost clicks."""
    lost = materialize(
        retries.find_lost_clicks(
            settlement.reconcile_requests(requests, reports), reports, buffered
        )
    )
    queued = (
        lines.filter_valid_records(lines.decode(store.read_lines()))
        .select(*CLICK_KEY)
        .distinct()
    )
    store.append(
        batches.to_records(
            lost.join(no_broadcast(queued), list(CLICK_KEY), "left_anti")
        ),
        new_write_label(),
    )
    return lost.drop("payload")

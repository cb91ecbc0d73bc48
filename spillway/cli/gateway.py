"""Commands that ingest posted clicks into the log, directly or through the fallback store."""

from __future__ import annotations

from datetime import datetime

from spillway.cli.options import STREAM_OPTIONS, LOG_SINK_OPTIONS, Job, command
from spillway.jobs import ingest as jobs
from spillway.jobs import store_upkeep
from spillway.jobs.failure_model import train_and_evaluate
from spillway.sources.fallback_store import FallbackStore
from spillway.sources.outputs import new_write_label
from spillway.streaming import answers, deliveries, failover
from spillway.streaming.replay import replay as replay_lines
from spillway.streaming.runs import StreamRun


@command("requests", "output")
def validate_requests(job: Job) -> None:
    """Split a request log into accepted requests and rejected requests with their validation errors."""
    jobs.validate(
        job.read("requests"), job.snapshot("accepted"), job.snapshot("rejected")
    )


@command("requests", "reports", *LOG_SINK_OPTIONS, "store", "output", "policy", "label")
def ingest(job: Job) -> None:
    """Ingest a request log, resolve delivery outcomes and write responses. Fallback-endpoint batches may be stored."""
    options = job.options
    inputs = (job.read("requests"), job.read("reports"))
    jobs.ingest(
        *inputs,
        job.gateway_log(),
        job.store(),
        options.output,
        options.policy,
        options.label,
    )


@command("requests", "reports", *LOG_SINK_OPTIONS, "output", "label")
def ingest_primary(job: Job) -> None:
    """Ingest requests to endpoints without a fallback store, resolve delivery outcomes and write responses."""
    inputs = job.read("requests"), job.read("reports")
    jobs.ingest_primary(
        *inputs, job.gateway_log(), job.options.output, job.options.label
    )


@command(
    "requests", *LOG_SINK_OPTIONS, "store", "output", *STREAM_OPTIONS, "forget_after"
)
def ingest_stream(job: Job) -> None:
    """Ingest requests as they arrive, into the store whenever the log is unavailable."""
    sinks = job.gateway_log(), job.store(), job.quarantine(), job.folder("receipts")
    failover.ingest_stream(job.stream("requests"), *sinks, job.run()).awaitTermination()


@command("requests", "reports", *LOG_SINK_OPTIONS, "store", "output", *STREAM_OPTIONS)
def ingest_and_answer(job: Job) -> None:
    """Ingest a request stream, reconcile it with incoming delivery reports, and maintain responses and totals."""
    sinks = job.gateway_log(), job.store(), job.quarantine(), job.folder("totals")
    outputs = answers.GatewayOutputs(
        *sinks, job.kept("current_answers"), job.kept("gateway_journal")
    )
    answers.ingest_and_respond(
        job.stream("requests"), job.stream("reports"), outputs, job.run()
    ).awaitTermination()


@command("requests", *LOG_SINK_OPTIONS, "label")
def send(job: Job) -> None:
    """Send a request log's messages with origin metadata, without resolving delivery outcomes."""
    jobs.send_with_origin(job.read("requests"), job.gateway_log(), job.options.label)


@command(
    "requests",
    "reports",
    *LOG_SINK_OPTIONS,
    "store",
    "output",
    "checkpoint",
    "files_per_batch",
    "writers",
    "label",
)
def ingest_and_replay(job: Job) -> None:
    """Write acknowledged clicks to the log and undeliverable ones to the store, then replay the store."""
    options = job.options
    inputs = (job.read("requests"), job.read("reports"))
    sinks = job.log(), job.store(), job.quarantine()
    jobs.ingest_and_replay(
        *inputs,
        *sinks,
        options.checkpoint,
        options.files_per_batch,
        options.writers,
        options.label,
    )


@command("requests", *LOG_SINK_OPTIONS, "output", "label")
def publish(job: Job) -> None:
    """Publish a request log's messages and record each message's log position."""
    label = job.options.label or new_write_label()
    job.folder("positions").append(
        jobs.publish(job.read("requests"), job.gateway_log(), label), label
    )


@command(
    "store",
    "topic",
    *LOG_SINK_OPTIONS,
    "output",
    "checkpoint",
    "files_per_batch",
    "writers",
)
def replay(job: Job) -> None:
    """Drain the fallback store into the log, oldest files first, then stop."""
    stored_lines = job.store().stream_lines(job.options.files_per_batch)
    run = StreamRun(job.options.checkpoint)
    replay_lines(
        stored_lines, job.log(), job.quarantine(), run, job.options.writers
    ).awaitTermination()


@command("store", "topic", *LOG_SINK_OPTIONS, "output", "writers")
def replay_missing(job: Job) -> None:
    """Replay only the stored clicks missing from the log. Use this when the replay checkpoint is lost."""
    log, files = job.log(), job.store().read_files()
    store_upkeep.replay_missing(
        files, log.read(job.options.topic), log, job.quarantine(), job.options.writers
    )


@command("store", "topic", "output")
def compact_store(job: Job) -> None:
    """Compact a fallback store into a few large files per topic and day, written to <output>/store."""
    target = FallbackStore(job.spark, job.path("store"))
    job.snapshot("report").replace(
        store_upkeep.compact(job.store().read_files(), target, job.quarantine())
    )


@command("requests", "reports", "buffered", "output")
def prepare_retries(job: Job) -> None:
    """Write each sender's next batch: messages returned for retry, followed by newly buffered clicks."""
    jobs.prepare_next_batches(
        job.read("requests"),
        job.read("reports"),
        job.read("buffered"),
        job.snapshot("outbox"),
    )


@command("requests", "reports", "buffered", "store")
def recover_dead_letters(job: Job) -> None:
    """Write clicks that exist only in the request log to the fallback store."""
    jobs.recover_dead_letters(
        job.read("requests"), job.read("reports"), job.read("buffered"), job.store()
    )


@command("requests", "reports", "cutoff", "output")
def train_failure_model(job: Job) -> None:
    """Train a model to predict batch failures and save it with evaluation metrics for requests after the cutoff."""
    cutoff = datetime.fromisoformat(job.options.cutoff)
    train_and_evaluate(
        job.read("requests"), job.read("reports"), cutoff, job.options.output
    )


@command("reports", "output", *STREAM_OPTIONS, "forget_after")
def watch_error_rates(job: Job) -> None:
    """Maintain delivery error rates per topic over sliding windows."""
    deliveries.maintain_error_rates(
        job.stream("reports"), job.kept("error_rates"), job.run()
    ).awaitTermination()


@command("requests", "reports", "output", *STREAM_OPTIONS)
def watch_timeouts(job: Job) -> None:
    """Track messages that were not acknowledged before the timeout."""
    streams = job.stream("requests"), job.stream("reports")
    tables = job.kept("unacknowledged"), job.kept("journal")
    deliveries.track_unacknowledged(*streams, *tables, job.run()).awaitTermination()

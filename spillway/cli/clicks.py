"""Commands that consume the click log."""

from __future__ import annotations

from spillway.cli.options import (
    LOG_SOURCE_OPTIONS,
    STREAM_OPTIONS,
    LOG_SINK_OPTIONS,
    Job,
    command,
)
from spillway.jobs.click_backfill import backfill
from spillway.streaming import click_tables


@command(*LOG_SOURCE_OPTIONS, "output", *STREAM_OPTIONS)
def dedupe_clicks(job: Job) -> None:
    """Maintain a table of deduplicated clicks from a click log."""
    click_tables.keep_clicks(
        job.stream_source(), job.kept("clicks"), job.quarantine(), job.run()
    ).awaitTermination()


@command(*LOG_SOURCE_OPTIONS, *LOG_SINK_OPTIONS, "horizon", *STREAM_OPTIONS)
def drop_resent_clicks(job: Job) -> None:
    """Copy a click log to another log, dropping clicks resent within the deduplication horizon."""
    if job.options.source == job.options.log:
        raise SystemExit("Records keep their topic, so --log must differ from --source")
    click_tables.drop_resent_clicks(
        job.stream_source(), job.log(), job.run(), job.options.horizon
    ).awaitTermination()


@command(*LOG_SOURCE_OPTIONS, "output", *STREAM_OPTIONS, "forget_after")
def count_page_views(job: Job) -> None:
    """Maintain hourly view counts per page from a click log."""
    click_tables.keep_page_counts(
        job.stream_source(), job.kept("page_counts"), job.run()
    ).awaitTermination()


@command(*LOG_SOURCE_OPTIONS, "output", *STREAM_OPTIONS, "forget_after")
def track_sessions(job: Job) -> None:
    """Maintain sessions per key from a click log."""
    click_tables.keep_sessions(
        job.stream_source(), job.kept("sessions"), job.run()
    ).awaitTermination()


@command("source", "kafka_options", "store", "requests", "output")
def backfill_clicks(job: Job) -> None:
    """Merge clicks from a click log, a fallback store and a request log into one table."""
    backfill(
        job.read_source(),
        job.store().read_files(),
        job.read("requests"),
        job.folder("all_clicks"),
    )

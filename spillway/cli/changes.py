"""Commands that consume from or publish to a CDC topic."""

from __future__ import annotations

import logging

from spillway.cli.options import (
    LOG_SOURCE_OPTIONS,
    STREAM_OPTIONS,
    LOG_SINK_OPTIONS,
    Job,
    command,
)
from spillway.jobs import cdc_tables as jobs
from spillway.streaming import cdc_tables as streams
from spillway.streaming import insert_counter

logger = logging.getLogger(__name__)

_CDC_SOURCE_OPTIONS = (*LOG_SOURCE_OPTIONS, "envelope")


@command(*_CDC_SOURCE_OPTIONS, "to", *STREAM_OPTIONS)
def count_inserts(job: Job) -> None:
    """Maintain running insert counts per device and log the query's progress."""
    table = job.kept("insert_counts", job.options.to) if job.options.to else None
    for progress in insert_counter.monitor_progress(
        insert_counter.count_inserts(job.stream_changes(), job.run(), table)
    ):
        logger.info("%s", progress)


@command("baseline", *_CDC_SOURCE_OPTIONS, "output", *STREAM_OPTIONS, "lsn_block")
def count_rows(job: Job) -> None:
    """Maintain the current row count per device."""
    tables = job.kept("row_counts"), job.kept("applied_changes")
    inputs = job.read("baseline"), job.stream_changes()
    streams.maintain_row_counts(
        *inputs, *tables, job.run(), job.options.lsn_block
    ).awaitTermination()


@command("baseline", *_CDC_SOURCE_OPTIONS, "output", *STREAM_OPTIONS)
def mirror(job: Job) -> None:
    """Maintain a mirror of the source table."""
    streams.maintain_mirror(
        job.read("baseline"), job.stream_changes(), job.kept("mirror"), job.run()
    ).awaitTermination()


@command("baseline", *_CDC_SOURCE_OPTIONS, "output", *STREAM_OPTIONS)
def summarize_visits(job: Job) -> None:
    """Maintain a mirror of the source table and a summary per visit."""
    tables = job.kept("mirror"), job.kept("visit_summaries")
    streams.maintain_visit_summaries(
        job.read("baseline"), job.stream_changes(), *tables, job.run()
    ).awaitTermination()


@command(*_CDC_SOURCE_OPTIONS, "output")
def decode_changes(job: Job) -> None:
    """Decode change records into a typed table and quarantine malformed records."""
    jobs.write_changes(
        job.read_changes(), job.snapshot("changes"), job.snapshot("unreadable")
    )


@command(*_CDC_SOURCE_OPTIONS, "output")
def validate_rows(job: Job) -> None:
    """Validate after-images against the table's constraints, writing valid and invalid rows separately."""
    jobs.write_valid_rows(
        job.read_changes(), job.snapshot("valid"), job.snapshot("violating")
    )


@command("baseline", *_CDC_SOURCE_OPTIONS, "output")
def merge_changes(job: Job) -> None:
    """Merge changes into a persisted mirror of the source table in a single batch."""
    jobs.merge_into_mirror(
        job.read("baseline"), job.read_changes(), job.snapshot("merged")
    )


@command("baseline", *_CDC_SOURCE_OPTIONS, "output")
def write_history(job: Job) -> None:
    """Write every version of every row with its validity interval (SCD Type 2)."""
    jobs.write_history(
        job.read("baseline"), job.read_changes(), job.snapshot("history")
    )


@command("baseline", *_CDC_SOURCE_OPTIONS, "output")
def write_net_changes(job: Job) -> None:
    """Write at most one net change per row per day, partitioned by date."""
    jobs.write_daily_net_changes(
        job.read("baseline"), job.read_changes(), job.snapshot("net_changes")
    )


@command(*LOG_SOURCE_OPTIONS, "output")
def compact_log(job: Job) -> None:
    """Write the latest record for each key, dropping keys whose latest record is a tombstone."""
    jobs.write_compacted_log(job.read_changes(), job.snapshot("compacted"))


@command("baseline", "new_dump", *LOG_SINK_OPTIONS, "topic", "lsn")
def capture_changes(job: Job) -> None:
    """Publish the differences between the baseline and a newer dump as change records."""
    if job.options.topic is None:
        raise SystemExit("Name the change topic with --topic")
    jobs.capture_from_dumps(
        job.read("baseline"),
        job.read("new_dump"),
        job.log(),
        job.options.topic,
        job.options.lsn,
    )

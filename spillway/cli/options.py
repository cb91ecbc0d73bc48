"""Shared CLI option definitions and helpers that resolve them to sources and sinks."""

from __future__ import annotations

import argparse
import os
import shlex
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spillway.operators.cdc.envelopes import wrap_bare_envelopes
from spillway.operators.ingest.settlement import DEFAULT_POLICY, STORE_POLICIES
from spillway.operators.replay.ordering import DEFAULT_NUM_WRITERS
from spillway.plans.catalog import all_queries
from spillway.sources.fallback_store import FILES_PER_BATCH, FallbackStore
from spillway.sources.keyed_log import (
    GATEWAY_PRODUCER_OPTIONS,
    KAFKA_SCHEME,
    KeyedLog,
    open_log,
)
from spillway.sources.outputs import AppendOnlyDirectory, Quarantine, SnapshotTable
from spillway.sources.tables import read_table, stream_table
from spillway.sources.upsert_table import UpsertTable
from spillway.streaming import (
    answers,
    cdc_tables,
    click_tables,
    deliveries,
    insert_counter,
)
from spillway.streaming.runs import StreamRun

# Maps each input option to its table name.
_INPUTS = {
    "requests": "ingest_requests",
    "reports": "delivery_reports",
    "buffered": "buffered_clicks",
    "baseline": "visit_baseline",
    "new_dump": "visit_baseline",
}

# Tables maintained by streaming jobs, keyed by their directory under `--output`.
_STATE_TABLES = {
    "insert_counts": insert_counter.counts_table,
    "row_counts": cdc_tables.row_count_table,
    "applied_changes": cdc_tables.applied_change_table,
    "mirror": cdc_tables.mirror_table,
    "visit_summaries": cdc_tables.summary_table,
    "clicks": click_tables.click_table,
    "page_counts": click_tables.page_count_table,
    "sessions": click_tables.session_table,
    "error_rates": deliveries.error_rate_table,
    "unacknowledged": deliveries.unacknowledged_table,
    "journal": deliveries.journal_table,
    "current_answers": answers.answer_table,
    "gateway_journal": deliveries.journal_table,
}

# Commands that only maintain tables, so they can safely be reset and rerun from the earliest offset.
CONSUMERS = {
    "count-inserts": ("insert_counts",),
    "count-rows": ("row_counts", "applied_changes"),
    "mirror": ("mirror",),
    "summarize-visits": ("mirror", "visit_summaries"),
    "dedupe-clicks": ("clicks",),
    "count-page-views": ("page_counts",),
    "track-sessions": ("sessions",),
    "watch-error-rates": ("error_rates",),
    "watch-timeouts": ("unacknowledged", "journal"),
}

# An option without a default is required.
_OPTIONS: dict[str, dict] = {
    **{
        name: {"help": f"Parquet file or folder with the columns of {table}"}
        for name, table in _INPUTS.items()
    },
    "source": {"help": "the log to read"},
    "log": {"help": "the log to send to"},
    "topic": {
        "help": "the one topic to use; needed for changes on a broker (default: all)",
        "default": None,
    },
    "kafka_options": {
        "help": "connector options as NAME=VALUE",
        "nargs": "*",
        "default": (),
    },
    "envelope": {
        "help": "`bare` if there is no payload wrapper",
        "choices": ("wrapped", "bare"),
        "default": "wrapped",
    },
    "store": {"help": "root folder of the fallback store"},
    "output": {"help": "folder for the job's tables and its quarantine"},
    "checkpoint": {"help": "folder in which the job keeps its positions and state"},
    "until": {
        "help": "when to end",
        "choices": ("stopped", "drained"),
        "default": "stopped",
    },
    "interval": {
        "help": "least time between micro-batches, such as '5 minutes'",
        "default": StreamRun.interval,
    },
    "forget_after": {
        "help": "how long to remember an id, such as '14 days' (default: for ever)",
        "default": None,
    },
    "label": {
        "help": "name of this run; repeating it doubles no file",
        "default": None,
    },
    "policy": {
        "help": "when a failed batch is stored",
        "choices": STORE_POLICIES,
        "default": DEFAULT_POLICY,
    },
    "files_per_batch": {
        "help": "most store files per micro-batch",
        "type": int,
        "default": FILES_PER_BATCH,
    },
    "writers": {
        "help": "how many tasks send",
        "type": int,
        "default": DEFAULT_NUM_WRITERS,
    },
    "horizon": {
        "help": "how long an id is remembered",
        "default": click_tables.DEDUPE_HORIZON,
    },
    "cutoff": {"help": "UTC time in ISO format up to which to learn"},
    "name": {
        "help": "a query that `list-queries` shows",
        "choices": all_queries(),
        "metavar": "NAME",
    },
    "data_dir": {"help": "folder with the input tables as <table>.parquet"},
    "parameters": {
        "help": "the query's parameters as NAME=VALUE",
        "nargs": "*",
        "default": (),
    },
    "table": {"help": "a table that a stream keeps", "choices": _STATE_TABLES},
    "consumer": {
        "help": "the command whose checkpoint and tables to reset",
        "choices": CONSUMERS,
    },
    "lsn": {
        "help": "the database's log position at which the new dump was taken",
        "type": int,
    },
    "lsn_block": {
        "help": "span of lsns per block; keep it between runs",
        "type": int,
        "default": cdc_tables.LSN_BLOCK,
    },
    "to": {"help": "folder to write to instead of the console", "default": None},
    "rows": {
        "help": "how many rows to show on the console",
        "type": int,
        "default": None,
    },
}

LOG_SOURCE_OPTIONS = ("source", "topic", "kafka_options")
LOG_SINK_OPTIONS = ("log", "kafka_options")
STREAM_OPTIONS = ("checkpoint", "until", "interval")


class Job:
    """Execution context for a single command invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self._topic = getattr(options, "topic", None)

    def read(self, option: str) -> DataFrame:
        return read_table(self.spark, getattr(self.options, option), _INPUTS[option])

    def stream(self, option: str) -> DataFrame:
        return stream_table(self.spark, getattr(self.options, option), _INPUTS[option])

    def read_source(self) -> DataFrame:
        return self._open(self.options.source).read(self._topic)

    def stream_source(self) -> DataFrame:
        return self._open(self.options.source).stream(self._topic)

    def read_changes(self) -> DataFrame:
        return self._changes(self.read_source)

    def stream_changes(self) -> DataFrame:
        return self._changes(self.stream_source)

    def log(self) -> KeyedLog:
        return self._open(self.options.log)

    def gateway_log(self) -> KeyedLog:
        """Open the log with a fail-fast producer, so failed messages can be stored or returned to the sender."""
        return self._open(self.options.log, **GATEWAY_PRODUCER_OPTIONS)

    def store(self) -> FallbackStore:
        return FallbackStore(self.spark, self.options.store, self._topic)

    def path(self, name: str) -> str:
        return f"{self.options.output}/{name}"

    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.path("quarantine"))

    def folder(self, name: str) -> AppendOnlyDirectory:
        return AppendOnlyDirectory(self.spark, self.path(name))

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name))

    def kept(self, name: str, output_dir: str | None = None) -> UpsertTable:
        return _STATE_TABLES[name](
            self.spark, f"{output_dir or self.options.output}/{name}"
        )

    def run(self) -> StreamRun:
        options = self.options
        retention = getattr(self.options, "forget_after", None)
        return StreamRun(
            options.checkpoint, options.until == "stopped", options.interval, retention
        )

    def _open(self, address: str, **defaults: str) -> KeyedLog:
        return open_log(
            self.spark, address, defaults | parse_key_values(self.options.kafka_options)
        )

    def _changes(self, load: Callable[[], DataFrame]) -> DataFrame:
        if self._topic is None and self.options.source.startswith(KAFKA_SCHEME):
            raise SystemExit(
                "A broker has a topic per captured table; name one with --topic"
            )
        return (
            wrap_bare_envelopes(load())
            if getattr(self.options, "envelope", None) == "bare"
            else load()
        )


class Command(NamedTuple):
    """A subcommand's handler and option names. The subcommand is named after the handler."""

    run: Callable[[Job], None]
    options: Sequence[str]


def command(*option_names: str) -> Callable[[Callable[[Job], None]], Command]:
    """Return a decorator that turns a function into a command with the given options."""
    return lambda handler: Command(handler, list(dict.fromkeys(option_names)))


def add_option(parser: argparse.ArgumentParser, name: str) -> None:
    """Add an option to the parser, using its environment variable as the default if set."""
    settings = dict(_OPTIONS[name])
    if (env_value := os.environ.get(f"SPILLWAY_{name.upper()}")) is not None:
        if env_value not in settings.get("choices", [env_value]):
            parser.error(
                f"SPILLWAY_{name.upper()} must be one of {', '.join(settings['choices'])}"
            )
        settings["default"] = (
            shlex.split(env_value) if "nargs" in settings else env_value
        )
    parser.add_argument(
        f"--{name.replace('_', '-')}", required="default" not in settings, **settings
    )


def parse_key_values(pairs: Sequence[str]) -> dict[str, str]:
    """Parse `NAME=VALUE` strings into a dictionary."""
    return {name: value for name, _, value in (pair.partition("=") for pair in pairs)}

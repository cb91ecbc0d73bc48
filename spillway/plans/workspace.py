"""Input tables and scratch outputs for a single run of a predefined query."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spillway.scratch import scratch_path
from spillway.sources.fallback_store import FallbackStore
from spillway.sources.keyed_log import FileLog
from spillway.sources.ordered_feed import OrderedFeed
from spillway.sources.outputs import AppendOnlyDirectory, Quarantine, SnapshotTable
from spillway.sources.tables import read_table, stream_table
from spillway.streaming.runs import StreamRun


class Workspace:
    """Reads `<data_dir>/<table>.parquet` (a file or directory) and creates outputs in a scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def read(self, table: str) -> DataFrame:
        return read_table(self._spark, f"{self._data_dir}/{table}.parquet", table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self._spark, f"{self._data_dir}/{table}.parquet", table, files_per_batch
        )

    def feed(
        self, table: str, order_by: Sequence[str], rows_per_batch: int
    ) -> OrderedFeed:
        """Create an empty feed with the schema of `table`."""
        return OrderedFeed(
            self._spark, self.path(f"{table}-feed"), table, order_by, rows_per_batch
        )

    def path(self, name: str) -> str:
        return f"{self._scratch}/{name}"

    def run(self, state_stores: int | None = None) -> StreamRun:
        """Create a run that processes all available input and stops. Runs in a workspace share one checkpoint."""
        return StreamRun(self.path("checkpoint"), state_stores=state_stores)

    def log(self) -> FileLog:
        return FileLog(self._spark, self.path("log"))

    def store(self) -> FallbackStore:
        return FallbackStore(self._spark, self.path("store"))

    def quarantine(self) -> Quarantine:
        return Quarantine(self._spark, self.path("quarantine"))

    def folder(self, name: str) -> AppendOnlyDirectory:
        return AppendOnlyDirectory(self._spark, self.path(name))

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self._spark, self.path(name))

    @cached_property
    def _scratch(self) -> str:
        return scratch_path(self._spark, "query")

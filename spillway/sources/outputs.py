"""File sinks whose writes can be retried after a failure without duplicating or losing data.

Data is never overwritten or deleted. Each write goes to its own directory and is considered complete only once
its marker file exists. Each sink assumes a single writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from spillway.sources.locations import Location
from spillway.sources.tables import stream_parquet

# Configures a writer's format, options and partitioning.
WriterLayout = Callable[[DataFrameWriter], DataFrameWriter]


def new_write_label() -> str:
    """Generate a unique label (idempotency key) for a write that is not a retry."""
    return uuid.uuid4().hex


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_noop(df: DataFrame) -> None:
    """Evaluate `df` and discard the output. A retried micro-batch must still run to commit its state."""
    df.write.format("noop").mode("append").save()


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs and return their results.

    If one fails, the others run to completion before the error is raised.
    """
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]


class AppendOnlyDirectory:
    """A plain directory of data files with exactly-once appends per write label.

    Each write is staged under ``_writes/<label>`` (ignored by readers), marked complete, and then moved into
    place. Retrying with the same label only finishes the moves left pending by the previous attempt.
    """

    _COMPLETE = "_COMPLETE"

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._writes = self.root / "_writes"

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df` as Parquet in a new ``write=<label>`` directory, committed with a single rename."""
        self.stage(df, label, lambda writer: writer.format("parquet")).move_to(
            self.root / f"write={label}"
        )

    def append_each(self, df: DataFrame, label: str, partition_col: str) -> None:
        """Stage `df` in one job, then commit one append per integer `partition_col` value in ascending order."""
        staging_dir = self.stage(
            df,
            label,
            lambda writer: writer.format("parquet").partitionBy(partition_col),
        )
        for value in sorted(
            int(name.removeprefix(f"{partition_col}=")) for name in staging_dir.names()
        ):
            partition_dir = staging_dir / f"{partition_col}={value}"
            # The file source orders files by modification time, but these were written in arbitrary order.
            for name in partition_dir.names():
                (partition_dir / name).set_modified(time.time_ns() // 1_000_000)
            partition_dir.move_to(self.root / f"write={label}-{value}")

    def merge(self, df: DataFrame, label: str, partition_by: Sequence[str]) -> None:
        """Append `df` as Parquet to partitions shared by all writes, with one directory rename per partition."""
        staging_dir = self.stage(
            df,
            label,
            lambda writer: writer.format("parquet").partitionBy(*partition_by),
        )
        for partition in staging_dir.matches(
            "/".join(f"{name}=*" for name in partition_by)
        ):
            (staging_dir / partition).move_to(self.root / f"{partition}/write={label}")

    def stage(
        self, df: DataFrame, label: str, configure_writer: WriterLayout
    ) -> Location:
        """Stage `df` using `configure_writer`, unless `label` is already staged, and return the staging directory."""
        attempt_dir = self._complete_attempt(label)
        if attempt_dir:
            write_noop(df)
        else:
            attempt_dir = self._writes / f"{label}/{uuid.uuid4().hex[:12]}"
            configure_writer(df.write).save(f"{attempt_dir.path}/data")
            (attempt_dir / self._COMPLETE).write_text()
        return attempt_dir / "data"

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been fully staged."""
        return self._complete_attempt(label) is not None

    def write_count(self) -> int:
        """Return the number of labelled writes that have been started."""
        return self._writes.entry_count()

    def read(self, schema: StructType | str, label: str | None = None) -> DataFrame:
        """Read all committed Parquet rows, or only those from the `append` with the given `label`."""
        empty_df = empty_dataframe(self.root.spark, schema)
        data_dir = self.root if label is None else self.root / f"write={label}"
        if not data_dir.exists():
            return empty_df
        return (
            data_dir.spark.read.schema(schema)
            .parquet(data_dir.path)
            .select(*empty_df.columns)
        )

    def stream(self, schema: str) -> DataFrame:
        """Stream existing and future rows written by `append`."""
        self.root.make_folder()
        return stream_parquet(self.root.spark, self.root.path, schema)

    def _complete_attempt(self, label: str) -> Location | None:
        attempts_dir = self._writes / label
        completed = (
            name
            for name in attempts_dir.names()
            if (attempts_dir / f"{name}/{self._COMPLETE}").exists()
        )
        return next((attempts_dir / name for name in completed), None)


class Quarantine(AppendOnlyDirectory):
    """A dead-letter sink for rejected rows. These are sparse, so they are rebalanced to avoid small files."""

    def append(self, df: DataFrame, label: str) -> None:
        super().append(df.hint("rebalance"), label)


class SnapshotTable:
    """A Parquet table stored as versioned full snapshots.

    Each `replace` publishes a new numbered version, and readers see the latest complete one. A job can therefore
    read the table while writing the next version, and a failed or retried run never exposes partial or mixed data.
    """

    _SCHEMA = "_schema.json"

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._published = self._root / "_published"

    def exists(self) -> bool:
        return bool(self._published.names())

    def current_path(self) -> str:
        """Return the path of the latest version, for readers that do not use this library."""
        versions = self._published.names()
        if not versions:
            raise FileNotFoundError(f"No table has been published at {self._root.path}")
        return f"{self._root.path}/{versions[-1]}"

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish `df` as a new table version and return a DataFrame that reads from it."""
        version = f"v{len(self._published.names()):08d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(list(partition_by)).parquet(f"{self._root.path}/{version}")
        (self._root / f"{version}/{self._SCHEMA}").write_text(df.schema.json())
        (self._published / version).write_text()
        return self.read()

    def read(self) -> DataFrame:
        spark = self._root.spark
        path = self.current_path()
        schema = StructType.fromJson(
            json.loads(Location(spark, f"{path}/{self._SCHEMA}").read_text())
        )
        return spark.read.schema(schema).parquet(path).select(*schema.names)

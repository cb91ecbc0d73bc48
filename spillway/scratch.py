"""Scratch storage for intermediate results that must survive executor loss.

Results are written to an application-specific subdirectory of the shared directory configured by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spillway.sources.locations import Location

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_PROCESS_DIR_NAME = f"spillway-{uuid.uuid4().hex}"

# Minimum input bytes per task when writing an intermediate result.
_MIN_BYTES_PER_TASK = 8 << 20
_MAX_TASKS = 2**31 - 1

_created_dirs: set[str] = set()

# Parent directory for scratch paths created during the current `run_steps` step.
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _get_process_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spillway-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_PROCESS_DIR_NAME}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    process_dir = _get_process_dir(spark)
    _created_dirs.add(process_dir)
    return f"{_step_dir.get() or process_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that still read from it."""
    while _created_dirs:
        Location(spark, _created_dirs.pop()).remove_tree()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage, lets later passes read individual columns without reparsing, and gives the
    planner accurate size statistics for choosing join strategies.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so a long-running stream does not fill scratch storage."""
    path = scratch_path(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, path, partition_by)
    finally:
        Location(rows.sparkSession, path).remove_tree()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch on the executors and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_steps(
    rows: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Apply `steps` to `rows` in order, materializing each result to scratch storage with `write`.

    Once a result is written, the step's intermediate files and the previous result are deleted. Scratch storage
    therefore holds at most two results and one step's intermediate files, regardless of the number of steps.
    """
    spark, previous_dir = rows.sparkSession, None
    for step in steps:
        work_dir, result_dir = (
            Location(spark, scratch_path(spark, prefix))
            for prefix in ("step", "result")
        )
        with _use_scratch_dir(work_dir):
            rows = step(rows)
        with _use_scratch_dir(result_dir):
            rows = write(rows)
        work_dir.remove_tree()
        if previous_dir is not None:
            previous_dir.remove_tree()
        previous_dir = result_dir
    return rows


@contextmanager
def _use_scratch_dir(folder: Location) -> Iterator[None]:
    token = _step_dir.set(folder.path)
    try:
        yield
    finally:
        _step_dir.reset(token)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.coalesce(_estimate_num_partitions(rows)).write.partitionBy(
        list(partition_by)
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the number of output partitions from the input size.

    Shuffle partitions are sized for the largest table, which would split a small result into many tiny files.
    Inputs of unknown size are treated as very large, and the estimate is at least two partitions per core.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(
        max(
            2 * rows.sparkSession.sparkContext.defaultParallelism,
            n_bytes // _MIN_BYTES_PER_TASK,
        ),
        _MAX_TASKS,
    )

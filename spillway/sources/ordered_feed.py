"""Replay an archived table as an ordered stream."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spillway.functions.columns import floor_div
from spillway.operators.ordered import count_before, with_window_measures
from spillway.operators.skew import get_shuffle_partitions
from spillway.schemas import PORTION_COLUMN, TABLE_SCHEMAS
from spillway.sources.locations import Location
from spillway.sources.tables import stream_parquet


class OrderedFeed:
    """Streams rows in micro-batches of exactly `rows_per_batch`; the last batch of each `add` may be smaller.

    Archive files are unordered, but a replay must process the oldest rows first. Rows are therefore numbered and
    written under `path` as one file per micro-batch. The file source orders files by modification time, so those
    times are set in batch order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        order_by: Sequence[str],
        rows_per_batch: int,
    ):
        self._root = Location(spark, path)
        self._schema = TABLE_SCHEMAS[table]
        self._order = order_by
        self._rows_per_batch = rows_per_batch
        self._clock_ms = int(time.time()) * 1_000
        self._root.make_folder()

    def add(self, df: DataFrame) -> None:
        """Append `df` after all previously added rows. Fails if the file system cannot set modification times."""
        arrival_dir = self._root / f"arrival-{self._root.entry_count()}"
        numbered_df = with_window_measures(df, [], self._order, batch=count_before())
        batched_df = numbered_df.withColumn(
            "batch", floor_div(col("batch"), self._rows_per_batch)
        )
        batched_df = batched_df.withColumn(
            PORTION_COLUMN, col("batch") + len(self._root.matches("*/batch=*"))
        )
        writer = batched_df.repartition(
            get_shuffle_partitions(df.sparkSession), "batch"
        ).write
        writer.option("maxRecordsPerFile", 0).partitionBy("batch").parquet(
            arrival_dir.path
        )
        for part_file in sorted(
            arrival_dir.matches("batch=*/part-*"), key=_parse_batch_number
        ):
            self._clock_ms += 1_000
            (arrival_dir / part_file).set_modified(self._clock_ms)
            if (arrival_dir / part_file).modified() != self._clock_ms:
                raise OSError(
                    f"{self._root.path} does not keep file dates, so a stream would read it out of order"
                )

    def stream(self) -> DataFrame:
        """Stream existing and future rows in order."""
        return stream_parquet(
            self._root.spark,
            f"{self._root.path}/*/batch=*",
            self._schema,
            files_per_batch=1,
        )

    def stream_ahead(self, max_portions: int) -> DataFrame:
        """Stream up to `max_portions` batches of `stream` per trigger, with the original batch number in `portion`."""
        schema = f"{self._schema}, {PORTION_COLUMN} bigint"
        return stream_parquet(
            self._root.spark,
            f"{self._root.path}/*/batch=*",
            schema,
            files_per_batch=max_portions,
        )


def _parse_batch_number(file: str) -> int:
    return int(file.partition("/")[0].removeprefix("batch="))

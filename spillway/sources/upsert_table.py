"""A keyed Parquet table for streaming upserts whose cost depends only on the micro-batch size."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    transform,
)
from pyspark.sql.types import StructType

from spillway.operators.skew import first_per_key, salted_join
from spillway.sources.locations import Location
from spillway.sources.outputs import write_noop, empty_dataframe

# Number of same-tier segments compacted into one, so each row is rewritten a logarithmic number of times.
_COMPACTION_FAN_IN = 8

# Block numbers are taken modulo this value, which bounds the partitions per segment and the blocks per lookup.
_MAX_BLOCKS = 4_096


class _Segment(NamedTuple):
    """A directory containing upserts `first` through `last`, with one row per key."""

    first: int
    last: int
    label: str
    name: str

    @classmethod
    def parse(cls, name: str) -> _Segment:
        first, last, _, label = name.split("-", 3)
        return cls(int(first), int(last), label, name)


class UpsertTable:
    """A merge-on-read table with one row per key.

    Keys arrive in arbitrary order, so copy-on-write would rewrite the whole table for every micro-batch.
    Instead, each upsert appends a segment, and segments are compacted as they accumulate.

    For each key, the first row by `precedence` is kept, with ties resolved by the latest write. If precedence is
    derived from the data, the table's contents do not depend on the order of the upserts.

    `filed_by` partitions each segment by block, such as a day. A lookup then reads only the requested blocks,
    so its cost does not grow with the table's history.

    Segments replaced by compaction remain on disk for active readers. They are listed in ``_retired``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[Column | str] = (),
    ):
        self._spark = spark
        self._location = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _upsert_no bigint, _removed boolean"
        self._key = key
        self._precedence = precedence
        self._blocks: Column | None = None

    def filed_by(self, blocks: Column) -> UpsertTable:
        """Return a handle to this table that writes each row to the partition of every block in the array `blocks`.

        A row's blocks must include those of the rows it replaces.
        """
        partitioned_table = copy.copy(self)
        partitioned_table._blocks = blocks
        return partitioned_table

    def claim(self, query_id: str) -> None:
        """Register the streaming query that owns this table. Reject any other, since it would reapply all data."""
        owner_dir = self._root / "_owner"
        if any(name != query_id for name in owner_dir.names()):
            raise RuntimeError(
                f"{self._location.path} belongs to another checkpoint; reset its consumer to rebuild it"
            )
        (owner_dir / query_id).make_folder()

    def reset(self) -> None:
        """Empty the table and release its ownership. Existing files remain on disk."""
        self._location.start_anew()

    def is_new(self) -> bool:
        """Return True if nothing has been upserted yet."""
        return not self._segments()

    def upsert(self, df: DataFrame, label: str, remove: Column | None = None) -> None:
        """Insert or replace the rows of `df`, deleting those that match `remove`. Keys in `df` must be unique.

        Retrying the latest label, as a restarted stream does, leaves the table unchanged.
        """
        segments = self._segments()
        if any(segment.label == label for segment in segments):
            write_noop(df)
            return
        self._fold(segments)
        upsert_no = segments[-1].last + 1 if segments else 0
        versions_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema),
            lit(upsert_no).cast("bigint").alias("_upsert_no"),
            (lit(False) if remove is None else remove).alias("_removed"),
        )
        self._add_segment(versions_df, upsert_no, upsert_no, label)

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later upserts. Filters on key columns are pushed down."""
        paths = self._folders(self._segments())
        return self._current(self._versions(paths), paths)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows of the latest upsert, identified by `label`. Each row appears once per block it is in."""
        (segment,) = (segment for segment in self._segments() if segment.label == label)
        return self._present(self._versions(self._folders([segment])))

    def in_blocks(
        self,
        blocks_df: DataFrame,
        keys_df: DataFrame | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the blocks listed in the single array column of `blocks_df`. Other rows may also be returned.

        If `keys_df` is given, return only matching rows. It holds distinct values of a subset of the key columns.
        If `before` is set to the label of the latest upsert, return the rows as they were before that upsert.
        """
        segments = [segment for segment in self._segments() if segment.label != before]
        block_ids = []
        if segments:
            exploded_df = blocks_df.select(explode(blocks_df.columns[0]).alias("block"))
            (block_ids,) = exploded_df.agg(
                collect_set(pmod("block", lit(_MAX_BLOCKS)))
            ).first()
        paths = self._folders(segments, set(block_ids))
        versions_df = self._versions(paths)
        if keys_df is not None:
            versions_df = salted_join(
                versions_df, keys_df, keys_df.columns, "left_semi"
            )
        return self._current(versions_df, paths)

    @property
    def _root(self) -> Location:
        return self._location.current()

    @property
    def _live(self) -> Location:
        return self._root / "_live"

    def _current(self, versions_df: DataFrame, paths: list[str]) -> DataFrame:
        return self._present(
            self._winners(versions_df) if len(paths) > 1 else versions_df
        )

    def _present(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.filter(~col("_removed")).select(*self._schema.names)

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(
            versions_df, self._key, [*self._precedence, desc("_upsert_no")]
        )

    def _versions(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _folders(
        self, segments: list[_Segment], block_ids: set[int] | None = None
    ) -> list[str]:
        """List partition paths for `block_ids` (default: all). Unpartitioned segments are always included whole."""
        # Filter with a glob pattern, because each listed entry costs several JVM calls.
        pattern = (
            "block=*"
            if block_ids is None
            else "block={" + ",".join(map(str, block_ids)) + "}"
        )
        root, paths = self._root, []
        for segment_dir in (root / segment.name for segment in segments):
            matched_paths = [
                (segment_dir / name).path for name in segment_dir.matches(pattern)
            ]
            paths += (
                matched_paths
                if matched_paths or segment_dir.has_match("block=*")
                else [segment_dir.path]
            )
        return paths

    def _segments(self) -> list[_Segment]:
        """List live segments, oldest first, skipping any already superseded by an interrupted compaction."""
        candidates = sorted(
            map(_Segment.parse, self._live.names()), key=lambda s: (s.first, -s.last)
        )
        segments: list[_Segment] = []
        for segment in candidates:
            if not segments or segment.last > segments[-1].last:
                segments.append(segment)
        return segments

    def _add_segment(
        self, versions_df: DataFrame, first: int, last: int, label: str
    ) -> None:
        name = f"{first:010d}-{last:010d}-{uuid.uuid4().hex[:8]}-{label}"
        writer = versions_df.write
        if self._blocks is not None:
            block_ids = array_distinct(
                transform(self._blocks, lambda block: pmod(block, lit(_MAX_BLOCKS)))
            )
            exploded_df = versions_df.withColumn("block", explode(block_ids))
            writer = exploded_df.hint("rebalance", "block").write.partitionBy("block")
        writer.parquet(f"{self._root.path}/{name}")
        (self._live / name).write_text()

    def _fold(self, segments: list[_Segment]) -> None:
        latest = segments[-_COMPACTION_FAN_IN:]
        if (
            len(latest) < _COMPACTION_FAN_IN
            or len({segment.last - segment.first for segment in latest}) > 1
        ):
            return
        compacted_df = self._winners(self._versions(self._folders(latest)))
        self._add_segment(compacted_df, latest[0].first, latest[-1].last, "folded")
        for segment in latest:
            (self._live / segment.name).move_to(self._root / f"_retired/{segment.name}")
        self._fold(self._segments())

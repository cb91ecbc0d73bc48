"""Remove boilerplate lines shared by many documents, such as menus and footers, using a compact index.

A line's *key* is the line with surrounding whitespace trimmed and A-Z lowercased. Keys are hashed to 128 bits.
Each index shard uses a minimal perfect hash over its distinct hashes to address three arrays: 64-bit fingerprints,
document counts, and the largest document id per key. This takes about 20 bytes per key and stores no text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spillway.llm.batches import as_list, map_slices, sliced_udf
from spillway.llm.corpus import (
    checkpointed,
    document_id,
    document_key,
    unique_column_name,
    text_bytes,
    with_fields,
    join_annotations,
)
from spillway.llm.perfect_hash import PerfectHash
from spillway.operators.skew import salted_join

_KEY_DDL = "key struct<doc_id bigint, content bigint>"
_SHARD_DDL = "shard bigint, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary, owners binary"
_RESULT_DDL = "text string, n_lines bigint, n_dropped bigint"
_RESULT_FIELDS = ("text", "n_lines", "n_dropped")


@dataclass(frozen=True)
class LineIndex:
    """Index of keys with at least `min_chars` code points that occur in multiple documents, one row per shard."""

    shards: DataFrame
    shard_count: int
    shard_keys: int
    size_bytes: int
    min_chars: int


def dedupe_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Deduplicate lines across `docs`, updating `text` and adding `n_lines` (the original count) and `n_dropped`.

    If a key has at least `min_chars` code points and occurs under at least `min_docs` distinct ids, its lines are
    removed from every document except the one with the largest of those ids. The remaining lines are unchanged
    and joined with line feeds.

    Each input row produces one output row. Null or empty text counts as one empty line and is returned as an empty
    string. Rows with the same id count as one document; rows with a null id are not counted but are still cleaned.
    Extra columns pass through unless a result column overwrites them, and empty input produces empty output.
    """
    return drop_indexed_lines(docs, build_line_index(docs, min_chars), min_docs)


def build_line_index(
    docs: DataFrame, min_chars: int = 40, shard_keys: int = 1_000_000
) -> LineIndex:
    """Compute each line's document frequency and index the duplicates in shards of about `shard_keys` keys.

    Keys that occur in only one document are omitted, since a lookup miss already implies the line is not shared.
    """
    line_stats = (
        _compute_line_hashes(docs, min_chars)
        .groupBy("hash", "fingerprint")
        .agg(
            count_distinct("key.doc_id").alias("count"),
            F.max("key.doc_id").alias("owner"),
        )
    )
    duplicates = checkpointed(line_stats.filter("count > 1"))
    shard_count = max(1, math.ceil(duplicates.count() / shard_keys))
    sharded = duplicates.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
    shards = checkpointed(sharded.applyInArrow(_build_shard, _SHARD_DDL))
    shard_bytes = sum(
        length(name).cast("bigint")
        for name in ("bits", "fingerprints", "counts", "owners")
    )
    return LineIndex(
        shards,
        shard_count,
        shard_keys,
        shards.agg(F.sum(shard_bytes)).first()[0] or 0,
        min_chars,
    )


def drop_indexed_lines(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Deduplicate lines as in `dedupe_lines`, using a prebuilt index that can be reused across thresholds or inputs.

    An index of up to `broadcast_bytes` is broadcast to avoid a shuffle. A larger index stays partitioned, and the
    line hashes are shuffled to their shards. Both strategies produce the same result.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2.")
    spark = docs.sparkSession
    if index.size_bytes <= broadcast_bytes:
        shards = spark.sparkContext.broadcast(
            {row.shard: _Shard(row.asDict()) for row in index.shards.collect()}
        )
        probe = partial(
            _probe_and_drop, shards, index.shard_count, index.min_chars, min_docs
        )
        return with_fields(
            docs,
            sliced_udf(spark, probe, _RESULT_DDL)(text_bytes(), document_id()),
            _RESULT_FIELDS,
        )

    lines_col = unique_column_name(docs, "lines")
    annotated = join_annotations(
        docs,
        document_key(),
        checkpointed(_probe_partitioned_index(docs, index, min_docs)),
        lines_col,
    )
    cleaned = sliced_udf(spark, _drop_lines, _RESULT_DDL)(text_bytes(), lines_col)
    return with_fields(annotated, cleaned, _RESULT_FIELDS).drop(lines_col)


class _Shard:
    """A single index shard, deserialized from its row for lookups."""

    def __init__(self, row: Mapping):
        self._hash = PerfectHash(row["level_sizes"], bytes(row["bits"]))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(self._fingerprints)}"
        )
        self._owners = np.frombuffer(row["owners"], "<i8")

    def drops(self, hashes: np.ndarray, doc_ids: pa.Array, min_docs: int) -> np.ndarray:
        """Return a mask of lines to drop: those found in at least `min_docs` documents, except the owner's copies."""
        positions = self._hash.index_of(hashes)
        is_frequent = (
            (positions >= 0)
            & (self._fingerprints[positions] == hashes[:, 1])
            & (self._counts[positions] >= min_docs)
        )
        is_owner = np.asarray(doc_ids.is_valid()) & (
            self._owners[positions] == doc_ids.fill_null(0).to_numpy()
        )
        return is_frequent & ~is_owner


def _compute_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, line_numbers, hashes = _hash_keys(as_list(batch["text"]), min_chars)
        high, low = hashes.view(np.int64).T
        return pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "line": line_numbers,
                "hash": high,
                "fingerprint": low,
            }
        )

    keyed_docs = docs.select(document_key().alias("key"), text_bytes())
    return map_slices(
        keyed_docs,
        hash_batch,
        f"{_KEY_DDL}, line bigint, hash bigint, fingerprint bigint",
    )


def _hash_keys(
    texts: list[bytes], min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and hash of every key with at least `min_chars` code points.

    Lowercasing and trimming use `bytes` methods, so they only affect ASCII characters.
    """
    positions, digests = [], []
    for row, text in enumerate(texts):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key) >= min_chars and (
                key.isascii() or len(key.decode()) >= min_chars
            ):
                positions += (row, line_number)
                digests.append(xxhash.xxh3_128_digest(key))
    rows, line_numbers = np.array(positions, np.int64).reshape(-1, 2).T
    return rows, line_numbers, np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _shard_id(shard_count: int) -> Column:
    return pmod("hash", lit(shard_count))


def _extract_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [table["hash"].to_numpy(), table["fingerprint"].to_numpy()]
    ).view(np.uint64)


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = _extract_hashes(keys)
    counts = keys["count"].to_numpy()
    perfect_hash = PerfectHash.build(hashes)
    order = np.argsort(perfect_hash.index_of(hashes))
    row = {
        "shard": keys["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": hashes[order, 1].tobytes(),
        "counts": counts[order].astype(np.min_scalar_type(counts.max())).tobytes(),
        "owners": keys["owner"].to_numpy()[order].tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_and_drop(
    shards: Broadcast,
    shard_count: int,
    min_chars: int,
    min_docs: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> pa.Array:
    rows, line_numbers, hashes = _hash_keys(as_list(texts), min_chars)
    shard_ids = hashes.view(np.int64)[:, 0] % shard_count
    drop_mask = np.zeros(len(rows), bool)
    for shard_id, shard in shards.value.items():
        indices = np.flatnonzero(shard_ids == shard_id)
        drop_mask[indices] = shard.drops(
            hashes[indices], doc_ids.take(rows[indices]), min_docs
        )
    offsets = np.searchsorted(rows[drop_mask], np.arange(len(texts) + 1))
    return _drop_lines(
        texts, pa.ListArray.from_arrays(offsets, line_numbers[drop_mask])
    )


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Return the line numbers to drop from each document.

    To limit skew, shards are replicated so that each replica handles at most about `index.shard_keys` probes.
    """

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(probes) and len(shard)):
            return probes.select(["key", "line"]).slice(0, 0)
        doc_ids = probes["key"].combine_chunks().field("doc_id")
        drop_mask = _Shard(shard.to_pylist()[0]).drops(
            _extract_hashes(probes), doc_ids, min_docs
        )
        return probes.select(["key", "line"]).filter(drop_mask)

    probes = checkpointed(
        _compute_line_hashes(docs, index.min_chars).withColumn(
            "shard", _shard_id(index.shard_count)
        )
    )
    replica_counts = checkpointed(
        probes.groupBy("shard").agg(ceil(count("*") / index.shard_keys).alias("copies"))
    )
    salted_probes = salted_join(probes, replica_counts, ["shard"]).withColumn(
        "copy", pmod(xxhash64("key", "line"), "copies")
    )
    replicas = index.shards.join(replica_counts, "shard").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    cogrouped = (
        salted_probes.drop("copies")
        .groupBy("shard", "copy")
        .cogroup(replicas.drop("copies").groupBy("shard", "copy"))
    )
    return (
        cogrouped.applyInArrow(probe_shard, f"{_KEY_DDL}, line bigint")
        .groupBy("key")
        .agg(collect_set("line").alias("lines"))
    )


def _drop_lines(text_column: pa.Array, line_numbers: pa.Array) -> pa.Array:
    texts = as_list(text_column)
    n_lines = []
    n_dropped = []
    for row, row_line_numbers in enumerate(line_numbers.to_pylist()):
        lines_to_drop = set(row_line_numbers or ())
        n_lines.append(texts[row].count(b"\n") + 1)
        n_dropped.append(len(lines_to_drop))
        if lines_to_drop:
            lines = enumerate(texts[row].split(b"\n"))
            texts[row] = b"\n".join(
                line for line_number, line in lines if line_number not in lines_to_drop
            )
    columns = [
        pa.array(texts, pa.binary()).view(pa.string()),
        pa.array(n_lines),
        pa.array(n_dropped),
    ]
    return pa.StructArray.from_arrays(columns, _RESULT_FIELDS)

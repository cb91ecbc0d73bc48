"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into shards, so each shard
reflects the length distribution of the corpus. Each shard is packed independently, longest chunk first.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spillway.llm.batches import (
    binary_array,
    flatten_binary,
    map_slices,
    explode_indices,
    ship_library,
)
from spillway.llm.corpus import document_id, unique_column_name, text_bytes, with_fields
from spillway.llm.tokenizer import ID_BYTES, encoder_for, pack_ids, read_definition

WINDOW = 4_096

# Each shard leaves about one sequence partially filled, which is negligible at this many documents per shard.
SHARD_DOCUMENTS = 8_192


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Chunk `docs` with `split_into_windows` and assign sequences with `pack_best_fit`, retaining the token ids."""
    return pack_best_fit(
        split_into_windows(docs, tokenizer_path, end_id, window),
        shard_count(docs),
        window,
    )


def shard_count(docs: DataFrame, docs_per_shard: int = SHARD_DOCUMENTS) -> int:
    return max(1, math.ceil(docs.count() / docs_per_shard))


def split_into_windows(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into chunks of `window` tokens plus any remainder.

    Return `(doc_id, start, length, doc_tokens, ids)` for each chunk. Null or empty text produces one chunk
    containing only `end_id`. Duplicate rows and null ids are processed normally, extra columns are ignored, and
    empty input produces empty output.
    """
    split_batch = partial(
        _encode_and_split, read_definition(tokenizer_path), end_id, window
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_slices(docs.select(document_id(), text_bytes()), split_batch, schema)


def pack_best_fit(chunks: DataFrame, shards: int, window: int = WINDOW) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk, whose `length` must be between 1 and `window`.

    Each chunk goes to the open sequence with the smallest remaining capacity that fits it. Length ties are broken
    by `doc_id` and `start`, so task retries are deterministic. Sequence ids are unique but not consecutive. All
    other columns are shuffled too, although they never reach Python, so drop `ids` if only the assignments are needed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    shard_col = unique_column_name(chunks, "shard")
    sharded = chunks.withColumn(
        shard_col, pmod(xxhash64("doc_id", "start", "length"), lit(shards))
    )
    sorted_chunks = sharded.repartition(shard_col).sortWithinPartitions(
        shard_col, desc("length"), "doc_id", "start"
    )

    def pack_partition(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _place(shards, window, batches)

    ship_library(chunks.sparkSession)
    # Assignments depend on preceding rows, so the optimizer must not remove the sort or push filters below the UDF.
    pack_udf = arrow_udf(
        pack_partition, "struct<sequence_id: bigint, offset: bigint>"
    ).asNondeterministic()
    return with_fields(
        sorted_chunks, pack_udf(shard_col, "length"), ("sequence_id", "offset")
    ).drop(shard_col)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate the binary `ids` of packed chunks into `(sequence_id, n_tokens, doc_ids, offsets, ids)` rows.

    `ids` is padded to `window` unless its length is a power of two, which already fits a batch of shorter sequences.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            concatenated_ids,
            (padded_length * ID_BYTES).cast("int"),
            lit(pack_ids([pad_id])),
        ).alias("ids"),
    )


class OpenSequences:
    """A shard's partially filled sequences, indexed by remaining capacity in a segment tree.

    Leaf `r` stores `r` while some sequence has exactly that much capacity left, and each internal node stores the
    maximum of its children. Placing a chunk therefore takes `O(log(window))` time, however many sequences are open.
    """

    def __init__(self, window: int):
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fitting sequence, or a new one if none fits. Return the sequence index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece has {length} tokens, which is not between 1 and {self._window}."
            )
        if self._most_room[1] >= length:
            capacity = self._tightest_room(length)
            sequence_index = self._by_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_index = self._opened
            self._opened += 1
        if capacity > length:
            self._by_room[capacity - length].append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._first_leaf + capacity
        tree[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _encode_and_split(
    definition: str, end_id: int, window: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    encoded = encoder_for(definition).encode(batch["text"])
    data, offsets = flatten_binary(
        pc.binary_join_element_wise(encoded, pack_ids([end_id]), b"")
    )
    token_counts = np.diff(offsets) // ID_BYTES
    rows, chunk_indices = explode_indices(-(-token_counts // window))
    starts = chunk_indices * window
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": np.minimum(window, token_counts[rows] - starts),
            "doc_tokens": token_counts[rows],
            "ids": binary_array(
                data, np.append(offsets[rows] + starts * ID_BYTES, len(data))
            ),
        }
    )


def _place(
    shards: int, window: int, batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    """Yield sequence ids and offsets for a sorted stream of shard ids and chunk lengths.

    Only the indices of open sequences are kept in memory between batches.
    """
    current_shard_id, open_sequences = None, None
    for shard_ids, lengths in batches:
        assignments = np.empty((2, len(lengths)), np.int64)
        for row, (shard_id, length) in enumerate(
            zip(shard_ids.to_pylist(), lengths.to_pylist())
        ):
            if shard_id != current_shard_id:
                current_shard_id = shard_id
                open_sequences = OpenSequences(window)
            sequence_index, offset = open_sequences.place(length)
            assignments[:, row] = sequence_index * shards + shard_id, offset
        yield pa.StructArray.from_arrays(
            [pa.array(assignments[0]), pa.array(assignments[1])],
            ["sequence_id", "offset"],
        )

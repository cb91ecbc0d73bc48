"""BPE encoding and decoding, with chunk-level deduplication of text shared between documents.

Content-defined chunking picks boundaries with a rolling hash of the preceding bytes, so a shared passage produces
the same chunks regardless of its offset. Chunks that occur more than once are encoded once for the whole corpus.
A chunk boundary can fall inside a word, so each boundary is then repaired by re-encoding the surrounding text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
)

from spillway.llm.batches import (
    as_list,
    binary_array,
    flatten_binary,
    map_slices,
    mix64,
    sliced_udf,
)
from spillway.llm.corpus import (
    checkpointed,
    document_id,
    document_key,
    split_by_bloom_filter,
    text_bytes,
    join_annotations,
)
from spillway.llm.tokenizer import (
    ID_BYTES,
    encoder_for,
    read_definition,
    word_boundaries,
)
from spillway.operators.skew import first_per_key, salted_join, no_broadcast

CHUNK_BYTES = 1_024

# The gear hash shifts and adds a random value per byte, giving an effective window of 32 bytes.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_MIN_CHUNK_BYTES = 64


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return `(doc_id, n_tokens, ids, reused_bytes)` per row, matching the tokenizer's output on the full text.

    `ids` holds packed token ids with no special tokens added. `reused_bytes` counts the bytes covered by shared
    chunks, and `chunk_bytes` sets the mean chunk size. With `round_trip`, the same tasks also add a `decoded`
    column, equivalent to calling `decode_documents`.

    Null text is treated as empty and yields no tokens. Duplicate rows and null document ids are encoded normally,
    extra columns are ignored, and empty input gives empty output. Each task holds a few megabytes of text at a
    time, or a single larger document.
    """
    definition = read_definition(tokenizer_path)
    texts = docs.select(document_id(), text_bytes())
    chunks = checkpointed(content_defined_chunks(texts, chunk_bytes))
    encoded_chunks = checkpointed(encode_shared_chunks(texts, chunks, definition))

    candidates, _ = split_by_bloom_filter(
        chunks, col("digest"), encoded_chunks.select("digest")
    )
    matches = salted_join(
        candidates, no_broadcast(encoded_chunks), ["digest"], sample_from=chunks
    )
    reusable = checkpointed(
        matches.groupBy("key").agg(
            collect_set(struct("start", "end", "ids")).alias("chunks")
        )
    )

    schema = "n_tokens bigint, ids binary, reused_bytes bigint" + (
        ", decoded string" if round_trip else ""
    )
    assemble_udf = sliced_udf(
        docs.sparkSession, partial(_assemble_token_ids, definition, round_trip), schema
    )
    annotated = join_annotations(texts, document_key(), reusable, "chunks")
    return annotated.select(
        "doc_id", assemble_udf("text", "chunks").alias("encoded")
    ).select("doc_id", "encoded.*")


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed `ids` into a `decoded` column. Special tokens are kept, and null is treated as empty."""
    decode_udf = sliced_udf(
        encoded_docs.sparkSession,
        partial(_decode, read_definition(tokenizer_path)),
        "string",
    )
    return encoded_docs.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def content_defined_chunks(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split UTF-8 `texts` into chunks and return `(key, start, end, digest)` rows with byte offsets."""
    schema = "key struct<doc_id bigint, content bigint>, start bigint, end bigint, digest binary"
    return map_slices(
        texts.select(document_key().alias("key"), "text"),
        partial(_chunk_batch, chunk_bytes),
        schema,
    )


def encode_shared_chunks(
    texts: DataFrame, chunks: DataFrame, definition: str
) -> DataFrame:
    """Encode each repeated chunk once, from the first document containing it, and return `(digest, ids)` rows."""
    first_occurrence = F.min(struct("key", "start", "end")).alias("first")
    shared_chunks = (
        chunks.groupBy("digest")
        .agg(count("*").alias("uses"), first_occurrence)
        .filter("uses > 1")
    )
    chunk_list = collect_list(struct("digest", "first.start", "first.end")).alias(
        "chunks"
    )
    chunks_by_doc = checkpointed(
        shared_chunks.groupBy(col("first.key").alias("key")).agg(chunk_list)
    )

    keyed_texts = texts.select(document_key().alias("key"), "text")
    candidates, _ = split_by_bloom_filter(
        keyed_texts, col("key"), chunks_by_doc.select("key")
    )
    source_docs = first_per_key(candidates, ["key"], ["key"]).join(
        no_broadcast(chunks_by_doc), "key"
    )
    return map_slices(
        source_docs.drop("key"),
        partial(_encode_chunks, definition),
        "digest binary, ids binary",
    )


def _chunk_batch(chunk_bytes: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten_binary(batch["text"])
    rolling_hash = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << np.uint32(shift)

    cut_points = np.flatnonzero(rolling_hash[:-1] <= (2**32 - 1) // chunk_bytes) + 1
    offset_in_doc = (
        cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    )
    is_char_boundary = (data[cut_points] & 0xC0) != 0x80
    cut_points = cut_points[is_char_boundary & (offset_in_doc >= _MIN_CHUNK_BYTES)]
    boundaries = np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _MIN_CHUNK_BYTES], offsets
    )

    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    digests = pa.array(
        map(xxhash.xxh3_128_digest, as_list(binary_array(data, boundaries))),
        pa.binary(),
    )
    starts = boundaries[:-1] - offsets[row_indices]
    ends = boundaries[1:] - offsets[row_indices]
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "start": starts,
            "end": ends,
            "digest": digests,
        }
    )


def _encode_chunks(definition: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    chunk_texts = [
        text[chunk["start"] : chunk["end"]]
        for text, chunks in zip(as_list(batch["text"]), batch["chunks"].to_pylist())
        for chunk in chunks
    ]
    ids = encoder_for(definition).encode(pa.array(chunk_texts, pa.binary()))
    return pa.record_batch(
        {"digest": batch["chunks"].flatten().field("digest"), "ids": ids}
    )


def _assemble_token_ids(
    definition: str, round_trip: bool, text_column: pa.Array, chunk_column: pa.Array
) -> pa.Array:
    """Encode each document's text outside its shared chunks and merge the result with the cached chunk token ids."""
    encoder = encoder_for(definition)
    texts = as_list(text_column)
    doc_caches = [
        {(c["start"], c["end"]): c["ids"] for c in chunks or ()}
        for chunks in chunk_column.to_pylist()
    ]
    boundaries_by_doc = [
        sorted({0, len(text)}.union(*cache)) for text, cache in zip(texts, doc_caches)
    ]
    uncached_texts = [
        text[start:end]
        for text, cache, boundaries in zip(texts, doc_caches, boundaries_by_doc)
        for start, end in pairwise(boundaries)
        if (start, end) not in cache
    ]
    uncached_ids = iter(as_list(encoder.encode(pa.array(uncached_texts, pa.binary()))))

    ids = []
    for text, cache, boundaries in zip(texts, doc_caches, boundaries_by_doc):
        chunks = [
            cache[span] if span in cache else next(uncached_ids)
            for span in pairwise(boundaries)
        ]
        ids.append(
            repair_chunk_boundaries(encoder.encode_one, text, boundaries, chunks)
        )
    columns = {
        "n_tokens": pa.array([len(packed) // ID_BYTES for packed in ids], pa.int64()),
        "ids": pa.array(ids, pa.binary()),
        "reused_bytes": pa.array(
            [sum(end - start for start, end in cache) for cache in doc_caches],
            pa.int64(),
        ),
    }
    if round_trip:
        columns["decoded"] = encoder.decode(columns["ids"])
    return pa.record_batch(columns).to_struct_array()


def repair_chunk_boundaries(
    encode: Callable[[bytes], bytes],
    text: bytes,
    boundaries: list[int],
    chunks: list[bytes],
) -> bytes:
    """Merge independently encoded `chunks`, split at `boundaries`, into the packed token ids of `text`.

    A word-aligned window around each boundary is re-encoded. The window doubles until each end either matches
    the existing token ids exactly or reaches that end of the text. Its token ids then replace the existing ones.
    """
    if len(chunks) < 2:
        return b"".join(chunks)
    word_offsets = word_boundaries(
        np.frombuffer(text, np.uint8), [0, len(text)]
    ).tolist()
    ids = bytearray(chunks[0])
    chunk_idx = 1
    radius = 1
    while chunk_idx < len(chunks):
        boundary = boundaries[chunk_idx]
        start = word_offsets[max(bisect_left(word_offsets, boundary) - radius, 0)]
        end = word_offsets[
            min(bisect_right(word_offsets, boundary) + radius, len(word_offsets)) - 1
        ]
        last_idx = bisect_left(boundaries, end) - 1

        window_ids = encode(text[start:end])
        left_ids = encode(text[start:boundary]) if start else ids
        right_ids = (
            encode(text[boundaries[last_idx] : end])
            if end < len(text)
            else chunks[last_idx]
        )
        left_matches = (
            left_ids
            and ids.endswith(left_ids)
            and window_ids.startswith(left_ids[:ID_BYTES])
        )
        right_matches = (
            right_ids
            and chunks[last_idx].startswith(right_ids)
            and window_ids.endswith(right_ids[-ID_BYTES:])
        )
        if (start == 0 or left_matches) and (end == len(text) or right_matches):
            ids[len(ids) - len(left_ids) :] = (
                window_ids + chunks[last_idx][len(right_ids) :]
            )
            chunk_idx, radius = last_idx + 1, 1
        else:
            radius *= 2
    return bytes(ids)


def _decode(definition: str, ids: pa.Array) -> pa.Array:
    return encoder_for(definition).decode(ids)

"""Exact token counts, with large documents distributed across tasks as overlapping chunks.

A tokenizer splits text from left to right into *pre-tokens* and never merges across them. A chunk that starts
mid-text may initially be misaligned, and its last pre-tokens may be truncated. However, once it produces the same
pre-token at the same offset as the previous chunk, away from that chunk's truncated end, both scans are in the same
state. From there on, its output matches that of the full text. By induction from the first chunk, such an offset
is a true pre-token boundary.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    col,
    count,
    get,
    isnotnull,
    lead,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    when,
)

from spillway.llm.batches import as_list, map_slices, explode_indices, sliced_udf
from spillway.llm.corpus import checkpointed, document_id, text_bytes
from spillway.llm.tokenizer import ID_BYTES, encoder_for, read_definition
from spillway.operators.skew import get_shuffle_partitions

_OVERLAP_GROWTH_FACTOR = 8

# Maximum number of characters the pattern looks ahead past a pre-token, e.g. for contractions and whitespace runs.
_LOOKAHEAD_CHARS = 4

_BOUNDARIES = pa.map_(pa.string(), pa.int64())
_ENCODED_CHUNK = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES, "tail": _BOUNDARIES}
)
_ENCODED_CHUNK_DDL = (
    "n_tokens bigint, head map<string, bigint>, tail map<string, bigint>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens, n_chunks)` for each row of `docs`, without adding special tokens.

    Long texts are split into chunks of `chunk_chars` characters, each extended by `overlap` characters on both
    sides. If adjacent chunks share no pre-token boundary, e.g. inside a very long word, the document is retried
    with a larger overlap until, in the worst case, it fits in a single chunk.

    Null texts are treated as empty. Duplicate rows and rows with null ids are counted normally. Extra columns are
    ignored, and empty input gives empty output.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most half of chunk_chars.")
    definition = read_definition(tokenizer_path)
    texts = docs.select(document_id(), text_bytes()).withColumn(
        "n_bytes", length("text").cast("bigint")
    )
    needs_chunking = col("n_bytes") > chunk_chars

    count_udf = sliced_udf(
        docs.sparkSession, partial(_count_tokens_unchunked, definition), "bigint"
    )
    counts = texts.filter(~needs_chunking).select(
        "doc_id",
        "n_bytes",
        count_udf("text").alias("n_tokens"),
        lit(1).cast("bigint").alias("n_chunks"),
    )
    pending = checkpointed(
        texts.filter(needs_chunking).withColumn("row", monotonically_increasing_id())
    )
    while True:
        merged = checkpointed(
            _merge_chunk_counts(
                _encoded_chunks(pending, definition, chunk_chars, overlap)
            )
        )
        counts = counts.unionByName(merged.filter("aligned").select(counts.columns))
        misaligned = merged.filter("NOT aligned")
        if misaligned.isEmpty():
            return counts
        pending = checkpointed(pending.join(misaligned, "row", "left_semi"))
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap)


def _count_tokens_unchunked(definition: str, texts: pa.Array) -> pa.Array:
    return pc.divide(
        pc.binary_length(encoder_for(definition).encode(texts)).cast(pa.int64()),
        ID_BYTES,
    )


def _encoded_chunks(
    texts: DataFrame, definition: str, stride: int, overlap: int
) -> DataFrame:
    schema = "doc_id bigint, n_bytes bigint, row bigint, start bigint, text string"
    chunks = map_slices(texts, partial(_split_into_chunks, stride, overlap), schema)
    encode_udf = sliced_udf(
        texts.sparkSession,
        partial(_encode_with_offsets, definition, overlap),
        _ENCODED_CHUNK_DDL,
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "start"
    )
    return repartitioned.withColumn("chunk", encode_udf("text", "start")).drop("text")


def _split_into_chunks(
    stride: int, overlap: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = [text.decode() for text in as_list(batch["text"])]
    rows, chunk_indices = explode_indices(
        max(1, math.ceil((len(text) - overlap) / stride)) for text in texts
    )
    starts = (chunk_indices * stride - overlap).clip(0)
    ends = (chunk_indices + 1) * stride + overlap
    chunks = pa.array(
        [texts[row][start:end] for row, start, end in zip(rows, starts, ends)],
        pa.string(),
    )
    doc_metadata = batch.select(["doc_id", "n_bytes", "row"]).take(rows)
    return doc_metadata.append_column("start", pa.array(starts)).append_column(
        "text", chunks
    )


def _encode_with_offsets(
    definition: str, overlap: int, texts: pa.Array, starts: pa.Array
) -> pa.Array:
    """Return each chunk's token count and, for its head and tail overlaps, a map from pre-token to token index."""
    tokenizer = encoder_for(definition).tokenizer
    max_special_len = max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    encoded = []
    for text, start in zip(as_list(texts), starts.to_pylist()):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        get_pre_tokens = partial(
            _pre_tokens, encoding.ids, encoding.word_ids, encoding.offsets, start
        )
        stable_end = len(text) - max_special_len - _LOOKAHEAD_CHARS
        encoded.append(
            (
                len(encoding),
                get_pre_tokens(0, 2 * overlap),
                get_pre_tokens(len(text) - 2 * overlap, stable_end),
            )
        )
    return pa.array(encoded, _ENCODED_CHUNK)


def _pre_tokens(
    ids: list, words: list, offsets: list, shift: int, low: int, high: int
) -> list[tuple[str, int]]:
    """Return `(key, first token index)` for each pre-token entirely between chunk offsets `low` and `high`.

    The key combines the pre-token's offset in the document, its length and its token ids.
    """
    pre_tokens = {}
    for _, group in groupby(
        range(bisect_left(offsets, (low, 0)), len(ids)), words.__getitem__
    ):
        first, *rest = group
        last = first + len(rest)
        start, end = offsets[first][0], offsets[last][1]
        if end > high:
            break
        if first == 0 or (
            words[first - 1] != words[first] and offsets[first - 1][1] <= start
        ):
            pre_tokens.setdefault(
                f"{shift + start}+{end - start}{ids[first : last + 1]}", first
            )
    return list(pre_tokens.items())


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, splitting each overlap at a shared boundary to avoid double counting."""
    with_next = chunks.withColumn(
        "next", lead("chunk.head").over(Window.partitionBy("row").orderBy("start"))
    )
    tail = col("chunk.tail")
    next_head = col("next")
    boundary = get(array_intersect(map_keys(tail), map_keys(next_head)), 0)
    net_tokens = when(next_head.isNull(), col("chunk.n_tokens")).otherwise(
        tail[boundary] - next_head[boundary]
    )
    return (
        with_next.withColumn("share", net_tokens)
        .groupBy("row", "doc_id", "n_bytes")
        .agg(
            F.sum("share").alias("n_tokens"),
            count("*").alias("n_chunks"),
            bool_and(isnotnull("share")).alias("aligned"),
        )
    )

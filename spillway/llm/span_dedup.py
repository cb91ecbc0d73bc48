"""Deduplicate passages by hashing sliding spans of sentences.

A *sentence* ends at a line break or at terminal punctuation followed by whitespace. Sentences are compared after
normalizing whitespace and ASCII case. A *span* is a sequence of consecutive sentences too long to repeat by chance.
The shortest span starting at each sentence and the shortest span ending at it are hashed to 128 bits. Together,
these cover every sentence of a duplicate span of any length.

A quotation may start and end inside long sentences, or have no punctuation at all. If a long passage contains no
span of complete sentences, a span of partial sentences (an *anchor span*) is also hashed. Its start depends only on
the words in the passage, so it is the same in every copy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    get,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from spillway.functions.columns import bind
from spillway.llm.batches import as_list, flatten_binary, map_slices, explode_indices
from spillway.llm.corpus import (
    checkpointed,
    document_key,
    unique_column_name,
    split_by_bloom_filter,
    text_bytes,
    document_text,
    join_annotations,
)
from spillway.operators.skew import salted_join, no_broadcast
from spillway.scratch import run_steps

# Matches a sentence terminator and its trailing whitespace. Full-width terminators need no whitespace after them,
# and ASCII punctuation may be followed by closing quotes or brackets.
_SENTENCE_END = re.compile(
    r"""(?:\n|[.!?](?:["')\]]|”|’|»){0,3}\s|。|！|？)\s*""".encode()
)
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


@dataclass(frozen=True)
class SpanRule:
    """Minimum lengths for a span.

    A span needs at least `sentences` sentences and `words` words, or `long_words` words in any number of sentences.
    Every passage of `passage_words` words contains a span, falling back to `long_words` words of partial sentences.
    """

    sentences: int = 3
    words: int = 25
    long_words: int = 40
    passage_words: int = 51

    def __post_init__(self):
        if min(self.sentences, self.words, self.long_words) < 1:
            raise ValueError("A span needs at least one sentence and one word.")
        if self.passage_words < self.long_words:
            raise ValueError(
                "A passage must be long enough to hold a span of long_words words."
            )


def dedupe_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences in `text` that are covered by a duplicate of an earlier span.

    Spans are ordered by `doc_id`, then by offset, so duplicates within a document are also removed. No later copy
    of a `passage_words`-word passage with the same line breaks is left intact, and only duplicated words are
    removed. Adds `n_removed` (the number of complete and partial sentences removed) and `removed` (the sorted
    `(start, end)` byte ranges in the original text).

    Returns one row per input row. Texts with nothing to remove, including nulls, are unchanged. Rows with the same
    id and text are treated as one document and get the same result. Different texts with the same id are ordered
    by hash, and null ids sort last. Extra columns pass through unless an output column overwrites them, and empty
    input gives empty output.
    """
    ranges_col = unique_column_name(docs, "cuts")
    duplicate_ranges = run_steps(
        docs, [lambda df: _merge_spans(repeated_spans(df, rule))], checkpointed
    )
    annotated = join_annotations(docs, document_key(), duplicate_ranges, ranges_col)
    ranges = coalesce(col(ranges_col), array())
    return annotated.withColumns(
        {
            "text": when(isnull(ranges_col), col("text").cast("string")).otherwise(
                _remove_ranges(col(ranges_col))
            ),
            "n_removed": aggregate(
                ranges, lit(0).cast("bigint"), lambda acc, x: acc + x.sentences
            ),
            "removed": transform(ranges, lambda x: x.dropFields("sentences")),
        }
    ).drop(ranges_col)


def repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return `(key, first, last, start, end)` for each occurrence of a span after its first.

    `first` and `last` are sentence indices; `start` and `end` are byte offsets.
    """
    schema = "key struct<doc_id bigint, content bigint>, first int, last int, start int, end int, digest binary"
    keyed = docs.select(document_key().alias("key"), text_bytes())
    spans = checkpointed(map_slices(keyed, partial(_hash_spans, rule), schema))

    sort_key = struct(
        isnull("key.doc_id").alias("unnamed"), "key.doc_id", "key.content", "start"
    )
    digest_stats = spans.groupBy("digest").agg(
        count("*").alias("found"), F.min(sort_key).alias("earliest")
    )
    duplicates = checkpointed(digest_stats.filter("found > 1").drop("found"))

    candidates, _ = split_by_bloom_filter(
        spans, col("digest"), duplicates.select("digest")
    )
    joined = salted_join(
        candidates, no_broadcast(duplicates), ["digest"], sample_from=spans
    )
    return joined.filter(sort_key != col("earliest")).select(
        "key", "first", "last", "start", "end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into a sorted list of disjoint ranges."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    ranges = (
        flagged.withColumn("range", count_if("opens").over(window))
        .groupBy("key", "range")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last") - F.min("first") + 1).alias("sentences"),
        )
    )
    return ranges.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end", "sentences"))).alias("cuts")
    )


def _remove_ranges(ranges: Column) -> Column:
    """Remove byte ranges from the text, keeping a line break where separate lines would otherwise be joined."""

    def concat_kept_segments(data: Column) -> Column:
        def get_preceding_segment(byte_range: Column, index: Column) -> Column:
            start = coalesce(get(ranges, index - 1).end, lit(0))
            kept = substring(data, start + 1, byte_range.start - start).cast("string")
            removed = substring(
                data, byte_range.start + 1, byte_range.end - byte_range.start
            ).cast("string")
            needs_newline = (
                removed.contains("\n")
                & (kept != "")
                & ~kept.endswith("\n")
                & (byte_range.end < length(data))
            )
            return concat(kept, when(needs_newline, "\n").otherwise(""))

        suffix = substring(data, element_at(ranges, -1).end + 1, length(data)).cast(
            "string"
        )
        return concat(array_join(transform(ranges, get_preceding_segment), ""), suffix)

    return bind(document_text().cast("binary"), concat_kept_segments)


def sentence_boundaries(text: bytes) -> list[int]:
    """Return the start offset of the first sentence, then each sentence's end offset including trailing whitespace."""
    boundaries = [len(text) - len(text.lstrip())]
    boundaries += [match.end() for match in _SENTENCE_END.finditer(text, boundaries[0])]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def _hash_spans(rule: SpanRule, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Find and hash the spans in a batch of documents.

    Sentences and words are indexed across the whole batch. A span covers the word range `[low, high)`.
    """
    sentences, sentence_starts, sentence_counts = [], [], []
    for text in as_list(batch["text"]):
        boundaries, lowered = sentence_boundaries(text), text.lower()
        sentences += [
            b" ".join(lowered[start:end].split())
            for start, end in zip(boundaries, boundaries[1:])
        ]
        sentence_starts += boundaries[:-1]
        sentence_counts.append(len(boundaries) - 1)

    (rows, positions), (data, offsets) = explode_indices(
        sentence_counts
    ), flatten_binary(batch["text"])
    normalized = memoryview(b"\n".join([*sentences, b""]))
    norm_starts = _word_starts(np.frombuffer(normalized, np.uint8), np.array([0]))
    raw_starts = _word_starts(data, offsets[rows] + np.array(sentence_starts, np.int64))
    n_words = np.array([sentence.count(b" ") + 1 for sentence in sentences], np.int64)
    word_to_row = np.repeat(rows, n_words)
    word_to_sentence = np.repeat(positions, n_words)
    words_before = np.append(0, n_words.cumsum())

    first, last = _shortest_spans(n_words, rule)
    same_doc = rows[first] == rows[last]
    low = words_before[first[same_doc]]
    high = words_before[last[same_doc] + 1]
    anchors = _select_anchor_spans(
        _find_uncovered_passages(low, high, word_to_row, rule.passage_words),
        np.diff(norm_starts),
        rule,
    )
    low = np.append(low, anchors)
    high = np.append(high, anchors + rule.long_words)

    span_rows = word_to_row[low]
    bounds = zip(norm_starts[low].tolist(), (norm_starts[high] - 1).tolist())
    return pa.record_batch(
        {
            "key": batch["key"].take(span_rows),
            "first": word_to_sentence[low].astype(np.int32),
            "last": word_to_sentence[high - 1].astype(np.int32),
            "start": (raw_starts[low] - offsets[span_rows]).astype(np.int32),
            "end": (
                np.minimum(raw_starts[high], offsets[span_rows + 1])
                - offsets[span_rows]
            ).astype(np.int32),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(normalized[start:end])
                    for start, end in bounds
                ],
                pa.binary(),
            ),
        }
    )


def _word_starts(data: np.ndarray, sentence_starts: np.ndarray) -> np.ndarray:
    """Return each word's start offset, then `len(data)`. Words start after whitespace or at a sentence start."""
    is_space = _IS_SPACE[data]
    is_word_start = np.append(~is_space, True)
    is_word_start[1:-1] &= is_space[:-1]
    is_word_start[sentence_starts] = True
    return np.flatnonzero(is_word_start)


def _find_uncovered_passages(
    low: np.ndarray, high: np.ndarray, word_to_row: np.ndarray, width: int
) -> np.ndarray:
    """Return the first word index of each `width`-word window that contains no span.

    Spans touching either end of the window are ignored, since the sentence may extend further in another copy.
    """
    n_words = len(word_to_row)
    n_windows = max(0, n_words - width + 1)
    ends = np.full(n_words + 1, n_words)
    np.minimum.at(ends, low, high)
    next_end = np.minimum.accumulate(ends[::-1])[::-1][1 : n_windows + 1]
    return np.flatnonzero(
        (next_end >= np.arange(n_windows) + width)
        & (word_to_row[:n_windows] == word_to_row[width - 1 :])
    )


def _select_anchor_spans(
    passage_starts: np.ndarray, word_lengths: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Select an anchor span within each passage and return the distinct indices of their first words.

    A span starts a whole number of strides before the passage's longest word. Overlapping passages usually share
    that word, so only slightly more than one span is hashed per stride (Groot Koerkamp and Pibiri, 2024).
    """
    if not len(passage_starts):
        return passage_starts
    stride = rule.passage_words - rule.long_words + 1
    windows = sliding_window_view(
        word_lengths.clip(max=255).astype(np.uint8),
        rule.passage_words // stride * stride,
    )
    return np.unique(passage_starts + windows[passage_starts].argmax(axis=1) % stride)


def _shortest_spans(
    word_counts: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sentence indices of the shortest spans starting and ending at each sentence."""
    n_sentences = len(word_counts)
    indices = np.arange(len(word_counts))

    def find_span_ends(counts: np.ndarray) -> np.ndarray:
        cumsum = np.cumsum(counts)
        min_ends, long_ends = (
            np.searchsorted(cumsum, cumsum - counts + n)
            for n in (rule.words, rule.long_words)
        )
        return np.minimum(np.maximum(indices + rule.sentences - 1, min_ends), long_ends)

    ends = find_span_ends(word_counts)
    starts = n_sentences - 1 - find_span_ends(word_counts[::-1])[::-1]
    forward = ends < n_sentences
    backward = (starts >= 0) & (ends[starts.clip(0)] != indices)
    return np.concatenate([indices[forward], starts[backward]]), np.concatenate(
        [ends[forward], indices[backward]]
    )

"""Test that token counting, encoding and decoding exactly match the tokenizers library on unsplit text."""

from __future__ import annotations

import hashlib
import json
import random
from collections import Counter
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spillway.llm.bpe import (
    content_defined_chunks,
    decode_documents,
    encode_documents,
    encode_shared_chunks,
    repair_chunk_boundaries,
)
from spillway.llm.corpus import document_id, text_bytes
from spillway.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    document_token_counts,
    token_round_trips,
)
from spillway.llm.token_counts import count_tokens
from spillway.llm.tokenizer import Encoder, pack_ids, read_definition, tokenizer_file
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_documents,
    count_rows,
)

parametrize_vocabularies = pytest.mark.parametrize(
    "vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY]
)

# Fragments that trigger special lookahead, normalization or splitting rules in tokenizers.
EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        " ",
        "\u0085",
        " ",
        "　",
        " ",
        "\x1f",
    ),
    *("the", "tion", "A", "'s", "'", "ll", "re", "12", "3", ".", ",", "!?", "-"),
    *("<|endoftext|>", "<|startoftext|>", "<|"),
    *("é", "e", "́", "̣", "İ", "Σ", "漢", "。", "ᄀ", "ᅡ", "🙂", "©"),
)
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@cache
def library(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(vocabulary))


@cache
def encoder(vocabulary: str) -> Encoder:
    return Encoder(read_definition(tokenizer_file(vocabulary)))


@cache
def true_ids(vocabulary: str, text: str | None) -> list[int]:
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def make_random_documents(
    num_documents: int, num_fragments: int
) -> list[tuple[int, str]]:
    return [
        (
            seed,
            "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments)),
        )
        for seed in range(num_documents)
    ]


@parametrize_vocabularies
@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_wordwise_encoding_matches_reference_tokenizer(vocabulary, texts):
    assert encoder(vocabulary).wordwise
    packed = encoder(vocabulary).encode(
        pa.array(["skipped", *texts]).cast(pa.binary())[1:]
    )
    expected = [true_ids(vocabulary, text) for text in texts]
    assert packed.to_pylist() == list(map(pack_ids, expected))
    decoded = library(vocabulary).decode_batch(expected, skip_special_tokens=False)
    assert encoder(vocabulary).decode(packed).to_pylist() == decoded


@parametrize_vocabularies
def test_latin_character_encoding_matches_reference_tokenizer(vocabulary):
    texts = [
        f"{char} {char}a, A{char}.\n{char * 2}\n {char}"
        for char in map(chr, range(0x180))
    ]
    packed = encoder(vocabulary).encode(pa.array(texts).cast(pa.binary()))
    assert packed.to_pylist() == [
        pack_ids(true_ids(vocabulary, text)) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_definition(tokenizer_file(BYTE_VOCABULARY)))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    prefix_encoder = Encoder(json.dumps(definition))
    text = "one\ntwo three"
    assert not prefix_encoder.wordwise
    assert prefix_encoder.encode(pa.array([text.encode()])).to_pylist() == [
        pack_ids(prefix_encoder.tokenizer.encode(text).ids)
    ]


@parametrize_vocabularies
@settings(max_examples=400, deadline=None, derandomize=True)
@given(pieces=st.lists(edge_case_texts.filter(bool), max_size=6), data=st.data())
def test_repairs_chunk_boundaries_at_any_split_point(vocabulary, pieces, data):
    text = "".join(pieces)
    encode = encoder(vocabulary).encode_one
    split_points = data.draw(st.sets(st.integers(0, len(text)), max_size=12))
    byte_offsets = sorted(
        len(text[:index].encode()) for index in split_points | {0, len(text)}
    )
    encoded_chunks = [
        encode(text.encode()[start:end]) for start, end in pairwise(byte_offsets)
    ]
    assert repair_chunk_boundaries(
        encode, text.encode(), byte_offsets, encoded_chunks
    ) == pack_ids(true_ids(vocabulary, text))


@parametrize_vocabularies
def test_chunked_token_counts_are_exact(spark, vocabulary):
    rows = [*make_random_documents(150, 600), *make_edge_case_documents()]
    results = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_file(vocabulary),
        chunk_chars=96,
        overlap=24,
    ).collect()
    expected = (
        (doc_id, len((text or "").encode()), len(true_ids(vocabulary, text)))
        for doc_id, text in rows
    )
    assert count_rows(results, "doc_id", "n_bytes", "n_tokens") == Counter(expected)
    assert sum(row.n_chunks > 10 for row in results) > 100


def test_overlap_widens_until_chunks_align(spark):
    rows = [
        (1, prose(1, 40)),
        (2, f"{prose(2, 40)} {'ab' * 150} {prose(3, 40)}"),
        (3, "a" * 3_001),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_file(BYTE_VOCABULARY),
        chunk_chars=128,
        overlap=32,
    )
    plain, long_word, single_word = sorted(counts_df.collect())
    assert [row.n_tokens for row in (plain, long_word, single_word)] == [
        len(true_ids(BYTE_VOCABULARY, text)) for _, text in rows
    ]
    assert plain.n_chunks > long_word.n_chunks > single_word.n_chunks == 1


@parametrize_vocabularies
def test_chunk_reuse_matches_full_text_encoding(spark, vocabulary):
    passage = prose("shared", 60)
    tokenizer_path = tokenizer_file(vocabulary)
    rows = [
        (500 + seed, prose(seed, 2)[: 20 + seed] + passage + prose(-seed, 1))
        for seed in range(1, 6)
    ]
    rows += [
        (seed + shift, text[shift % 7 :])
        for seed, text in make_random_documents(20, 600)
        for shift in (0, 100)
    ]
    rows += [(600, "ab" * 3_000), (601, "ab" * 3_000), *make_edge_case_documents()]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), tokenizer_path, chunk_bytes=128
    )
    results = decode_documents(encoded_df, tokenizer_path).collect()

    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = true_ids(vocabulary, text)
        return (
            doc_id,
            len(ids),
            pack_ids(ids),
            library(vocabulary).decode(ids, skip_special_tokens=False),
        )

    assert count_rows(results, "doc_id", "n_tokens", "ids", "decoded") == Counter(
        make_expected_row(*row) for row in rows
    )
    assert all(
        row.reused_bytes > 0.7 * len(passage)
        for row in results
        if row.doc_id in range(501, 506)
    )


def test_shared_chunks_are_encoded_once(spark):
    rows = [
        *((doc_id, prose("copied", 40)) for doc_id in range(30)),
        (99, prose("alone", 40)),
    ]
    texts_df = make_documents_df(spark, rows).select(document_id(), text_bytes())
    chunks_df = content_defined_chunks(texts_df, chunk_bytes=128)
    shared_df = encode_shared_chunks(
        texts_df, chunks_df, read_definition(tokenizer_file(WORD_VOCABULARY))
    )
    first_doc_chunks = chunks_df.filter("key.doc_id = 0").collect()
    assert len(first_doc_chunks) > 5
    assert count_rows(shared_df.collect(), "digest") == count_rows(
        first_doc_chunks, "digest"
    )


@pytest.mark.parametrize("operator", [count_tokens, encode_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(
            make_documents_df(spark, []), tokenizer_file(WORD_VOCABULARY)
        ).collect()
        == []
    )


def test_sample_corpus_token_counts_match_reference_tokenizer(spark, sample_dir):
    counts = (
        (doc_id, text, len(true_ids(BYTE_VOCABULARY, text)))
        for doc_id, text in load_sample_documents(sample_dir)
    )
    expected = Counter(
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in counts
    )
    results = document_token_counts(spark, sample_dir).collect()
    assert (
        count_rows(results, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    )


def test_sample_corpus_round_trips_match_reference_tokenizer(spark, sample_dir):
    def compute_count_and_digests(text: str) -> tuple:
        ids = true_ids(WORD_VOCABULARY, text)
        decoded = library(WORD_VOCABULARY).decode(ids, skip_special_tokens=False)
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    expected = Counter(
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in load_sample_documents(sample_dir)
    )
    results = token_round_trips(spark, sample_dir).collect()
    assert (
        count_rows(results, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )

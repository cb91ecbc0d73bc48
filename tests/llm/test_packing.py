from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spillway.llm.packing import (
    OpenSequences,
    assemble_sequences,
    split_into_windows,
    pack_best_fit,
    pack_documents,
)
from spillway.llm.queries import WORD_VOCABULARY, packed_pieces
from spillway.llm.tokenizer import pack_ids, tokenizer_file
from tests.llm.texts import (
    Document,
    make_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_documents,
    count_rows,
)


def expected_pieces(rows: list[Document], window: int) -> list[tuple]:
    """Tokenize and split documents into `(doc_id, start, length, doc_tokens, packed ids)` tuples."""
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), window):
            piece_tokens = token_ids[start : start + window]
            pieces.append(
                (
                    doc_id,
                    start,
                    len(piece_tokens),
                    len(token_ids),
                    pack_ids(piece_tokens),
                )
            )
    return pieces


def assert_contiguous_sequences(pieces: list, window: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= window
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(deadline=None, derandomize=True)
@given(window=st.sampled_from([1, 7, 16, 100]), data=st.data())
def test_place_selects_best_fit_sequence(window, data):
    sequences, capacities = OpenSequences(window), []
    for length in data.draw(st.lists(st.integers(1, window), max_size=60)):
        best_fit_capacity = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        sequence_id, offset = sequences.place(length)
        if sequence_id == len(capacities):
            capacities.append(window)
        assert capacities[sequence_id] == best_fit_capacity == window - offset
        capacities[sequence_id] -= length


@pytest.mark.parametrize("length", [0, 9])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        OpenSequences(8).place(length)


def test_packs_longest_pieces_first_and_breaks_ties_by_doc_id(spark):
    lengths = {1: 2, 2: 4, 3: 6, 4: 4, 5: 7, 6: 3}
    rows = [(doc_id, 0, length, "old", "mine") for doc_id, length in lengths.items()]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint, offset string, _shard string"
    )
    results = pack_best_fit(pieces_df, shards=1, window=10).collect()
    expected = {5: (0, 0), 6: (0, 7), 3: (1, 0), 2: (1, 6), 4: (2, 0), 1: (2, 4)}
    assert {row.doc_id: (row.sequence_id, row.offset) for row in results} == expected
    assert {row["_shard"] for row in results} == {"mine"}


def test_packs_each_token_exactly_once_into_padded_sequences(spark):
    rows = [
        *((seed, prose(seed, 1 + seed % 9)) for seed in range(200)),
        (300, "a " * 199),
        *make_edge_case_documents(),
    ]
    pieces_df = split_into_windows(
        make_documents_df(spark, rows),
        tokenizer_file(WORD_VOCABULARY),
        end_id=2,
        window=200,
    )
    packed_df = pack_best_fit(pieces_df, shards=5, window=200)
    results = packed_df.collect()
    assert count_rows(
        results, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == Counter(expected_pieces(rows, 200))

    sequences = assert_contiguous_sequences(results, 200)
    assembled = assemble_sequences(packed_df, pad_id=258, window=200).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        padding = 0 if row.n_tokens.bit_count() == 1 else 200 - row.n_tokens
        assert row.ids == b"".join(
            piece.ids for piece in sequences[row.sequence_id]
        ) + pack_ids([258] * padding)
        assert row.doc_ids == [piece.doc_id for piece in sequences[row.sequence_id]]


def test_packing_does_not_send_token_ids_to_python_workers(spark, capsys):
    rows = [(doc_id, 0, 4, pack_ids([doc_id] * 4)) for doc_id in range(4)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    packed_df = pack_best_fit(pieces_df, shards=1, window=8)
    packed_df.explain()
    (python_operator,) = (
        line for line in capsys.readouterr().out.splitlines() if "Arrow" in line
    )
    assert "ids#" not in python_operator
    assert packed_df.filter("doc_id = 3").select(
        "sequence_id", "offset", "ids"
    ).collect() == [(1, 4, pack_ids([3] * 4))]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_file(WORD_VOCABULARY), end_id=2
        ).collect()
        == []
    )


def test_packs_sample_corpus_with_under_one_percent_padding(spark, sample_dir):
    results = packed_pieces(spark, sample_dir).collect()
    expected = (
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(load_sample_documents(sample_dir), 4096)
    )
    assert count_rows(
        results, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    ) == Counter(expected)
    assert sum(piece.length for piece in results) > 0.99 * 4096 * len(
        assert_contiguous_sequences(results, 4096)
    )

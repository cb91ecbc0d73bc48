from __future__ import annotations

import random
from itertools import pairwise

import pytest

from spillway.llm.queries import deduplicated_passages
from spillway.llm.span_dedup import SpanRule, dedupe_spans, sentence_boundaries
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_documents,
    split_words,
)

PASSAGE = prose("passage", 7, per_line=7)
LONG_SENTENCE = prose("sentence", 7, per_line=7).replace(".", ",") + " end."
SHORT_LINE = "Read more. Share this. Sign up."

ROWS = [
    (1, f"{prose(1)}\n{PASSAGE}\n{LONG_SENTENCE}\n{SHORT_LINE}"),
    (2, f"Before it.\n{PASSAGE}\nAfter it."),
    (3, f"In one line. {PASSAGE.replace(' ', '  ').replace('k', 'K')} Déjà vu."),
    (4, f"Its line ends. {PASSAGE}\nThe next begins.\n{LONG_SENTENCE}"),
    (5, PASSAGE),
    (6, f"{prose(6)}\n{SHORT_LINE}"),
    (7, f"{prose(7)}\nOnce more.\n{prose(7)}"),
    *((100 + doc_id, f"Number {doc_id} here.\n{PASSAGE}") for doc_id in range(60)),
]


@pytest.mark.parametrize(
    ("text", "sentences"),
    [
        ("", []),
        (" \n ", []),
        ("  One. Two!\nthree", ["One. ", "Two!\n", "three"]),
        (
            'Pi is 3.14. "Really?" Yes\r\n\nno.',
            ["Pi is 3.14. ", '"Really?" ', "Yes\r\n\n", "no."],
        ),
        ("文。次！", ["文。", "次！"]),
    ],
)
def test_detects_sentence_boundaries(text, sentences):
    data = text.encode()
    assert [
        data[start:end].decode() for start, end in pairwise(sentence_boundaries(data))
    ] == sentences


@pytest.fixture(scope="module")
def results(spark) -> list:
    return dedupe_spans(
        make_documents_df(
            spark, [*ROWS, *make_edge_case_documents(), (None, f"No id.\n{PASSAGE}")]
        )
    ).collect()


def test_keeps_only_first_occurrence(results):
    texts = {row.doc_id: row.text for row in results}
    assert texts[1] == ROWS[0][1]
    assert texts[2] == "Before it.\nAfter it."
    assert texts[3] == "In one line. Déjà vu."
    assert texts[4] == "Its line ends. \nThe next begins.\n"
    assert texts[5] == ""
    assert texts[6] == ROWS[5][1]
    assert texts[7] == f"{prose(7)}\nOnce more.\n"
    assert all(
        texts[100 + doc_id] == f"Number {doc_id} here.\n" for doc_id in range(60)
    )


def test_removed_ranges_are_byte_offsets_into_original_text(results):
    (row,) = (row for row in results if row.doc_id == 2)
    assert (row.n_removed, row.removed) == (7, [(11, 12 + len(PASSAGE.encode()))])


def test_edge_case_rows_are_unchanged_and_null_ids_rank_last(results):
    edge_cases = [
        (row.doc_id, row.text) for row in results if row.doc_id not in range(200)
    ]
    assert sorted(edge_cases, key=repr) == sorted(
        [*make_edge_case_documents(), (None, "No id.\n")], key=repr
    )
    assert all(row[name] == "extra" for row in results for name in CONFLICTING_COLUMNS)


def test_matches_brute_force_for_all_span_lengths(spark, tiny_tasks):
    rng = random.Random(1)
    rule = SpanRule(sentences=3, words=9, long_words=12)
    sentence_pool = [
        " ".join([f"s{i}"] * size) + "."
        for i, size in enumerate([1, 1, 2, 3, 4, 5, 7, 12])
    ]
    documents = [
        rng.choices(sentence_pool, [9, 9, 6, 6, 4, 3, 2, 1], k=rng.randint(0, 14))
        for _ in range(150)
    ]
    seen, expected = set(), {}
    for doc_id, sentences in enumerate(documents):
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                n_words = len(span.split())
                if span in seen and (
                    n_words >= rule.long_words
                    or end - start >= rule.sentences
                    and n_words >= rule.words
                ):
                    removed_indices.update(range(start, end))
                seen.add(span)
        expected[doc_id] = " ".join(
            text for i, text in enumerate(sentences) if i not in removed_indices
        ), len(removed_indices)

    deduped_df = dedupe_spans(
        make_documents_df(spark, list(enumerate(map(" ".join, documents)))), rule
    )
    assert {
        row.doc_id: (row.text.strip(), row.n_removed) for row in deduped_df.collect()
    } == expected


def test_dedupes_long_quotation_at_any_sentence_alignment_and_preserves_context(spark):
    rng, rows, quotations = random.Random(2), [], {}

    def make_words(prefix: str, count: int, period_prob: float) -> list[str]:
        words = (f"{prefix}{'é' * rng.randint(0, 5)}{i}" for i in range(count))
        return [word + "." * (rng.random() < period_prob) for word in words]

    for case, period_prob in enumerate([0, 0.02, 0.05, 0.1, 0.3] * 30):
        quotations[case] = make_words(f"q{case}x", rng.randint(51, 60), period_prob)
        for doc_id in (case, 1_000 + case):
            before, after = (
                make_words(f"{side}{doc_id}x", rng.randint(0, 30), period_prob)
                for side in "ab"
            )
            rows.append((doc_id, " ".join(before + quotations[case] + after)))

    original_texts = dict(rows)
    deduped_texts = {
        row.doc_id: row.text
        for row in dedupe_spans(make_documents_df(spark, rows)).collect()
    }
    for case, quotation in quotations.items():
        original_words, deduped_words = (
            original_texts[1_000 + case].split(),
            deduped_texts[1_000 + case].split(),
        )
        removed_words = set(original_words) - set(deduped_words)
        assert deduped_texts[case] == original_texts[case]
        assert len(removed_words) >= SpanRule().words and removed_words <= set(
            quotation
        )
        assert deduped_words == [
            word for word in original_words if word not in removed_words
        ]


def test_preserves_short_quotation_inside_long_sentences(spark):
    def make_unpunctuated_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    quotation = make_unpunctuated_text("q", SpanRule().long_words - 1)
    rows = [
        (
            doc_id,
            f"{make_unpunctuated_text(f'a{doc_id}x', 40)} {quotation} {make_unpunctuated_text(f'b{doc_id}x', 40)}",
        )
        for doc_id in (1, 2)
    ]
    assert (
        sorted(
            (row.doc_id, row.text)
            for row in dedupe_spans(make_documents_df(spark, rows)).collect()
        )
        == rows
    )


def test_rejects_passage_words_below_long_words():
    with pytest.raises(ValueError, match="long enough"):
        SpanRule(long_words=40, passage_words=39)


@pytest.mark.parametrize("text", [None, " \n ", "word"])
def test_corpus_without_spans_is_unchanged(spark, text):
    assert [
        (row.text, row.n_removed)
        for row in dedupe_spans(make_documents_df(spark, [(1, text)])).collect()
    ] == [(text, 0)]


def test_empty_input_returns_no_rows(spark):
    assert dedupe_spans(make_documents_df(spark, [])).collect() == []


def test_removes_long_repeats_from_sample_corpus_and_preserves_clean_documents(
    spark, sample_dir
):
    def find_docs_with_repeated_ngrams(width: int) -> set[int]:
        seen, doc_ids = set(), set()
        for doc_id, text in sorted(load_sample_documents(sample_dir)):
            words = split_words(text.lower())
            for ngram in zip(*(words[offset:] for offset in range(width))):
                if hash(ngram) in seen:
                    doc_ids.add(doc_id)
                seen.add(hash(ngram))
        return doc_ids

    changed_ids = {
        row.doc_id
        for row in deduplicated_passages(spark, sample_dir)
        .filter("n_removed > 0")
        .collect()
    }
    long_repeat_ids = find_docs_with_repeated_ngrams(51)
    assert len(long_repeat_ids) > 50
    assert long_repeat_ids <= changed_ids <= find_docs_with_repeated_ngrams(25)

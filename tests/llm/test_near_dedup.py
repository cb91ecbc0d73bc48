from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spillway.llm.near_dedup import (
    NearCopies,
    drop_near_duplicates,
    near_duplicate_groups,
)
from spillway.llm.queries import duckdb_sql, near_duplicate_components
from spillway.llm.set_sketch import estimate_jaccard, shingle_set, sketch
from tests.compare import assert_tables_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    Document,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    prose,
    run_sql,
    count_rows,
    split_words,
)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_near_dedup(rows: list[Document], width: int) -> Counter:
    shingle_sets = [(doc_id, reference_shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return Counter(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_counts_match_reference(width):
    for text in (*EDGE_CASE_TEXTS[1:], "a a a a a a a", "a b A B a b", prose(1)):
        assert len(shingle_set(text.encode(), width)) == len(
            reference_shingles(text, width)
        )


def test_union_sketch_equals_elementwise_max_of_sketches():
    values = np.arange(20_000, dtype=np.uint64)
    *subset_sketches, union_sketch, empty_sketch = sketch(
        [values[:1], values[1:40], values[30:], values, values[:0]], 288
    )
    assert (np.maximum.reduce(subset_sketches) == union_sketch).all()
    assert (sketch([values[:1]], 288)[0] == subset_sketches[0]).all()
    assert subset_sketches[0].all() and not empty_sketch.any()


@pytest.mark.parametrize(
    ("common", "left", "right"),
    [(8, 1, 1), (400, 0, 100), (800, 150, 50), (500, 250, 250)],
)
def test_registers_match_independently_and_jaccard_estimate_keeps_true_pairs(
    common, left, right
):
    true_jaccard = common / (common + left + right)
    estimates = []
    candidate_flags = []
    band_match_rates = []
    for seed in range(300):
        values = np.random.default_rng(seed).integers(
            0, 2**64, left + common + right, np.uint64
        )
        left_sketch, right_sketch = sketch(
            [values[: left + common], values[left:]], 288
        )
        (estimate,), (is_candidate,) = estimate_jaccard(
            left_sketch,
            right_sketch[None],
            left + common,
            np.array([common + right]),
            0.8,
        )
        estimates.append(estimate)
        candidate_flags.append(is_candidate)
        band_match_rates.append(
            (left_sketch == right_sketch).reshape(48, 6).all(axis=1).mean()
        )
    assert (
        np.mean(estimates) == pytest.approx(true_jaccard, abs=0.006)
        and np.std(estimates) < 0.035
    )
    assert np.mean(band_match_rates) == pytest.approx(true_jaccard**6, abs=0.015)
    assert set(candidate_flags) == {true_jaccard >= 0.8}


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, tiny_tasks
):
    dense_base = prose("crowd", 12)
    sparse_base = prose("loose", 8)
    texts = [perturb_text(dense_base, seed, seed % 8) for seed in range(160)]
    texts += [perturb_text(sparse_base, seed, 2 + seed % 2) for seed in range(60)]
    texts += [make_numbered_words(start, start + 60) for start in range(0, 200, 5)]
    texts += [
        f"{prose(prefix_seed, 3)} {prose(-suffix_seed, 3)}"
        for prefix_seed in range(1, 25)
        for suffix_seed in range(1, 25)
    ]
    texts += [prose("copied")] * 80 + ["SHORT", "short", "É", "é", "", ""]
    # Pairs with Jaccard similarity exactly at and just below the 80% threshold.
    texts += [
        make_numbered_words(1000, 1101),
        make_numbered_words(1000, 1081),
        make_numbered_words(2000, 2101),
        make_numbered_words(2000, 2080),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (None, prose("copied")),
        (8_000, prose("other")),
    ]

    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), NearCopies(shingle_words=2, block_documents=24)
    )
    assert count_rows(
        groups_df.collect(), "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(rows, 2)


def test_keeps_one_row_per_group_with_all_columns(spark):
    base_text = prose("base", 30)
    rows = [
        (3, base_text),
        (1, perturb_text(base_text, 1, 2)),
        (2, base_text.replace("k", "K")),
        (4, perturb_text(base_text, 2, 40)),
        *make_edge_case_documents(),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert count_rows(deduped_df.collect(), "doc_id", "text") == Counter(
        {row for row in rows if row[0] not in (2, 3)}
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", duckdb_sql(near_duplicate_components))
    assert not all(expected["kept"].to_pylist())
    assert_tables_equal(near_duplicate_components(spark, sample_dir), expected)

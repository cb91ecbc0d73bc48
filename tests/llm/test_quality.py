from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spillway.llm import robust_fit
from spillway.llm.quality import QualityRule, filter_quality, score_quality
from spillway.llm.queries import document_quality
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_documents,
    count_rows,
    split_words,
)

COLUMNS = ("doc_id", "text", "lang", "source")
BASE_STAT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_pipe_delimited_text(seed: int) -> str:
    """Generate synthetic text with pipe-separated words."""
    return prose(seed).replace(" ", " | ")


def test_chi_square_quantiles():
    assert robust_fit.chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-3)
    assert robust_fit.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_mcd_fit_tolerates_one_third_outliers_without_broadcast(
    spark, tiny_tasks, monkeypatch
):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 270, 0], [270, 225, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([50, -20, 7], covariance, 4_000)
    # The outliers are within range on both dimensions but violate the correlation between them.
    outliers = rng.normal([80, -50, 7], 6, (2_000, 3))
    points = [*inliers, *outliers, *(inliers + 1000)]
    table = pa.table(
        {"group": ["spoiled"] * 6_000 + ["clean"] * 4_000, "point": points}
    )

    monkeypatch.setattr(robust_fit, "BROADCAST_GROUPS", 0)
    fits_by_group = {
        row.group: row
        for row in robust_fit.fit_mcd(spark.createDataFrame(table), 3).collect()
    }
    assert fits_by_group["spoiled"].centre == pytest.approx([50, -20, 7], abs=1.5)
    assert fits_by_group["clean"].centre == pytest.approx([1050, 980, 1007], abs=1.5)
    for row in fits_by_group.values():
        estimated_covariance = np.linalg.inv(np.reshape(row.precision, (3, 3)))
        assert estimated_covariance == pytest.approx(
            covariance + np.eye(3), rel=0.15, abs=1e-3
        )
        assert row.log_det == pytest.approx(np.linalg.slogdet(estimated_covariance)[1])


def test_scores_documents_per_language_and_source(spark):
    ngram = "a b c d e f g h"
    rows = [
        (doc_id, prose(doc_id, 8 + doc_id % 9), "en", "news") for doc_id in range(60)
    ]
    rows += [
        (doc_id, make_pipe_delimited_text(doc_id), "en", "tables")
        for doc_id in range(100, 132)
    ]
    rows += [(doc_id, prose(doc_id), None, None) for doc_id in range(200, 240)]
    rows += [
        (doc_id, make_pipe_delimited_text(0), "en", "news")
        for doc_id in range(300, 400)
    ]
    rows += [
        (400, prose(400), "en", "tables"),
        (401, make_pipe_delimited_text(401), None, None),
    ]
    rows += [
        (402, make_pipe_delimited_text(402), "en", "rare"),
        (403, make_pipe_delimited_text(403), "rare", None),
    ]
    rows += [(500, prose(500), "en", "rare"), (501, prose(501), "rare", None)]
    rows += [
        (600, f"{ngram} i x {ngram} i {prose(600, 9)}", "en", "news"),
        (601, "a " * 9, "en", "news"),
    ]
    rows += [(602, f"{ngram}\n \n{ngram}\n \n{ngram}\r\n{ngram}", "en", "news")]
    # Repeated n-gram coverage exactly at and just above the 30% threshold.
    rows += [
        (n, f"{ngram} i {ngram} i " + " ".join(map(str, range(n - 600))), "en", "news")
        for n in (642, 641)
    ]
    rows += [(*document, "en", "news") for document in make_edge_case_documents()]

    results = score_quality(make_documents_df(spark, rows, COLUMNS)).collect()
    assert count_rows(results, *BASE_STAT_COLUMNS) == Counter(
        expected_base_statistics(*row[:2]) for row in rows
    )
    assert not any(
        row.kept or row.distance is not None for row in results if row.base_failed
    )
    assert {
        row.doc_id for row in results if row.doc_id in range(600) and not row.kept
    } == set(range(300, 404))
    assert all(
        row.kept
        for row in results
        if row.doc_id not in range(700) and row.n_words >= 50
    )


def test_word_length_outlier_is_tolerated_only_in_short_documents(spark):
    rng = random.Random(0)
    lines = [
        " ".join("".join(rng.choices("kalomineru", k=8 + n % 2)) for n in range(20))
        for _ in range(4)
    ]
    rows = [
        *enumerate(map(prose, range(200))),
        (200, lines[0]),
        (201, "\n".join(lines)),
    ]
    scored_df = score_quality(
        make_documents_df(spark, [(*row, "en", "news") for row in rows], COLUMNS)
    )
    short_doc, long_doc = sorted(scored_df.filter("doc_id >= 200").collect())
    assert short_doc.distance == pytest.approx(long_doc.distance)
    assert (short_doc.kept, long_doc.kept) == (True, False)


def test_rejects_zero_min_words():
    with pytest.raises(ValueError, match="at least one word"):
        QualityRule(min_words=0)


def test_small_corpus_is_filtered_by_base_rules_only(spark):
    rows = [
        (1, prose(1), "en", "a"),
        (1, "too short", "en", "a"),
        (None, None, None, None),
    ]
    rows += [(None, make_pipe_delimited_text(2), None, "a")] * 2
    docs_df = make_documents_df(spark, rows, COLUMNS)
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert count_rows(filtered_df.collect(), *COLUMNS) == Counter([rows[0], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_documents_df(spark, [], COLUMNS)).collect() == []


def test_sample_corpus_predictions_match_held_out_labels(spark, sample_dir, capsys):
    scored_df = document_quality(spark, sample_dir)
    results = scored_df.collect()
    assert count_rows(results, *BASE_STAT_COLUMNS) == Counter(
        expected_base_statistics(*row) for row in load_sample_documents(sample_dir)
    )

    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in results
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from spillway.llm.line_dedup import build_line_index, dedupe_lines, drop_indexed_lines
from spillway.llm.perfect_hash import PerfectHash
from spillway.llm.queries import deduplicated_lines, duckdb_sql
from tests.compare import assert_tables_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    Document,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    prose,
    run_sql,
    count_rows,
)

FOOTER = "This footer stands at the end of a great many pages."

ROWS = [
    *((doc_id, f"{prose(doc_id, 3)}\n{FOOTER}") for doc_id in range(60)),
    (60, f" \t{FOOTER.upper()}\r\nstays\n{FOOTER}\n"),
    (61, FOOTER),
    (62, f"{FOOTER}\n{FOOTER}"),
    (None, f"{FOOTER}\nunnamed"),
    *(
        (100 + doc_id, f"{'é' * 39}\n{'ü' * 40}\n{'Ö' * doc_id}{'ö' * (40 - doc_id)}")
        for doc_id in range(5)
    ),
    *(
        (200 + doc_id % 4, "four ids hold this line, though eight rows do")
        for doc_id in range(8)
    ),
    *(
        (
            300 + doc_id,
            "\n".join(prose(f"line {n}", 3) for n in range(doc_id, doc_id + 6)),
        )
        for doc_id in range(80)
    ),
    *make_edge_case_documents(),
]


def brute_force_line_dedup(rows: list[Document], min_docs: int) -> Counter:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                ids_by_line[normalize(line)].add(doc_id)
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(ids_by_line[normalize(line)]) < min_docs
            or doc_id == max(ids_by_line[normalize(line)])
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize("count", [1, 2, 63, 64, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (2 * count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys[:count])
    assert sorted(perfect_hash.index_of(keys[:count])) == list(range(count))
    assert all(-1 <= index < count for index in perfect_hash.index_of(keys[count:]))
    assert 8 * len(perfect_hash.bits) < 3.5 * count + 512


@pytest.fixture(scope="module")
def index(spark):
    return build_line_index(make_documents_df(spark, ROWS), shard_keys=20)


@pytest.mark.parametrize(
    ("min_docs", "broadcast_bytes"), [(5, 1 << 20), (2, 1 << 20), (5, 0)]
)
def test_broadcast_and_sharded_lookups_match_brute_force(
    spark, tiny_tasks, index, min_docs, broadcast_bytes
):
    assert index.shard_count > 3
    deduped_df = drop_indexed_lines(
        make_documents_df(spark, ROWS), index, min_docs, broadcast_bytes
    )
    results = deduped_df.collect()
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert count_rows(
        results, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(ROWS, min_docs)
    assert set(count_rows(results, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    texts = {row.doc_id: row.text for row in results}
    assert (texts[60], texts[61], texts[62]) == ("stays\n", "", f"{FOOTER}\n{FOOTER}")


def test_small_index_lookup_avoids_join_and_shuffle(spark, sample_dir, index, capsys):
    drop_indexed_lines(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), index
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "Join" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", duckdb_sql(deduplicated_lines))
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_tables_equal(deduplicated_lines(spark, sample_dir), expected)

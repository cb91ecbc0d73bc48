from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from spillway.llm.corpus import checkpointed
from tests.llm.test_packing import expected_pieces, assert_contiguous_sequences
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    count_rows,
)

COLUMNS = ("doc_id", "text", "lang", "source")
FOOTER = "Lomika neru savi polo téka mine rusa vipo kalo."
PASSAGE = prose("passage", 7, per_line=7)


def test_each_stage_processes_previous_stage_output(spark):
    texts = {doc_id: prose(doc_id, 24) for doc_id in range(60)}
    rows = texts | {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in range(5)}
    rows |= {10: f"{texts[10]}\n{PASSAGE}", 11: f"{PASSAGE}\n{texts[11]}"}
    # The highest doc_id with the footer fails the quality filter, so the highest remaining doc_id keeps the footer.
    rows |= {
        70: texts[20],
        71: f"{texts[21]} Kalo.",
        80: f"{prose(80).replace(' ', '### ')}\n{FOOTER}",
    }
    edge_cases = make_edge_case_documents()
    docs_df = make_documents_df(
        spark, [(*row, "en", None) for row in [*rows.items(), *edge_cases]], COLUMNS
    )
    docs_df = docs_df.withColumns(
        {
            "n_chars": length("text").cast("bigint"),
            "n_lines": lit("own"),
            "removed": lit(1),
        }
    )

    outputs, current_df = {}, docs_df
    for name, stage in STAGES:
        current_df = checkpointed(stage(spark, current_df, ""))
        outputs[name] = current_df.collect()
        if name != "packing":
            assert current_df.dtypes == docs_df.dtypes
            assert all(
                (row.n_chars, row.n_lines, row.removed) == (len(row.text), "own", 1)
                for row in outputs[name]
            )

    def assert_stage_output(name: str, extra_rows: list) -> None:
        assert count_rows(outputs[name], "doc_id", "text") == Counter(
            [*rows.items(), *extra_rows]
        )

    valid_edge_cases = [
        (doc_id, text) for doc_id, text in edge_cases if len((text or "").split()) >= 50
    ]
    del rows[80]
    assert_stage_output("quality_rules", valid_edge_cases)
    rows |= {doc_id: texts[doc_id] for doc_id in range(4)}
    assert_stage_output("line_dedup", valid_edge_cases)
    del rows[70], rows[71]
    assert_stage_output("near_dedup", list(set(valid_edge_cases)))
    rows[11] = texts[11]
    assert_stage_output("substring_dedup", list(set(valid_edge_cases)))

    expected = Counter(expected_pieces([*rows.items(), *set(valid_edge_cases)], 4096))
    assert (
        count_rows(outputs["packing"], "doc_id", "start", "length", "doc_tokens", "ids")
        == expected
    )
    assert assert_contiguous_sequences(outputs["packing"], 4096)


@pytest.mark.parametrize("name", ["near_dedup", "substring_dedup"])
def test_stage_cleans_up_unreferenced_checkpoint_files(spark, name):
    def list_checkpoint_files() -> set[str]:
        return {
            file.name
            for file in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        }

    existing_files = list_checkpoint_files()
    result_df = dict(STAGES)[name](
        spark, make_documents_df(spark, [(1, PASSAGE), (2, PASSAGE)]), ""
    )
    assert list_checkpoint_files() - existing_files == {
        Path(file).name for file in result_df.inputFiles()
    }
    assert [row.doc_id for row in result_df.collect() if row.text] == [1]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    make_documents_df(spark, [], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).collect() == []


def test_result_is_readable_after_intermediate_file_cleanup(spark, tmp_path):
    unique_docs = [(doc_id, prose(doc_id)) for doc_id in range(5)]
    rows = [
        (*row, "en", "news") for row in [*unique_docs, (5, prose(0)), (6, "too short")]
    ]
    make_documents_df(spark, rows, COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = run(spark, str(tmp_path)).collect()
    assert count_rows(
        pieces, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == Counter(expected_pieces(unique_docs, 4096))

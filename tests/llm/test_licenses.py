from __future__ import annotations

import dataclasses
from collections import Counter

import pytest

from spillway.llm.license_model import (
    LicenseModel,
    build_template_examples,
    train_license_model,
)
from spillway.llm.license_notices import TEMPLATES
from spillway.llm.licenses import scan_licenses
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_documents,
    count_rows,
)

# These examples appear in neither the templates nor the training set. Names and unknown licenses are fictional.
HELD_OUT_EXAMPLES = {
    "Copyright (c) 2019 Example Corp. Distributed under the terms of the MIT licence.": "mit",
    " * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and "
    'associated documentation files (the "Software"), to deal\n * in the Software without restriction': "mit",
    "# Our code is licensed under the Apache License 2.0, see the top folder.": "apache",
    "Frobnicator is distributed under the GNU General Public License, version 2 or later.": "gpl",
    "The bindings are licensed under the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License.": "agpl",
    "Copyright 2011 The Authors. All rights reserved. Use of this source code is governed by a BSD-style license "
    "that can be found in the LICENSE file.": "bsd",
    "Photo by A. Nonymous, licensed under CC BY-SA 3.0.": "cc-by-sa",
    "These notes are licensed under a Creative Commons Attribution-NonCommercial 4.0 License.": "cc-by-nc",
    "This is an open access article distributed under the terms of the Creative Commons Attribution License, "
    "which permits unrestricted use.": "cc-by",
    "© 2024 Example GmbH – ALLE RECHTE VORBEHALTEN": "all-rights-reserved",
    "The maps are dedicated to the public domain.": "public-domain",
    "Licensed under the Frobnitz Community License, version 7.": "unknown",
    "This tool is released under the Quux Research License.": "unknown",
    "SPDX-License-Identifier: Frobnitz-7": "unknown",
    "My fishing license expires in May, so I went to the office.": "none",
    "Er kommt mit dem Rad und mit seinem Hund.": "none",
    "The general said that public transport should be free.": "none",
}


@pytest.fixture(scope="module")
def model(spark) -> LicenseModel:
    return train_license_model(build_template_examples(spark))


def run_license_scan(spark, model: LicenseModel, texts: list[str], **options) -> list:
    return sorted(
        scan_licenses(
            make_documents_df(spark, list(enumerate(texts))), model, **options
        ).collect()
    )


def test_classifies_templates_and_held_out_examples(spark, model):
    expected = HELD_OUT_EXAMPLES | {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    results = run_license_scan(
        spark, model, [f"{prose(text)}\n{text}\n\n{prose(0)}" for text in expected]
    )
    assert dict(zip(expected, (row.license for row in results))) == expected
    assert model.held_out_accuracy > 0.85


def test_license_grant_takes_precedence_and_all_notices_are_listed(spark, model):
    lines = [
        "All rights reserved.",
        prose(1, 2),
        "Released under the Quux License.",
        "Released under the MIT License.",
    ]
    (row,) = run_license_scan(spark, model, ["\n".join(lines)])
    assert (row.license, row.similarity, row.families) == (
        "mit",
        1.0,
        ["all-rights-reserved", "mit"],
    )
    assert [notice[:2] for notice in row.notices] == [
        (0, "all-rights-reserved"),
        (2, "unknown"),
        (3, "mit"),
    ]


def test_prediction_requires_confidence_and_template_match(spark, model):
    texts = ["Released under the MIT License."]
    (low_confidence,) = run_license_scan(
        spark, dataclasses.replace(model, threshold=1.0), texts
    )
    (unmatched,) = run_license_scan(
        spark,
        model,
        texts,
        templates={"mit": ["Permission is hereby granted, free of charge."]},
    )
    for row in (low_confidence, unmatched):
        assert (row.license, row.families, row.notices[0].predicted) == (
            "unknown",
            [],
            "mit",
        )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = make_edge_case_documents()
    results = scan_licenses(make_documents_df(spark, rows), model).collect()
    assert count_rows(results, "doc_id", "license") == Counter(
        (doc_id, "none") for doc_id, _ in rows
    )
    assert run_license_scan(spark, model, []) == []


def test_scans_sample_corpus_without_python_udf_shuffle_or_join(
    spark, model, sample_dir, capsys
):
    family_by_keyword = {
        "GNU": "gpl",
        "MIT License": "mit",
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
    }
    family_by_keyword |= {"rights reserved": "all-rights-reserved"}
    expected = {
        doc_id: sorted(
            family for keyword, family in family_by_keyword.items() if keyword in text
        )
        for doc_id, text in load_sample_documents(sample_dir)
    }
    scanned_df = scan_licenses(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model
    )
    assert {row.doc_id: row.families for row in scanned_df.collect()} == expected
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Exchange", "Join"))

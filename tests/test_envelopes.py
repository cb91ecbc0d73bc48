"""Test CDC envelope decoding against Python's JSON parser. The corrupted records are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql.functions import col

from spillway.operators.cdc import envelopes
from tests.builders import (
    START_MS,
    make_df,
    make_row_image,
    make_log_record,
    collect_sorted,
)

_PAYLOAD = {
    "before": make_row_image("a"),
    "after": make_row_image("a", device_os="Quillux 13"),
    "source": {"lsn": 5, "txId": 6, "ts_ms": START_MS},
    "op": "u",
    "ts_ms": START_MS,
}
_ENVELOPE = {"schema": {"fields": [{"optional": True}]}, "payload": _PAYLOAD}
_REPLACEMENT_VALUES = [
    None,
    "",
    "7",
    7,
    7.0,
    2**64,
    True,
    [],
    [{"op": "c", "lsn": 1}],
    {},
    {"op": "c", "lsn": [1]},
]

_FIELD_SPECS = {
    "op": ("op", str),
    "lsn": ("source.lsn", int),
    "tx_id": ("source.txId", int),
    "before.user_id": ("before.user_id", int),
    "before.device_os": ("before.device_os", str),
    "after.visit_id": ("after.visit_id", str),
    "after.device_os": ("after.device_os", str),
}


def _generate_single_value_mutations(value: object) -> Iterator[object]:
    yield from _REPLACEMENT_VALUES
    for name, field_value in value.items() if isinstance(value, dict) else ():
        yield from (
            {**value, name: mutation}
            for mutation in _generate_single_value_mutations(field_value)
        )


def _extract_field(value: object, path: str, field_type: type) -> object:
    for name in f"payload.{path}".split("."):
        value = value.get(name) if isinstance(value, dict) else None
    if field_type is int:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:")
    )


def _parse_envelope_in_python(text: str) -> tuple:
    try:
        envelope = json.loads(text)
    except ValueError:
        envelope = None
    return (
        not isinstance(envelope, dict),
        *(_extract_field(envelope, *spec) for spec in _FIELD_SPECS.values()),
    )


def test_decoding_malformed_and_mistyped_envelopes_matches_python_parser(spark):
    text = json.dumps(_ENVELOPE, separators=",:")
    texts = [
        json.dumps(envelope) for envelope in _generate_single_value_mutations(_ENVELOPE)
    ]
    for index in range(len(text) + 1):
        texts += [text[:index], text[index:]]
        texts += [
            text[:index] + char + text[index + num_deleted :]
            for char in ["", *'"\\,{}]x\n']
            for num_deleted in (0, 1)
        ]

    decoded_df = envelopes.decode(
        make_df(
            spark,
            "visit_change_log",
            [make_log_record(*record) for record in enumerate(texts)],
        )
    )
    results = (
        decoded_df.orderBy("log_offset")
        .select(col("kind") == "malformed", *_FIELD_SPECS)
        .collect()
    )
    assert [
        (text, row)
        for text, row in zip(texts, results, strict=True)
        if tuple(row) != _parse_envelope_in_python(text)
    ] == []


def test_decodes_bare_envelopes_after_wrapping(spark):
    bare_envelope = json.dumps(_PAYLOAD)
    log_df = make_df(
        spark,
        "visit_change_log",
        [
            make_log_record(*record)
            for record in enumerate([bare_envelope, None, bare_envelope[:-1]])
        ],
    )
    decoded_df = envelopes.decode(envelopes.wrap_bare_envelopes(log_df))
    assert collect_sorted(decoded_df, "log_offset", "kind") == [
        (0, "u"),
        (1, "tombstone"),
        (2, "malformed"),
    ]

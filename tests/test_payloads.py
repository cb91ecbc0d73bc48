"""Tests for parsing JSON, clicks and batches. All malformed inputs are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spillway.functions import payloads, strict_json
from spillway.operators.cdc.envelopes import OP_ENVELOPE
from spillway.operators.replay.lines import RECORD_SCHEMA
from tests.builders import START_MS, click, make_store_line

_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**63), 2**63 - 1)
    | st.text('a "\\{}[],:\n😀'),
    lambda children: st.lists(children)
    | st.dictionaries(st.sampled_from(["payload", "key", "id", '"', ""]), children),
    max_leaves=6,
)


def _evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return (
        df.select(column_fn(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def _generate_single_char_edits(text: str) -> list[str]:
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    deletions = [head + rest for head, tail in splits for rest in ("", tail[1:])]
    return deletions + [
        head + char + tail[skip:]
        for head, tail in splits
        for char in '"\\,:}] 0.\né'
        for skip in (0, 1)
    ]


def _parse_click_in_python(text: str) -> dict | None:
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    time_ms = parsed.get("time")
    is_valid = type(time_ms) is int and 0 <= time_ms < 253_402_300_800_000
    return {
        "message_id": parsed.get("id"),
        "time_ms": time_ms if is_valid else None,
        "link": parsed.get("link"),
    }


def test_click_parser_matches_python_reference_on_mutated_input(spark):
    texts = _generate_single_char_edits(
        click("a-1:b", link="https://x.example/a,b?c=d#e")
    ) + [click("", link="")]
    assert _evaluate(spark, payloads.read_click, texts) == [
        _parse_click_in_python(text) for text in texts
    ]


def test_click_with_invalid_utf8_parses_to_null(spark):
    valid_payload = click("é").encode()
    values = [
        valid_payload,
        valid_payload.replace(b"\xa9", b""),
        valid_payload.replace(b"/", b"\xff"),
        None,
    ]
    assert [
        parsed and parsed["message_id"]
        for parsed in _evaluate(spark, payloads.read_click, values, "binary")
    ] == [
        "é",
        None,
        None,
        None,
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_times = [
        "12",
        1.5,
        float(START_MS),
        2**63,
        -1,
        START_MS * 1000,
        {"time": 1},
        [1],
        True,
    ]
    parsed = _evaluate(
        spark, payloads.read_click, [click(17, time) for time in invalid_times]
    )
    assert parsed == [{"message_id": "17", "time_ms": None, "link": "/home"}] * len(
        invalid_times
    )


def test_is_valid_requires_single_well_formed_json_value(spark):
    valid = ["{}", " [1, {}] ", "null", '"text"', "1e3"]
    invalid = [
        None,
        "",
        " ",
        "{}{}",
        "{},{}",
        "{} x",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        '{"a":1',
        "1],[2",
        "{}]}",
    ]
    assert _evaluate(spark, strict_json.is_valid, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


@pytest.mark.parametrize(
    "read, text",
    [
        (payloads.read_batch, json.dumps([click("a")])),
        (payloads.read_click, click("a")),
        (
            lambda line: strict_json.parse(line, RECORD_SCHEMA),
            make_store_line("k", click("a")),
        ),
        (lambda value: strict_json.parse(value, OP_ENVELOPE), '{"payload":{"op":"c"}}'),
        (strict_json.is_valid, "1"),
    ],
)
def test_rejects_injection_that_closes_json_wrapper(spark, read, text):
    suffixes = [
        '],"z":[',
        '],"z":[0',
        '],"closed":true} junk',
        f',{text}],"closed":true}}',
        f',{text}],"z":[0',
        "]",
    ]
    suffixes += [f'],"doc":[{text}', ",null", ","]
    valid_result, *injected_results = _evaluate(
        spark, read, [text, *(text + suffix for suffix in suffixes)]
    )
    assert valid_result and not any(injected_results)


def test_click_parses_identically_in_every_message_format(spark):
    text = click('a"b', link="/ü\n")
    body = json.dumps(
        [
            text,
            {"key": "k", "payload": text},
            {"payload": json.loads(text)},
            json.loads(text),
        ]
    )
    (messages,) = _evaluate(spark, payloads.read_batch, [body])
    assert [message["form"] for message in messages] == [
        "text",
        "retry",
        "retry",
        "other",
    ]
    assert [message["click"] for message in messages] == [
        _parse_click_in_python(text)
    ] * 4


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(_JSON_VALUES, max_size=5), min_size=25, max_size=25))
def test_parses_any_json_array_into_one_message_per_element(spark, bodies):
    for elements, messages in zip(
        bodies, _evaluate(spark, payloads.read_batch, map(json.dumps, bodies))
    ):
        assert [message["pos"] for message in messages] == list(range(len(elements)))
        for element, message in zip(elements, messages):
            is_retry = isinstance(element, dict) and "payload" in element
            assert message["form"] == (
                "retry" if is_retry else "text" if isinstance(element, str) else "other"
            )
            expected = element["payload"] if is_retry else element
            payload = message["payload"]
            assert expected == (
                payload if isinstance(expected, str) else json.loads(payload or "null")
            )

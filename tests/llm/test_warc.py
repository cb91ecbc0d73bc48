"""Tests for WARC processing. All captures, including the corrupted ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time
import zlib
from collections import defaultdict

import pytest

from spillway.llm.warc import derive_records, read_warc, write_warc
from spillway.llm.web_pages import parse_html

PAGE_HTML = (
    '<!DOCTYPE html><html><head><meta name="author" content="A &amp; B"><title>Caf&eacute;</title>'
    '<script>var t="</p><a href=x>";</script><style>p{}</style></head>'
    "<body><!-- <p>hidden --><h1>Bon<b>jour</b></h1><p>1 < 2,\n  <a href='/next?a=1&amp;b=2'>suite</a><br>été"
    "<img src=pic.png></body></html>"
)
EXPECTED_TEXT = "Café\nBonjour\n1 < 2, suite\nété"


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block: bytes, *fields: str, kind: str = "response") -> bytes:
    header = "\r\n".join(
        ["WARC/1.0", f"WARC-Type: {kind}", *fields, f"content-length: {len(block)}"]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_response_record(
    body: bytes, *headers: str, digest: str | None = None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers]).encode() + b"\r\n\r\n" + body
    return record(
        block,
        "WARC-Record-ID: <urn:uuid:1>",
        "WARC-Date: 2025-01-02T03:04:05Z",
        "WARC-Target-URI: https://example.org/é",
        "WARC-IP-Address:\r\n 192.0.2.1",
        f"WARC-Payload-Digest: {digest or sha1_digest(body)}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
    )


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4]


GZIPPED_BODY = gzip.compress(PAGE_HTML.encode())
CHUNKED_BODY = b"a;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
    GZIPPED_BODY[:10],
    len(GZIPPED_BODY) - 10,
    GZIPPED_BODY[10:],
)
PLAIN_RESPONSE = make_response_record(
    PAGE_HTML.encode(), "Content-Type: text/html", "Set-Cookie: a=1", "Set-Cookie: b=2"
)

# Maps each case name to (WARC record, expected fault, expected text).
CASES = {
    "plain": (PLAIN_RESPONSE, None, EXPECTED_TEXT),
    "repeated": (PLAIN_RESPONSE, None, EXPECTED_TEXT),
    "latin": (
        make_response_record(
            PAGE_HTML.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"
        ),
        None,
        EXPECTED_TEXT,
    ),
    "meta_charset": (make_response_record(b'<meta charset="cp1252">\x80'), None, "€"),
    "wide": (make_response_record(PAGE_HTML.encode("utf-16")), None, EXPECTED_TEXT),
    "odd_charset": (
        make_response_record(b"caf\xe9", "Content-Type: text/plain; charset=hex"),
        None,
        "caf�",
    ),
    "chunked": (
        make_response_record(
            CHUNKED_BODY, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        None,
        EXPECTED_TEXT,
    ),
    "deflated": (
        make_response_record(
            zlib.compress(PAGE_HTML.encode())[2:-4], "Content-Encoding: deflate"
        ),
        None,
        EXPECTED_TEXT,
    ),
    "empty": (make_response_record(b""), None, ""),
    "long": (
        make_response_record(b"<p>word " * 700_000),
        None,
        "\n".join(["word"] * 700_000),
    ),
    "bare": (record(b"HTTP/1.0 404\n\ngone"), None, "gone"),
    "altered": (
        make_response_record(b"text", digest=sha1_digest(b"other")),
        "digest_mismatch",
        "text",
    ),
    "cut": (make_response_record(b"whole text")[:-9], "truncated", "whole"),
    "image": (
        make_response_record(b"\x89PNG\xff", "Content-Type: image/png"),
        "not_text",
        None,
    ),
    "not_zipped": (
        make_response_record(b"\xff\xff", "Content-Encoding: br"),
        "bad_content_encoding",
        None,
    ),
    "bomb": (
        make_response_record(gzip.compress(b" " * 200_000), "Content-Encoding: gzip"),
        "inflates_too_far",
        None,
    ),
    "lookup": (record(b"example.org. IN A 192.0.2.1"), "not_http", None),
}
NON_RESPONSE_RECORDS = {
    "request": record(b"GET / HTTP/1.1", kind="request"),
    "null": None,
    "garbage": b"\xff\x00",
}


@pytest.fixture(scope="module")
def derived(spark) -> dict[str, dict]:
    captures = {name: case[0] for name, case in CASES.items()} | NON_RESPONSE_RECORDS
    records_df = spark.createDataFrame(
        list(captures.items()), "name string, record binary"
    ).selectExpr("*", "1 AS fault")
    results = defaultdict(dict)
    for row in derive_records(records_df, max_inflated_bytes=100_000).collect():
        assert results[row.name].setdefault(row.warc_type, row) is row
    return results


@pytest.mark.parametrize("name", CASES)
def test_response_produces_linked_well_formed_records(derived, name):
    _, expected_fault, expected_text = CASES[name]
    rows_by_type = derived[name]
    assert set(rows_by_type) == (
        {"metadata"} if expected_text is None else {"metadata", "conversion"}
    )
    for warc_type, row in rows_by_type.items():
        fields, block = parse(row.record)
        assert row.fault == expected_fault
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            warc_type,
            row.record_id,
        )
        assert (
            fields["WARC-Refers-To"]
            == row.refers_to
            == rows_by_type["metadata"].refers_to
        )
        assert fields["WARC-Block-Digest"] == row.block_digest == sha1_digest(block)
        concurrent_ids = [
            other.record_id for other in rows_by_type.values() if other is not row
        ]
        assert (
            fields.get("WARC-Concurrent-To")
            == next(iter(concurrent_ids), None)
            != row.record_id
        )
    assert (
        expected_text is None
        or parse(rows_by_type["conversion"].record)[1].decode() == expected_text
    )


def test_source_ids_headers_and_digests_are_preserved(derived):
    fields, block = parse(derived["plain"]["metadata"].record)
    assert (fields["WARC-Refers-To"], fields["WARC-Date"]) == (
        "<urn:uuid:1>",
        "2025-01-02T03:04:05Z",
    )
    assert fields["WARC-Target-URI"] == "https://example.org/é"
    envelope = json.loads(block)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"]["WARC-IP-Address"] == "192.0.2.1"
    assert envelope["Payload-Metadata"]["Block-Digest"].startswith("sha256:")
    assert (
        fields["WARC-Source-Payload-Digest"]
        == http_metadata["Entity-Digest"]
        == sha1_digest(PAGE_HTML.encode())
    )
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "author", "content": "A & B"}]},
        "Links": [
            {"path": "A@/href", "url": "/next?a=1&b=2", "text": "suite"},
            {"path": "IMG@/src", "url": "pic.png"},
        ],
    }


def test_handles_duplicate_non_response_and_malformed_records(derived):
    assert (
        derived["repeated"]["conversion"].record
        == derived["plain"]["conversion"].record
    )
    assert derived["request"] == {}
    assert derived["null"][None].fault == derived["garbage"][None].fault == "not_warc"
    assert derived["bare"]["metadata"].source_payload_digest == sha1_digest(b"gone")


def test_empty_input_returns_no_rows(spark):
    assert derive_records(spark.createDataFrame([], "record binary")).collect() == []


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<!--", "<script>", "<p x='", " y", "&#9", "9"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_html(f"<a &#{unit * 200_000}>")
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested_warc = make_response_record(
        PLAIN_RESPONSE * 3, "Content-Type: application/warc"
    )
    records = [
        PLAIN_RESPONSE,
        nested_warc,
        record(b""),
        CASES["chunked"][0],
        CASES["image"][0],
        make_response_record(b"\r\n\r\n"),
        nested_warc,
    ]
    records_df = spark.createDataFrame(
        [(data,) for data in [*records, None]], "record binary"
    )
    write_warc(records_df.coalesce(2), str(tmp_path / "archive"), compression)
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "archive")).collect()
    ) == sorted(records)

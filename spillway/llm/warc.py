"""Read and write web archives (WARC, ISO 28500), and extract metadata and text from their responses.

Record DataFrames have a binary `record` column with one complete record per row, including its trailing blank lines.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spillway.llm.batches import as_list, map_slices, explode_indices, ship_library
from spillway.llm.web_pages import Message, Page, UnreadableBodyError, read_page

_RECORD_END = b"\r\n\r\n"
_VERSION_START = b"WARC/1."
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class _DerivedRecord(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    content_length: int | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    fault: str | None = None
    record: bytes | None = None


_DERIVED_SCHEMA = pa.schema(
    dict.fromkeys(_DerivedRecord._fields, pa.string())
    | {"content_length": pa.int64(), "record": pa.binary()}
)


def derive_records(records: DataFrame, max_inflated_bytes: int = 64 << 20) -> DataFrame:
    """Derive a JSON `metadata` record (WAT) and a text `conversion` record (WET) from each response record.

    Both reference the response and each other, and inherit its URI, date and payload digest. The metadata also
    includes all WARC and HTTP headers, the title, meta tags and links. Ids are deterministic, so task retries and
    duplicate rows produce identical records. The output columns are `warc_type`, `record_id`, `refers_to`,
    `target_uri`, `warc_date`, `content_length`, `block_digest`, `source_payload_digest`, `fault` and `record`.

    `fault` is `truncated` or `digest_mismatch` for a corrupt response, which is still converted. It is `not_http`,
    `not_text`, `bad_content_encoding` or `inflates_too_far` when only metadata can be produced. A null or
    unparseable record yields one row of nulls with fault `not_warc`, and other record types are skipped. A missing
    id or payload digest is computed, a missing URI or date stays null, and an empty page yields empty text.
    Extra columns pass through unless an output column replaces them. Empty input produces empty output.
    """
    inputs = records.drop(*_DerivedRecord._fields[:-1]).withColumn(
        "record", col("record").cast("binary")
    )
    schema = StructType(
        [*inputs.drop("record").schema, *from_arrow_schema(_DERIVED_SCHEMA)]
    )
    return map_slices(
        inputs, partial(_derive_batch, max_inflated_bytes), schema, sized_by="record"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at `path` without loading whole files into memory.

    Spark splits the files at every apparent record start, and a record that embeds another is reassembled using
    its Content-Length. A large uncompressed file is read by several tasks. If such a record spans two input splits,
    it is returned as fragments, and `derive_records` marks the first as truncated.
    """
    ship_library(spark)
    parts = spark.read.text(path, lineSep=(_RECORD_END + _VERSION_START).decode())
    parts = parts.select(
        col("value").cast("binary"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start"),
    )
    return parts.toDF("part", "split").mapInArrow(_reassemble_records, "record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per task to a new directory, skipping null records."""
    content = substring("record", 1, F.length("record") - len(_RECORD_END)).cast(
        "string"
    )
    lines = records.where(isnotnull("record")).select(content)
    lines.write.text(path, compression=compression, lineSep=_RECORD_END.decode())


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC's `sha1:<base32>` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields that are None and adding the Content-Length of `block`."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        (
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _RECORD_END,
        )
    )


def _derive_batch(max_inflated_bytes: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    derived = [
        _derive(record or b"", max_inflated_bytes)
        for record in as_list(batch["record"])
    ]
    source_indices, _ = explode_indices(map(len, derived))
    derived_array = pa.array(
        [row for results in derived for row in results], pa.struct(_DERIVED_SCHEMA)
    )
    passthrough = batch.drop_columns("record")
    columns = [
        *(column.take(source_indices) for column in passthrough.columns),
        *derived_array.flatten(),
    ]
    return pa.record_batch(columns, [*passthrough.schema.names, *_DERIVED_SCHEMA.names])


def _derive(record: bytes, max_inflated_bytes: int) -> list[_DerivedRecord]:
    source = Message.parse(record)
    if not source.first_line.startswith("WARC/"):
        return [_DerivedRecord(fault="not_warc")]
    if source.get("WARC-Type", "").lower() != "response":
        return []
    length = _parse_content_length(source)
    block = (
        source.body.removesuffix(_RECORD_END)
        if length is None
        else source.body[:length]
    )
    response = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )

    page = None
    fault = _detect_corruption(source, block, response.body)
    try:
        if not response.first_line:
            raise UnreadableBodyError("not_http")
        page = read_page(response, max_inflated_bytes)
    except UnreadableBodyError as error:
        fault = fault or str(error)

    payload_digest = source.get("WARC-Payload-Digest") or labelled_digest(response.body)
    blocks = {
        "metadata": (
            "application/json",
            _describe(source, block, response, payload_digest, page),
        )
    }
    if page:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text.encode())
    source_id = source.get("WARC-Record-ID") or _record_id(labelled_digest(record))
    ids = {kind: _record_id(f"{kind} {source_id} {payload_digest}") for kind in blocks}
    uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")

    derived = []
    for kind, (content_type, content) in blocks.items():
        digest = labelled_digest(content)
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": next(
                (
                    other_id
                    for other_kind, other_id in ids.items()
                    if other_kind != kind
                ),
                None,
            ),
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest,
            "Content-Type": content_type,
        }
        encoded = format_record(fields, content)
        derived.append(
            _DerivedRecord(
                kind,
                ids[kind],
                source_id,
                uri,
                date,
                len(content),
                digest,
                payload_digest,
                fault,
                encoded,
            )
        )
    return derived


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _parse_content_length(record: Message) -> int | None:
    length = record.get("Content-Length", "")
    return int(length) if length.isdecimal() and len(length) < 19 else None


def _detect_corruption(source: Message, block: bytes, payload: bytes) -> str | None:
    if source.get("WARC-Truncated") or len(block) < (
        _parse_content_length(source) or 0
    ):
        return "truncated"
    for name, data in (("WARC-Block-Digest", block), ("WARC-Payload-Digest", payload)):
        algorithm, _, expected = source.get(name, "").lower().rstrip("=").partition(":")
        if algorithm in _DIGEST_ALGORITHMS:
            digest = hashlib.new(algorithm, data).digest()
            if expected != digest.hex() and expected != base64.b32encode(
                digest
            ).decode().lower().rstrip("="):
                return "digest_mismatch"
    return None


def _describe(
    source: Message,
    block: bytes,
    response: Message,
    payload_digest: str,
    page: Page | None,
) -> bytes:
    """Build the JSON body of a metadata record, using the field names that WAT readers expect."""
    http = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
        ),
        "Headers": response.field_map(),
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        http["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload = {
        "Actual-Content-Length": len(block),
        "Block-Digest": source.get("WARC-Block-Digest") or labelled_digest(block),
        "HTTP-Response-Metadata": http,
    }
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": source.field_map(),
        "Payload-Metadata": payload,
    }
    return json.dumps({"Envelope": envelope}).encode()


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(records: list[tuple[list[bytes], int]]) -> pa.RecordBatch:
        # Splitting strips the trailing blank lines, except at the end of a file.
        joined = [
            _RECORD_END.join(parts) + _RECORD_END[max(0, -remaining) :]
            for parts, remaining in records
            if parts
        ]
        return pa.record_batch({"record": pa.array(joined, pa.binary())})

    parts, remaining, current_split = [], 0, None
    for batch in batches:
        records = []
        for part, split in zip(as_list(batch["part"]), batch["split"].to_pylist()):
            if split == current_split or part[:1].isdigit():
                part = _VERSION_START + part
            if remaining > 0 and split == current_split:
                parts.append(part)
                remaining -= len(_RECORD_END) + len(part)
            else:
                records.append((parts, remaining))
                parsed = Message.parse(part)
                parts, remaining, current_split = (
                    [part],
                    (_parse_content_length(parsed) or 0) - len(parsed.body),
                    split,
                )
        yield build_batch(records)
    yield build_batch([(parts, remaining)])

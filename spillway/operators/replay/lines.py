"""Decode fallback store files.

Each line is classified as `record` (a JSON object), `blank` (whitespace only) or `broken` (anything else,
treated as malformed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, posexplode, split, when

from spillway.functions import strict_json
from spillway.functions.columns import with_column_once
from spillway.functions.payloads import read_click

RECORD_SCHEMA = "struct<key: string, value: string>"

# Sort keys that put files, and the records within them, in write order.
FILE_ORDER = ("written_at", "file_path")
STORE_ORDER = (*FILE_ORDER, "line_no")


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per `line`, with a 1-based `line_no`. An empty file yields one blank line."""
    lines = files.select(
        "*", posexplode(split("file_text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no") + 1).drop("file_text")


def decode(lines: DataFrame) -> DataFrame:
    """Classify each line by `kind` and parse `msg_key`, `msg_value` and the click fields from valid records.

    The raw `line` is retained only for malformed lines. Supports streaming DataFrames.
    """
    record = strict_json.parse(strict_json.decode_utf8(col("line")), RECORD_SCHEMA)
    kind = (
        when(col("record").isNotNull(), "record")
        .when(btrim("line", lit(" \t\r")) == "", "blank")
        .otherwise("broken")
    )
    parsed = with_column_once(
        with_column_once(lines, "record", record),
        "click",
        read_click(col("record.value")),
    )
    return parsed.select(
        *(name for name in lines.columns if name != "line"),
        kind.alias("kind"),
        when(kind == "broken", col("line")).alias("line"),
        col("record.key").alias("msg_key"),
        col("record.value").alias("msg_value"),
        "click.*",
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Split files into lines and decode each line."""
    return decode(explode_lines(files))


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    """Filter decoded lines to valid records."""
    return decoded.filter(col("kind") == "record").drop("kind", "line")


def filter_malformed_lines(decoded: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and source location."""
    parsed_columns = "kind", "msg_key", "msg_value", "message_id", "time_ms", "link"
    return decoded.filter(col("kind") == "broken").drop(*parsed_columns)

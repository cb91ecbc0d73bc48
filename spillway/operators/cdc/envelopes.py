"""Decode the CDC change log.

A record's value is an envelope ``{"payload": {"op", "before", "after", "source", "ts_ms"}}``, or null for the
*tombstone* that follows a delete. `op` is `c` (insert), `u` (update), `d` (delete) or `r` (snapshot read), and
`before` and `after` are row *images*. `source.lsn` is the position in the database's transaction log. It is the
only reliable ordering of a row's changes, since records can arrive late or be redelivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    when,
)

from spillway.functions import strict_json
from spillway.functions.columns import all_not_null, struct_fields, with_column_once
from spillway.functions.times import valid_micros, valid_millis
from spillway.operators.skew import first_per_key
from spillway.schemas import POSITION_COLUMNS, ROW_KEY, ROW_VALUE_COLUMNS

OPS = ("c", "u", "d", "r")

_IMAGE_SCHEMA = """struct<
    visit_id: string, user_id: bigint, visited_page: string, visit_time: bigint,
    device_type: string, device_os: string
>"""
FULL_ENVELOPE = f"""struct<payload: struct<
    op: string, before: {_IMAGE_SCHEMA}, after: {_IMAGE_SCHEMA},
    source: struct<lsn: bigint, txId: bigint, ts_ms: bigint>, ts_ms: bigint
>>"""

# Pruned envelope schemas let the parser skip fields that a job does not need.
OP_AND_DEVICE = "op: string, after: struct<device_type: string, device_os: string>"
DEVICE_ENVELOPE = f"struct<payload: struct<{OP_AND_DEVICE}>>"
OP_ENVELOPE = "struct<payload: struct<op: string>>"

_KEY_ENVELOPE = "struct<payload: struct<visit_id: string, visit_time: bigint>>"


def wrap_bare_envelopes(log: DataFrame) -> DataFrame:
    """Add the `payload` wrapper, which the connector omits when it does not embed schemas."""
    value = col("msg_value")
    wrapped = concat(lit(b'{"payload":'), value, lit(b"}"))
    is_valid_json = strict_json.is_valid(strict_json.decode_utf8(value))
    return log.withColumn("msg_value", when(is_valid_json, wrapped).otherwise(value))


def with_envelope(log: DataFrame, schema: str) -> DataFrame:
    """Add `envelope`: the record's value parsed with `schema`, or null if it is not a valid UTF-8 JSON object."""
    text = strict_json.decode_utf8(col("msg_value"))
    return with_column_once(log, "envelope", strict_json.parse(text, schema))


def record_kind() -> Column:
    """Classify a record by its op, or as `tombstone`, `malformed`, `no_envelope` or `other_op`."""
    op = col("envelope.payload.op")
    return (
        when(col("msg_value").isNull(), "tombstone")
        .when(col("envelope").isNull(), "malformed")
        .when(col("envelope.payload").isNull(), "no_envelope")
        .when(op.isin(*OPS), op)
        .otherwise("other_op")
    )


def decode(log: DataFrame) -> DataFrame:
    """Parse each record's envelope into typed columns and add `kind` and `is_change`.

    A change record has an op, an LSN and a row key, which comes from `before` for a delete and from `after`
    otherwise. `committed_at` is `source_time`, falling back to `log_time`.
    """
    payload = col("envelope.payload")
    # Read the key from the raw images. Filters on the key would otherwise duplicate the typed images'
    # generated code until the method is too large for the JVM to compile.
    key_image = when(payload["op"] == "d", payload["before"]).otherwise(
        payload["after"]
    )
    typed_records = with_envelope(log, FULL_ENVELOPE).select(
        *log.columns,
        record_kind().alias("kind"),
        *_row_key(key_image),
        payload["op"].alias("op"),
        payload["source"]["lsn"].alias("lsn"),
        payload["source"]["txId"].alias("tx_id"),
        timestamp_millis(valid_millis(payload["source"]["ts_ms"])).alias("source_time"),
        timestamp_millis(valid_millis(payload["ts_ms"])).alias("captured_at"),
        _typed_image(payload["before"]).alias("before"),
        _typed_image(payload["after"]).alias("after"),
    )
    is_change = all_not_null("op", "lsn", *ROW_KEY) & col("op").isin(*OPS)
    return typed_records.withColumns(
        {"committed_at": coalesce("source_time", "log_time"), "is_change": is_change}
    )


def with_record_key(records: DataFrame) -> DataFrame:
    """Add `record_key`: the row key parsed from `msg_key`, which the broker uses for partitioning and compaction."""
    parsed_key = strict_json.parse(
        strict_json.decode_utf8(col("msg_key")), _KEY_ENVELOPE
    )
    typed_key = struct(*_row_key(col("record_key.payload")))
    return with_column_once(records, "record_key", parsed_key).withColumn(
        "record_key", typed_key
    )


def _row_key(image: Column) -> list[Column]:
    visit_time = timestamp_micros(valid_micros(image["visit_time"]))
    return [image["visit_id"].alias("visit_id"), visit_time.alias("visit_time")]


def _typed_image(image: Column) -> Column:
    return when(
        image.isNotNull(),
        struct(*_row_key(image), *struct_fields(image, ROW_VALUE_COLUMNS)),
    )


def affected_row_image() -> Column:
    """Return the before image for a delete and the after image otherwise."""
    return when(col("op") == "d", col("before")).otherwise(col("after"))


def change_records(decoded: DataFrame) -> DataFrame:
    """Filter decoded records to change records, including redeliveries."""
    return decoded.filter("is_change").drop("msg_key", "msg_value", "kind", "is_change")


def deduplicate_changes(records: DataFrame) -> DataFrame:
    """Deduplicate changes by row key and LSN, keeping the record with the lowest log position."""
    return first_per_key(records, [*ROW_KEY, "lsn"], POSITION_COLUMNS)


def read_changes(log: DataFrame) -> DataFrame:
    """Decode a change log and return its deduplicated changes."""
    return deduplicate_changes(change_records(decode(log)))


def flatten(changes: DataFrame) -> DataFrame:
    """Flatten each change's before and after images into `old_*` and `new_*` columns."""
    return changes.select(
        *ROW_KEY,
        "lsn",
        "op",
        "tx_id",
        "committed_at",
        "captured_at",
        *POSITION_COLUMNS,
        *struct_fields("before", ROW_VALUE_COLUMNS, prefix="old_"),
        *struct_fields("after", ROW_VALUE_COLUMNS, prefix="new_"),
    )

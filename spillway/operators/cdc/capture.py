"""Capture changes without a connector by diffing two snapshots of the source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
    unix_millis,
    when,
)

from spillway.functions.columns import struct_fields
from spillway.operators.skew import first_per_key, no_broadcast
from spillway.schemas import ROW_KEY, ROW_VALUE_COLUMNS


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Deduplicate both snapshots by row key and return the key, `op`, `before` and `after` of each changed row."""

    def to_images(df: DataFrame, name: str) -> DataFrame:
        return first_per_key(df, ROW_KEY, ROW_VALUE_COLUMNS).select(
            *ROW_KEY, struct(*ROW_VALUE_COLUMNS).alias(name)
        )

    joined = to_images(old, "before").join(
        no_broadcast(to_images(new, "after")), list(ROW_KEY), "full"
    )
    op = when(isnull("before"), "c").when(isnull("after"), "d").otherwise("u")
    return joined.filter(~col("before").eqNullSafe(col("after"))).withColumn("op", op)


def as_log_records(
    changes: DataFrame, topic: str, lsn: int, captured_at: Column
) -> DataFrame:
    """Convert `diff_snapshots` output to connector-format records, emitting a tombstone directly after each delete.

    Each diff is a single transaction with one `lsn`, which must exceed every LSN already in the topic.
    """
    row_key = col("visit_id"), unix_micros("visit_time").alias("visit_time")
    time_ms = unix_millis(captured_at).alias("ts_ms")
    lsn_col = lit(lsn).cast("bigint")

    def build_image(name: str) -> Column:
        return when(
            isnotnull(name), struct(*row_key, *struct_fields(name, ROW_VALUE_COLUMNS))
        ).alias(name)

    def serialize(*fields: Column) -> Column:
        document = struct(
            lit(None).cast("string").alias("schema"), struct(*fields).alias("payload")
        )
        return to_json(document, {"ignoreNullFields": "false"})

    source = struct(lsn_col.alias("lsn"), lsn_col.alias("txId"), time_ms).alias(
        "source"
    )
    envelope = serialize(
        build_image("before"), build_image("after"), source, col("op"), time_ms
    )
    values = when(col("op") == "d", array(envelope, lit(None))).otherwise(
        array(envelope)
    )
    return changes.select(
        lit(topic).alias("topic"),
        serialize(*row_key).alias("key"),
        explode(values).alias("value"),
    )

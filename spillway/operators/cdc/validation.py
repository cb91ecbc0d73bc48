"""Validate after images against the source table's schema and constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    create_map,
    explode,
    inline,
    length,
    lit,
    schema_of_variant,
    struct,
    when,
)

from spillway.operators.cdc import envelopes
from spillway.schemas import POSITION_COLUMNS

# Source table columns and their JSON types in the change log. All columns are non-nullable.
COLUMN_TYPES = {
    "visit_id": "string",
    "user_id": "number",
    "visited_page": "string",
    "visit_time": "number",
    "device_type": "string",
    "device_os": "string",
}
# Source table constraints: maximum lengths in characters and allowed enum values.
MAX_LENGTHS = {"visit_id": 40, "visited_page": 20, "device_os": 100}
ALLOWED_VALUES = {"device_type": ("tablet", "smartphone", "pc")}

_VARIANT_IMAGE_ENVELOPE = "struct<payload: struct<after: map<string, variant>>>"


def validate_images(log: DataFrame) -> DataFrame:
    """Return each insert, update and snapshot record with any constraint `violations` in its after image."""
    checks = [_violation(name, col("after")[name]) for name in COLUMN_TYPES]
    records = envelopes.decode(log).filter(col("kind").isin("c", "u", "r"))
    return records.withColumn("violations", array_compact(array(*checks)))


def _violation(name: str, value: Column) -> Column:
    rule = when(value.isNull(), "missing")
    if name in MAX_LENGTHS:
        rule = rule.when(length(value) > MAX_LENGTHS[name], "too_long")
    if name in ALLOWED_VALUES:
        rule = rule.when(~value.isin(*ALLOWED_VALUES[name]), "not_allowed")
    details = (
        lit(name).alias("column_name"),
        rule.alias("rule"),
        value.cast("string").alias("bad_value"),
    )
    return when(rule.isNotNull(), struct(*details))


def explode_violations(validated_records: DataFrame) -> DataFrame:
    """Explode `violations` into one row per record and invalid column."""
    return validated_records.select(*POSITION_COLUMNS, inline("violations"))


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Compare each field name and JSON type found in after images with the declared schema."""
    fields = envelopes.with_envelope(log, _VARIANT_IMAGE_ENVELOPE).select(
        "log_time", explode("envelope.payload.after").alias("member_name", "value")
    )
    declared_types = create_map(
        *(lit(item) for pair in COLUMN_TYPES.items() for item in pair)
    )
    expected_type = declared_types[col("member_name")]
    status = (
        when(expected_type.isNull(), "new_column")
        .when(expected_type == col("json_type"), "declared")
        .otherwise("other_type")
    )
    return (
        fields.withColumn("variant_type", schema_of_variant("value"))
        .groupBy("member_name", _json_type(col("variant_type")).alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
        .withColumn("status", status)
    )


def _json_type(variant_type: Column) -> Column:
    return (
        when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )

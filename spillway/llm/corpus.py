"""DataFrame helpers for reading documents, building document keys and joining annotations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from spillway.operators.skew import no_broadcast
from spillway.scratch import materialize

# Bitmap size for `split_by_bloom_filter`: 2^26 bits, broadcast as at most 2^20 rows of two integers.
_BITMAP_WORDS = 1 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the document text, converting null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_bytes() -> Column:
    """Return `document_text` as UTF-8 bytes."""
    return document_text().cast("binary").alias("text")


def document_key(*extra_columns: str) -> Column:
    """Build a join key from the id and a hash of the text and `extra_columns`. Unlike the id alone, it is null-safe."""
    content_hash = xxhash64(
        col("text").cast("string"),
        *extra_columns,
        *(isnull(name) for name in extra_columns),
    )
    return F.struct(document_id(), content_hash.alias("content"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(rows: DataFrame, struct: Column, names: Iterable[str]) -> DataFrame:
    """Add the named fields of `struct` as top-level columns, replacing any existing columns with those names."""
    tmp_col = unique_column_name(rows, "fields")
    return (
        rows.withColumn(tmp_col, struct)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and clean up the shuffle files used to compute them."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in the single-column `keys` and those whose key definitely is not.

    Uses a fixed-size, single-hash Bloom filter so that definite non-matches can skip a join's shuffle. Above about
    50 million keys the filter saturates and false positives increase, which affects performance but not correctness.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    build_word, build_mask = _bitmap_position(col(keys.columns[0]))
    bitmap = keys.groupBy(build_word.alias(word_col)).agg(
        bit_or(build_mask).alias(bits_col)
    )
    probe_word, probe_mask = _bitmap_position(key)
    joined = rows.join(broadcast(bitmap), probe_word == col(word_col), "left")
    might_match = coalesce(bits_col, lit(0)).bitwiseAND(probe_mask) != 0
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    return pmod(key_hash, lit(_BITMAP_WORDS)), bit_mask


def join_annotations(
    docs: DataFrame, key: Column, annotations_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join `(key, annotation)` rows, one per key, as `output_col`. Most unmatched documents skip the shuffle."""
    key_col = unique_column_name(docs, "noted")
    annotations_df = annotations_df.toDF(key_col, output_col)
    candidates, unmatched = split_by_bloom_filter(
        docs, key, annotations_df.select(key_col)
    )
    joined = candidates.join(
        no_broadcast(annotations_df), key == col(key_col), "left"
    ).drop(key_col)
    return joined.union(
        unmatched.withColumn(
            output_col, lit(None).cast(annotations_df.schema[output_col].dataType)
        )
    )

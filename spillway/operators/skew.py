"""Deduplication and join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Groups and inputs of up to this many rows run in a single task; larger ones may be split.
MAX_ROWS_PER_TASK_CONF = "spark.spillway.taskRows"
_DEFAULT_MAX_ROWS_PER_TASK = 20_000

# Expected number of rows that skew detection samples from a group at the per-task limit.
_SAMPLED_ROWS_PER_TASK = 50

# Maximum number of keys salted per join. Any key beyond this cap has less than 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 2_000


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK_CONF, str(_DEFAULT_MAX_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark plans this pattern as a partial group limit before the shuffle, so each map task emits at most one row
    per key, as with an aggregate. Unlike `min_by` on a struct, it allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a join side that grows with the input.

    Spark estimates size from the compressed files, which is unreliable once JSON has been parsed.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, salting the hot keys in `df`.

    AQE splits a skewed partition only when both sides come directly from a shuffle, which is not the case for
    an aggregated lookup. The salt is a hash of the row's content, so partitioning is deterministic across task
    retries, and only the lookup rows for hot keys are replicated. Identical rows get the same salt, so
    deduplicate or pre-aggregate them first.

    Hot keys are detected by sampling `sample_from` (default: `df`), which should be cheap to read.
    `how` must be `inner`, `left`, `left_semi` or `left_anti`.
    """
    hot_key_hashes = _get_hot_key_hashes(
        df if sample_from is None else sample_from, keys
    )
    if not hot_key_hashes:
        return df.join(lookup, list(keys), how)

    salts_per_hot_key = 4 * get_shuffle_partitions(df.sparkSession)
    salt_count = when(
        xxhash64(*keys).isin(hot_key_hashes), salts_per_hot_key
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), salt_count).cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys estimated to exceed the per-task row limit, with their `sampled` row counts.

    A key with twice the limit is almost always detected.
    """
    max_rows = get_max_rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("sampled"))
    )
    return sample_counts.filter(col("sampled") >= max_rows * fraction)


def _get_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most skewed keys. Sampling errors affect performance but not correctness."""
    hot_keys = find_skewed_keys(df, keys).orderBy(desc("sampled")).limit(_MAX_HOT_KEYS)
    return [key_hash for (key_hash,) in hot_keys.select(xxhash64(*keys)).collect()]

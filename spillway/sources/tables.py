"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spillway.schemas import TABLE_SCHEMAS
from spillway.sources.locations import Location

# By default, the streaming file source ignores files over a week older than the latest file it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of `table`."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory with the declared schema of `table`."""
    return stream_parquet(spark, path, TABLE_SCHEMAS[table], files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under `path`, oldest first.

    Each micro-batch is limited to `files_per_batch` files or, by default, a byte size proportional to the core count.
    """
    reader = spark.readStream.schema(schema).options(**MAX_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).select(*StructType.fromDDL(schema).names)

"""Keyed logs backed by Kafka, or by a Parquet directory when there is no broker.

Both backends accept records with `topic`, `key` and `value` columns (strings are encoded as UTF-8) and an optional
`headers` map. Both return records with the click log schema plus `headers`, so any job that reads the click log or
the change log can use either backend.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    create_map,
    current_timestamp,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    transform_values,
)
from pyspark.sql.streaming import DataStreamReader

from spillway.operators.skew import get_shuffle_partitions
from spillway.schemas import PORTION_COLUMN, TABLE_SCHEMAS
from spillway.sources.outputs import AppendOnlyDirectory, empty_dataframe

KAFKA_SCHEME = "kafka://"

RECORD_SCHEMA = f"{TABLE_SCHEMAS['click_log']}, headers map<string, string>"

# The gateway's producer waits up to 10 seconds to fill a batch, retries 3 times, and times out after 20 seconds.
# The Java client limits batch size in bytes, not messages: 2 KiB holds about 10 clicks.
GATEWAY_PRODUCER_OPTIONS = {
    "kafka.linger.ms": "10000",
    "kafka.batch.size": "2048",
    "kafka.retries": "3",
    "kafka.request.timeout.ms": "10000",
    "kafka.delivery.timeout.ms": "20000",
}


class KeyedLog(Protocol):
    """Interface for producing and consuming keyed messages."""

    def send(self, records: DataFrame, label: str) -> None:
        """Append `records`, preserving order within each DataFrame partition. Raises on failure."""

    def read(self, topic: str | None = None) -> DataFrame:
        """Read all records from `topic`, or from all topics if it is None."""

    def stream(self, topic: str | None = None) -> DataFrame:
        """Stream the same records as `read`. A new checkpoint starts from the earliest offset."""

    def send_and_read_back(self, records: DataFrame, label: str) -> DataFrame:
        """Send `records` and return a recent range of the log that contains them, possibly with other records."""


def open_log(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> KeyedLog:
    """Open a Kafka log at `kafka://host:port[,host:port]` with extra connector `options`, or a file log at a path."""
    if uri.startswith(KAFKA_SCHEME):
        return KafkaLog(spark, uri.removeprefix(KAFKA_SCHEME), options)
    return FileLog(spark, uri)


def build_headers(**values: Column) -> Column:
    """Build a `headers` map column from the given values, cast to strings."""
    map_args = (
        arg
        for name, value in values.items()
        for arg in (lit(name), value.cast("string"))
    )
    return create_map(*map_args).alias("headers")


def get_header(name: str, data_type: str = "string") -> Column:
    """Extract a header from a log record and cast it to `data_type`."""
    return col("headers")[name].try_cast(data_type).alias(name)


def _encode(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    headers_col = col("headers") if "headers" in records.columns else lit(None)
    return records.select(
        "topic",
        col("key").cast("binary").alias("key"),
        col("value").cast("binary").alias("value"),
        headers_col.cast("map<string, string>").alias("headers"),
        *passthrough_cols,
    )


class FileLog:
    """A Parquet-backed log with one file per send and writer task. Sends are idempotent per label.

    A record's log partition is the partition ID of the task that sent it. Within a topic partition, offsets
    increase in send order but are not contiguous.
    """

    # `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
    _OFFSETS_PER_SEND = 2**33

    def __init__(self, spark: SparkSession, path: str):
        self._folder = AppendOnlyDirectory(spark, path)
        self._numbers_taken = self._folder.root / "_sends"
        self._send_no = 0

    def send(self, records: DataFrame, label: str) -> None:
        base_offset = self._take_send_no() * self._OFFSETS_PER_SEND
        self._folder.append(self._placed(records, base_offset), label)

    def send_portions(self, records: DataFrame, label: str) -> None:
        """Send consecutive portions with the same partitions and offsets as one `send` per `portion` value.

        A single job stages one file per portion, and the portions are then committed sequentially. After a failure,
        retrying with the same label appends only the missing portions. `records` is evaluated twice.
        """
        min_portion, max_portion = records.agg(
            F.min(PORTION_COLUMN), F.max(PORTION_COLUMN)
        ).first()
        if min_portion is None:
            return
        send_numbers = [
            self._take_send_no() for _ in range(min_portion, max_portion + 1)
        ]
        base_offset = (
            col(PORTION_COLUMN).cast("bigint") - min_portion + send_numbers[0]
        ) * self._OFFSETS_PER_SEND
        row_index = (
            row_number().over(
                Window.partitionBy(PORTION_COLUMN, "log_partition").orderBy(
                    "log_offset"
                )
            )
            - 1
        )
        num_partitions = min(
            len(send_numbers), get_shuffle_partitions(records.sparkSession)
        )
        log_df = self._placed(records, 0, PORTION_COLUMN).repartition(
            num_partitions, PORTION_COLUMN
        )
        self._folder.append_each(
            log_df.withColumn("log_offset", base_offset + row_index),
            label,
            PORTION_COLUMN,
        )

    def read(self, topic: str | None = None) -> DataFrame:
        return self._of_topic(self._folder.read(RECORD_SCHEMA), topic)

    def stream(self, topic: str | None = None) -> DataFrame:
        return self._of_topic(self._folder.stream(RECORD_SCHEMA), topic)

    def send_and_read_back(self, records: DataFrame, label: str) -> DataFrame:
        self.send(records, label)
        return self._folder.read(RECORD_SCHEMA, label)

    def _placed(
        self, records: DataFrame, base_offset: int, *passthrough_cols: str
    ) -> DataFrame:
        return _encode(records, *passthrough_cols).select(
            "topic",
            spark_partition_id().cast("bigint").alias("log_partition"),
            (
                monotonically_increasing_id() % self._OFFSETS_PER_SEND + base_offset
            ).alias("log_offset"),
            current_timestamp().alias("log_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            "headers",
            *passthrough_cols,
        )

    def _take_send_no(self) -> int:
        """Reserve the next unused send number. Previous sends are listed only on the first call."""
        self._send_no = self._send_no or self._folder.write_count()
        while (self._numbers_taken / str(self._send_no)).exists():
            self._send_no += 1
        (self._numbers_taken / str(self._send_no)).make_folder()
        return self._send_no

    @staticmethod
    def _of_topic(records: DataFrame, topic: str | None) -> DataFrame:
        return records if topic is None else records.filter(col("topic") == topic)


class KafkaLog:
    """A Kafka-backed log that uses Spark's `spark-sql-kafka-0-10` connector.

    Delivery is at-least-once: labels are not tracked, so retrying a send produces duplicates.
    """

    FORMAT = "kafka"

    _RECORDS_PER_CORE_AND_BATCH = 500_000

    # Record timestamps come from other hosts, whose clocks may lag by up to this much.
    _CLOCK_SKEW_MS = 600_000

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def send(self, records: DataFrame, label: str) -> None:
        # Without idempotence, producer retries could reorder records with the same key.
        writer = (
            to_kafka(records)
            .write.format(self.FORMAT)
            .option("kafka.enable.idempotence", True)
        )
        writer.options(**self._options).mode("append").save()

    def read(self, topic: str | None = None) -> DataFrame:
        return self._load(self._spark.read, topic)

    def stream(self, topic: str | None = None) -> DataFrame:
        max_offsets = (
            self._RECORDS_PER_CORE_AND_BATCH
            * self._spark.sparkContext.defaultParallelism
        )
        return self._load(
            self._spark.readStream.option("maxOffsetsPerTrigger", max_offsets), topic
        )

    def send_and_read_back(self, records: DataFrame, label: str) -> DataFrame:
        start_ms = int(time.time() * 1000) - self._CLOCK_SKEW_MS
        (topics,) = records.agg(collect_set("topic")).first()
        if not topics:
            return empty_dataframe(self._spark, RECORD_SCHEMA)
        self.send(records, label)
        reader = self._spark.read.options(
            startingTimestamp=start_ms, startingOffsetsByTimestampStrategy="latest"
        )
        return self._load(reader, ",".join(sorted(topics)))

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topic: str | None
    ) -> DataFrame:
        subscription = (
            {"subscribePattern": "(?!__).*"} if topic is None else {"subscribe": topic}
        )
        reader = reader.format(self.FORMAT).options(
            **subscription, startingOffsets="earliest", includeHeaders=True
        )
        return from_kafka(reader.options(**self._options).load())


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema."""
    binary_headers = transform_values("headers", lambda _, value: value.cast("binary"))
    return _encode(records).withColumn("headers", map_entries(binary_headers))


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to log records. Headers are deduplicated by key, keeping the first occurrence."""
    header_keys = col("headers.key")
    unique_headers = F.filter(
        "headers",
        lambda entry, index: array_position(header_keys, entry["key"]) == index + 1,
    )
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("log_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        map_from_entries(unique_headers).cast("map<string, string>").alias("headers"),
    )

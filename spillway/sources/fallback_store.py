"""The fallback store, which takes messages while the log is unavailable.

It is a folder per topic, ``topic=<topic>``, of files with one JSON line ``{"key": ..., "value": ...}`` per
message. A gateway puts its files right there, and a job adds a subfolder, which takes a single rename. Lines are
handed on as text, because Spark's JSON reader would let some damaged lines through;
`spillway.operators.replay.lines` decodes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
)

from spillway.sources.locations import Location
from spillway.sources.outputs import AppendOnlyDirectory, empty_dataframe
from spillway.sources.tables import MAX_FILE_AGE_OPTIONS

# Default maximum number of files per replay micro-batch.
FILES_PER_BATCH = 100

# Maximum records per file written by `append`, which bounds the size of a replay micro-batch.
_RECORDS_PER_FILE = 50_000

# Spark uses this partition name for both null and empty values.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_LINE_SCHEMA = "file_path string, topic string, written_at timestamp, line string"


class FallbackStore:
    """Appends to and reads from a fallback store, optionally filtering reads by `topic`."""

    def __init__(self, spark: SparkSession, path: str, topic: str | None = None):
        self._spark = spark
        self._folder = AppendOnlyDirectory(spark, path)
        self._topic = topic

    def append(self, records: DataFrame, label: str) -> None:
        """Append records (`topic`, `key`, `value`) as new files. Idempotent per `label`."""
        staging_dir = self._stage(
            records, label, ["topic"], maxRecordsPerFile=_RECORDS_PER_FILE
        )
        for topic_dir in staging_dir.matches("topic=*"):
            (staging_dir / topic_dir).move_to(
                self._folder.root / f"{topic_dir}/data_{label}"
            )

    def append_grouped(self, records: DataFrame, label: str, group_col: str) -> None:
        """Like `append`, but write a ``<value>_<label>`` subdirectory for each value of `group_col`."""
        staging_dir = self._stage(records, label, ["topic", group_col])
        for partition_dir in staging_dir.matches(f"topic=*/{group_col}=*"):
            topic_dir, _, value = partition_dir.rpartition(f"/{group_col}=")
            (staging_dir / partition_dir).move_to(
                self._folder.root / f"{topic_dir}/{value}_{label}"
            )

    def holds(self, label: str) -> bool:
        """Return whether records with this label have been appended."""
        return self._folder.holds(label)

    def read_lines(self) -> DataFrame:
        """Read each `line` with its `file_path`, `topic` and `written_at`. Large files are read in parallel."""
        return self._read(lineSep="\n")

    def read_files(self) -> DataFrame:
        """Read the full text of each non-empty file as one row, for jobs that need line numbers."""
        return self._read(wholetext=True).withColumnRenamed("line", "file_text")

    def stream_lines(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the lines, oldest files first."""
        self._folder.root.make_folder()
        reader = self._spark.readStream.option("recursiveFileLookup", True)
        reader = reader.options(
            latestFirst=False,
            maxFilesPerTrigger=files_per_batch,
            **MAX_FILE_AGE_OPTIONS,
        )
        return self._describe(reader.text(self._folder.root.path, lineSep="\n"))

    def _stage(
        self, records: DataFrame, label: str, partition_by: list[str], **options: int
    ) -> Location:
        def configure_writer(writer: DataFrameWriter) -> DataFrameWriter:
            return (
                writer.format("json")
                .options(ignoreNullFields=False, **options)
                .partitionBy(*partition_by)
            )

        return self._folder.stage(
            records.select(*partition_by, "key", "value"), label, configure_writer
        )

    def _read(self, **options: str | bool) -> DataFrame:
        if not self._folder.root.has_match("topic=*/[!_.]*"):
            return empty_dataframe(self._spark, _LINE_SCHEMA)
        return self._describe(
            self._spark.read.text(
                self._folder.root.path, recursiveFileLookup=True, **options
            )
        )

    def _describe(self, text_df: DataFrame) -> DataFrame:
        file_path = regexp_extract(
            "_metadata.file_path", "/(topic=[^/]*(?:/[^/]+){1,2})$", 1
        )
        # The topic is percent-encoded twice: in the directory name and in the URI. Neither encodes a space as "+".
        topic = replace(
            regexp_extract(file_path, "topic=([^/]*)", 1), lit(_DEFAULT_PARTITION_NAME)
        )
        for _ in range(2):
            topic = coalesce(
                try_url_decode(replace(topic, lit("+"), lit("%2B"))), topic
            )
        predicate = (file_path != "") & (
            True if self._topic is None else topic == self._topic
        )
        return text_df.filter(predicate).select(
            file_path.alias("file_path"),
            topic.alias("topic"),
            col("_metadata.file_modification_time").alias("written_at"),
            col("value").alias("line"),
        )

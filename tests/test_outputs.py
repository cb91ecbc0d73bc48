"""Tests for output directories, tables, logs and the fallback store: round trips, idempotency and interrupted writes."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit, raise_error, when

from spillway.operators.replay import lines
from spillway.scratch import materialized
from spillway.sources import keyed_log
from spillway.sources.fallback_store import FallbackStore
from spillway.sources.locations import Location
from spillway.sources.outputs import AppendOnlyDirectory, SnapshotTable
from spillway.sources.upsert_table import UpsertTable
from tests.builders import collect_sorted

_RECORD_SCHEMA = "topic string, key string, value string"


def _make_partially_failing_df(spark):
    return spark.range(0, 4, numPartitions=2).select(
        when(col("id") < 3, col("id")).otherwise(raise_error("lost")).alias("id")
    )


def test_labelled_append_is_idempotent_and_hides_partial_writes(spark, tmp_path):
    directory = AppendOnlyDirectory(spark, str(tmp_path / "out"))
    with pytest.raises(SparkRuntimeException):
        directory.append(_make_partially_failing_df(spark), "first")
    assert directory.read("id bigint").isEmpty() and not directory.holds("first")

    for label in ("first", "first", "second"):
        directory.append(spark.range(2), label)
    assert collect_sorted(directory.read("id bigint")) == [(0,), (0,), (1,), (1,)]


def test_append_commits_previously_staged_data(spark, tmp_path):
    directory = AppendOnlyDirectory(spark, str(tmp_path))
    directory.stage(spark.range(2), "run", lambda writer: writer.format("parquet"))
    assert directory.read("id bigint").isEmpty()
    directory.append(spark.range(5), "run")
    assert collect_sorted(directory.read("id bigint")) == [(0,), (1,)]


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    first_snapshot_df = table.replace(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.replace(_make_partially_failing_df(spark))
    assert collect_sorted(
        table.replace(table.read().withColumn("id", col("id") + 7))
    ) == [(7,)]
    assert collect_sorted(first_snapshot_df) == [(0,)]


def test_upsert_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    expected = {}
    rng = Random(5)
    for batch_id in range(10):
        changes = {
            key: rng.choice([batch_id, batch_id, None])
            for key in rng.sample([*"abcdefghijkl", None], 4)
        }
        changes_df = spark.createDataFrame(changes.items(), "key string, value int")
        table.upsert(changes_df, f"batch-{batch_id}", remove=col("value").isNull())
        expected.update(changes)
    table.upsert(changes_df.withColumn("value", lit(-1)), "batch-9")

    assert dict(collect_sorted(table.read())) == {
        key: value for key, value in expected.items() if value is not None
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_lookup_lists_only_requested_partitions(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"]).filed_by(array("id"))
    table.upsert(spark.range(-1, 20), "first")
    listed_names = []
    original_matches = Location.matches

    def matches_spy(location: Location, pattern: str) -> list[str]:
        names = original_matches(location, pattern)
        listed_names.extend(names)
        return names

    def look_up(*blocks: int) -> list[int]:
        return sorted(
            row.id
            for row in table.in_blocks(
                spark.createDataFrame([blocks], "array<int>")
            ).collect()
        )

    monkeypatch.setattr(Location, "matches", matches_spy)
    assert look_up(1) == [1]
    assert look_up(-1, 12, 77) == [-1, 12]
    assert look_up(77) == look_up() == []
    assert len(listed_names) == 3
    assert look_up(*range(5_000)) == list(range(-1, 20))


def test_store_round_trips_special_characters_in_topics_and_values(spark, tmp_path):
    values = ['say "hi"\\', "two\nlines\r\n", "😀 \u2028", "", None]
    records = [
        (topic, "k\n", value)
        for topic in ("trails", "007", "a/b=c %20", "é+*[:]?#", "")
        for value in values
    ]
    store = FallbackStore(spark, str(tmp_path))
    store.append(spark.createDataFrame(records, _RECORD_SCHEMA), "first")
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("topic=trails/*/*")
    }
    store.append(spark.createDataFrame(records, _RECORD_SCHEMA), "second")

    stored_df = lines.filter_valid_records(lines.decode(store.read_lines()))
    assert collect_sorted(stored_df, "topic", "msg_key", "msg_value") == sorted(
        records * 2, key=repr
    )
    assert original_contents and all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert {
        tuple(json.loads(line))
        for text in original_contents.values()
        for line in text.splitlines()
    } == {("key", "value")}
    assert FallbackStore(
        spark, str(tmp_path), topic="007"
    ).read_lines().count() == 2 * len(values)


def test_task_retry_does_not_send_duplicates(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost")

    records_df = spark.range(100).selectExpr(
        "'trails' AS topic", "'k' AS key", "string(id) AS value"
    )
    log = keyed_log.open_log(spark, str(tmp_path))
    log.send(records_df.mapInArrow(fail_once, records_df.schema), "run")
    assert sorted(int(row.msg_value) for row in log.read().collect()) == list(
        range(100)
    )


def test_file_log_preserves_order_across_sends(spark, tmp_path):
    log = keyed_log.open_log(spark, str(tmp_path))
    for label, values in (("z", "cb"), ("z", "cb"), ("y", "aé")):
        records = [
            (topic, "k", value) for value in values for topic in ("trails", "other")
        ]
        log.send(spark.createDataFrame(records, _RECORD_SCHEMA).coalesce(1), label)
    assert [
        row.msg_value.decode()
        for row in log.read("trails").orderBy("log_offset").collect()
    ] == list("cbaé")


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3, numPartitions=1)) as df:
        (file,) = (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()

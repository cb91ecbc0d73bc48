"""Tests for the Kafka adapter, using a file-backed fake connector that records its options."""

from __future__ import annotations

import json
import pickle
import time
import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import concat, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming.listener import SourceProgress

from spillway.cli import main
from spillway.jobs.ingest import publish
from spillway.sources import keyed_log
from spillway.sources.outputs import AppendOnlyDirectory
from spillway.streaming.insert_counter import get_kafka_backlog
from spillway.streaming.runs import StreamRun
from tests.builders import (
    START,
    click,
    make_df,
    make_request,
    collect_sorted,
    write_tables,
)

_BROKER_URL = "kafka://broker.invalid:9092"
_RECORD_SCHEMA = "topic string, key string, value string"


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def write(self, rows):
            (tmp_path / f"{uuid.uuid4()}.sent").write_bytes(pickle.dumps(list(rows)))
            return WriterCommitMessage()

        def read(self, partition):
            sent_rows = (
                row
                for file in tmp_path.glob("*.sent")
                for row in pickle.loads(file.read_bytes())
            )
            return (
                (*row, 0, offset, datetime.now())
                for offset, row in enumerate(sent_rows)
            )

    class FakeKafkaStreamReader(DataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def latestOffset(self):
            return {"read": 1}

        def partitions(self, start, end):
            return [InputPartition(0)]

        def read(self, partition):
            return FakeKafkaReaderWriter().read(partition)

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return (
                "topic string, key binary, value binary, headers array<struct<key: string, value: binary>>, "
                "partition int, offset bigint, timestamp timestamp"
            )

        def reader(self, schema):
            (tmp_path / "reader.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaReaderWriter()

        def streamReader(self, schema):
            (tmp_path / "stream.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaStreamReader()

        def writer(self, schema, overwrite):
            (tmp_path / "writer.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaReaderWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(keyed_log.KafkaLog, "FORMAT", FakeKafkaDataSource.name())
    return spark


def test_publish_uses_gateway_producer_config_and_reads_back_only_recent_records(
    session, tmp_path
):
    write_tables(tmp_path, ingest_requests=[make_request(1, [click("a"), click("b")])])
    path_args = [
        "--requests",
        str(tmp_path / "ingest_requests.parquet"),
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "publish",
            *path_args,
            "--log",
            _BROKER_URL,
            "--kafka-options",
            "kafka.retries=5",
        ],
        session,
    )

    positions_df = AppendOnlyDirectory(session, str(tmp_path / "positions")).read(
        "message_id string, log_offset bigint"
    )
    assert collect_sorted(positions_df) == [("a", 0), ("b", 1)]
    writer_options, reader_options = (
        json.loads((tmp_path / f"{role}.json").read_text())
        for role in ("writer", "reader")
    )
    assert (
        writer_options["kafka.bootstrap.servers"]
        == reader_options["kafka.bootstrap.servers"]
        == "broker.invalid:9092"
    )
    assert (writer_options["kafka.linger.ms"], writer_options["kafka.retries"]) == (
        "10000",
        "5",
    )
    assert 0 < time.time() - int(reader_options["startingtimestamp"]) / 1000 < 3_600
    assert (
        reader_options["subscribe"] == "trails"
        and "subscribepattern" not in reader_options
    )


def test_publish_fails_if_message_is_missing_on_read_back(spark, tmp_path):
    class LossyLog(keyed_log.FileLog):
        def send(self, records, label):
            super().send(records.limit(1), label)

    requests_df = make_df(
        spark, "ingest_requests", [make_request(1, [click("a"), click("b")])]
    )
    with pytest.raises(RuntimeError, match="1 sent messages"):
        publish(requests_df, LossyLog(spark, str(tmp_path)))


def test_stream_reads_one_topic_from_earliest_offset_with_rate_limit(session, tmp_path):
    log = keyed_log.open_log(session, _BROKER_URL)
    received_rows = []
    log.send(session.createDataFrame([("visits", "k", "v")], _RECORD_SCHEMA), "run")
    run = StreamRun(str(tmp_path / "checkpoint"))
    run.each_batch(
        log.stream("visits"),
        lambda batch: received_rows.extend(collect_sorted(batch.rows, "msg_value")),
    ).awaitTermination()

    options = {
        name.lower(): value
        for name, value in json.loads((tmp_path / "stream.json").read_text()).items()
    }
    assert (options["subscribe"], options["startingoffsets"], received_rows) == (
        "visits",
        "earliest",
        [(b"v",)],
    )
    assert (
        options["kafka.bootstrap.servers"] == "broker.invalid:9092"
        and int(options["maxoffsetspertrigger"]) > 0
    )


@pytest.mark.parametrize(
    "name, option", [("count-inserts", "--checkpoint"), ("compact-log", "--output")]
)
def test_cdc_consumer_requires_topic(spark, tmp_path, name, option):
    with pytest.raises(SystemExit, match="--topic"):
        main([name, "--source", _BROKER_URL, option, str(tmp_path)], spark)


def test_log_defaults_to_client_batching_and_earliest_offset(session, tmp_path):
    log = keyed_log.open_log(session, _BROKER_URL)
    log.send(session.createDataFrame([("trails", "ké", "😀")], _RECORD_SCHEMA), "run")
    assert collect_sorted(log.read("trails"), "msg_key", "msg_value") == [
        ("ké".encode(), "😀".encode())
    ]

    writer_options, reader_options = (
        json.loads((tmp_path / f"{role}.json").read_text())
        for role in ("writer", "reader")
    )
    assert (
        "kafka.batch.size" not in writer_options
        and writer_options["kafka.enable.idempotence"] == "true"
    )
    assert (reader_options["subscribe"], reader_options["startingoffsets"]) == (
        "trails",
        "earliest",
    )


def test_backlog_sums_offset_lag_across_partitions():
    progress = {
        "description": "KafkaV2[Subscribe[visits]]",
        "startOffset": None,
        "endOffset": {"visits": {"0": 10, "1": 20}},
        "latestOffset": {"visits": {"0": 15, "1": 22}},
        "numInputRows": 30,
        "inputRowsPerSecond": 0.0,
        "processedRowsPerSecond": 30.0,
        "metrics": {"avgOffsetsBehindLatest": "3.5"},
    }
    assert get_kafka_backlog(SourceProgress.fromJson(progress)) == 7


def test_records_round_trip_through_kafka_schema(spark):
    records_df = spark.createDataFrame([("trails", "ké", None)], _RECORD_SCHEMA).select(
        "*", keyed_log.build_headers(pos=lit(3))
    )
    kafka_df = keyed_log.to_kafka(records_df)
    assert kafka_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    metadata_columns = {
        "partition": lit(2),
        "offset": lit(9).cast("bigint"),
        "timestamp": lit(START),
    }
    received_df = keyed_log.from_kafka(
        kafka_df.withColumns(
            {**metadata_columns, "headers": concat("headers", "headers")}
        )
    )
    assert collect_sorted(received_df.drop("log_time")) == [
        ("trails", 2, 9, "ké".encode(), None, {"pos": "3"})
    ]

"""Test data builders for the input tables."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spillway.operators.skew import MAX_ROWS_PER_TASK_CONF
from spillway.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 18, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet input for the catalog queries and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@contextmanager
def tasks_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily lower the per-task row limit so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(MAX_ROWS_PER_TASK_CONF, str(rows))
    try:
        yield
    finally:
        spark.conf.unset(MAX_ROWS_PER_TASK_CONF)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def click(message_id: object, time: object = START_MS, link: object = "/home") -> str:
    return json.dumps(
        {"link": link, "time": time, "id": message_id},
        ensure_ascii=False,
        separators=",:",
    )


def make_request(
    request_id: int, elements: list | None = None, **overrides: object
) -> dict:
    return {
        "request_id": request_id,
        "received_at": START,
        "endpoint": "fallback",
        "topic": "trails",
        "event_key": "member-1",
        "broker_reachable": True,
        "body": json.dumps(elements),
        **overrides,
    }


def make_report(
    request_id: int, message_id: str | None, after: float = 1, **overrides: object
) -> dict:
    defaults = {
        "request_id": request_id,
        "message_id": message_id,
        "reported_at": timestamp_at(after),
        "topic": "trails",
    }
    return {**defaults, **overrides}


def make_log_record(
    offset: int, payload: str | None, key: str | None = "member-1", **overrides: object
) -> dict:
    return {
        "topic": "trails",
        "log_partition": 0,
        "log_offset": offset,
        "log_time": timestamp_at(offset),
        "msg_key": None if key is None else key.encode(),
        "msg_value": None if payload is None else payload.encode(),
        **overrides,
    }


def make_store_line(key: str | None, value: str | None) -> str:
    return json.dumps({"key": key, "value": value})


def make_row_image(visit_id: str, second: int = 0, **overrides: object) -> dict:
    return {
        "visit_id": visit_id,
        "user_id": 1,
        "visited_page": "home.html",
        "visit_time": (START_MS + second * 1000) * 1000,
        "device_type": "pc",
        "device_os": "Quillux 12",
        **overrides,
    }


def make_change_record(
    offset: int,
    op: str,
    lsn: int,
    before: dict | None = None,
    after: dict | None = None,
) -> dict:
    source = {"lsn": lsn, "txId": lsn, "ts_ms": START_MS + lsn}
    envelope = {
        "payload": {"op": op, "before": before, "after": after, "source": source}
    }
    return make_log_record(offset, json.dumps(envelope))

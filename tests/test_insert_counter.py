"""Tests for running counts over a CDC stream: three visits are inserted, then one is updated and deleted."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import spillway
from spillway.plans.cdc.counts import cdc_stream_progress
from spillway.sources.keyed_log import FileLog
from spillway.streaming import cdc_tables
from spillway.streaming.insert_counter import (
    count_inserts,
    counts_table,
    monitor_progress,
)
from spillway.streaming.runs import StreamRun
from tests.builders import (
    make_change_record,
    make_df,
    make_row_image,
    make_log_record,
    collect_sorted,
    write_table,
)
from tests.compare import run_reference_sql

_DEVICES_BY_VISIT = {
    "a": ("smartphone", "iOS 11"),
    "b": ("smartphone", "Android 9.0"),
    "c": ("tablet", "Android 9.0"),
}
_ROWS = [
    make_row_image(visit_id, second, device_type=device_type, device_os=device_os)
    for visit_id, (device_type, device_os) in _DEVICES_BY_VISIT.items()
    for second in range(3)
]
_ROWS_UPDATED_TO_PC = [{**row, "device_type": "pc"} for row in _ROWS[:3]]

INSERTS = [make_change_record(i, "c", i, after=row) for i, row in enumerate(_ROWS)]
UPDATES = [
    make_change_record(10 + i, "u", 10 + i, _ROWS[i], row)
    for i, row in enumerate(_ROWS_UPDATED_TO_PC)
]
DELETES = [
    make_change_record(20 + i, "d", 20 + i, before=row)
    for i, row in enumerate(_ROWS_UPDATED_TO_PC)
]
TOMBSTONES = [make_log_record(30 + i, None) for i in range(3)]

EXPECTED_DEVICE_COUNTS = sorted((*device, 3) for device in _DEVICES_BY_VISIT.values())


@pytest.fixture
def log(spark, tmp_path) -> FileLog:
    return FileLog(spark, str(tmp_path / "log"))


@pytest.fixture
def capture(spark, log):
    def send(records: list[dict], label: str) -> None:
        df = make_df(spark, "click_log", records)
        log.send(df.selectExpr("topic", "msg_key AS key", "msg_value AS value"), label)

    return send


def test_counts_only_inserts_and_emits_only_changed_groups(
    spark, log, capture, tmp_path
):
    table = counts_table(spark, str(tmp_path / "counts"))
    capture(INSERTS, "inserts")
    query = count_inserts(
        log.stream(), StreamRun(str(tmp_path / "checkpoint"), until_stopped=True), table
    )
    try:
        query.processAllAvailable()
        capture(UPDATES + DELETES + TOMBSTONES, "others")
        query.processAllAvailable()
        assert collect_sorted(table.read().drop("batch_no")) == EXPECTED_DEVICE_COUNTS
        capture(INSERTS[-1:], "redelivery")
        query.processAllAvailable()
    finally:
        query.stop()

    progress = [
        (batch.records_read, batch.records_dropped, batch.groups_emitted)
        for batch in monitor_progress(query)
    ]
    assert progress == [(9, 0, 3), (9, 9, 0), (1, 0, 1)]
    assert collect_sorted(table.read().where("batch_no > 0")) == [
        ("tablet", "Android 9.0", 4, 2)
    ]


def test_existing_checkpoint_resumes_and_new_checkpoint_starts_from_earliest(
    spark, log, capture, tmp_path
):
    def run_and_count(name: str) -> int:
        table = counts_table(spark, str(tmp_path / name / "counts"))
        query = count_inserts(
            log.stream(), StreamRun(str(tmp_path / name / "checkpoint")), table
        )
        return sum(batch.records_read for batch in monitor_progress(query))

    capture(INSERTS[:4], "first")
    assert run_and_count("kept") == 4
    capture(INSERTS[4:], "second")
    assert [run_and_count("kept"), run_and_count("kept"), run_and_count("fresh")] == [
        5,
        0,
        9,
    ]


def test_signed_counts_retain_groups_that_drop_to_zero(spark, log, capture, tmp_path):
    counts = cdc_tables.row_count_table(spark, str(tmp_path / "counts"))
    applied_changes = cdc_tables.applied_change_table(spark, str(tmp_path / "applied"))
    baseline_df = make_df(spark, "visit_baseline", [])
    run = StreamRun(str(tmp_path / "checkpoint"))
    for label, records in (
        ("inserts", INSERTS),
        ("others", UPDATES + DELETES + TOMBSTONES),
    ):
        capture(records, label)
        cdc_tables.maintain_row_counts(
            baseline_df, log.stream(), counts, applied_changes, run
        ).awaitTermination()
    assert collect_sorted(counts.read().drop("contributions")) == [
        ("pc", "iOS 11", 0),
        ("smartphone", "Android 9.0", 3),
        ("smartphone", "iOS 11", 0),
        ("tablet", "Android 9.0", 3),
    ]


def test_cli_prints_all_groups_without_truncation(capture, tmp_path):
    os_names = [
        f"Quillux {i} with a name too long for a default table cell" for i in range(30)
    ]
    capture(
        [
            make_change_record(1, "c", 1, after=make_row_image("a", device_os=os_name))
            for os_name in os_names
        ],
        "inserts",
    )
    options = [
        "--source",
        tmp_path / "log",
        "--checkpoint",
        tmp_path / "checkpoint",
        "--until",
        "drained",
    ]
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "spillway",
            "count-inserts",
            "--topic",
            "trails",
            *options,
        ],
        cwd=Path(spillway.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    )
    assert all(os_name in result.stdout for os_name in os_names)


def test_progress_accounts_for_every_record(spark, messy, messy_dir, tmp_path):
    for part in range(5):
        file = tmp_path / "visit_change_log.parquet" / f"{part}.parquet"
        write_table(file, "visit_change_log", messy["visit_change_log"][part::5])
    batches = (
        cdc_stream_progress(spark, tmp_path, files_per_batch=2)
        .orderBy("batch_no")
        .toPandas()
    )
    total_records = len(messy["visit_change_log"])
    insert_counts = run_reference_sql(messy_dir, "cdc_insert_counts")["count"]
    assert len(batches) == 3
    assert list(batches.backlog_records) == list(
        total_records - batches.records_read.cumsum()
    )
    assert batches.records_read.sum() == total_records
    assert batches.records_dropped.sum() == total_records - sum(
        insert_counts.to_pylist()
    )
    assert batches.state_rows.iloc[-1] == len(insert_counts)

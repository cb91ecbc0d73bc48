"""Test that CDC consumers can read the changes captured by diffing two snapshots."""

from __future__ import annotations

from spillway.cli import main
from spillway.operators.cdc import envelopes, state
from spillway.sources.keyed_log import FileLog
from tests.builders import (
    timestamp_at,
    make_df,
    make_row_image,
    collect_sorted,
    write_table,
)


def _make_visit_row(visit_id: str, **overrides: object) -> dict:
    return make_row_image(visit_id, visit_time=timestamp_at(0.000_001), **overrides)


def test_applying_captured_changes_to_baseline_reproduces_new_snapshot(spark, tmp_path):
    snapshots = {
        "baseline": [
            _make_visit_row("same", user_id=None),
            _make_visit_row("changed"),
            _make_visit_row("gone"),
            _make_visit_row("gone"),
        ],
        "new-dump": [
            _make_visit_row("same", user_id=None),
            _make_visit_row("changed", device_os=None),
            _make_visit_row('"né"\n', visited_page="😀"),
        ],
    }
    command = [
        "capture-changes",
        "--log",
        str(tmp_path / "log"),
        "--topic",
        "visits",
        "--lsn",
        "7",
    ]
    for option, rows in snapshots.items():
        write_table(tmp_path / f"{option}.parquet", "visit_baseline", rows)
        command += [f"--{option}", str(tmp_path / f"{option}.parquet")]
    for _ in range(2):
        main(command, spark)

    decoded_df = envelopes.decode(FileLog(spark, str(tmp_path / "log")).read("visits"))
    records_by_kind = {
        row.kind: row for row in envelopes.with_record_key(decoded_df).collect()
    }
    visit_ids = {kind: row.record_key.visit_id for kind, row in records_by_kind.items()}
    assert decoded_df.count() == 4 and visit_ids == {
        "c": '"né"\n',
        "u": "changed",
        "d": "gone",
        "tombstone": "gone",
    }
    delete = records_by_kind["d"]
    tombstone = records_by_kind["tombstone"]
    assert (tombstone.msg_key, tombstone.log_partition) == (
        delete.msg_key,
        delete.log_partition,
    )
    assert tombstone.log_offset == delete.log_offset + 1

    old_df, new_df = (
        make_df(spark, "visit_baseline", rows) for rows in snapshots.values()
    )
    assert collect_sorted(
        state.live_rows(old_df, envelopes.change_records(decoded_df)), *new_df.columns
    ) == collect_sorted(new_df)

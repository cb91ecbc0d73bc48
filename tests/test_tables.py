"""Test the layout, quarantine handling and idempotency of tables written from the change log and click log."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from spillway.jobs import cdc_tables
from spillway.jobs.click_backfill import backfill
from spillway.plans.workspace import Workspace
from tests.builders import click, collect_sorted, write_table
from tests.compare import assert_tables_equal, select, run_reference_sql


@pytest.fixture
def space(spark, messy_dir) -> Workspace:
    return Workspace(spark, messy_dir)


def test_malformed_change_records_are_quarantined_unmodified(space, messy_dir):
    cdc_tables.write_changes(
        space.read("visit_change_log"),
        space.table("changes"),
        space.table("quarantine"),
    )
    malformed_sql = """
        SELECT * FROM visit_change_log ANTI JOIN change_records USING (log_partition, log_offset)
        WHERE msg_value IS NOT NULL"""
    assert_tables_equal(
        space.table("quarantine").read().drop("reason"),
        select(messy_dir, malformed_sql),
    )


def test_every_after_image_is_either_valid_or_quarantined(space, messy_dir):
    valid_table = space.table("valid")
    quarantine_table = space.table("quarantine")
    cdc_tables.write_valid_rows(
        space.read("visit_change_log"), valid_table, quarantine_table
    )
    combined_df = valid_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    expected = select(
        messy_dir,
        "SELECT log_partition, log_offset FROM decoded WHERE op IN ('c', 'u', 'r')",
    )
    assert_tables_equal(combined_df.select("log_partition", "log_offset"), expected)
    assert quarantine_table.read().filter("msg_value IS NULL").isEmpty()


def test_merge_into_mirror_is_idempotent(space, messy_dir):
    baseline = space.read("visit_baseline")
    log = space.read("visit_change_log")
    for _ in range(2):
        merged_df = cdc_tables.merge_into_mirror(baseline, log, space.table("mirror"))
    assert_tables_equal(merged_df, run_reference_sql(messy_dir, "cdc_mirror_merge"))


def test_rerun_overwrites_daily_net_changes(space, messy_dir):
    baseline = space.read("visit_baseline")
    log = space.read("visit_change_log")
    table = space.table("net")
    cdc_tables.write_daily_net_changes(baseline, log.filter("log_partition = 1"), table)
    expected = run_reference_sql(messy_dir, "cdc_daily_net_changes")
    assert_tables_equal(
        cdc_tables.write_daily_net_changes(baseline, log, table), expected
    )
    partition_dirs = {
        path.name for path in Path(table.current_path()).iterdir() if path.is_dir()
    }
    assert partition_dirs == {
        f"change_date={day}" for day in expected["change_date"].to_pylist()
    }


def test_log_compaction_is_idempotent_and_sorted_by_offset(space):
    compacted_df = cdc_tables.write_compacted_log(
        space.read("visit_change_log"), space.table("once")
    )
    recompacted_df = cdc_tables.write_compacted_log(compacted_df, space.table("twice"))
    assert collect_sorted(recompacted_df.drop("superseded_count")) == collect_sorted(
        compacted_df.drop("superseded_count")
    )
    for partition in (0, 1):
        files = sorted(
            Path(space.table("once").current_path()).glob(
                f"log_partition={partition}/*.parquet"
            )
        )
        offsets = [
            offset
            for file in files
            for offset in pq.read_table(file)["log_offset"].to_pylist()
        ]
        assert offsets and offsets == sorted(offsets)


def test_click_backfill_rerun_leaves_files_unchanged(space):
    sources = [
        space.read(name) for name in ("click_log", "fallback_files", "ingest_requests")
    ]
    initial_files, rerun_files = (
        sorted(backfill(*sources, space.folder("clicks")).inputFiles())
        for _ in range(2)
    )
    assert initial_files and initial_files == rerun_files
    assert all(
        Path(file).match("topic=*/arrival_date=*/write=*/*.parquet")
        for file in initial_files
    )

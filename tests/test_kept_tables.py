"""Tests for incrementally maintained tables: corrections, resets, and how much history each micro-batch scans."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from spillway.jobs.cdc_tables import merge_into_mirror
from spillway.plans.workspace import Workspace
from spillway.sources.tables import stream_table
from spillway.sources.upsert_table import UpsertTable
from spillway.streaming import cdc_tables, deliveries
from tests.builders import (
    START_MS,
    timestamp_at,
    make_change_record,
    click,
    make_df,
    make_row_image,
    make_report,
    make_request,
    collect_sorted,
    write_table,
)

_SECONDS_PER_DAY = 86_400
_DAYS = range(20)


@pytest.fixture
def space(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path)


def test_removes_group_referenced_only_by_superseded_duplicate(spark, space):
    tables = (
        cdc_tables.row_count_table(spark, space.path("counts")),
        cdc_tables.applied_change_table(spark, space.path("applied")),
    )
    feed = space.feed("visit_change_log", ["log_offset"], rows_per_batch=1)
    for offset, os_name in ((2, "B"), (1, "A")):
        feed.add(
            make_df(
                spark,
                "visit_change_log",
                [
                    make_change_record(
                        offset, "c", 7, after=make_row_image("a", device_os=os_name)
                    )
                ],
            )
        )
    baseline_df = make_df(spark, "visit_baseline", [])
    cdc_tables.maintain_row_counts(
        baseline_df, feed.stream(), *tables, space.run()
    ).awaitTermination()
    assert collect_sorted(
        tables[0].read(), "device_type", "device_os", "row_count"
    ) == [("pc", "A", 1)]


def test_redelivered_insert_does_not_restore_deleted_row(spark, space):
    def merge(*changes: dict) -> list[tuple]:
        inputs = make_df(spark, "visit_baseline", []), make_df(
            spark, "visit_change_log", list(changes)
        )
        return collect_sorted(
            merge_into_mirror(*inputs, space.table("mirror")), "visit_id", "last_lsn"
        )

    assert (
        merge(
            make_change_record(0, "c", 1, after=make_row_image("a")),
            make_change_record(1, "d", 2, before=make_row_image("a")),
        )
        == []
    )
    assert merge(make_change_record(2, "c", 1, after=make_row_image("a"))) == []
    assert merge(make_change_record(3, "c", 3, after=make_row_image("a"))) == [("a", 3)]


class TestLookupPartitionPruning:
    """Lookup reads stay bounded as history grows. Each micro-batch holds a day's rows, one of them two days late."""

    @pytest.fixture(autouse=True)
    def rows_read_stay_level(self, monkeypatch):
        rows_read = []
        original_folders = UpsertTable._folders

        def folders_spy(
            table: UpsertTable, segments: list, blocks: set[int] | None = None
        ) -> list[str]:
            directories = original_folders(table, segments, blocks)
            if blocks is not None:
                files = (
                    file
                    for directory in directories
                    for file in Path(directory).glob("*.parquet")
                )
                rows_read.append(sum(pq.read_metadata(file).num_rows for file in files))
            return directories

        monkeypatch.setattr(UpsertTable, "_folders", folders_spy)
        yield
        assert len(rows_read) == len(_DAYS)
        assert 0 < max(rows_read[10:]) <= max(rows_read[:5])

    @pytest.fixture
    def daily(self, spark, tmp_path) -> Callable:
        def make_stream(table_name: str, make_row: Callable[[int, int], dict]):
            for day in _DAYS:
                file = tmp_path / table_name / f"{day}.parquet"
                write_table(
                    file,
                    table_name,
                    [
                        make_row(
                            day * 5 + n,
                            (day - 2 * (n == 0)) * _SECONDS_PER_DAY + 100 + n,
                        )
                        for n in range(5)
                    ],
                )
                os.utime(file, (0, START_MS // 1000 + day))
            return stream_table(
                spark, str(tmp_path / table_name), table_name, files_per_batch=1
            )

        return make_stream

    def test_visit_summaries(self, spark, space, daily):
        mirror = cdc_tables.mirror_table(spark, space.path("mirror"))
        table = cdc_tables.summary_table(spark, space.path("summaries"))
        changes_df = daily(
            "visit_change_log",
            lambda n, second: make_change_record(
                n, "c", n, after=make_row_image(str(second // _SECONDS_PER_DAY), second)
            ),
        )
        baseline_df = make_df(spark, "visit_baseline", [])
        cdc_tables.maintain_visit_summaries(
            baseline_df, changes_df, mirror, table, space.run()
        ).awaitTermination()
        assert collect_sorted(table.read().groupBy("page_views").count()) == [
            (1, 2),
            (4, 2),
            (5, 18),
        ]

    def test_row_counts(self, spark, space, daily):
        table = cdc_tables.row_count_table(spark, space.path("counts"))
        applied_changes = cdc_tables.applied_change_table(spark, space.path("applied"))
        changes_df = daily(
            "visit_change_log",
            lambda n, second: make_change_record(
                n, "c", second, after=make_row_image(str(n))
            ),
        )
        baseline_df = make_df(spark, "visit_baseline", [])
        cdc_tables.maintain_row_counts(
            baseline_df,
            changes_df,
            table,
            applied_changes,
            space.run(),
            lsn_block=_SECONDS_PER_DAY,
        ).awaitTermination()
        assert collect_sorted(table.read(), "row_count") == [(100,)]

    def test_unacknowledged_messages(self, spark, space, daily):
        table = deliveries.unacknowledged_table(spark, space.path("table"))
        journal = deliveries.journal_table(spark, space.path("journal"))
        requests_df = daily(
            "ingest_requests",
            lambda n, second: make_request(
                n, [click(0), click(1)], received_at=timestamp_at(second)
            ),
        )
        reports_df = daily(
            "delivery_reports", lambda n, second: make_report(n, "0", after=second + 20)
        )
        deliveries.track_unacknowledged(
            requests_df, reports_df, table, journal, space.run()
        ).awaitTermination()
        assert collect_sorted(table.read().groupBy("message_id").count()) == [
            ("1", 100)
        ]

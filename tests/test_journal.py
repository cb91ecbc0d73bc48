"""Tests for the results and read cost of micro-batch journal lookups. All rows are synthetic."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from spillway.streaming import deliveries
from spillway.streaming.runs import MicroBatch
from tests.builders import (
    timestamp_at,
    click,
    make_df,
    make_report,
    make_request,
    collect_sorted,
)

_SECONDS_PER_HOUR = 3_600


@pytest.fixture
def recall(spark, tmp_path) -> Callable:
    journal = deliveries.journal_table(spark, str(tmp_path / "journal"))

    def look_up_batch(batch_id: int, requests: list[dict], reports: list[dict]):
        inputs = make_df(spark, "ingest_requests", requests), make_df(
            spark, "delivery_reports", reports
        )
        return deliveries.recall(
            MicroBatch(
                deliveries.union_requests_and_reports(*inputs), batch_id, str(batch_id)
            ),
            journal,
        )

    return look_up_batch


def test_requests_without_history_use_one_scan_and_no_join(recall, capsys):
    for batch_id in range(2):
        with recall(
            batch_id, [make_request(batch_id)], [make_report(batch_id, "a")]
        ) as (requests_df, _):
            requests_df.explain()
            plan = capsys.readouterr().out
            assert plan.count("FileScan") == 1 and "Join" not in plan
            assert collect_sorted(requests_df, "request_id", "is_new") == [
                (batch_id, True)
            ]


def test_materializes_only_related_rows_from_earlier_micro_batches(spark, recall):
    with recall(0, [make_request(1), make_request(2)], []):
        pass
    with recall(
        1,
        [make_request(3), make_request(4)],
        [make_report(1, "a"), make_report(3, "a")],
    ) as (requests_df, reports_df):
        scratch_files = {
            file
            for df in (requests_df, reports_df)
            for file in df.inputFiles()
            if "/journal/" not in file
        }
        assert collect_sorted(
            spark.read.parquet(*scratch_files), "request_id", "batch_no"
        ) == [(1, 0)]


def test_loads_earlier_request_only_for_events_within_its_ack_window(recall):
    requests = [
        make_request(request_id, received_at=timestamp_at(_SECONDS_PER_HOUR - 5))
        for request_id in range(5)
    ]
    with recall(
        0,
        requests,
        [
            make_report(0, "a", after=_SECONDS_PER_HOUR - 5),
            make_report(5, "a", after=_SECONDS_PER_HOUR),
        ],
    ):
        pass

    duplicate_and_new_requests = [
        requests[3],
        make_request(5, received_at=timestamp_at(_SECONDS_PER_HOUR - 1)),
    ]
    reports = [
        make_report(0, "b", after=_SECONDS_PER_HOUR + 15),
        make_report(1, "a", after=_SECONDS_PER_HOUR + 16),
        make_report(2, "a", after=_SECONDS_PER_HOUR - 6),
    ]
    for _ in ("first try", "after a restart"):
        with recall(1, duplicate_and_new_requests, reports) as (
            requests_df,
            reports_df,
        ):
            assert collect_sorted(requests_df, "request_id", "is_new") == [
                (0, False),
                (3, False),
                (5, True),
            ]
            assert {(0, "a"), (0, "b"), (5, "a")} <= set(
                collect_sorted(reports_df, "request_id", "message_id")
            )


def test_drops_rows_with_null_id_or_timestamp_and_deduplicates_requests(recall):
    requests = [
        make_request(1),
        make_request(1),
        make_request(1, [click("a")]),
        make_request(None),
        make_request(2, received_at=None),
    ]
    reports = [
        make_report(1, "a"),
        make_report(1, "a"),
        make_report(1, None),
        make_report(None, "b"),
        make_report(1, "c", reported_at=None),
    ]
    for batch_id in range(2):
        with recall(
            batch_id,
            [
                *requests,
                make_request(3, body=None, received_at=timestamp_at(_SECONDS_PER_HOUR)),
            ],
            reports,
        ) as (requests_df, reports_df):
            assert collect_sorted(requests_df, "request_id", "is_new") == [
                (1, batch_id == 0),
                (3, batch_id == 0),
            ]
            assert set(collect_sorted(reports_df, "request_id", "message_id")) == {
                (1, "a")
            }


def test_empty_micro_batch_returns_no_rows(recall):
    for batch_id, requests in enumerate([[], [make_request(1)], []]):
        with recall(batch_id, requests, []) as (requests_df, reports_df):
            assert requests_df.count() == len(requests) and reports_df.isEmpty()

"""Test the gateway, fallback store and click queries on small inputs with hand-computed expected results.

The malformed lines and request bodies are synthetic test data.
"""

from __future__ import annotations

from tests.builders import (
    timestamp_at,
    click,
    make_log_record,
    make_report,
    make_request,
    make_store_line,
)

_REQUESTS = {
    "ingest_requests": [
        make_request(
            1,
            [click("a"), click("b"), click("b", link="/newer")],
            received_at=timestamp_at(0),
        ),
        make_request(2, [click("a"), click("c")], received_at=timestamp_at(100)),
        make_request(2, [click("a"), click("c")], received_at=timestamp_at(100)),
        make_request(3, [click("d"), "no click"], received_at=timestamp_at(200)),
        make_request(
            4, [click("c")], received_at=timestamp_at(50), broker_reachable=False
        ),
    ],
    "delivery_reports": [make_report(1, "a", after=20), make_report(1, "b", after=21)],
}


def _make_file_row(file_index: int, *lines: str, second: int | None = None) -> dict:
    written_at = timestamp_at(file_index if second is None else second)
    return {
        "file_path": f"f{file_index:03}",
        "topic": "trails",
        "written_at": written_at,
        "file_text": "\n".join(lines),
    }


def _make_click_line(event_time: int | None, key: str | None = "k") -> str:
    return make_store_line(key, click("a", event_time))


# Empty files pad the first micro-batch. Its last file has the same timestamp as the first file of the next batch.
_BACKLOG = [
    _make_file_row(
        0,
        _make_click_line(30),
        "",
        _make_click_line(None),
        "cut{",
        _make_click_line(30),
        _make_click_line(1, None),
    ),
    *(_make_file_row(file_index) for file_index in range(1, 99)),
    _make_file_row(
        100, _make_click_line(10), _make_click_line(50), _make_click_line(45), second=99
    ),
    _make_file_row(99, _make_click_line(50)),
]


def test_click_resolves_to_best_outcome_across_attempts(answer):
    assert answer(
        "click_fates",
        "message_id request_count last_received_at fate safe_at",
        **_REQUESTS,
    ) == [
        ("a", 2, timestamp_at(100), "delivered", timestamp_at(0)),
        ("b", 1, timestamp_at(0), "returned", None),
        ("c", 2, timestamp_at(100), "stored", timestamp_at(50)),
        ("d", 1, timestamp_at(200), "rejected", None),
    ]


def test_batch_outcomes_and_returned_messages(answer):
    columns = "status outcome request_count submitted_messages failed_id_count stored_messages"
    assert answer("batch_outcomes", columns, **_REQUESTS) == [
        ("attempted", "returned", 1, 3, 1, 0),
        ("attempted", "stored", 1, 2, 2, 2),
        ("bypassed", "stored", 1, 1, 0, 1),
        ("rejected", "rejected", 1, 0, 0, 0),
    ]
    assert answer("returned_messages", "request_id first_pos payload", **_REQUESTS) == [
        (1, 1, click("b", link="/newer"))
    ]


def test_outage_spans_midnight_and_requests_with_unknown_broker_status(answer):
    requests = [
        make_request(1, [1, 2], received_at=timestamp_at(-1), broker_reachable=False),
        make_request(2, [1], received_at=timestamp_at(0), broker_reachable=None),
        make_request(
            3,
            body="cut[",
            received_at=timestamp_at(5),
            broker_reachable=False,
            event_key="MEMBER-1",
        ),
        make_request(5, [1], received_at=timestamp_at(5), broker_reachable=False),
        make_request(4, [1], received_at=timestamp_at(5)),
    ]
    columns = "first_request_id last_seen_at recovered_at request_count key_count message_count"
    assert answer("broker_outages", columns, ingest_requests=requests * 2) == [
        (1, timestamp_at(5), timestamp_at(5), 2, 2, 2),
        (5, timestamp_at(5), None, 1, 1, 1),
    ]


def test_duplicate_deliveries_are_classified_by_cause(answer):
    deliveries_by_message = {
        "batch": [(1, 30, 1), (1, 1, 2)],
        "late": [(1, 20.000001, 3), (9, 1, 4)],
        "resent": [(1, 20, 5), (9, 999, 6)],
        "once": [(1, 1, 7), (1, 1, 7), (9, 1, None)],
    }
    reports = [
        make_report(
            request_id, message_id, delay_seconds, log_partition=0, log_offset=offset
        )
        for message_id, deliveries in deliveries_by_message.items()
        for request_id, delay_seconds, offset in deliveries
    ]
    tables = {"ingest_requests": [make_request(1, [])], "delivery_reports": reports}
    assert answer(
        "duplicate_deliveries", "message_id copies request_count cause", **tables
    ) == [
        ("batch", 2, 1, "same_batch"),
        ("late", 2, 2, "late_ack"),
        ("resent", 2, 2, "resent"),
    ]


def test_unmatched_reports_are_classified_by_reason(answer):
    requests = [
        make_request(1, [click("a")]),
        make_request(2, [click("a")], broker_reachable=False),
    ]
    reports = [
        make_report(9, None),
        make_report(1, None),
        make_report(1, "A"),
        make_report(2, "a"),
        make_report(1, "a", after=-0.000001),
    ]
    reports += [
        make_report(1, "a", after=20),
        make_report(1, "a", after=99, error_text="timed out"),
    ]
    tables = {"ingest_requests": requests, "delivery_reports": reports * 2}
    assert answer("unmatched_reports", "request_id reason delay_us", **tables) == [
        (1, "no_id", 1_000_000),
        (1, "not_sent", 1_000_000),
        (1, "untimely", -1),
        (2, "not_sent", 1_000_000),
        (9, "unknown_request", None),
    ]


def test_send_rank_is_shared_by_ties_and_resets_per_micro_batch(answer):
    assert answer(
        "replay_send_order",
        "file_path line_no round_no send_rank",
        fallback_files=_BACKLOG,
    ) == [
        ("f000", 1, 0, 2),
        ("f000", 3, 0, 1),
        ("f000", 5, 0, 2),
        ("f000", 6, 0, 1),
        ("f099", 1, 0, 4),
        ("f100", 1, 1, 1),
        ("f100", 2, 1, 3),
        ("f100", 3, 1, 2),
    ]


def test_replay_cross_batch_inversions_and_batch_load(answer):
    columns = "msg_key record_count round_count inverted_count max_behind_ms"
    assert answer(
        "replay_cross_batch_inversions", columns, fallback_files=_BACKLOG
    ) == [("k", 6, 2, 2, 40)]
    columns = "round_no record_count key_count largest_key_records"
    assert answer("replay_batch_load", columns, fallback_files=_BACKLOG) == [
        (0, 5, 2, 4),
        (1, 3, 1, 3),
    ]


def test_fallback_file_is_removable_once_all_clicks_are_in_log(answer):
    line_a, line_b, no_id_line = (
        make_store_line("other", click(message_id)) for message_id in ("a", "b", None)
    )
    files = [
        _make_file_row(0),
        _make_file_row(1, line_a, line_a),
        _make_file_row(2, line_a, "cut{"),
        _make_file_row(3, line_a, line_b, no_id_line),
    ]
    log = [
        make_log_record(1, click("a")),
        make_log_record(2, click("a")),
        make_log_record(3, click("b"), topic="elsewhere"),
    ]
    columns = (
        "file_path record_count broken_count confirmed_count no_id_count removable"
    )
    assert answer(
        "fallback_file_retention", columns, fallback_files=files, click_log=log
    ) == [
        ("f000", 0, 0, 0, 0, True),
        ("f001", 2, 0, 2, 0, True),
        ("f002", 1, 1, 1, 0, False),
        ("f003", 3, 0, 1, 1, False),
    ]


def test_id_collision_is_reported_only_when_records_differ(answer):
    payloads = [
        click("copy"),
        click("copy"),
        click("stuck"),
        click("stuck"),
        click("stuck", link=None),
    ]
    log = [
        *(make_log_record(offset, payload) for offset, payload in enumerate(payloads)),
        make_log_record(9, click("stuck"), "other"),
    ]
    assert answer(
        "click_id_collisions",
        "message_id click_count record_count first_at last_at",
        click_log=log,
    ) == [("stuck", 3, 4, timestamp_at(2), timestamp_at(9))]

"""Test the CDC queries on small inputs with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from spillway.operators.cdc.counts import daily_live_counts
from spillway.operators.cdc.envelopes import read_changes
from tests.builders import (
    START_MS,
    timestamp_at,
    make_df,
    make_row_image,
    make_log_record,
    collect_sorted,
)

_SECONDS_PER_DAY = 86_400
_18TH, _19TH, _20TH = (date(2025, 3, day) for day in (18, 19, 20))


def _make_baseline_row(
    visit_id: str, device_os: str, second: int = 0, **columns: object
) -> dict:
    return make_row_image(
        visit_id, visit_time=timestamp_at(second), device_os=device_os, **columns
    )


def _key(visit_id: str) -> str:
    return json.dumps(
        {"payload": {"visit_id": visit_id, "visit_time": START_MS * 1000}}
    )


def _make_change_record(
    offset: int,
    lsn: int,
    op: str,
    before: dict | None,
    after: dict | None,
    **source: object,
) -> dict:
    payload = {
        "op": op,
        "before": before,
        "after": after,
        "source": {"lsn": lsn, "txId": lsn, **source},
    }
    return make_log_record(
        offset,
        json.dumps({"payload": payload}),
        key=_key((after or before)["visit_id"]),
    )


def _make_change_log(*changes: tuple) -> list[dict]:
    """Build records in offset order from `(lsn, op, visit_id, os_before, os_after[, commit_second])` tuples."""
    records = []
    for offset, (lsn, op, visit_id, os_before, os_after, *commit_second) in enumerate(
        changes
    ):
        images = (
            device_os and make_row_image(visit_id, device_os=device_os)
            for device_os in (os_before, os_after)
        )
        records.append(
            _make_change_record(
                offset,
                lsn,
                op,
                *images,
                ts_ms=START_MS + round(1000 * sum(commit_second)),
            )
        )
    return records


# Row `a` changes over three days. Row `b` is inserted and deleted on the same day. Row `c` commits out of LSN order.
_BASELINE = [_make_baseline_row("a", "X"), _make_baseline_row("still", "X")]
_HISTORY = _make_change_log(
    (3, "u", "a", "Y", "Y", _SECONDS_PER_DAY),
    (1, "u", "a", "X", "Y", _SECONDS_PER_DAY - 0.001),
    (5, "d", "a", "Y", None, 2 * _SECONDS_PER_DAY),
    (1, "u", "a", "X", "redelivered", 0),
    (6, "c", "b", None, "X", _SECONDS_PER_DAY),
    (7, "d", "b", "X", None, _SECONDS_PER_DAY + 1),
    (8, "c", "c", None, "X", _SECONDS_PER_DAY),
    (9, "u", "c", "X", "Z", 5),
)


@pytest.fixture
def over_history(answer):
    def run_query(query_name: str, columns: str, **parameters: object) -> list[tuple]:
        return answer(
            query_name,
            columns,
            parameters,
            visit_baseline=_BASELINE,
            visit_change_log=_HISTORY,
        )

    return run_query


def test_history_skips_no_op_changes(over_history):
    assert over_history(
        "cdc_row_history",
        "visit_id version_no device_os from_lsn to_lsn valid_to is_current",
    ) == [
        ("a", 1, "X", None, 1, timestamp_at(_SECONDS_PER_DAY - 0.001), False),
        ("a", 2, "Y", 1, 5, timestamp_at(2 * _SECONDS_PER_DAY), False),
        ("b", 1, "X", 6, 7, timestamp_at(_SECONDS_PER_DAY + 1), False),
        ("c", 1, "X", 8, 9, timestamp_at(5), False),
        ("c", 2, "Z", 9, None, None, True),
        ("still", 1, "X", None, None, None, True),
    ]


def test_state_as_of_uses_inclusive_cutoff_and_orders_by_lsn(over_history):
    assert over_history(
        "cdc_state_as_of", "visit_id device_os last_lsn", moment=datetime(2025, 3, 19)
    ) == [
        ("a", "Y", 3),
        ("b", "X", 6),
        ("c", "Z", 9),
        ("still", "X", None),
    ]


def test_net_changes_compare_end_of_day_states(over_history):
    assert over_history(
        "cdc_daily_net_changes", "change_date visit_id action device_os"
    ) == [
        (_18TH, "a", "update", "Y"),
        (_18TH, "c", "insert", "Z"),
        (_20TH, "a", "delete", "Y"),
    ]


def test_daily_counts_forward_fill_unchanged_groups_and_omit_empty_groups(over_history):
    os_values_by_day = {_18TH: "XYZ", _19TH: "XYZ", _20TH: "XZ"}
    expected = [
        (day, device_os, 1)
        for day, os_values in os_values_by_day.items()
        for device_os in os_values
    ]
    assert (
        over_history("cdc_daily_live_counts", "as_of_date device_os row_count")
        == expected
    )


# Synthetic edge cases: a duplicate baseline row, a null key, all-null attributes, malformed records, and commit
# times that are missing or before the Unix epoch.
_NULL_ATTRIBUTES = dict.fromkeys(
    ("user_id", "visited_page", "device_type", "device_os")
)
_EDGE_CASE_BASELINE = [
    _make_baseline_row("a", "X"),
    _make_baseline_row("a", "X"),
    _make_baseline_row(None, "X"),
    _make_baseline_row("undated", "X"),
]
_EDGE_CASE_LOG = [
    {
        **_make_change_record(0, 1, "u", None, make_row_image("a", device_os="Y")),
        "log_time": timestamp_at(-START_MS / 1000 - 1),
    },
    {
        **_make_change_record(
            1, 2, "u", None, make_row_image("undated", device_os="Y")
        ),
        "log_time": None,
    },
    _make_change_record(2, 3, "c", None, make_row_image("blank", **_NULL_ATTRIBUTES)),
    {
        **_make_change_record(
            3, 3, "c", None, make_row_image("blank", **_NULL_ATTRIBUTES)
        ),
        "log_time": timestamp_at(2 * _SECONDS_PER_DAY),
    },
    _make_change_record(
        _SECONDS_PER_DAY, 4, "d", make_row_image("blank"), make_row_image("blank")
    ),
    make_log_record(4, None),
    make_log_record(5, ""),
    make_log_record(6, '{"payload": {"op": "c"'),
]
_DAY_BEFORE_EPOCH = date(1969, 12, 31)


def test_net_changes_handle_edge_cases(answer):
    tables = {"visit_baseline": _EDGE_CASE_BASELINE, "visit_change_log": _EDGE_CASE_LOG}
    assert answer(
        "cdc_daily_net_changes",
        "change_date visit_id action user_id device_os",
        **tables,
    ) == [
        (_DAY_BEFORE_EPOCH, "a", "update", 1, "Y"),
        (_18TH, "blank", "insert", None, None),
        (_19TH, "blank", "delete", None, None),
    ]


@pytest.mark.parametrize("baseline", [[], _EDGE_CASE_BASELINE])
def test_empty_log_has_no_net_changes(answer, baseline):
    assert (
        answer(
            "cdc_daily_net_changes",
            "visit_id",
            visit_baseline=baseline,
            visit_change_log=[],
        )
        == []
    )


def test_daily_counts_handle_edge_cases(spark):
    baseline = make_df(spark, "visit_baseline", _EDGE_CASE_BASELINE)
    log = make_df(spark, "visit_change_log", _EDGE_CASE_LOG)
    os_counts_by_day = {
        _DAY_BEFORE_EPOCH: {"X": 1, "Y": 2},
        _18TH: {"X": 1, "Y": 2, None: 1},
        _19TH: {"X": 1, "Y": 2},
    }
    expected = [
        (day, *os_count)
        for day, os_counts in os_counts_by_day.items()
        for os_count in os_counts.items()
    ]
    assert (
        collect_sorted(
            daily_live_counts(baseline, read_changes(log)),
            "as_of_date",
            "device_os",
            "row_count",
        )
        == expected
    )
    assert daily_live_counts(baseline, read_changes(log.limit(0))).isEmpty()


def test_daily_counts_include_day_with_only_page_update(answer):
    log = [
        _make_change_record(
            _SECONDS_PER_DAY,
            1,
            "u",
            None,
            make_row_image("a", device_os="X", visited_page="other.html"),
        )
    ]
    tables = {"visit_baseline": _BASELINE, "visit_change_log": log}
    assert answer(
        "cdc_daily_live_counts", "as_of_date device_os row_count", **tables
    ) == [(_19TH, "X", 2)]


def test_rollback_plan_compares_first_and_last_images_of_day(answer):
    log = _make_change_log(
        (1, "c", "added", None, "X", _SECONDS_PER_DAY),
        (2, "u", "added", "X", "Y", 2 * _SECONDS_PER_DAY),
        (3, "d", "removed", "X", None, _SECONDS_PER_DAY),
        (4, "r", "removed", None, "X", 2 * _SECONDS_PER_DAY),
        (5, "u", "back", "X", "Y", _SECONDS_PER_DAY + 9),
        (6, "u", "back", "Y", "X", _SECONDS_PER_DAY),
        (7, "u", "blind", None, "Y", _SECONDS_PER_DAY),
        (8, "c", "brief", None, "X", _SECONDS_PER_DAY),
        (9, "d", "brief", "X", None, _SECONDS_PER_DAY),
        (10, "u", "earlier", "X", "Y", _SECONDS_PER_DAY - 0.001),
    )
    assert answer(
        "cdc_rollback_plan",
        "visit_id action device_os restorable conflict",
        visit_change_log=log,
    ) == [
        ("added", "delete", None, True, True),
        ("blind", "update", None, False, False),
        ("removed", "insert", "X", True, False),
    ]


def test_chain_audit_reports_first_problem_per_change(answer):
    log = _make_change_log(
        (1, "c", "a", None, "X"),
        (2, "u", "a", None, "Y"),
        (3, "u", "a", "Y", "Z"),
        (4, "r", "a", None, "z"),
        (5, "d", "a", "z", None),
        (6, "u", "a", None, "X"),
        (7, "d", "a", "Y", None),
    )
    tables = {"visit_baseline": [_make_baseline_row("a", "X")], "visit_change_log": log}
    assert answer("cdc_chain_audit", "lsn problem previous_lsn", **tables) == [
        (1, "already_live", None),
        (2, "no_before", 1),
        (4, "mismatch", 3),
        (6, "unknown_row", 5),
        (7, "mismatch", 6),
    ]


def test_tombstone_must_directly_follow_delete_in_same_partition(answer):
    log = _make_change_log(
        (1, "d", "a", "X", None),
        (2, "d", "b", "X", None),
        (3, "c", "b", None, "X"),
        (4, "d", "c", "X", None),
    )
    log += [
        make_log_record(4, None, _key("a")),
        make_log_record(5, None, _key("a")),
        make_log_record(6, None, None),
    ]
    log += [make_log_record(7, None, _key("c"), log_partition=1)]
    assert answer(
        "cdc_tombstone_audit", "log_offset problem is_last", visit_change_log=log
    ) == [
        (1, "missing_tombstone", False),
        (3, "missing_tombstone", True),
        (5, "orphan_tombstone", True),
        (7, "orphan_tombstone", True),
    ]


def test_redelivery_audit_flags_out_of_order_and_duplicate_lsns(answer):
    log = _make_change_log(
        *(
            (lsn, "u", visit_id, "X", "Y")
            for lsn, visit_id in zip((5, 5, 3, 5, 3, 6), "abaaaa")
        )
    )
    assert answer(
        "cdc_redelivery_audit",
        "log_offset highest_earlier_lsn problem",
        visit_change_log=log,
    ) == [
        (2, 5, "overtaken"),
        (3, 5, "redelivered"),
        (4, 5, "redelivered"),
    ]


def test_redelivery_inflates_insert_count_and_missing_before_image_inflates_delta_count(
    answer,
):
    log = _make_change_log(
        (1, "c", "b", None, "Y"),
        (1, "c", "b", None, "Y"),
        (2, "u", "a", None, "Y"),
        (3, "r", "c", None, "Z"),
    )
    tables = {"visit_baseline": [_make_baseline_row("a", "X")], "visit_change_log": log}
    columns = "device_os baseline_count insert_count delta_count live_count drift"
    assert answer("cdc_count_reconciliation", columns, **tables) == [
        ("X", 1, 0, 1, 0, 1),
        ("Y", 0, 2, 2, 2, 0),
        ("Z", 0, 0, 0, 1, -1),
    ]


def test_key_lineage_continues_on_key_revert_and_restarts_on_new_insert(answer):
    def make_key_change(lsn: int, old_key: str, new_key: str) -> list[tuple]:
        return [(lsn, "d", old_key, "X", None), (lsn, "c", new_key, None, "X")]

    log = _make_change_log(
        *make_key_change(1, "a", "b"),
        (2, "u", "b", "X", "X"),
        *make_key_change(3, "b", "a"),
        *make_key_change(4, "a", "c"),
        (5, "d", "c", "X", None),
        (6, "c", "c", None, "X"),
        *make_key_change(7, "c", "d"),
        *make_key_change(8, "d", "e"),
        (8, "c", "third", None, "X"),
    )
    assert answer(
        "cdc_key_lineage",
        "lsn old_visit_id new_visit_id origin_visit_id hop_no",
        visit_change_log=log,
    ) == [
        (1, "a", "b", "a", 1),
        (3, "b", "a", "a", 2),
        (4, "a", "c", "a", 3),
        (7, "c", "d", "c", 1),
    ]


def test_transactions_exclude_redeliveries_and_snapshot_reads(answer):
    image_a = make_row_image("a")
    image_b = make_row_image("b")
    source = {"txId": 9, "ts_ms": START_MS}
    log = [
        _make_change_record(1, 1, "c", None, image_a, **source),
        _make_change_record(2, 2, "u", image_a, image_a, txId=9),
        _make_change_record(3, 3, "d", image_b, None, **source) | {"log_partition": 1},
        _make_change_record(4, 1, "c", None, image_a, **source),
        _make_change_record(5, 4, "r", None, make_row_image("c"), **source),
        _make_change_record(6, 5, "c", None, make_row_image("d"), txId=None),
    ]
    columns = "tx_id insert_count update_count delete_count visit_count partition_count first_lsn last_lsn"
    assert answer(
        "cdc_transactions", f"{columns} committed_at arrived_at", visit_change_log=log
    ) == [(9, 1, 1, 1, 2, 2, 1, 3, timestamp_at(2), timestamp_at(3))]


def test_visit_summary_reflects_deleted_entry_page_and_updated_exit_page(answer):
    pages = {
        0: "start",
        1: "cart",
        _SECONDS_PER_DAY: "cart",
        _SECONDS_PER_DAY + 1: "end",
    }
    baseline = [
        _make_baseline_row("a", "X", second, visited_page=page)
        for second, page in pages.items()
    ] + [_make_baseline_row("b", "X")]
    log = [
        _make_change_record(1, 1, "d", make_row_image("a"), None),
        _make_change_record(
            2,
            2,
            "u",
            None,
            make_row_image("a", _SECONDS_PER_DAY + 1, visited_page=None, device_os="Y"),
        ),
        _make_change_record(3, 3, "d", make_row_image("b"), None),
    ]
    columns = "visit_id page_views distinct_pages first_time last_time entry_page exit_page device_os"
    assert answer(
        "cdc_visit_summary_stream",
        columns,
        visit_baseline=baseline,
        visit_change_log=log,
    ) == [
        (
            "a",
            3,
            1,
            timestamp_at(1),
            timestamp_at(_SECONDS_PER_DAY + 1),
            "cart",
            None,
            "Y",
        )
    ]


def test_audits_detect_invalid_record_keys_and_compaction_damage(answer):
    log = _make_change_log(
        (1, "c", "lost", None, "X"),
        (2, "c", "revived", None, "X"),
        (3, "d", "revived", "X", None),
        (5, "u", "stale", "X", "Y"),
        (4, "c", "stale", None, "X"),
        (6, "c", "fine", None, "X"),
        (7, "c", "odd", None, "X"),
    )
    for offset, key in {0: None, 2: None, 5: _key("other").encode(), 6: b"{"}.items():
        log[offset]["msg_key"] = key
    assert answer(
        "cdc_record_key_audit", "log_offset problem", visit_change_log=log
    ) == [
        (0, "no_key"),
        (2, "no_key"),
        (5, "other_key"),
        (6, "unreadable_key"),
    ]
    tables = {"visit_baseline": [], "visit_change_log": log}
    assert answer(
        "cdc_compaction_damage", "visit_id problem last_lsn kept_lsn", **tables
    ) == [
        ("lost", "lost", 1, None),
        ("revived", "revived", 3, 2),
        ("stale", "stale", 5, 4),
    ]

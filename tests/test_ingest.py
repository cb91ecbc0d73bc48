"""Tests for ingest job output: the log, fallback store, responses and quarantine."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_contains, col

from spillway.jobs import ingest as jobs
from spillway.operators.clicks.records import parse_clicks
from spillway.operators.ingest import settlement
from spillway.operators.replay import lines
from spillway.plans.workspace import Workspace
from spillway.schemas import TABLE_SCHEMAS
from spillway.sources.tables import stream_parquet, stream_table
from spillway.streaming import deliveries, failover
from tests.builders import (
    timestamp_at,
    click,
    make_df,
    make_report,
    make_request,
    collect_sorted,
    write_table,
)
from tests.compare import assert_tables_equal, select
from tests.faults import FlakyLog, delete_last_commit


@pytest.fixture
def space(spark, messy_dir) -> Workspace:
    return Workspace(spark, messy_dir)


def _read_stored_records(workspace: Workspace):
    return lines.filter_valid_records(lines.decode(workspace.store().read_lines()))


def test_routes_requests_by_outcome(spark, space):
    click_a = click("a")
    click_b = click("b")
    newer_b = click("b", link="/newer")
    requests = [
        make_request(1, [click_a, click_b]),
        make_request(2, [click_a, {"key": "ignored", "payload": click_b}]),
        make_request(3, [click_a, click_b]),
        make_request(4, [click_b, click_a, newer_b]),
        make_request(5, ["no click"], broker_reachable=False),
        make_request(6, [click_a, "no click"]),
        make_request(7, [click_a], endpoint="primary", broker_reachable=False),
        make_request(8, []),
    ]
    reports = [
        make_report(1, "a", after=0),
        make_report(1, "b", after=20),
        make_report(2, "a"),
        make_report(3, "a", after=20.000001),
        make_report(3, "b", error_text="timed out"),
    ]
    inputs = make_df(spark, "ingest_requests", requests * 2), make_df(
        spark, "delivery_reports", reports
    )
    for _ in range(2):
        result = jobs.ingest(
            *inputs, space.log(), space.store(), space.path("out"), label="same"
        )

    responses = result.answers.orderBy("request_id").collect()
    assert [
        (row.outcome, row.success, [retry.payload for retry in row.failed])
        for row in responses
    ] == [
        ("delivered", True, []),
        ("returned", False, [click_b]),
        ("stored", True, []),
        ("returned", False, [newer_b, click_a]),
        ("stored", True, []),
        ("rejected", False, []),
        ("returned", False, [click_a]),
        ("delivered", True, []),
    ]
    expected_records = [
        ("trails", b"member-1", payload.encode())
        for payload in [click_a, click_b] * 4 + [newer_b, click_a]
    ]
    assert collect_sorted(
        space.log().read(), "topic", "msg_key", "msg_value"
    ) == sorted(expected_records, key=repr)
    assert collect_sorted(_read_stored_records(space), "msg_key", "msg_value") == [
        ("member-1", text) for text in ("no click", click_a, click_b)
    ]
    assert collect_sorted(
        space.folder("out/quarantine").read("request_id bigint, body string")
    ) == [(6, requests[5]["body"])]
    totals = [
        result.totals[name]
        for name in ("submitted_messages", "failed_id_count", "stored_messages")
    ]
    assert totals == [11, 6, 3]


@pytest.mark.parametrize(
    "policy, stored",
    [("never", []), ("all_messages", [1]), ("all_ids", [1, 2]), ("any_id", [1, 2, 3])],
)
def test_store_policies(spark, policy, stored):
    requests = [
        make_request(1, [click("a")]),
        make_request(2, [click("a")] * 2),
        make_request(3, [click("a"), click("b")]),
    ]
    inputs = make_df(spark, "ingest_requests", requests), make_df(
        spark, "delivery_reports", [make_report(3, "a")]
    )
    stored_df = settlement.reconcile_requests(*inputs, policy).filter(
        settlement.has_outcome("stored")
    )
    assert (
        sorted(row.request_id for row in stored_df.select("request_id").collect())
        == stored
    )


def test_ingest_fails_before_sending_if_required_store_is_missing(spark, space):
    inputs = make_df(
        spark, "ingest_requests", [make_request(1, [click("a")])]
    ), make_df(spark, "delivery_reports", [])
    with pytest.raises(ValueError, match="no store"):
        jobs.ingest(*inputs, space.log(), None, space.path("out"))
    assert space.log().read().isEmpty()


def test_stream_fails_over_to_store_and_recovers(spark, space, tmp_path):
    log = FlakyLog(spark, space.path("log"), refuses={0})
    receipts = space.folder("receipts")

    def ingest_request(request_id: int, message_id: str) -> None:
        write_table(
            tmp_path / f"{request_id}.parquet",
            "ingest_requests",
            [make_request(request_id, [click(message_id)])],
        )
        stream = stream_table(spark, str(tmp_path), "ingest_requests")
        failover.ingest_stream(
            stream, log, space.store(), space.quarantine(), receipts, space.run()
        ).awaitTermination()

    ingest_request(1, "a")
    delete_last_commit(space.run().checkpoint)
    ingest_request(2, "b")
    assert collect_sorted(receipts.read("message_id string, destination string")) == [
        ("a", "store"),
        ("b", "log"),
    ]
    assert collect_sorted(_read_stored_records(space), "message_id") == [("a",)]
    assert collect_sorted(parse_clicks(log.read()), "message_id") == [("b",)]


def test_reports_acknowledge_messages_regardless_of_arrival_order(
    spark, space, tmp_path
):
    table = deliveries.unacknowledged_table(spark, space.path("table"))
    journal = deliveries.journal_table(spark, space.path("journal"))

    def process_batch(batch_id: int, **tables: list[dict]) -> list[tuple]:
        streams = []
        for name in ("ingest_requests", "delivery_reports"):
            write_table(
                tmp_path / name / f"{batch_id}.parquet", name, tables.get(name, [])
            )
            streams.append(
                stream_parquet(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
            )
        deliveries.track_unacknowledged(
            *streams, table, journal, space.run()
        ).awaitTermination()
        return collect_sorted(table.read(), "message_id", "reason")

    requests = [
        make_request(1, [click("early"), click("late")], received_at=timestamp_at(0))
    ]
    assert process_batch(0, delivery_reports=[make_report(1, "early", after=20)]) == []
    assert process_batch(1, ingest_requests=requests) == [("late", "timeout")]
    assert process_batch(2, delivery_reports=[make_report(1, "early", after=-5)]) == [
        ("late", "timeout")
    ]
    assert process_batch(3, delivery_reports=[make_report(1, "late", after=20)]) == []
    assert process_batch(4, ingest_requests=requests) == []


def test_ingest_and_replay_is_idempotent(space):
    inputs = space.read("ingest_requests"), space.read("delivery_reports")
    sinks = (space.log(), space.store(), space.quarantine())
    record_counts = []
    for _ in range(2):
        jobs.ingest_and_replay(*inputs, *sinks, space.path("checkpoint"), label="same")
        record_counts.append(space.log().read().count())
    assert record_counts[0] == record_counts[1] > 0


def test_validation_accepts_or_quarantines_each_request_once(space, messy_dir):
    accepted = space.table("accepted")
    quarantine = space.table("quarantine")
    jobs.validate(space.read("ingest_requests"), accepted, quarantine)
    sql_prefix = "SELECT * EXCLUDE (message_count, status) FROM statuses WHERE status"
    assert_tables_equal(
        accepted.read(), select(messy_dir, f"{sql_prefix} <> 'rejected'")
    )
    assert_tables_equal(
        quarantine.read().drop("faults"),
        select(messy_dir, f"{sql_prefix} = 'rejected'"),
    )
    assert quarantine.read().filter(~array_contains("faults.fatal", True)).isEmpty()


def test_next_batch_orders_retries_before_new_clicks(spark, space):
    common_fields = {"topic": "trails", "event_key": "member-1"}
    buffered_clicks = [
        {**common_fields, "message_id": "d", "time_ms": 2},
        {**common_fields, "message_id": "c", "time_ms": 1, "link": '"]'},
    ]
    jobs.prepare_next_batches(
        make_df(
            spark,
            "ingest_requests",
            [make_request(1, [click("b"), click("acked"), click("a")])],
        ),
        make_df(spark, "delivery_reports", [make_report(1, "acked")]),
        make_df(spark, "buffered_clicks", buffered_clicks),
        space.table("outbox"),
    )
    body = [
        json.loads(row.element)
        for row in space.table("outbox").read().orderBy("pos").collect()
    ]
    retries = [{"key": "member-1", "payload": click(message_id)} for message_id in "ba"]
    assert body == [*retries, click("c", 1, '"]'), click("d", 2, None)]


def test_large_batch_is_written_completely_and_in_order(spark, space):
    common_fields = {"topic": "trails", "event_key": "guest", "link": "/home"}
    buffered_clicks = [
        {**common_fields, "message_id": str(time_ms), "time_ms": time_ms}
        for time_ms in reversed(range(2_500))
    ]
    inputs = make_df(spark, "ingest_requests", []), make_df(
        spark, "delivery_reports", []
    )
    jobs.prepare_next_batches(
        *inputs,
        make_df(spark, "buffered_clicks", buffered_clicks),
        space.table("outbox"),
    )
    elements = pq.read_table(space.table("outbox").current_path())[
        "element"
    ].to_pylist()
    assert json.loads(f"[{','.join(elements)}]") == [
        click(str(time_ms), time_ms) for time_ms in range(2_500)
    ]


def test_dead_letters_are_queued_once(space):
    inputs = [
        space.read(name)
        for name in ("ingest_requests", "delivery_reports", "buffered_clicks")
    ]
    for _ in range(2):
        dead_letters = collect_sorted(
            jobs.recover_dead_letters(*inputs, space.store()),
            "topic",
            "event_key",
            "message_id",
        )
    assert (
        dead_letters
        and collect_sorted(
            _read_stored_records(space), "topic", "msg_key", "message_id"
        )
        == dead_letters
    )


def test_publish_returns_partition_and_offset_of_each_message(space, messy_dir):
    positions_df = jobs.publish(space.read("ingest_requests"), space.log())
    published_df = positions_df.join(
        space.log().read(), ["topic", "log_partition", "log_offset"]
    ).select(
        "request_id",
        "pos",
        "topic",
        "event_key",
        "message_id",
        col("msg_value").cast("string").alias("payload"),
    )
    attempted_sql = """
        SELECT request_id, pos, topic, event_key, message_id, payload FROM messages
        WHERE request_id IN (SELECT request_id FROM statuses WHERE status = 'attempted')"""
    assert_tables_equal(published_df, select(messy_dir, attempted_sql))


def test_large_batch_response_preserves_order_without_extra_shuffle(spark, capsys):
    ids = [f"id-{i}" for i in range(300, 0, -1)]
    newer_clicks = {message_id: click(message_id, link="/newer") for message_id in ids}
    requests = [make_request(1, [*map(click, ids), *reversed(newer_clicks.values())])]
    reports = [
        make_report(1, message_id) for message_id in [*ids[::2], ids[0], "unknown"]
    ]
    reconciled_df = settlement.reconcile_requests(
        make_df(spark, "ingest_requests", requests),
        make_df(spark, "delivery_reports", reports),
    )

    responses_df = settlement.answers(reconciled_df)
    responses_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    (response,) = responses_df.collect()
    assert response.failed_ids == ids[1::2]
    assert response.failed == [
        ("member-1", newer_clicks[message_id]) for message_id in ids[1::2]
    ]

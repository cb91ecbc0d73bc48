"""Check that streaming jobs match batch results regardless of micro-batch boundaries, crashes and restarts.

The edge-case rows are shuffled and split into three parts, each processed by a separate run. The second run crashes
after its writes, and the third crashes before completing its last write.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from spillway.jobs.ingest import arrival_order
from spillway.operators.replay import lines
from spillway.sources.fallback_store import FallbackStore
from spillway.sources.keyed_log import FileLog
from spillway.sources.outputs import AppendOnlyDirectory, Quarantine
from spillway.sources.tables import stream_table
from spillway.streaming import answers, cdc_tables, deliveries, failover
from spillway.streaming.runs import StreamRun
from tests.builders import make_df, collect_sorted, write_table
from tests.compare import assert_tables_equal, select, run_reference_sql
from tests.faults import delete_last_commit, watched_writes

_NUM_PARTS = 3


@pytest.fixture
def run_in_parts(spark, messy, tmp_path) -> Callable:
    """Return a runner that calls `start_query(*streams, run)` for each part of the named tables."""

    def run_job(
        start_query: Callable, *table_names: str, forget_after: str | None = None
    ) -> None:
        run = StreamRun(str(tmp_path / "checkpoint"), forget_after=forget_after)

        def write_input_part(part: int) -> None:
            for name in table_names:
                shuffled_rows = Random(6).sample(messy[name], len(messy[name]))
                write_table(
                    tmp_path / name / f"{part}.parquet",
                    name,
                    shuffled_rows[part::_NUM_PARTS],
                )

        def process_available() -> None:
            start_query(
                *(
                    stream_table(spark, str(tmp_path / name), name)
                    for name in table_names
                ),
                run,
            ).awaitTermination()

        write_input_part(0)
        process_available()

        write_input_part(1)
        with watched_writes() as writes:
            process_available()
        delete_last_commit(run.checkpoint)
        process_available()

        write_input_part(2)
        with watched_writes(fail_at=len(writes)), pytest.raises(
            StreamingQueryException, match="dies here"
        ):
            process_available()
        process_available()

    return run_job


@pytest.fixture
def baseline(spark, messy):
    return make_df(spark, "visit_baseline", messy["visit_baseline"])


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_row_counts(spark, run_in_parts, baseline, messy_dir, out):
    tables = cdc_tables.row_count_table(
        spark, f"{out}/counts"
    ), cdc_tables.applied_change_table(spark, out)
    run_in_parts(
        lambda log, run: cdc_tables.maintain_row_counts(baseline, log, *tables, run),
        "visit_change_log",
    )
    assert_tables_equal(
        tables[0].read().drop("contributions"),
        run_reference_sql(messy_dir, "cdc_current_counts_delta"),
    )


def test_mirror(spark, run_in_parts, baseline, messy_dir, out):
    mirror = cdc_tables.mirror_table(spark, out)
    run_in_parts(
        lambda log, run: cdc_tables.maintain_mirror(baseline, log, mirror, run),
        "visit_change_log",
    )
    assert_tables_equal(
        mirror.read().drop("log_partition", "log_offset"),
        run_reference_sql(messy_dir, "cdc_mirror_stream"),
    )


def test_visit_summaries(spark, run_in_parts, baseline, messy_dir, out):
    tables = cdc_tables.mirror_table(spark, f"{out}/mirror"), cdc_tables.summary_table(
        spark, f"{out}/summaries"
    )
    run_in_parts(
        lambda log, run: cdc_tables.maintain_visit_summaries(
            baseline, log, *tables, run
        ),
        "visit_change_log",
    )
    assert_tables_equal(
        tables[1].read(), run_reference_sql(messy_dir, "cdc_visit_summary_stream")
    )


@pytest.mark.parametrize("forget_after", [None, "1 hour"])
def test_error_rates(spark, run_in_parts, messy_dir, out, forget_after):
    table = deliveries.error_rate_table(spark, out)
    run_in_parts(
        lambda reports, run: deliveries.maintain_error_rates(reports, table, run),
        "delivery_reports",
        forget_after=forget_after,
    )
    assert_tables_equal(
        table.read(), run_reference_sql(messy_dir, "delivery_error_rate_stream")
    )


def test_unacknowledged_messages(spark, run_in_parts, messy_dir, out):
    table = deliveries.unacknowledged_table(spark, f"{out}/table")
    journal = deliveries.journal_table(spark, f"{out}/journal")
    run_in_parts(
        lambda requests, reports, run: deliveries.track_unacknowledged(
            requests, reports, table, journal, run
        ),
        "ingest_requests",
        "delivery_reports",
    )
    assert_tables_equal(
        table.read().drop("payload"),
        run_reference_sql(messy_dir, "settle_timeouts_stream"),
    )
    assert_tables_equal(
        table.read().select("request_id", "payload"),
        select(
            messy_dir, "SELECT request_id, payload FROM sent WHERE acked_at IS NULL"
        ),
    )


def test_ingest(spark, run_in_parts, messy_dir, out):
    log = FileLog(spark, f"{out}/log")
    store = FallbackStore(spark, f"{out}/store")
    quarantine = Quarantine(spark, f"{out}/quarantine")
    receipts = AppendOnlyDirectory(spark, f"{out}/receipts")
    sinks = log, store, quarantine, receipts
    run_in_parts(
        lambda requests, run: failover.ingest_stream(requests, *sinks, run),
        "ingest_requests",
    )

    expected = run_reference_sql(messy_dir, "ingest_failover_stream")
    assert_tables_equal(receipts.read(failover.RECEIPT_SCHEMA), expected)
    destinations = expected["destination"].to_pylist()
    assert log.read().count() == destinations.count("log")
    assert_tables_equal(
        arrival_order(log.read()), run_reference_sql(messy_dir, "ingest_ordered_send")
    )
    assert store.read_lines().count() == destinations.count("store")
    assert_tables_equal(
        quarantine.read("request_id bigint, body string"),
        select(
            messy_dir, "SELECT request_id, body FROM statuses WHERE status = 'rejected'"
        ),
    )


def test_ingest_and_respond(spark, run_in_parts, messy_dir, out):
    sinks = answers.GatewayOutputs(
        FileLog(spark, f"{out}/log"),
        FallbackStore(spark, f"{out}/store"),
        Quarantine(spark, f"{out}/quarantine"),
        AppendOnlyDirectory(spark, f"{out}/totals"),
        answers.answer_table(spark, f"{out}/answers"),
        deliveries.journal_table(spark, f"{out}/journal"),
    )
    run_in_parts(
        lambda requests, reports, run: answers.ingest_and_respond(
            requests, reports, sinks, run
        ),
        "ingest_requests",
        "delivery_reports",
    )
    expected = run_reference_sql(messy_dir, "ingest_answers_stream")
    assert_tables_equal(sinks.answers.read().drop("failed"), expected)
    assert_tables_equal(
        sinks.answers.read()
        .selectExpr("request_id", "inline(failed)")
        .toDF("request_id", "event_key", "payload"),
        run_reference_sql(messy_dir, "returned_messages").select(
            ["request_id", "event_key", "payload"]
        ),
    )
    assert_tables_equal(
        arrival_order(sinks.log.read()),
        run_reference_sql(messy_dir, "ingest_ordered_send"),
    )
    assert sinks.quarantine.read("request_id bigint").count() == expected[
        "outcome"
    ].to_pylist().count("rejected")

    expected_stored_ids = select(messy_dir, "SELECT message_id FROM stored_messages")[
        "message_id"
    ].to_pylist()
    assert {(message_id,) for message_id in expected_stored_ids} <= set(
        collect_sorted(lines.decode(sinks.store.read_lines()), "message_id")
    )
    totals = dict(
        collect_sorted(sinks.totals.read("batch_no bigint, submitted_messages bigint"))
    )
    assert list(totals) == [0, 1, 2] and sum(totals.values()) == sum(
        expected["total_count"].drop_null().to_pylist()
    )

"""Test that sketch-based queries match the exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from spillway.operators.clicks.health import find_hot_keys
from spillway.plans.catalog import read_sql
from spillway.plans.cdc.audits import cdc_capture_lag_quantiles
from spillway.plans.clicks.health import click_distinct_estimates, hot_keys
from spillway.plans.ingest.deliveries import ack_latency_quantiles
from tests.compare import select


@pytest.fixture(params=["odd rows", "large groups"])
def data_dir(request, messy_dir, data_root) -> str:
    return messy_dir if request.param == "odd rows" else f"{data_root}/sf0.1"


def _pair_with_exact_rows(
    result_df, data_dir: str, sql: str, *key_columns: str
) -> list[tuple[dict, dict]]:
    """Pair each estimated row with the exact row that has the same key."""
    sort_keys = [(name, "ascending") for name in key_columns]
    estimated_rows, exact_rows = (
        table.sort_by(sort_keys).to_pylist()
        for table in (result_df.toArrow(), select(data_dir, sql))
    )
    pairs = list(zip(estimated_rows, exact_rows, strict=True))
    assert pairs and all(
        estimated[name] == exact[name]
        for estimated, exact in pairs
        for name in key_columns
    )
    return pairs


def _assert_quantiles(row: dict, values: list[int], unit: str) -> None:
    values = sorted(values)
    assert row[f"max_{unit}"] == values[-1]
    for percentile in (50, 95, 99):
        estimate = row[f"p{percentile}_{unit}"]
        quantile = percentile / 100
        assert estimate in values
        assert bisect_left(values, estimate) / len(values) <= quantile + 0.002
        assert bisect_right(values, estimate) / len(values) >= quantile - 0.002


def test_ack_latency(spark, data_dir):
    sql = read_sql("ingest/ack_latencies.sql")
    for row, exact in _pair_with_exact_rows(
        ack_latency_quantiles(spark, data_dir), data_dir, sql, "request_date", "topic"
    ):
        assert row["report_count"] == len(exact["delays"])
        assert row["late_count"] == sum(delay > 20_000_000 for delay in exact["delays"])
        _assert_quantiles(row, exact["delays"], "us")


def test_capture_lag(spark, data_dir):
    sql = read_sql("cdc/capture_lags.sql")
    for row, exact in _pair_with_exact_rows(
        cdc_capture_lag_quantiles(spark, data_dir), data_dir, sql, "hour_start"
    ):
        assert row["change_count"] == len(exact["lags"])
        _assert_quantiles(row, exact["lags"], "ms")


def test_distinct_clicks_and_keys(spark, data_dir):
    sql = read_sql("clicks/distinct_counts.sql")
    for row, exact in _pair_with_exact_rows(
        click_distinct_estimates(spark, data_dir), data_dir, sql, "topic", "log_date"
    ):
        assert row["record_count"] == exact["record_count"]
        for name in ("distinct_ids", "distinct_keys", "distinct_keys_7d"):
            assert row[name] == pytest.approx(exact[name], rel=0.05)


def test_hot_keys(spark, data_dir):
    sql = read_sql("clicks/records_per_key.sql")
    exact = {
        (row["origin"], row["topic"], row["msg_key"]): row
        for row in select(data_dir, sql).to_pylist()
    }
    estimated = {
        (row.origin, row.topic, row.msg_key.encode()): row
        for row in hot_keys(spark, data_dir).collect()
    }
    assert estimated and estimated.keys() >= {
        key for key, row in exact.items() if row["records"] >= 0.01 * row["total"]
    }
    for key, row in estimated.items():
        record_count = exact[key]["records"]
        total = exact[key]["total"]
        assert row.total_records == total and record_count >= 0.009 * total
        assert abs(row.estimated_records - record_count) <= 0.001 * total


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"third": 33_000, "just hot": 1_000, "not hot": 899})
    counts.update(f"rare-{i}" for i in range(100_000 - counts.total()))
    keys = Random(7).sample(list(counts.elements()), counts.total())
    records_df = spark.createDataFrame(
        [("trails", key) for key in keys], "topic string, msg_key string"
    )
    estimated = {
        row.msg_key: row.estimated_records
        for row in find_hot_keys(records_df, ["topic"]).collect()
    }
    assert estimated == pytest.approx({"third": 33_000, "just hot": 1_000}, abs=100)

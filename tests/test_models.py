"""Tests for the failure model and insert forecast: accuracy on held-out days and no leakage of future data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col

from spillway.jobs.failure_model import train_and_evaluate
from spillway.operators.cdc.envelopes import read_changes
from spillway.operators.cdc.forecast import forecast_inserts
from spillway.plans.catalog import read_sql
from spillway.plans.cdc.counts import insert_volume_forecast
from spillway.plans.ingest.failures import delivery_failure_model
from spillway.plans.workspace import Workspace
from tests.builders import (
    click,
    make_report,
    make_request,
    collect_sorted,
    write_tables,
)
from tests.compare import assert_tables_equal, select

_CUTOFF = datetime(2025, 3, 22, tzinfo=timezone.utc)
_TRAINING_START = datetime(2025, 3, 3, tzinfo=timezone.utc)
_TRAINING_END = _TRAINING_START + timedelta(weeks=2)

_HOURLY_INSERTS_SQL = read_sql("cdc/hourly_inserts.sql")


def test_failure_model_meets_auc_threshold_on_holdout(spark, data_root, tmp_path):
    workspace = Workspace(spark, f"{data_root}/sf0.1")
    inputs = workspace.read("ingest_requests"), workspace.read("delivery_reports")
    predictions = train_and_evaluate(*inputs, _CUTOFF, str(tmp_path)).toPandas()

    positive_scores, negative_scores = (
        predictions.risk[predictions.failed == label].to_numpy()
        for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores).mean() + (
        positive_scores[:, None] == negative_scores
    ).mean() / 2
    assert predictions.risk.between(0, 1).all()
    assert auc >= 0.78
    (metrics_file,) = (tmp_path / "quality").glob("*.json")
    assert json.loads(metrics_file.read_text())["area_under_roc"] == pytest.approx(auc)
    assert LogisticRegressionModel.load(
        str(tmp_path / "model")
    ).coefficients.numNonzeros()


@pytest.mark.parametrize("reports, risk", [([], 1.0), ([make_report(1, "a")], 0.0)])
def test_predicts_risk_with_single_class_training_data(spark, tmp_path, reports, risk):
    requests = [
        make_request(1, [click("a")]),
        make_request(2, [click("b")], received_at=_CUTOFF, topic="new"),
    ]
    data_dir = write_tables(
        tmp_path, ingest_requests=requests, delivery_reports=reports
    )
    assert collect_sorted(delivery_failure_model(spark, data_dir)) == [(2, True, risk)]


def test_risk_does_not_depend_on_future_reports(spark, messy, messy_dir, tmp_path):
    altered_from = _CUTOFF + timedelta(seconds=590)
    altered_reports = [
        {**row, "error_text": "altered"} if row["reported_at"] >= altered_from else row
        for row in messy["delivery_reports"]
    ]
    altered_dir = write_tables(
        tmp_path,
        ingest_requests=messy["ingest_requests"],
        delivery_reports=altered_reports,
    )
    original_df, altered_df = (
        delivery_failure_model(spark, data_dir) for data_dir in (messy_dir, altered_dir)
    )

    labels_sql = f"""
        SELECT request_id, failed_count > 0 AS failed FROM outcomes
        WHERE status = 'attempted' AND message_count > 0 AND received_at >= '{_CUTOFF}'"""
    assert_tables_equal(original_df.drop("risk"), select(messy_dir, labels_sql))
    received_at_by_id = {
        row["request_id"]: row["received_at"] for row in messy["ingest_requests"]
    }
    original_risks, altered_risks = (
        {row.request_id: row.risk for row in df.collect()}
        for df in (original_df, altered_df)
    )
    assert altered_from in {
        received_at_by_id[request_id] for request_id in original_risks
    }
    assert (
        min(
            received_at_by_id[request_id]
            for request_id in original_risks
            if original_risks[request_id] != altered_risks[request_id]
        )
        > altered_from
    )


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    hourly_inserts = select(data_dir, _HOURLY_INSERTS_SQL).to_pandas()
    result = insert_volume_forecast(spark, data_dir).toPandas()
    training = hourly_inserts[
        hourly_inserts.hour_start.between(
            _TRAINING_START, _TRAINING_END, inclusive="left"
        )
    ]
    means = result.device_type.map(repr).map(
        training.inserts.groupby(training.device_type.map(repr)).sum() / 336
    )
    assert (result.forecast - result.actual_count).abs().sum() <= 0.85 * (
        means - result.actual_count
    ).abs().sum()


def test_forecast_covers_every_known_device_type_and_hour(spark, messy_dir):
    hourly_inserts = select(messy_dir, _HOURLY_INSERTS_SQL).to_pylist()
    counts = {
        (row["device_type"], row["hour_start"]): row["inserts"]
        for row in hourly_inserts
    }
    known_types = {
        device_type
        for device_type, hour in counts
        if _TRAINING_START <= hour < _TRAINING_END
    }
    expected_keys = [
        (device_type, _TRAINING_END + timedelta(hours=hour))
        for device_type in known_types
        for hour in range(168)
    ]

    rows = insert_volume_forecast(spark, messy_dir).toArrow().to_pylist()
    actual = {
        (row["device_type"], row["hour_start"]): row["actual_count"] for row in rows
    }
    assert None in known_types and len(rows) == len(expected_keys)
    assert actual == {key: counts.get(key, 0) for key in expected_keys}
    assert all(0 <= row["forecast"] < float("inf") for row in rows)


def test_forecast_does_not_depend_on_future_changes(spark, data_root):
    changes_df = read_changes(
        Workspace(spark, f"{data_root}/sf0.001").read("visit_change_log")
    )
    full_history_forecast, training_only_forecast = (
        forecast_inserts(df, _TRAINING_START, 336, 168).drop("actual_count")
        for df in (changes_df, changes_df.where(col("committed_at") < _TRAINING_END))
    )
    assert_tables_equal(full_history_forecast, training_only_forecast.toArrow())

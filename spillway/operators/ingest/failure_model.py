"""Predict, at arrival time, whether any message in a batch will fail.

Failures cluster in outages and slow periods, so recent broker health is the best predictor.
History is aggregated into ticks of a few seconds, and a request uses only ticks that ended before it arrived.
This prevents data timestamped at or after a request from leaking into its features.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bround,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    last,
    lit,
    log,
    pmod,
    sequence,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from spillway.functions.columns import floor_div
from spillway.functions.times import period_index, add_duration
from spillway.operators.ingest.batches import has_status, has_fallback_store
from spillway.operators.ingest.settlement import ACK_TIMEOUT
from spillway.operators.skew import salted_join
from spillway.scratch import materialize

_TICK_INTERVAL = timedelta(seconds=5)
_SPAN = timedelta(hours=3)
_LOOKBACK_MINUTES = (2, 10, 40)
_SIGNALS = ("failed_requests", "error_reports", "failed_probes")

# Pseudo-count of successful observations that smooths small-sample failure rates towards zero.
_PRIOR_OBSERVATIONS = 0.5

_HEALTH_FEATURES = [
    *(f"{signal}_{minutes}m" for signal in _SIGNALS for minutes in _LOOKBACK_MINUTES),
    *(f"{signal}_latest" for signal in _SIGNALS),
]
_OWN_FEATURES = ["log_id_count", "retry_share", "has_store"]

# Topics are hashed to this many indicator features, so a new topic does not require retraining.
_TOPIC_BUCKETS = 32


def build_examples(
    reconciled: DataFrame, requests: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build one example per non-empty attempted request, with its features, `settled_at` and `failed` label."""
    retry_count = size(F.filter("messages.form", lambda form: form == "retry"))
    attempts = materialize(
        reconciled.filter(has_status("attempted") & (col("message_count") > 0)).select(
            "request_id",
            "received_at",
            pmod(xxhash64("topic"), lit(_TOPIC_BUCKETS)).alias("topic_bucket"),
            has_fallback_store().alias("has_store"),
            (col("failed_count") > 0).alias("failed"),
            log("id_count").alias("log_id_count"),
            (retry_count / col("message_count")).alias("retry_share"),
            add_duration("received_at", ACK_TIMEOUT).alias("settled_at"),
            period_index("received_at", _TICK_INTERVAL).alias("tick"),
        )
    )
    probes = requests.select("request_id", "received_at", "broker_reachable").distinct()
    # A request without a probe adds a null observation, which ensures that its tick has a row to join to.
    observations = [
        _build_observations("failed_requests", attempts, "settled_at", col("failed")),
        _build_observations(
            "error_reports",
            reports.distinct(),
            "reported_at",
            col("error_text").isNotNull(),
        ),
        _build_observations(
            "failed_probes", probes, "received_at", ~col("broker_reachable")
        ),
    ]
    return salted_join(
        attempts,
        _compute_broker_health(reduce(DataFrame.unionByName, observations)),
        ["tick"],
    )


def _build_observations(
    signal: str, df: DataFrame, observed_at_col: str, is_failure: Column
) -> DataFrame:
    tick = period_index(observed_at_col, _TICK_INTERVAL)
    return df.select(
        tick.alias("tick"),
        lit(signal).alias("signal"),
        is_failure.cast("int").alias("bad"),
    )


def _compute_broker_health(observations: DataFrame) -> DataFrame:
    """Compute failure rates per tick and signal, over each lookback window and the last non-empty prior tick."""
    aggs = []
    for signal in _SIGNALS:
        failures = when(col("signal") == signal, col("bad"))
        aggs += [
            F.sum(failures).alias(f"{signal}_bad"),
            count(failures).alias(f"{signal}_seen"),
        ]
    ticks = observations.groupBy("tick").agg(*aggs)

    # Spans are processed in parallel. Each overlaps the end of the previous span to cover the lookback.
    ticks_per_span = _SPAN // _TICK_INTERVAL
    ticks_per_minute = timedelta(minutes=1) // _TICK_INTERVAL
    max_lookback = max(_LOOKBACK_MINUTES) * ticks_per_minute
    tick_span = floor_div(col("tick"), ticks_per_span)
    ticks = ticks.withColumn(
        "span",
        explode(
            sequence(tick_span, floor_div(col("tick") + max_lookback, ticks_per_span))
        ),
    )
    # The data is small but the windows are expensive, so repartition explicitly to prevent size-based coalescing.
    ticks = ticks.repartition(
        ticks.sparkSession.sparkContext.defaultParallelism, "span"
    )
    span_window = Window.partitionBy("span").orderBy("tick")

    features = {}
    for signal in _SIGNALS:
        failures = col(f"{signal}_bad")
        total = col(f"{signal}_seen")
        for minutes in _LOOKBACK_MINUTES:
            lookback = span_window.rangeBetween(-minutes * ticks_per_minute, -1)
            failure_rate = F.sum(failures).over(lookback) / (
                F.sum(total).over(lookback) + _PRIOR_OBSERVATIONS
            )
            features[f"{signal}_{minutes}m"] = failure_rate
        latest_rate = last(try_divide(failures, total), ignorenulls=True)
        features[f"{signal}_latest"] = latest_rate.over(
            span_window.rangeBetween(-max_lookback, -1)
        )
    return (
        ticks.withColumns(features)
        .filter(col("span") == tick_span)
        .select("tick", *features)
        .fillna(0.0)
    )


def _feature_array() -> Column:
    numeric_features = array(
        *(col(name).cast("double") for name in (*_HEALTH_FEATURES, *_OWN_FEATURES))
    )
    buckets = sequence(lit(0), lit(_TOPIC_BUCKETS - 1))
    return concat(
        numeric_features,
        transform(
            buckets, lambda bucket: (bucket == col("topic_bucket")).cast("double")
        ),
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model. Requires at least one example."""
    labelled = examples.select(
        array_to_vector(_feature_array()), col("failed").cast("double")
    ).toDF("features", "label")
    return LogisticRegression(family="binomial", regParam=0.02, maxIter=50).fit(
        labelled
    )


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each example's `failed` label and predicted `risk`, rounded to remove summation-order noise."""
    # Send only the weights to the executors. Serializing a freshly fitted model would include its training session.
    terms = zip_with(
        _feature_array(),
        lit(model.coefficients.toArray()),
        lambda value, weight: value * weight,
    )
    logit = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return examples.select(
        "request_id", "failed", bround(1 / (1 + exp(-logit)), 6).alias("risk")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the request and failure counts, the area under the ROC curve and the Brier score."""
    risk = col("risk")
    failures = col("failures")
    successes = col("successes")
    # Risks are rounded to six decimals, so the unpartitioned window sorts at most about a million rows.
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).alias("successes"),
    )
    ranked = counts_by_risk.withColumn(
        "outranked", F.sum(successes).over(Window.orderBy("risk")) - successes / 2
    )
    pair_count = F.sum(failures).cast("double") * F.sum(successes)
    squared_error = F.sum(failures * (1 - risk) ** 2 + successes * risk**2)
    return ranked.agg(
        F.sum(failures + successes).alias("request_count"),
        F.sum(failures).alias("failed_count"),
        try_divide(F.sum(failures * col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
        try_divide(squared_error, F.sum(failures + successes)).alias("brier_score"),
    )

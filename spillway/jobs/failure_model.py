"""Train the delivery failure model and evaluate it on a time-based holdout."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spillway.functions.times import timestamp_literal
from spillway.operators.ingest import failure_model, settlement
from spillway.scratch import materialize

logger = logging.getLogger(__name__)

# Risk score assigned to every request when the training set is empty.
_DEFAULT_RISK = 0.5


def train_and_evaluate(
    requests: DataFrame, reports: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on requests settled before `cutoff` and return predictions for those received at or after it.

    Writes `model`, `predictions` and `quality` (evaluation metrics) under the new directory `output_dir`.
    """
    spark = requests.sparkSession
    examples = materialize(
        failure_model.build_examples(
            settlement.reconcile_requests(requests, reports), requests, reports
        )
    )
    train_df = examples.filter(col("settled_at") < timestamp_literal(cutoff))
    test_df = examples.filter(col("received_at") >= timestamp_literal(cutoff))

    if train_df.isEmpty():
        logger.warning("No request was settled before %s, so no model is saved", cutoff)
        scored_df = test_df.select(
            "request_id", "failed", lit(_DEFAULT_RISK).alias("risk")
        )
    else:
        model = failure_model.train(train_df)
        model.save(f"{output_dir}/model")
        scored_df = failure_model.predict(model, test_df)

    scored_df.write.parquet(f"{output_dir}/predictions")
    predictions = spark.read.schema(scored_df.schema).parquet(
        f"{output_dir}/predictions"
    )
    failure_model.evaluate(predictions).write.json(f"{output_dir}/quality")
    logger.info(
        "Quality from %s on: %s",
        cutoff,
        spark.read.text(f"{output_dir}/quality").first().value,
    )
    return predictions

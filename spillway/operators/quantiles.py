"""Approximate latency quantiles with a mergeable sketch, to avoid collecting a group's values in one task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

_PERCENTS = (50, 95, 99)

# The relative rank error of an estimate is at most 1 / _ACCURACY.
_ACCURACY = 5_000


def quantile_columns(value_col: str, unit: str) -> list[Column]:
    """Return `p50_<unit>`, `p95_<unit>` and `p99_<unit>` aggregates from one sketch. Each is an observed value."""
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in _PERCENTS], _ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}_{unit}")
        for index, percent in enumerate(_PERCENTS)
    ]

"""Forecast hourly insert counts per device type as a reference for alerting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    weekday,
    when,
)

from spillway.functions.times import timestamp_literal, period_index, utc_date
from spillway.scratch import materialize

_HOUR = timedelta(hours=1)

# To keep bulk loads from inflating the forecast, cap each hourly count at this multiple of the median for
# its time of day, plus a small allowance to avoid clipping low-volume hours.
_SPIKE_FACTOR = 3
_SPIKE_ALLOWANCE = 10

# Above this many expected inserts, a device type's own daily seasonality outweighs the pooled seasonality.
_MIN_SEASONALITY_INSERTS = 1_000


def forecast_inserts(
    changes: DataFrame, start: datetime, training_hours: int, forecast_hours: int
) -> DataFrame:
    """Train on `training_hours` from `start` and return `forecast` and `actual_count` for the next `forecast_hours`.

    The forecast is the device type's mean, multiplied by the pooled time-of-day and weekend factors and by the
    type's own time-of-day adjustment, which shrinks toward 1 at low volume.
    """
    hourly_grid = materialize(
        _hourly_grid(changes, start, training_hours, forecast_hours)
    )
    type_window = Window.partitionBy("device_type")
    type_hour_window = Window.partitionBy("device_type", "time_of_day")

    # Broadcast the factors: one row per time of day and weekend flag, so at most 48 rows.
    with_factors = hourly_grid.join(
        broadcast(_pooled_seasonal_factors(hourly_grid)), ["time_of_day", "weekend"]
    )
    pooled_forecast = with_factors.withColumn(
        "expected", avg("learned").over(type_window) * col("factor")
    )
    observed = F.sum("learned").over(type_hour_window) + _MIN_SEASONALITY_INSERTS
    expected = (
        F.sum(when(col("training"), col("expected"))).over(type_hour_window)
        + _MIN_SEASONALITY_INSERTS
    )
    return (
        pooled_forecast.withColumn(
            "forecast", col("expected") * coalesce(observed / expected, lit(1.0))
        )
        .filter(~col("training"))
        .select("device_type", "hour_start", "actual_count", "forecast")
    )


def _hourly_grid(
    changes: DataFrame, start: datetime, training_hours: int, forecast_hours: int
) -> DataFrame:
    """Build one row per hour for each device type with training data. `learned` is null after the training period."""
    first_hour = period_index(timestamp_literal(start), _HOUR)
    last_hour = first_hour + (training_hours + forecast_hours - 1)
    hour = col("hour")
    hour_start = timestamp_seconds(col("hour") * 3600)
    is_training = hour < first_hour + training_hours

    inserts = changes.filter(col("op") == "c").withColumn(
        "hour", period_index("committed_at", _HOUR)
    )
    counts = (
        inserts.filter(hour.between(first_hour, last_hour))
        .groupBy("after.device_type", "hour")
        .count()
    )
    counts_by_type = counts.groupBy("device_type").agg(
        map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
        bool_or(is_training).alias("known"),
    )
    grid = counts_by_type.filter("known").withColumn(
        "hour", explode(sequence(first_hour, last_hour))
    )
    grid = grid.select(
        "device_type",
        hour_start.alias("hour_start"),
        pmod(hour, lit(24)).alias("time_of_day"),
        (weekday(utc_date(hour_start)) >= 5).alias("weekend"),
        is_training.alias("training"),
        coalesce(col("counts")[hour], lit(0)).alias("actual_count"),
    )
    training_count = when(col("training"), col("actual_count"))
    median_count = median(training_count).over(
        Window.partitionBy("device_type", "time_of_day")
    )
    clipped_count = least(
        "actual_count", median_count * _SPIKE_FACTOR + _SPIKE_ALLOWANCE
    )
    return grid.withColumn("learned", when(col("training"), clipped_count))


def _pooled_seasonal_factors(hourly_grid: DataFrame) -> DataFrame:
    seasonal_totals = hourly_grid.groupBy("time_of_day", "weekend").agg(
        F.sum("learned").alias("inserts"), count("learned").alias("hours")
    )

    def mean_inserts_by(*columns: str) -> Column:
        window = Window.partitionBy(*columns)
        return try_divide(F.sum("inserts").over(window), F.sum("hours").over(window))

    def seasonal_factor(column: str) -> Column:
        return coalesce(
            try_divide(mean_inserts_by(column), mean_inserts_by()), lit(1.0)
        )

    factor = seasonal_factor("time_of_day") * seasonal_factor("weekend")
    return seasonal_totals.select("time_of_day", "weekend", factor.alias("factor"))

"""Skew-tolerant window functions over ordered groups of any size.

A standard window processes each group in a single task, which does not scale to a log partition, the guest key
or a global ordering. `with_window_measures` computes the same results in parallel:

1. Take a bounded sample of the rows to identify large groups and choose their split points.
2. Evaluate the window within each slice between two split points. Other groups form a single slice.
3. Aggregate each slice of a large group into one summary row. A window over the summaries gives each slice
   the contribution from the rest of its group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spillway.functions.columns import with_column_once
from spillway.operators.skew import (
    find_skewed_keys,
    get_shuffle_partitions,
    get_max_rows_per_task,
)

# Bounds both broadcasts regardless of input size: the split points, and one summary row per slice.
_MAX_SPLIT_POINTS = 2**16 - 1

# Target number of slices per task. Also the minimum number of split points required to split a group.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """The window function, applied both to the rows of a slice and to a group's slice summaries."""
    summarize: Callable[[Column, Column], Column]
    """Aggregates a slice's values, given each row's sort key."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-slice result with the cross-slice result, which is null for an unsplit group."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct; null for a group's first row."""
    return WindowMeasure(
        struct(*columns),
        lambda value, window: lag(value).over(window),
        max_by,
        coalesce,
    )


def next_row(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct; null for a group's last row."""
    return WindowMeasure(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        min_by,
        coalesce,
    )


def last_non_null_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        over=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum value in the preceding rows."""
    return WindowMeasure(
        value,
        over=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summarize=lambda value, _: F.max(value),
        combine=greatest,
    )


def count_before(condition: Column | None = None) -> WindowMeasure:
    """Return a measure that counts the preceding rows, optionally only those matching `condition`."""
    return WindowMeasure(
        _indicator(condition),
        over=lambda value, window: coalesce(
            F.sum(value).over(_preceding_frame(window)), lit(0)
        ),
        summarize=lambda value, _: F.sum(value),
        combine=lambda within_slice, cross_slice: within_slice
        + coalesce(cross_slice, lit(0)),
    )


def count_all(condition: Column | None = None) -> WindowMeasure:
    """Return a measure that counts all rows in the group, optionally only those matching `condition`."""
    return WindowMeasure(
        _indicator(condition),
        over=lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        summarize=lambda value, _: F.sum(value),
        combine=lambda within_slice, cross_slice: coalesce(cross_slice, within_slice),
    )


def _indicator(condition: Column | None) -> Column:
    return lit(1) if condition is None else when(condition, 1).otherwise(0)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by `keys` and sorted by `order_by` ascending, nulls first.

    Without keys the whole input is one group. `order_by` should be unique within a group. `df` is counted
    and sampled before the windows are evaluated, so pass a stored table or `materialize` it first.
    """
    row_count = df.count()
    max_rows_per_task = get_max_rows_per_task(df.sparkSession)
    if row_count <= max_rows_per_task or (
        keys and find_skewed_keys(df, keys).isEmpty()
    ):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: measure.over(measure.value, window)
                for name, measure in measures.items()
            }
        )

    split_count = min(
        _MAX_SPLIT_POINTS, math.ceil(row_count * _SLICES_PER_TASK / max_rows_per_task)
    )
    # Wrap the keys in a struct to make the join null-safe.
    group_key = struct(*keys) if keys else lit(0)
    keyed = df.withColumns({"_group": group_key, "_position": struct(*order_by)})
    split_points = broadcast(_sample_split_points(keyed, row_count, split_count))
    cross_slice = broadcast(
        _compute_cross_slice_measures(
            _assign_slices(keyed, split_points, split_count, "inner"), measures
        )
    )

    # Set the partition count explicitly: a group compresses so well that adaptive execution would coalesce its slices.
    num_partitions = min(
        math.ceil(row_count / max_rows_per_task),
        get_shuffle_partitions(df.sparkSession),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    within_slice = [
        measure.over(measure.value, slice_window).alias(name)
        for name, measure in measures.items()
    ]
    combined = [
        measure.combine(col(name), col("_outside")[name]).alias(name)
        for name, measure in measures.items()
    ]
    return (
        _assign_slices(keyed, split_points, split_count, "left")
        .select(*df.columns, "_slice")
        .repartition(num_partitions, *keys, "_slice")
        .select("*", *within_slice)
        .withColumn("_group", group_key)
        .join(cross_slice, ["_group", "_slice"], "left")
        .select(*df.columns, *combined)
    )


def _sample_split_points(
    keyed: DataFrame, row_count: int, split_count: int
) -> DataFrame:
    """Sample sorted split points for each large group, at most `split_count` in total.

    Sampling is hash-based, so the split points are deterministic across evaluations. Groups are identified
    only by a fingerprint. Collisions are harmless: the groups share the same, equally valid split points.
    """
    sample_hash = xxhash64("_group", "_position")
    sample = (
        keyed.select(
            xxhash64("_group").alias("_fingerprint"),
            "_position",
            sample_hash.alias("_draw"),
        )
        .filter(pmod("_draw", lit(max(1, row_count // split_count))) == 0)
        .orderBy("_draw", "_fingerprint", "_position")
        .limit(split_count)
    )
    split_points = sample.groupBy("_fingerprint").agg(
        sort_array(collect_list("_position")).alias("_cuts")
    )
    return split_points.filter(size("_cuts") >= _SLICES_PER_TASK)


def _assign_slices(
    keyed: DataFrame, split_points: DataFrame, split_count: int, how: str
) -> DataFrame:
    """Assign each row a slice index by binary search, unrolled so that it stays in generated code."""
    sliced = with_column_once(keyed, "_fingerprint", xxhash64("_group"))
    sliced = sliced.join(split_points, "_fingerprint", how).withColumn("_slice", lit(0))
    for bit in reversed(range(split_count.bit_length())):
        candidate = col("_slice") + 2**bit
        at_or_after_split = get("_cuts", candidate - 1) <= col("_position")
        sliced = sliced.withColumn(
            "_slice", when(at_or_after_split, candidate).otherwise(col("_slice"))
        )
    # The optimizer traces join keys back through projections, which would expand the search steps exponentially.
    return with_column_once(sliced, "_slice", col("_slice"))


def _compute_cross_slice_measures(
    sliced: DataFrame, measures: dict[str, WindowMeasure]
) -> DataFrame:
    """For each slice of a split group, evaluate the measures over the group's slice summaries."""
    summaries = sliced.groupBy("_group", "_slice").agg(
        *(
            measure.summarize(measure.value, col("_position")).alias(name)
            for name, measure in measures.items()
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    cross_slice = struct(
        *(
            measure.over(col(name), group_window).alias(name)
            for name, measure in measures.items()
        )
    )
    return summaries.select("_group", "_slice", cross_slice.alias("_outside"))

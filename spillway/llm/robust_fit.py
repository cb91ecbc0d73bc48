"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest
covariance determinant. It is computed with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999):
refit on the points closest to the current estimate, which never increases the determinant. C-steps run from two
initial estimates, the medians and the sample moments, and the better result is kept. Every covariance is
regularized by adding the identity matrix (Boudt et al., 2020), so it stays invertible when a coordinate is nearly
constant. Scale each coordinate so that a difference of 1 is negligible.

Each step scans the points once and shuffles only sums per narrow distance bin, so a group's points are never sorted
or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    transform,
    when,
)

from spillway.llm.corpus import checkpointed
from spillway.operators.skew import first_per_key, salted_join, no_broadcast

# Broadcast the estimates for up to this many groups (under 20 MB). Above that, use a salted join to handle skew.
BROADCAST_GROUPS = 20_000

_BINS_PER_LOG_UNIT = 50
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1)
        for n in range(int(value) + 100)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def join_groups(
    rows: DataFrame, lookup: DataFrame, key: str, n_groups: int
) -> DataFrame:
    """Left-join a lookup table of `n_groups` groups to `rows`, which may be heavily skewed on `key`."""
    if n_groups <= BROADCAST_GROUPS:
        return rows.join(broadcast(lookup), key, "left")
    return salted_join(rows, no_broadcast(lookup), [key], "left")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from `centre`, given a row-major `precision` matrix."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support: float = 0.6,
    tolerance: float = 0.01,
    max_iterations: int = 30,
) -> DataFrame:
    """Fit an MCD estimate per group and return `(group, centre, precision, log_det)`.

    `points` must have the schema `(group, point array<double>)` and contain no nulls. The estimate tolerates an
    outlier fraction of up to `1 - support` per group. Iteration stops once no log-determinant decreases by more
    than `tolerance`. A final reweighting step refits on all points that are inliers under the best estimate.
    """
    initial_estimates = checkpointed(_initial_estimates(points, dimensions))
    n_groups = initial_estimates.filter("start = 'medians'").count()

    def bin_by_distance(estimates: DataFrame) -> DataFrame:
        distance_bin = floor(log1p(squared_distance(dimensions)) * _BINS_PER_LOG_UNIT)
        sums = [
            expr(f"sum({value}) AS {name}")
            for name, value in _moments(dimensions).items()
        ]
        binned = join_groups(points, estimates, "group", n_groups).withColumn(
            "ring", distance_bin
        )
        return binned.groupBy(
            "group", "start", col("log_det").alias("before"), "ring"
        ).agg(*sums)

    window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(window.orderBy("ring")) - col("n")
    bin_weight = greatest(
        lit(0), least(lit(1), (support * F.sum("n").over(window) - n_closer) / col("n"))
    )
    run_c_step = _make_estimator(dimensions, bin_weight, support)

    estimates = initial_estimates
    for _ in range(max_iterations):
        estimates = checkpointed(run_c_step(bin_by_distance(estimates)))
        if estimates.filter(col("before") - col("log_det") > tolerance).isEmpty():
            break

    max_inlier_bin = (
        math.log1p(chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions))
        * _BINS_PER_LOG_UNIT
    )
    reweight = _make_estimator(
        dimensions,
        (col("ring") <= max_inlier_bin).cast("double"),
        _REWEIGHTING_QUANTILE,
    )
    best_estimates = first_per_key(
        estimates, ["group"], [F.round("log_det", 6), "start"]
    )
    return checkpointed(
        reweight(bin_by_distance(best_estimates)).select(
            "group", "centre", "precision", "log_det"
        )
    )


def _moments(dimensions: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_order = {f"s{i}": f"point[{i}]" for i in range(dimensions)}
    return {
        "n": "1",
        **first_order,
        **{f"s{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Build two initial estimates per group: medians with IQR scaling, and one that weights all points equally."""
    axes = range(dimensions)
    # Round to limit the number of distinct values that the exact percentile holds in memory.
    quartiles = [
        expr(f"percentile(rint(point[{i}] * 10) / 10, array(0.25, 0.5, 0.75)) AS q{i}")
        for i in axes
    ]
    medians = ", ".join(f"q{i}[1]" for i in axes)
    diagonal = ", ".join(
        f"1 / (1 + pow((q{i}[2] - q{i}[0]) / 1.349, 2))" if i == j else "0D"
        for i, j in product(axes, axes)
    )
    zeros = f"array_repeat(0D, {dimensions**2})"
    return (
        points.groupBy("group")
        .agg(*quartiles)
        .selectExpr(
            "group",
            f"array({medians}) AS centre",
            "double('inf') AS log_det",
            f"explode(map('medians', array({diagonal}), 'moments', {zeros})) AS (start, precision)",
        )
    )


def _make_estimator(
    dimensions: int, weight: Column, fraction: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes estimates from the moment sums of each distance bin.

    A consistency factor corrects the covariance for using only the closest `fraction` of a normal sample.
    """
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )
    axes = range(dimensions)
    sums = [expr(f"sum(weight * {name}) AS {name}") for name in _moments(dimensions)]
    mean = expr(f"array({', '.join(f's{i} / n' for i in axes)})")
    covariance_exprs = (
        f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i, j in product(axes, axes)
    )
    inverse = _invert(expr(f"array({', '.join(covariance_exprs)})"), dimensions)

    def estimate(bins: DataFrame) -> DataFrame:
        totals = (
            bins.withColumn("weight", weight)
            .groupBy("group", "start", "before")
            .agg(*sums)
        )
        return totals.select(
            "group", "start", "before", mean.alias("centre"), inline(array(inverse))
        )

    return estimate


def _invert(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by in-place Gauss-Jordan elimination, returning `(precision, log_det)`."""

    def eliminate(state: Column, k: Column) -> Column:
        entries = state.precision
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        return struct(
            transform(entries, update_entry).alias("precision"),
            (state.log_det + log(pivot)).alias("log_det"),
        )

    initial_state = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)

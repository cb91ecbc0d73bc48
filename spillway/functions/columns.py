"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    get,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row no matter how often `func` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating an expensive expression.

    Predicate pushdown inlines a projected expression into the filter, which would reparse a JSON document for
    every condition. The optimizer does not push these filters below a generator, so `explode` acts as a barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def struct_fields(
    struct: Column | str, names: Iterable[str], prefix: str = ""
) -> list[Column]:
    """Extract the named struct fields as separate columns."""
    return [as_column(struct)[name].alias(f"{prefix}{name}") for name in names]


def all_not_null(*names: str) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in names))


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer floor division; `/` would cast to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def decode_key(key: Column | str) -> Column:
    """Decode a binary record key as UTF-8, substituting replacement characters for invalid bytes."""
    return make_valid_utf8(as_column(key).cast("string"))

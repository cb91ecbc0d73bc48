"""Source database activity: updates, transactions, primary key changes and capture lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)

from spillway.functions.times import utc_hour
from spillway.operators.graphs import find_roots
from spillway.operators.ordered import last_non_null_before, with_window_measures
from spillway.operators.quantiles import quantile_columns
from spillway.operators.skew import salted_join
from spillway.schemas import DEVICE_COLUMNS, ROW_KEY, ROW_VALUE_COLUMNS
from spillway.scratch import materialize


def _comparable_updates(changes: DataFrame) -> DataFrame:
    return changes.filter((col("op") == "u") & col("before").isNotNull())


def update_diff(changes: DataFrame) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("before")[name].cast("string").alias("old_value"),
            col("after")[name].cast("string").alias("new_value"),
        )
        for name in ROW_VALUE_COLUMNS
    ]
    return (
        _comparable_updates(changes)
        .select(*ROW_KEY, "lsn", "committed_at", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            *ROW_KEY, "lsn", "column_name", "committed_at", "old_value", "new_value"
        )
    )


def device_transitions(changes: DataFrame) -> DataFrame:
    """Count updates and distinct visits for each transition from one device to another."""
    old_device = [col("before")[name].alias(f"old_{name}") for name in DEVICE_COLUMNS]
    new_device = [col("after")[name].alias(f"new_{name}") for name in DEVICE_COLUMNS]
    return (
        _comparable_updates(changes)
        .filter(struct(*old_device) != struct(*new_device))
        .groupBy(*old_device, *new_device)
        .agg(
            count("*").alias("update_count"),
            countDistinct("visit_id").alias("visit_count"),
        )
    )


def transactions(changes: DataFrame) -> DataFrame:
    """Summarize each source transaction: its size, partition count, LSN range, and commit and arrival times."""
    op = col("op")
    return (
        changes.filter((op != "r") & col("tx_id").isNotNull())
        .groupBy("tx_id")
        .agg(
            count_if(op == "c").alias("insert_count"),
            count_if(op == "u").alias("update_count"),
            count_if(op == "d").alias("delete_count"),
            countDistinct("visit_id").alias("visit_count"),
            countDistinct("log_partition").alias("partition_count"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("committed_at").alias("committed_at"),
            F.max("log_time").alias("arrived_at"),
        )
    )


def capture_lag(changes: DataFrame) -> DataFrame:
    """Compute quantiles of source-to-log lag in milliseconds, per commit hour."""
    return (
        changes.filter((col("op") != "r") & col("source_time").isNotNull())
        .withColumn("lag", unix_millis("log_time") - unix_millis("source_time"))
        .groupBy(utc_hour("source_time").alias("hour_start"))
        .agg(
            count("*").alias("change_count"),
            F.max("lag").alias("max_ms"),
            *quantile_columns("lag", "ms"),
        )
    )


def key_lineage(changes: DataFrame) -> DataFrame:
    """Return each primary key change with the row's original key and the hop number.

    A key change is logged as a delete and an insert that share an LSN with no other change. It is linked to the
    key change that created its old key, provided that the key was neither deleted nor inserted in between.
    """
    key_changes = materialize(_find_key_changes(changes))
    edges = key_changes.select(
        col("lsn").alias("node"), col("old_key_created").alias("parent")
    )
    edges = edges.filter(col("parent").isNotNull())
    edges = edges.join(
        key_changes.select(col("lsn").alias("parent")), "parent", "left_semi"
    )

    roots = find_roots(edges)
    origins = key_changes.select(col("lsn").alias("root"), col("old").alias("origin"))
    descendants = salted_join(roots, origins, ["root"]).withColumnRenamed("node", "lsn")
    lineage = key_changes.join(descendants, "lsn", "left").withColumn(
        "origin", coalesce("origin", "old")
    )
    return lineage.select(
        "lsn",
        *(
            col(key)[name].alias(f"{key}_{name}")
            for key in ("old", "new", "origin")
            for name in ROW_KEY
        ),
        (coalesce("depth", lit(0)) + 1).alias("hop_no"),
    )


def _find_key_changes(changes: DataFrame) -> DataFrame:
    """Return each key change's `old` and `new` keys, and the LSN of the insert that created the old key, if any."""
    is_insert = col("op") == "c"
    is_delete = col("op") == "d"
    events = with_window_measures(
        materialize(changes.select(*ROW_KEY, "lsn", "op")),
        ROW_KEY,
        ["lsn"],
        earlier=last_non_null_before(when(is_insert | is_delete, struct("lsn", "op"))),
    )
    per_lsn = events.groupBy("lsn").agg(
        count("*").alias("change_count"),
        F.max(when(is_delete, struct(*ROW_KEY))).alias("old"),
        F.max(when(is_insert, struct(*ROW_KEY))).alias("new"),
        F.max(when(is_delete & (col("earlier.op") == "c"), col("earlier.lsn"))).alias(
            "old_key_created"
        ),
    )
    is_key_change = (
        (col("change_count") == 2) & col("old").isNotNull() & col("new").isNotNull()
    )
    return per_lsn.filter(is_key_change).drop("change_count")

"""Tables maintained from the CDC stream: a mirror of the source, its row counts, and per-visit summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from spillway.functions.columns import floor_div, struct_fields
from spillway.functions.times import period_index
from spillway.operators.cdc import counts, envelopes, state
from spillway.operators.skew import first_per_key
from spillway.schemas import (
    DEVICE_COLUMNS,
    POSITION_COLUMNS,
    ROW_KEY,
    ROW_VALUE_COLUMNS,
)
from spillway.scratch import materialized
from spillway.sources.outputs import AppendOnlyDirectory
from spillway.sources.upsert_table import UpsertTable
from spillway.streaming.runs import MicroBatch, StreamRun

# Applied changes are partitioned into LSN ranges of this size (64 GiB of the database log).
LSN_BLOCK = 2**36

_CHANGE_KEY = (*ROW_KEY, "lsn")


def mirror_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the source table's mirror. Deleted rows remain as tombstones so late changes cannot restore them."""
    schema = (
        "visit_id string, visit_time timestamp, user_id bigint, visited_page string, device_type string, "
        "device_os string, deleted boolean, last_lsn bigint, last_op string, "
        "log_partition bigint, log_offset bigint"
    )
    return UpsertTable(
        spark, path, schema, ROW_KEY, precedence=state.latest_first_order("last_lsn")
    )


def summary_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table with one summary for each visit that has a non-deleted row."""
    schema = (
        "visit_id string, page_views bigint, distinct_pages bigint, first_time timestamp, last_time timestamp, "
        "entry_page string, exit_page string, user_id bigint, device_type string, device_os string"
    )
    return UpsertTable(spark, path, schema, ["visit_id"])


def row_count_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of row counts per device. `contributions` is the number of rows and changes in each count.

    Groups whose row count drops to zero are retained so that readers see the update.
    """
    schema = (
        "device_type string, device_os string, row_count bigint, contributions bigint"
    )
    return UpsertTable(spark, path, schema, DEVICE_COLUMNS)


def applied_change_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of changes applied to the row counts, with their log positions and deltas."""
    schema = (
        "visit_id string, visit_time timestamp, lsn bigint, log_partition bigint, log_offset bigint, "
        "deltas array<struct<device_type: string, device_os: string, row_count: int>>"
    )
    return UpsertTable(spark, path, schema, _CHANGE_KEY, precedence=POSITION_COLUMNS)


def maintain_mirror(
    baseline_df: DataFrame, log_df: DataFrame, mirror: UpsertTable, run: StreamRun
) -> StreamingQuery:
    """Load the baseline into `mirror` once, then upsert the latest change per key from each micro-batch."""
    _load_baseline(baseline_df, mirror)
    return run.each_batch(
        _to_mirror_rows(log_df),
        lambda batch: mirror.upsert(_get_latest_per_key(batch.rows), batch.label),
        keeps=[mirror],
    )


def maintain_visit_summaries(
    baseline_df: DataFrame,
    log_df: DataFrame,
    mirror: UpsertTable,
    summaries: UpsertTable,
    run: StreamRun,
) -> StreamingQuery:
    """Update `mirror` and use it to recompute the summaries of the visits affected by each micro-batch.

    A summary cannot be updated incrementally when its first or last page is deleted. Visit ids are random, so
    the mirror is partitioned by visit day instead. Streaming state tracks each visit's days, and only those
    partitions are read.
    """
    spark = log_df.sparkSession
    day = period_index("visit_time", timedelta(days=1)).alias("day")
    mirror = mirror.filed_by(array(day))
    _load_baseline(baseline_df, mirror)
    baseline_dir = AppendOnlyDirectory(spark, run.state_path(spark, "baseline_visits"))
    if not baseline_dir.root.names():
        baseline_dir.append(baseline_df.select("visit_id", day), "baseline")

    def process_batch(batch: MicroBatch) -> None:
        with materialized(batch.rows) as batch_df:
            mirror.upsert(
                _get_latest_per_key(batch_df.filter(isnull("days"))), batch.label
            )
            visits_df = batch_df.filter(isnotnull("days"))
            updates_df = state.visit_summaries(
                mirror.in_blocks(visits_df.select("days"), visits_df.select("visit_id"))
            )
            summaries.upsert(updates_df, batch.label, remove=col("page_views") == 0)

    changes_df = _to_mirror_rows(log_df)
    visit_days_df = changes_df.select("visit_id", day).union(
        baseline_dir.stream("visit_id string, day bigint")
    )
    days_per_visit_df = visit_days_df.groupBy("visit_id").agg(
        collect_set("day").alias("days")
    )
    combined_df = changes_df.unionByName(days_per_visit_df, allowMissingColumns=True)
    return run.each_batch(
        combined_df,
        process_batch,
        "update",
        large_state=True,
        keeps=[mirror, summaries],
    )


def _load_baseline(baseline_df: DataFrame, mirror: UpsertTable) -> None:
    if mirror.is_new():
        null_metadata = {
            name: lit(None) for name in ("last_lsn", "last_op", *POSITION_COLUMNS)
        }
        mirror.upsert(
            baseline_df.withColumns({"deleted": lit(False), **null_metadata}),
            "baseline",
        )


def _to_mirror_rows(log_df: DataFrame) -> DataFrame:
    return envelopes.change_records(envelopes.decode(log_df)).select(
        *ROW_KEY,
        *struct_fields(envelopes.affected_row_image(), ROW_VALUE_COLUMNS),
        (col("op") == "d").alias("deleted"),
        col("lsn").alias("last_lsn"),
        col("op").alias("last_op"),
        *POSITION_COLUMNS,
    )


def _get_latest_per_key(df: DataFrame) -> DataFrame:
    return first_per_key(df, ROW_KEY, state.latest_first_order("last_lsn"))


def maintain_row_counts(
    baseline_df: DataFrame,
    log_df: DataFrame,
    row_counts: UpsertTable,
    applied_changes: UpsertTable,
    run: StreamRun,
    lsn_block: int = LSN_BLOCK,
) -> StreamingQuery:
    """Initialize row counts from the baseline, then subtract before images and add after images.

    Applying deltas is not idempotent, so `applied_changes` tracks each change. A duplicate is skipped unless it
    has a lower log position, in which case it is the original and its deltas replace those already applied. Each
    micro-batch reads only the LSN blocks containing its records. Do not change `lsn_block` between runs.
    """
    block = array(floor_div(col("lsn"), lsn_block)).alias("block")
    applied_changes = applied_changes.filed_by(block)
    if row_counts.is_new():
        row_counts.upsert(
            counts.row_counts(baseline_df).withColumn(
                "contributions", col("row_count")
            ),
            "baseline",
        )

    def process_batch(batch: MicroBatch) -> None:
        with materialized(envelopes.deduplicate_changes(batch.rows)) as batch_df:
            deltas_df = _compute_net_deltas(
                batch_df, applied_changes.in_blocks(batch_df.select(block))
            )
            # Write the counts first: if the job fails between the two upserts, the retry skips them by label.
            row_counts.upsert(
                _compute_updated_totals(row_counts.read(), deltas_df),
                batch.label,
                col("contributions") == 0,
            )
            applied_changes.upsert(batch_df, batch.label)

    records_df = envelopes.change_records(envelopes.decode(log_df))
    changes_df = records_df.select(
        *_CHANGE_KEY, *POSITION_COLUMNS, counts.change_deltas().alias("deltas")
    )
    return run.each_batch(
        changes_df, process_batch, keeps=[row_counts, applied_changes]
    )


def _compute_net_deltas(batch_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    def signed_deltas(sign: int) -> Column:
        def apply_sign(delta: Column) -> Column:
            return delta.withField("row_count", sign * delta["row_count"]).withField(
                "contributions", lit(sign)
            )

        return transform("deltas", apply_sign)

    retractions_df = applied_df.select(
        *_CHANGE_KEY,
        struct(*POSITION_COLUMNS).alias("known_position"),
        signed_deltas(-1).alias("undo"),
    )
    is_original = col("known_position").isNull() | (
        struct(*POSITION_COLUMNS) < col("known_position")
    )
    originals_df = batch_df.join(retractions_df, list(_CHANGE_KEY), "left").filter(
        is_original
    )
    return originals_df.select(
        inline(concat(signed_deltas(1), coalesce("undo", array())))
    )


def _compute_updated_totals(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    combined_df = deltas_df.withColumn("touched", lit(True)).unionByName(
        totals_df.withColumn("touched", lit(False))
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("row_count", "contributions"))
    return (
        combined_df.groupBy(*DEVICE_COLUMNS)
        .agg(*sum_aggs, bool_or("touched").alias("touched"))
        .filter("touched")
    )

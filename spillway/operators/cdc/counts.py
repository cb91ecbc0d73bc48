"""Row counts per device type and operating system, computed from inserts, signed deltas or the latest row state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from spillway.functions.columns import sum_if
from spillway.functions.times import utc_date
from spillway.operators.cdc import envelopes, state
from spillway.schemas import DEVICE_COLUMNS, POSITION_COLUMNS, ROW_KEY
from spillway.scratch import materialize

_WRAPPED_OR_BARE_ENVELOPE = (
    f"struct<payload: struct<{envelopes.OP_AND_DEVICE}>, {envelopes.OP_AND_DEVICE}>"
)


def inserts(log: DataFrame, observe_as: str | None = None) -> DataFrame:
    """Return the `log_time` and device of each insert record, dropping all other records, including malformed ones.

    If `observe_as` is set, the query reports `records_read` and `records_kept` as metrics under that name.
    """
    records = envelopes.with_envelope(log, envelopes.DEVICE_ENVELOPE)
    is_insert = col("envelope.payload.op") == "c"
    if observe_as:
        metrics = count("*").alias("records_read"), count_if(is_insert).alias(
            "records_kept"
        )
        records = records.select("log_time", "envelope").observe(observe_as, *metrics)
    return records.filter(is_insert).select("log_time", "envelope.payload.after.*")


def insert_counts(log: DataFrame, observe_as: str | None = None) -> DataFrame:
    """Count insert records per device in a batch or stream. Redelivered inserts are not deduplicated."""
    return inserts(log, observe_as).groupBy(*DEVICE_COLUMNS).count()


def insert_counts_by_day(log: DataFrame) -> DataFrame:
    """Return the daily `new_count` and cumulative `count` for each device and day with inserts."""
    daily_groups = inserts(log).groupBy(
        utc_date("log_time").alias("log_date"), *DEVICE_COLUMNS
    )
    cumulative_window = Window.partitionBy(*DEVICE_COLUMNS).orderBy("log_date")
    return daily_groups.agg(count("*").alias("new_count")).withColumn(
        "count", F.sum("new_count").over(cumulative_window)
    )


def insert_counts_by_wrapping(log: DataFrame) -> DataFrame:
    """Count inserts per device for envelopes with and without the `payload` wrapper.

    The connector writes the wrapper only when it embeds schemas, and `insert_counts` misses unwrapped records.
    """
    is_wrapped = col("envelope.payload").isNotNull()
    bare_payload = struct("envelope.op", "envelope.after")
    records = envelopes.with_envelope(log, _WRAPPED_OR_BARE_ENVELOPE).select(
        is_wrapped.alias("wrapped"),
        coalesce("envelope.payload", bare_payload).alias("content"),
    )
    return (
        records.filter(col("content.op") == "c")
        .select("wrapped", "content.after.*")
        .groupBy(*DEVICE_COLUMNS)
        .agg(
            count_if("wrapped").alias("wrapped_count"),
            count_if(~col("wrapped")).alias("unwrapped_count"),
            count("*").alias("total_count"),
        )
    )


def device_delta(image: Column, amount: int, condition: Column | bool = True) -> Column:
    """Build a `row_count` delta struct for the image's device, or null unless the image exists and `condition` holds."""
    delta = struct(
        *(image[name].alias(name) for name in DEVICE_COLUMNS),
        lit(amount).alias("row_count"),
    )
    return when(image.isNotNull() & condition, delta)


def change_deltas() -> Column:
    """Return an array of a change's count deltas: -1 for the before image's device, +1 for the after image's.

    Snapshot reads produce no deltas because their rows are already counted.
    """
    decrement = device_delta(col("before"), -1, col("op").isin("u", "d"))
    increment = device_delta(col("after"), 1, col("op").isin("c", "u"))
    return array_compact(array(decrement, increment))


def row_counts(rows: DataFrame) -> DataFrame:
    """Return the `row_count` per device for a copy of the source table."""
    return rows.groupBy(*DEVICE_COLUMNS).agg(count("*").alias("row_count"))


def live_counts(live_rows: DataFrame) -> DataFrame:
    """Count rows, distinct visits and distinct users per device."""
    return live_rows.groupBy(*DEVICE_COLUMNS).agg(
        count("*").alias("row_count"),
        countDistinct("visit_id").alias("visit_count"),
        countDistinct("user_id").alias("user_count"),
    )


def daily_live_counts(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Count live rows per device at the end of each day with at least one commit.

    To avoid a cross join of rows and days, daily deltas are aggregated per device first. Only those
    totals are forward-filled over the days on which a device has no changes.
    """
    # A zero delta keeps a day in the calendar even if none of its changes has a net effect.
    zero_delta = struct(
        *(lit(None).alias(name) for name in DEVICE_COLUMNS), lit(0).alias("row_count")
    )
    decrement = device_delta(col("previous_state"), -1)
    increment = device_delta(col("state"), 1)
    deltas = state.day_end_states(baseline, changes, DEVICE_COLUMNS).select(
        "day",
        inline(array(coalesce(decrement, zero_delta), coalesce(increment, zero_delta))),
    )
    daily_deltas = materialize(
        deltas.groupBy("day", *DEVICE_COLUMNS).agg(F.sum("row_count").alias("moved"))
    )

    # One row per day, starting with the baseline's null day, so it is small enough to sort globally and broadcast.
    calendar = broadcast(
        daily_deltas.select(col("day").alias("as_of_date"))
        .distinct()
        .withColumn("day_no", row_number().over(Window.orderBy("as_of_date")))
        .withColumn("last_day_no", F.max("day_no").over(Window.partitionBy()))
    )
    device_window = Window.partitionBy(*DEVICE_COLUMNS).orderBy("day_no")
    count_intervals = daily_deltas.join(
        calendar, col("day").eqNullSafe(col("as_of_date"))
    ).select(
        *DEVICE_COLUMNS,
        F.sum("moved").over(device_window).alias("row_count"),
        sequence(
            "day_no", coalesce(lead("day_no").over(device_window) - 1, "last_day_no")
        ).alias("day_nos"),
    )
    return (
        count_intervals.filter(col("row_count") > 0)
        .withColumn("day_no", explode("day_nos"))
        .join(calendar, "day_no")
        .filter(col("as_of_date").isNotNull())
        .select("as_of_date", *DEVICE_COLUMNS, "row_count")
    )


def reconcile(baseline: DataFrame, log: DataFrame) -> DataFrame:
    """Compare insert, delta and live counts. `drift` is the delta count's error, caused by lost or corrupt records."""
    decoded = envelopes.decode(log).filter(col("kind").isin(*envelopes.OPS))
    decoded = materialize(
        decoded.select(
            *ROW_KEY,
            *POSITION_COLUMNS,
            "lsn",
            "op",
            "committed_at",
            "before",
            "after",
            "is_change",
        )
    )
    records = envelopes.change_records(decoded)
    counts_by_tag = {
        "baseline": row_counts(baseline),
        "insert": row_counts(decoded.filter(col("op") == "c").select("after.*")),
        "change": envelopes.deduplicate_changes(records).select(
            inline(change_deltas())
        ),
        "live": row_counts(state.live_rows(baseline, records)),
    }
    tagged_counts = reduce(
        DataFrame.unionByName,
        (df.withColumn("part", lit(tag)) for tag, df in counts_by_tag.items()),
    )
    tags_by_metric = {
        "baseline_count": ["baseline"],
        "insert_count": ["insert"],
        "delta_count": ["baseline", "change"],
        "live_count": ["live"],
    }
    return (
        tagged_counts.groupBy(*DEVICE_COLUMNS)
        .agg(
            *(
                sum_if(col("part").isin(tags), "row_count").alias(name)
                for name, tags in tags_by_metric.items()
            )
        )
        .filter(greatest(*map(F.abs, tags_by_metric)) > 0)
        .withColumn("drift", col("delta_count") - col("live_count"))
    )

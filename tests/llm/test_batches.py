from __future__ import annotations

import pyarrow as pa

from spillway.llm.batches import SLICE_BYTES, map_slices

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_worker_buffers_about_one_slice_at_a_time(spark):
    def measure_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"rows": [len(batch)], "held": [batch.get_total_buffer_size()]}
        )

    texts_df = (
        spark.newSession()
        .range(80, numPartitions=1)
        .selectExpr(f"repeat('a', {SLICE_BYTES // 16}) AS text")
    )
    slice_stats = map_slices(
        texts_df, measure_batch, "rows bigint, held bigint"
    ).collect()
    assert sum(stats.rows for stats in slice_stats) == 80
    assert max(stats.held for stats in slice_stats) < 2 * SLICE_BYTES


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONF, "1000")
    map_slices(session.sql("SELECT 'a' AS text"), lambda batch: batch, "text string")
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "1000"

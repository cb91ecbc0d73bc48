"""Exact maximum inner-product search by branch and bound over ball trees (Ram and Gray, 2012).

For a query `q`, scores within a ball are at most `dot(q, centre) + |q| * radius`, so a ball whose bound is below
the query's current k-th score is pruned. Candidates are hash-partitioned into shards with one tree each, and blocks
of queries search them in waves of increasing shard count. Each wave is seeded with the k-th scores from all earlier
waves, so it can prune immediately and returns only rows that can still enter the top k.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from spillway.functions.columns import as_column
from spillway.llm.batches import explode_indices, ship_library
from spillway.llm.corpus import checkpointed
from spillway.operators.skew import first_per_key, no_broadcast

_WAVE_GROWTH = 4
_NO_SCORE = np.iinfo(np.int64).min
_HIGHEST_SCORE = np.iinfo(np.int64).max

# Relative padding added to each radius, well above any floating-point error in a bound.
_ROUNDING_TOLERANCE = 1e-9

# Above this size, the hit buffer is trimmed to the top k per query. This only happens with very many ties.
_MAX_BUFFERED_HITS = 500_000

_NODE_DDL = "shard bigint, node bigint, centre array<double>, radius double, ids array<bigint>, points array<bigint>"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Null and non-finite components become null."""
    return transform(
        as_column(vector).cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(x * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return up to `k` top candidates per query as `(query_id, rank, vec_id, score)`, excluding self-matches.

    Both inputs are `(vec_id, vector array<bigint>)`; extra columns are ignored. Ties go to the smaller id.
    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the vector that sorts
    first. Shorter vectors are zero-padded, and scores are clipped to 64 bits. If either input is empty, so is the
    result. Each task holds about `shard_rows` candidates and `block_rows` queries.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and all sizes must be positive.")
    ship_library(queries.sparkSession)
    queries, candidates = checkpointed(
        _clean_vectors(queries).toDF("query_id", "vector")
    ), checkpointed(_clean_vectors(candidates))
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / size))
        for df, size in ((queries, block_rows), (candidates, shard_rows))
    )

    def build(shard: pa.Table) -> pa.Table:
        return build_tree(shard, leaf_rows)

    def search(block: pa.Table, tree: pa.Table) -> pa.Table:
        return search_tree(block, tree, k)

    sharded = candidates.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    trees = checkpointed(sharded.groupBy("shard").applyInArrow(build, _NODE_DDL))
    queries = queries.withColumn("block", pmod(xxhash64("query_id"), lit(num_blocks)))

    seeded_queries = queries.withColumn("kth_score", lit(None).cast("bigint"))
    top_k = None
    next_shard = 0
    while next_shard < num_shards:
        wave = range(next_shard, min(num_shards, max(1, next_shard * _WAVE_GROWTH)))
        query_groups = seeded_queries.withColumn("shard", _explode_range(wave)).groupBy(
            "shard", "block"
        )
        nodes = trees.filter(col("shard").between(wave[0], wave[-1])).withColumn(
            "block", _explode_range(range(num_blocks))
        )
        hits = query_groups.cogroup(nodes.groupBy("shard", "block")).applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )
        top_k = checkpointed(
            _rank_top_k(
                hits if top_k is None else hits.unionByName(top_k.drop("rank")), k
            )
        )
        kth_scores = top_k.filter(col("rank") == k).select(
            "query_id", col("score").alias("kth_score")
        )
        seeded_queries = queries.join(no_broadcast(kth_scores), "query_id", "left")
        next_shard = wave.stop
    return top_k


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.filter(
        isnotnull("vec_id") & forall("vector", lambda component: component.isNotNull())
    )
    return first_per_key(valid, ["vec_id"], ["vector"])


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]).cast("bigint"), lit(numbers[-1])))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `width` (default: the longest vector's length)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(vectors), lengths.max() if width is None else width), values.dtype
    )
    rows, columns = explode_indices(lengths)
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    """Build a ball tree with one row per node.

    Node `n` is split evenly into `2n` and `2n + 1` along the line through two distant pivot points.
    """
    ids = shard["vec_id"].to_numpy()
    points = _to_matrix(shard["vector"])
    nodes, pending = [], [(1, np.arange(len(ids)))]
    while pending:
        node, rows = pending.pop()
        node_points = points[rows].astype(float)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) > leaf_rows:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            pending += enumerate(
                np.array_split(rows[np.argsort(node_points @ (pivot_b - pivot_a))], 2),
                2 * node,
            )
            rows = rows[:0]
        nodes.append((node, centre, radius, ids[rows], points[rows].ravel()))
    columns = dict(
        zip(("node", "centre", "radius", "ids", "points"), map(list, zip(*nodes)))
    )
    return pa.table({"shard": pa.repeat(shard["shard"][0], len(nodes)), **columns})


def search_tree(block: pa.Table, tree: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` hits scoring at least its `kth_score`, visiting the highest-bound node first."""
    hits = [np.empty((3, 0), np.int64)]
    query_ids = block["query_id"].to_numpy()
    if len(block) and len(tree):
        node_to_row = {node: row for row, node in enumerate(tree["node"].to_pylist())}
        centres = _to_matrix(tree["centre"])
        radii = tree["radius"].to_numpy()
        queries = _to_matrix(block["vector"], centres.shape[1])
        norms = np.linalg.norm(queries, axis=1)
        # Each row holds a query's running top k scores, lowest first, initialized to the global k-th score.
        top_scores = np.repeat(
            block["kth_score"].fill_null(_NO_SCORE).to_numpy()[:, None], k, axis=1
        )

        frontier = [
            (-math.inf, 1, np.arange(len(block)), np.full(len(block), math.inf))
        ]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_scores[active, 0]]
            if not len(active):
                continue
            if 2 * node in node_to_row:
                for child in (2 * node, 2 * node + 1):
                    bounds = (
                        queries[active] @ centres[node_to_row[child]]
                        + norms[active] * radii[node_to_row[child]]
                    )
                    heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
                continue
            ids, points = (
                tree[name][node_to_row[node]].values.to_numpy()
                for name in ("ids", "points")
            )
            scores = exact_scores(
                queries[active], points.reshape(len(ids), centres.shape[1])
            )
            scores[query_ids[active, None] == ids] = _NO_SCORE
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(
                scores >= np.maximum(top_scores[active, :1], _NO_SCORE + 1)
            )
            hits.append(
                np.stack([query_ids[active[rows]], ids[columns], scores[rows, columns]])
            )
            if sum(batch.shape[1] for batch in hits[1:]) > _MAX_BUFFERED_HITS:
                hits = [_top_k_hits(hits, k)]
    return pa.table(list(_top_k_hits(hits, k)), ["query_id", "vec_id", "score"])


def exact_scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute integer inner products using the fastest dtype that is exact at this magnitude."""
    bound = (
        math.prod(
            np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, points)
        )
        * points.shape[1]
    )
    if bound < 2**53:
        return (queries.astype(float) @ points.astype(float).T).astype(np.int64)
    if bound < 2**62:
        return queries @ points.T
    return (
        (queries.astype(object) @ points.astype(object).T)
        .clip(_NO_SCORE + 1, _HIGHEST_SCORE)
        .astype(np.int64)
    )


def _top_k_hits(hit_batches: list[np.ndarray], k: int) -> np.ndarray:
    hits = np.hstack(hit_batches)
    query_ids, ids, scores = hits
    hits = hits[:, np.lexsort((ids, -scores, query_ids))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]

from __future__ import annotations

import math
import operator
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from spillway.llm import vector_search
from spillway.llm.queries import duckdb_sql, nearest_vectors
from spillway.llm.vector_search import exact_scores, top_inner_products
from tests.compare import assert_tables_equal
from tests.llm.texts import run_sql

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = (
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.randint(-4, 4) for _ in range(4)] for vec_id in range(-30, 400)
    }
    vectors |= dict.fromkeys(range(400, 600), [4, 4, 0, -1])
    vectors |= {
        700: [0, 0, 0, 0],
        705: [],
        710: [3],
        715: [1, 1, 1, 1, 9],
        720: [2**30 + 1] * 4,
        725: [2**29 + 1] * 4,
    }
    ignored_rows = [
        (None, [9, 9, 9, 9]),
        (800, None),
        (805, [9, None, 9, 9]),
        (400, [4, 4, 0, -1]),
        (700, [5, 5, 5, 5]),
    ]
    vectors_df = spark.createDataFrame(
        [*vectors.items(), *ignored_rows], SCHEMA
    ).selectExpr("*", "'x' AS shard", "'x' AS score")

    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        7,
        shard_rows=100,
        block_rows=50,
        leaf_rows=4,
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0}
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, vectors, 7
    )


def test_bounds_and_kth_score_threshold_prune_most_leaves(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    shard = pa.table(
        {"shard": [0] * 4096, "vec_id": range(4096), "vector": list(points)}
    )
    tree = vector_search.build_tree(shard, leaf_rows=16)
    scored_leaf_sizes = []

    def exact_scores_spy(queries: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        scored_leaf_sizes.append(len(leaf))
        return exact_scores(queries, leaf)

    def search(kth_score: int | None) -> tuple[list[int], int]:
        scored_leaf_sizes.clear()
        query_block = pa.table(
            {
                "query_id": [-1],
                "vector": [[3, -1, 2]],
                "kth_score": pa.array([kth_score], pa.int64()),
            }
        )
        return vector_search.search_tree(query_block, tree, 10)[
            "score"
        ].to_pylist(), sum(scored_leaf_sizes)

    monkeypatch.setattr(vector_search, "exact_scores", exact_scores_spy)
    ranked_scores = sorted(points @ [3, -1, 2], reverse=True)
    (baseline_scores, baseline_cost), (threshold_scores, threshold_cost) = search(
        None
    ), search(ranked_scores[1])
    assert (baseline_scores, threshold_scores) == (
        ranked_scores[:10],
        ranked_scores[:2],
    )
    assert threshold_cost < baseline_cost < 4096 / 8


def test_scores_are_clipped_on_int64_overflow():
    large_vectors = np.array([[2**62, 1], [-(2**62), 0], [1, 1]])
    assert exact_scores(large_vectors[:1], large_vectors).tolist() == [
        [2**63 - 1, 1 - 2**63, 2**62 + 1]
    ]


def test_empty_candidates_return_no_rows(spark):
    queries_df = spark.createDataFrame([(0, [1])], SCHEMA)
    assert top_inner_products(queries_df, queries_df.limit(0), 3).collect() == []


def test_floors_components_and_excludes_invalid_vectors(spark, tmp_path):
    vectors = {
        0: [1, 1],
        1: [0.02, -0.001],
        2: [math.nan, 1],
        3: [1, -math.inf],
        4: [None, 1],
        5: [0.5, 0],
        20: None,
    }
    table = pa.table(
        {
            "vec_id": list(vectors),
            "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert sorted(map(tuple, nearest_vectors(spark, tmp_path).collect())) == [
        (0, 1, 5, 2048),
        (0, 2, 1, 0),
    ]


def test_nearest_vectors_match_duckdb_on_sample_data(spark, sample_dir):
    assert_tables_equal(
        nearest_vectors(spark, sample_dir),
        run_sql(sample_dir, "embeddings", duckdb_sql(nearest_vectors)),
    )

"""Check that skew-handling operators match naive implementations and distribute rows across partitions."""

from __future__ import annotations

from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from spillway.operators import ordered
from spillway.operators.graphs import connected_components, find_roots
from spillway.operators.skew import MAX_ROWS_PER_TASK_CONF, salted_join
from tests.builders import collect_sorted


@pytest.fixture
def wide(spark):
    """Return a session with 16 fixed shuffle partitions and auto-broadcast disabled, to simulate a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_ROWS_PER_TASK_CONF, "40")
    return session


@pytest.fixture
def skewed() -> list[tuple]:
    """Return `(key, place, value)` rows where about a third share a hot key and another third have a null key."""
    rng = Random(2)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(50)}"]) for _ in range(1_500)]
    return [
        (key, position, rng.choice([None] * 30 + [rng.randrange(999)]))
        for position, key in enumerate(keys)
    ]


def _get_max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_python_reference(wide, skewed, keys):
    value_col = col("value")
    result = ordered.with_window_measures(
        wide.createDataFrame(skewed, "key string, place int, value int"),
        keys,
        ["place"],
        previous=ordered.previous_row("place"),
        following=ordered.next_row("place"),
        latest=ordered.last_non_null_before(value_col),
        highest=ordered.max_before(value_col),
        earlier=ordered.count_before(),
        filled=ordered.count_all(value_col.isNotNull()),
    )

    def get_group_key(row: tuple) -> str:
        return repr(row[0]) if keys else ""

    expected = []
    for _, group in groupby(sorted(skewed, key=get_group_key), get_group_key):
        _, positions, values = zip(*group)
        padded_positions = [None, *positions, None]
        non_null_count = len(values) - values.count(None)
        non_null_prefixes = accumulate(
            values, lambda acc, x: acc if x is None else [*acc, x], initial=[]
        )
        for i, (position, prefix) in enumerate(zip(positions, non_null_prefixes)):
            latest, highest = (prefix[-1], max(prefix)) if prefix else (None, None)
            expected.append(
                (
                    position,
                    padded_positions[i],
                    padded_positions[i + 2],
                    latest,
                    highest,
                    i,
                    non_null_count,
                )
            )

    columns = (
        "place",
        "previous.place",
        "following.place",
        "latest",
        "highest",
        "earlier",
        "filled",
    )
    assert collect_sorted(result, *columns) == sorted(expected, key=repr)
    assert _get_max_partition_fraction(result) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(wide, skewed, how):
    skewed_df = wide.createDataFrame(skewed, "key string, place int, value int")
    lookup_rows = [
        (key, key.upper()) for key in ["hot", "unused", *(f"k{i}" for i in range(40))]
    ]
    lookup_df = wide.createDataFrame(lookup_rows, "key string, name string")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    assert _get_max_partition_fraction(joined_df) < 0.2


def test_find_roots_resolves_long_chain(spark):
    nodes = Random(3).sample(range(10_000), 70)
    edges_df = spark.createDataFrame(
        list(pairwise(nodes)), "parent bigint, node bigint"
    )
    expected = [(node, nodes[0], depth) for depth, node in enumerate(nodes) if depth]
    assert collect_sorted(find_roots(edges_df)) == sorted(expected, key=repr)


def test_connected_components_match_python_reference(spark):
    rng = Random(4)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    edges += [(999, leaf) for leaf in range(300, 340)] + list(
        pairwise(rng.sample(range(400, 460), 60))
    )
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]

    result = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted(result) == sorted(expected, key=repr)

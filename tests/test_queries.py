"""Check that every catalog query with a SQL equivalent matches its DuckDB reference result."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from spillway.plans.catalog import Query, all_queries, get_duckdb_sql
from spillway.plans.consumers.resets import consumer_reset_rebuild
from spillway.schemas import TABLE_SCHEMAS
from tests.builders import tasks_of, write_tables
from tests.compare import assert_tables_equal, run_sql

ALL_QUERY_CASES = [
    pytest.param(query, id=name) for name, query in all_queries().items()
]
DUCKDB_QUERY_CASES = [case for case in ALL_QUERY_CASES if get_duckdb_sql(*case.values)]


@pytest.fixture(scope="class")
def results(request, spark, data_dir) -> Iterator[dict[Query, Future]]:
    """Yield a future per selected query in the class. They run concurrently as planning dominates on small tables."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


class TestOddRowsAndHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, messy_dir) -> Iterator[str]:
        with tasks_of(spark, 8):
            yield messy_dir

    @pytest.mark.parametrize("query", DUCKDB_QUERY_CASES)
    def test_matches_reference_sql(self, results, data_dir, query):
        expected = run_sql(data_dir, get_duckdb_sql(query))
        assert expected.num_rows > 0
        assert_tables_equal(results[query].result(), expected)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root) -> str:
        return f"{data_root}/sf0.001"

    @pytest.mark.parametrize("query", DUCKDB_QUERY_CASES)
    def test_matches_reference_sql(self, results, data_dir, query):
        assert_tables_equal(
            results[query].result(), run_sql(data_dir, get_duckdb_sql(query))
        )


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory) -> str:
        return write_tables(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
        )

    @pytest.mark.parametrize("query", ALL_QUERY_CASES)
    def test_returns_no_rows(self, results, query):
        result = results[query].result()
        if query is consumer_reset_rebuild:
            # This query returns one row per run, not per input row.
            assert result.to_pandas().iloc[:, 2:].values.tolist() == [[0, 0, 0]] * 6
        else:
            assert result.num_rows == 0

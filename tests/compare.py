"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spillway.plans.catalog import all_queries, get_duckdb_sql, with_shared_definitions
from spillway.schemas import TABLE_SCHEMAS

# For elements not posted as strings, the serialized JSON may differ in whitespace, key order and escaping.
_JSON_TEXT_COLUMNS = {"payload", "msg_value"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def select(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` with the library's shared SQL definitions in scope."""
    return run_sql(data_dir, with_shared_definitions(sql))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the DuckDB reference SQL for a catalog query."""
    return run_sql(data_dir, get_duckdb_sql(all_queries()[query_name]))


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert table.column_names == expected.column_names
    assert list(map(_type_name, table.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    actual_rows = _row_multiset(table)
    expected_rows = _row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*(_normalize_values(name, table[name]) for name in table.column_names))
    )


def _normalize_values(name: str, column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        normalize = "{:.9f}".format
    elif pa.types.is_list(column.type):
        normalize = tuple
    elif pa.types.is_string(column.type) and name in _JSON_TEXT_COLUMNS:
        normalize = _canonical_json
    else:
        return column.to_pylist()
    return [None if value is None else normalize(value) for value in column.to_pylist()]


def _canonical_json(text: str) -> str:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text

"""Discover the predefined queries and load their DuckDB SQL equivalents."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from spillway.plans.cdc import audits, counts
from spillway.plans.cdc import tables as cdc_tables
from spillway.plans.clicks import health
from spillway.plans.clicks import tables as click_tables
from spillway.plans.consumers import resets
from spillway.plans.ingest import deliveries, failures, gateway
from spillway.plans.replay import backlog

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    gateway,
    failures,
    deliveries,
    backlog,
    click_tables,
    health,
    counts,
    cdc_tables,
    audits,
    resets,
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_definitions(select_sql: str) -> str:
    """Wrap `select_sql` in a DuckDB statement that includes the shared definitions from `terms.sql`."""
    return f"{read_sql('terms.sql')}\nSELECT * FROM (\n{select_sql}\n)"


def read_sql(path: str) -> str | None:
    """Read a SQL file relative to this package, or return None if it does not exist."""
    file = resources.files(__package__).joinpath(path)
    return file.read_text(encoding="utf-8") if file.is_file() else None


def get_duckdb_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query with default parameters, or None if there is no exact equivalent."""
    subpackage = query.__module__.split(".")[-2]
    select_sql = read_sql(f"{subpackage}/{query.__name__}.sql")
    return select_sql and with_shared_definitions(select_sql)

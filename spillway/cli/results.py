"""Commands that show results, export them as plain Parquet, or reset them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from spillway.cli.options import CONSUMERS, Job, command, parse_key_values
from spillway.plans.catalog import Query, all_queries
from spillway.streaming.runs import StreamRun

_PARAMETER_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
}


def list_queries() -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command("name", "data_dir", "parameters", "to", "rows")
def query(job: Job) -> None:
    """Run a built-in query against a directory of input tables."""
    query_fn = all_queries()[job.options.name]
    _write_or_show(
        job,
        lambda: query_fn(
            job.spark,
            job.options.data_dir,
            **_parse_parameters(query_fn, parse_key_values(job.options.parameters)),
        ),
    )


@command("output", "table", "to", "rows")
def export(job: Job) -> None:
    """Export the current contents of a table maintained by a streaming job."""
    _write_or_show(job, job.kept(job.options.table).read)


@command("consumer", "checkpoint", "output")
def reset_consumer(job: Job) -> None:
    """Reset a stopped consumer so its next run rebuilds its tables from the earliest offset."""
    StreamRun(job.options.checkpoint).reset(
        job.spark, *map(job.kept, CONSUMERS[job.options.consumer])
    )


def _write_or_show(job: Job, get_result: Callable[[], DataFrame]) -> None:
    output_dir = job.options.to
    num_rows = job.options.rows
    if bool(output_dir) == bool(num_rows):
        raise SystemExit(
            "Give either --to FOLDER for the whole result or --rows N to see some of it"
        )
    if output_dir:
        get_result().write.parquet(output_dir)
    else:
        get_result().show(num_rows, truncate=False)


def _parse_parameters(run: Query, raw_params: dict[str, str]) -> dict[str, object]:
    """Parse each query parameter using the type of its default value."""
    defaults = {
        name: p.default
        for name, p in inspect.signature(run).parameters.items()
        if p.default is not p.empty
    }
    if unknown := raw_params.keys() - defaults.keys():
        raise SystemExit(
            f"Unknown parameters {sorted(unknown)}; {run.__name__} takes {sorted(defaults)}"
        )
    return {
        name: _PARAMETER_PARSERS[type(defaults[name])](value)
        for name, value in raw_params.items()
    }

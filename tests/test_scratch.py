from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from spillway.scratch import materialize, run_steps


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_run_steps_deletes_intermediate_files_and_keeps_input_and_result(spark):
    source_df = materialize(spark.range(4))
    step_input_files = []
    intermediate_files = []

    def double_ids(df: DataFrame) -> DataFrame:
        assert not any(file.exists() for file in intermediate_files)
        doubled_df = materialize(df.selectExpr("2 * id AS id"))
        step_input_files.append(get_input_files(df))
        intermediate_files.extend(get_input_files(doubled_df))
        return doubled_df

    result = run_steps(
        source_df, [double_ids, double_ids, lambda df: df.filter("id > 0")]
    )
    assert sorted(row.id for row in result.collect()) == [4, 8, 12]
    assert all(file.exists() for file in step_input_files[0])
    assert (
        step_input_files[1]
        and intermediate_files
        and not any(file.exists() for file in step_input_files[1] + intermediate_files)
    )
    assert (
        get_input_files(materialize(result))[0].parents[1]
        == step_input_files[0][0].parents[1]
    )


def test_run_steps_supports_nested_calls(spark):
    def add_one(df: DataFrame) -> DataFrame:
        return materialize(df.selectExpr("id + 1 AS id"))

    result = run_steps(
        spark.range(1), [add_one, lambda df: run_steps(df, [add_one, add_one]), add_one]
    )
    assert result.first().id == 4

"""Regression tests for physical plan properties that matter at scale and that a small change could silently break."""

from __future__ import annotations

import re

import pytest

from spillway.operators.cdc import counts, envelopes, state
from spillway.plans.catalog import all_queries
from spillway.plans.workspace import Workspace
from tests.builders import write_table


@pytest.fixture(scope="module")
def folders(messy, tmp_path_factory) -> str:
    """Write each table as a Parquet directory, the usual layout for large tables, and return the root path."""
    root = tmp_path_factory.mktemp("folders")
    for name, rows in messy.items():
        write_table(root / f"{name}.parquet" / "part-0.parquet", name, rows)
    return str(root)


@pytest.fixture
def plan_of(spark, folders, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name: str, data_dir: str = folders) -> str:
        all_queries()[name](session, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_insert_counts_read_one_column_and_shuffle_only_partial_counts(plan_of):
    plan = plan_of("cdc_insert_counts")
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange .*\n.*partial_count", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "cdc_insert_counts",
        "cdc_update_diff",
        "cdc_state_as_of",
        "click_lateness_profile",
    ],
)
def test_records_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count('"closed":true') == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["batch_normalize", "cdc_update_diff", "click_lateness_profile"]
)
def test_duplicates_are_dropped_before_shuffle(plan_of, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(name))


def test_settlement_shuffles_each_table_once(plan_of):
    plan = plan_of("message_settlement")
    assert plan.count("Exchange") == 2
    assert "PushedFilters: [IsNull(error_text)" in plan


def test_net_changes_use_two_shuffles_with_map_side_reduction(spark, folders, capsys):
    workspace = Workspace(spark, folders)
    changes = envelopes.read_changes(workspace.read("visit_change_log"))
    state.daily_net_changes(workspace.read("visit_baseline"), changes).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert re.search(r"Exchange .*\n.*partial_max", plan) and re.search(
        r"Exchange .*\n.*GroupLimit .*Partial", plan
    )


def test_daily_counts_prune_user_and_page_columns_before_shuffle(
    spark, folders, capsys, monkeypatch
):
    monkeypatch.setattr(counts, "materialize", lambda df: df)
    all_queries()["cdc_daily_live_counts"](spark, folders).explain("formatted")
    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "device_os" in shuffled_columns and not re.search(
        "after#|user_id|visited_page", shuffled_columns
    )


@pytest.mark.parametrize("name", ["cdc_insert_counts", "batch_normalize"])
def test_file_and_directory_inputs_produce_same_plan(plan_of, messy_dir, name):
    dir_operators, file_operators = (
        re.findall(r"- (\w+)", plan)
        for plan in (plan_of(name), plan_of(name, messy_dir))
    )
    assert "Exchange" in file_operators and dir_operators == file_operators

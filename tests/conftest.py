from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from spillway.plans.catalog import all_queries
from spillway.session import build_session
from tests.builders import tasks_of, write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Checksum files would double the number of small files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    with build_session("spillway-tests", "local[4,2]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    with tasks_of(spark, 8):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture
def answer(spark, tmp_path_factory) -> Callable[..., list[tuple]]:
    """Return a helper that runs a catalog query on the given rows, selects space-separated `columns` and sorts."""

    def run_query(
        query: str, columns: str, parameters: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path_factory.mktemp("worked"), **tables)
        result_df = all_queries()[query](spark, data_dir, **parameters or {}).select(
            *columns.split()
        )
        return sorted(zip(*result_df.toArrow().to_pydict().values()))

    return run_query

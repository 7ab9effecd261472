"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from casemart.operators.joins import BROADCAST_BYTES_SETTING
from casemart.session import build_session
from casemart.sources.keyed_table import KeyedTable
from tests.awkward import make_edge_case_tables, make_null_tables
from tests.tables import write_input_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
    }
    session = build_session("casemart-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A realistic issue tracker dataset with about 2,000 issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """A small edge-case dataset with nulls, duplicates, ties and unusual strings."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def blank_dir(spark, tmp_path_factory) -> str:
    """A small dataset in which every nullable column is null."""
    return write_input_tables(tmp_path_factory.mktemp("blank"), **make_null_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_strategy(request, configure) -> None:
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        configure(
            {
                BROADCAST_BYTES_SETTING: "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )


@pytest.fixture
def stop_at_upsert(monkeypatch) -> Callable[..., None]:
    """Make a job fail once, just before or just after its nth upsert into the named table."""

    def inject_failure(table_name: str, nth: int = 1, *, after: bool = False) -> None:
        original_upsert, calls = KeyedTable.upsert, []

        def failing_upsert(table: KeyedTable, *args, **kwargs) -> int:
            if table.folder.endswith(f"/{table_name}"):
                calls.append(table)
                if len(calls) == nth:
                    if after:
                        original_upsert(table, *args, **kwargs)
                    raise InterruptedError("stopped by the test")
            return original_upsert(table, *args, **kwargs)

        monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)

    return inject_failure

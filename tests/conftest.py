"""Shared pytest fixtures for the Spark session, data snapshots and warehouses."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feiralake import Warehouse, build_session
from feiralake.sources.ledger import Ledger
from tests.snapshots import write_edge_case_snapshot, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Allow two attempts per task to mirror task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def marketplace() -> str:
    """Return the path to a small marketplace snapshot with enough data to train models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshot sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case snapshot with nulls, ties, duplicates, hot keys and unusual text."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["marketplace", "awkward"])
def snapshot(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=[None, "spark_catalog"], ids=["folders", "catalog"])
def any_warehouse(
    spark: SparkSession, tmp_path: Path, request: pytest.FixtureRequest
) -> Iterator[Warehouse]:
    """Yield an empty warehouse, parametrized over path-based and catalog-backed storage."""
    yield Warehouse(spark, str(tmp_path / "warehouse"), catalog=request.param)
    if request.param:
        for database in spark.catalog.listDatabases("*_prd|*_dev"):
            spark.sql(f"DROP DATABASE {database.name} CASCADE")


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def interrupted(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that crashes a job between its data write and ledger commit."""

    def raise_crash(*_: object, **__: object) -> None:
        raise SimulatedCrash

    @contextmanager
    def crash_before_commit() -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Ledger, "finish", raise_crash)
            yield

    return crash_before_commit

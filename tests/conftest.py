"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from kerbwatch.session import build_session
from kerbwatch.sources.dataset import Dataset
from kerbwatch.warehouse.catalog import Warehouse
from tests import odd_rows

MAX_CONCURRENT_CASES = 6
MAX_TASK_ATTEMPTS = 2


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        help="check the ready-made queries on this dataset instead of the usual ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        f"local[*,{MAX_TASK_ATTEMPTS}]",
        {
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving time to check that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(request, data_root, tmp_path_factory) -> str:
    """Path to a copy of the smallest dataset, with edge-case rows added to every table."""
    dataset_override = request.config.getoption("--dataset")
    return dataset_override or odd_rows.copy_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def typical_dir(request, data_root) -> str:
    """Path to a dataset with enough representative readings to measure model accuracy."""
    return request.config.getoption("--dataset") or str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def side_by_side(request) -> Callable:
    """Provide a runner that checks all selected values of a test parameter concurrently, with one future per value.

    Spark jobs on small data spend most of their time waiting, so this speeds up long case lists severalfold.
    """

    def run_concurrently(param_name: str, check: Callable) -> dict[object, Future]:
        module_tests = [
            item for item in request.session.items if item.module is request.module
        ]
        values = [
            item.callspec.params[param_name]
            for item in module_tests
            if param_name in item.fixturenames
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            return {value: pool.submit(check, value) for value in values}

    return run_concurrently


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

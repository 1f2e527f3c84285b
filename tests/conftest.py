"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from comanda.operators import joins
from comanda.operators.ordering import SMALL_INPUT_SETTING
from comanda.session import build_session, overridden
from tests.support.datasets import Dataset, write_dataset
from tests.support.odd_rows import generate_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data",
        help="what to check the jobs on, joined by commas: seed-N for generated odd rows, "
        "empty for tables without rows, or a folder under TEST_DATA_DIR",
    )


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "also_on_samples: use the sample tables even without --data"
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        samples_marker = metafunc.definition.get_closest_marker("also_on_samples")
        dataset_names = metafunc.config.getoption("--data") or (
            "seed-1,sf0.01" if samples_marker else "seed-1"
        )
        metafunc.parametrize("data", dataset_names.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create the shared Spark session.

    Results must not depend on the time zone, so use one with a large UTC offset and DST.
    """
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("comanda tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory):
    """Return a function that resolves a ``--data`` name to its dataset."""
    cache: dict[str, Dataset] = {}

    def get_dataset(name: str) -> Dataset:
        if name != "empty" and not name.startswith("seed-"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
                )
            return Dataset(str(Path(os.environ["TEST_DATA_DIR"]) / name))
        if name not in cache:
            tables = (
                {}
                if name == "empty"
                else generate_edge_case_tables(int(name.removeprefix("seed-")))
            )
            cache[name] = write_dataset(tmp_path_factory.mktemp(name), **tables)
        return cache[name]

    return get_dataset


@pytest.fixture
def always_sliced(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force skew handling (slicing and salting hot keys) regardless of input size."""
    monkeypatch.setattr(joins, "SAMPLE_EVERY", 4)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 30)
    with overridden(spark, {SMALL_INPUT_SETTING: "0"}):
        yield


@pytest.fixture
def data(request: pytest.FixtureRequest, datasets) -> Dataset:
    """Return each dataset selected by ``--data``, forcing skew handling for ``seed-N`` datasets."""
    if request.param.startswith("seed-"):
        request.getfixturevalue("always_sliced")
    return datasets(request.param)


@pytest.fixture
def odd(datasets) -> Dataset:
    """Return a generated dataset of edge-case rows."""
    return datasets("seed-1")


@pytest.fixture
def out(tmp_path: Path) -> Path:
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"

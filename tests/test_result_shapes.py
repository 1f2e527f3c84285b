"""Tests that every job preserves the output schema and unique key its consumers rely on."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from contextlib import nullcontext
from inspect import signature
from pathlib import Path
from threading import Lock

import pytest

from comanda.cli import discover_jobs
from tests.support.compare import select_columns, rows_of

EXPECTED_SCHEMAS = ConfigParser()
EXPECTED_SCHEMAS.read(Path(__file__).with_name("result_shapes.ini"))


@pytest.fixture(scope="module")
def results(spark, datasets):
    """Return a future of ``(dtypes, rows)`` for each job, keyed by job name.

    Jobs run concurrently because no single job saturates the machine.
    """
    data_dir = datasets("seed-1").path
    catalog_lock = Lock()

    def run_job(job) -> tuple:
        with catalog_lock if "database" in signature(job).parameters else nullcontext():
            result = job(spark, data_dir)
            return result.dtypes, rows_of(result)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, job)
            for name, job in reversed(discover_jobs().items())
        }


@pytest.mark.parametrize("job", discover_jobs())
def test_output_schema_and_key_uniqueness(results, job):
    (dtypes, rows), expected_schema = results[job].result(), EXPECTED_SCHEMAS[job]
    assert ", ".join(map(" ".join, dtypes)) == " ".join(
        expected_schema["columns"].split()
    )
    if "key" in expected_schema:
        keys = select_columns(rows, *expected_schema["key"].split(", "))
        assert len(keys) == len(set(keys))

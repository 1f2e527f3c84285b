"""Binding an output folder to one run, so that resuming can never return another run's results.

A job keeps the steps that it finds complete in its output folder. That is right only if they came
from the same job, parameters and input files, so the folder records a digest of those.
"""

from __future__ import annotations

import functools
import hashlib
import inspect
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from comanda.sources.folders import Folder
from comanda.sources.tables import Table


class UsedFolderError(FileExistsError):
    """The output folder holds the results of a different run."""


def claim(folder: Folder, job: str, parameters: Mapping, inputs: Iterable[str]) -> None:
    """Mark ``folder`` as this run's, or raise if it is another's. ``inputs`` are paths."""
    values = {
        name: tuple(v) if isinstance(v, list) else v for name, v in parameters.items()
    }
    identity = job, sorted(values.items()), _hash_file_metadata(folder.spark, inputs)
    digest = hashlib.sha256(repr(identity).encode()).hexdigest()[:32]
    if set((folder / "_run").children()) - {digest}:
        raise UsedFolderError(
            f"{folder.path} belongs to another job, or to a run of {job} with other parameters or "
            "input files. Choose a new output folder."
        )
    (folder / "_run" / digest).create()


def resumable[Job: Callable](*tables: Table) -> Callable[[Job], Job]:
    """Have a job that reads ``tables`` from ``data_dir`` claim its ``out`` folder, if given one."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def claiming(*args, **kwargs):
            call = inspect.signature(job).bind(*args, **kwargs)
            call.apply_defaults()
            spark, data_dir, out = map(call.arguments.pop, ("spark", "data_dir", "out"))
            if out:
                inputs = [table.path(data_dir) for table in tables]
                claim(Folder(spark, str(out)), job.__name__, call.arguments, inputs)
            return job(*args, **kwargs)

        return claiming

    return decorate


def _hash_file_metadata(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """A hash of the names, sizes and modification times of the files under ``paths``."""
    present = [path for path in paths if Folder(spark, path).exists()]
    files = spark.read.load(present, format="binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]

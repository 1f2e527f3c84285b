"""Output folders that are published atomically and never overwritten.

Output is written to a hidden staging folder next to its destination and then renamed. Any folder
that exists is therefore complete, so a job rerun with the same output folder skips its completed
steps. This module never deletes files. The file system must support atomic directory renames, as
HDFS, POSIX mounts and hierarchical object stores do.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comanda.session import shared_folder, run_concurrently
from comanda.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the folder exists, meaning it has been published."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        _, path = self._hadoop()
        return path.toString()

    def children(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        file_system, path = self._hadoop()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = [entry.getPath().getName() for entry in entries]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a staging path and rename it to this folder, unless this exists."""
        file_system, path = self._hadoop()
        if file_system.exists(path):
            log.info("Keeping %s, which is already complete", self.path)
            return
        staging = (
            Folder(self.spark, path.getParent().toString())
            / f"_staging-{uuid.uuid4().hex}"
        )
        write_fn(staging.path)
        if not file_system.rename(staging._hadoop()[1], path):
            raise OSError(f"Could not move {staging.path} to {self.path}")

    def read(self, template_df: DataFrame) -> DataFrame:
        """Read the folder's Parquet files using the schema of ``template_df``."""
        return (
            self.spark.read.schema(template_df.schema)
            .parquet(self.path)
            .select(*template_df.columns)
        )

    def save(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and read back the folder's contents."""
        self.publish(df.write.parquet)
        return self.read(df)

    def save_together(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple outputs as subfolders in a single atomic step."""

        def write_outputs(path: str) -> None:
            write_actions = [
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in outputs.items()
            ]
            run_concurrently(self.spark, write_actions)

        self.publish(write_outputs)
        return {name: (self / name).read(df) for name, df in outputs.items()}

    def save_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Publish a new version of a stored table using the data folder layout."""
        return Folder(self.spark, table.path(self.path)).save(
            df.select(*table.schema.names)
        )

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(path)


def resolve_output_folder(
    spark: SparkSession, out: str | None, job_name: str
) -> Folder:
    """Return the folder ``out`` if given, otherwise a unique run folder in the shared folder."""
    if out:
        return Folder(spark, str(out))
    folder = Folder(spark, shared_folder(spark)) / f"{job_name}-{uuid.uuid4().hex[:12]}"
    log.info("Writing to %s", folder.path)
    return folder

"""Spark session helpers and shared storage for data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings only improve performance on large inputs; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **STATE_STORE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "comanda",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="comanda-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, for reuse or to truncate a growing lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream plans get accurate size statistics.

    Unlike Parquet, a checkpoint retains its estimated size. Each join multiplies the estimates, so
    in a loop they grow until computing them takes longer than running the query.
    """
    return _stored(rows, _new_scratch_path(rows.sparkSession))


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks for the duration of the ``with`` block.

    The cache is populated eagerly, since concurrent actions would each compute missing partitions.
    """
    try:
        rows.persist(StorageLevel.DISK_ONLY).select().write.save(
            format="noop", mode="append"
        )
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize_as_table`` whose tables are scoped to the ``with`` block.

    The tables are written to a new scratch folder, and only that folder is deleted on exit.
    """
    scratch_dir = _new_scratch_path(spark)
    try:
        yield lambda rows: _stored(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        _delete_folder(spark, scratch_dir)


@contextmanager
def shuffled_once(rows: DataFrame, partitions: int, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` repartitioned by ``key``, so later operations on that key avoid a shuffle.

    The rows are written to a new checkpoint, and only that checkpoint is deleted on exit.
    """
    spark = rows.sparkSession
    # Checkpointing an adaptive plan does not preserve its output partitioning.
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitioned_df = materialize(rows.repartition(partitions, key))
    checkpoint_path = partitioned_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        yield partitioned_df
    finally:
        _delete_folder(spark, checkpoint_path)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{shared_folder(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings within the ``with`` block and restore the originals on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

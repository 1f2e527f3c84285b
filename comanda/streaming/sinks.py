"""Append-only sinks for the order lifecycle stream.

Each micro-batch is written to a folder named after its batch id, so retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from comanda.sources.folders import Folder
from comanda.transforms import lifecycle

_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class _Sink:
    def __init__(self, folder: Folder):
        folder.create()
        self.folder = folder
        self._no_changes = folder.spark.createDataFrame([], lifecycle.CHANGE_SCHEMA)


class ChangeLog(_Sink):
    """Parquet sink for all order state changes."""

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch of changes."""
        (self.folder / f"batch={batch_id}").publish(changes.write.parquet)

    def read(self) -> DataFrame:
        """Return all changes written so far."""
        return self.folder.read(self._no_changes)


class WorkQueues(_Sink):
    """Parquet sink for kitchen and delivery work items, partitioned by queue."""

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Append the batch's work items to their queues."""
        items = lifecycle.work_items(changes)
        for queue in items.agg(collect_set("queue")).first()[0]:
            queue_items = items.filter(col("queue") == queue).drop("queue")
            (self.folder / f"queue={queue}" / f"batch={batch_id}").publish(
                queue_items.write.parquet
            )

    def read(self) -> DataFrame:
        """Return all work items written so far."""
        return self.folder.read(lifecycle.work_items(self._no_changes))


class Outbox(_Sink):
    """JSON Lines sink with one notification per finished order."""

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Append the batch's notifications."""
        writer = lifecycle.build_notices(changes).write.options(
            **_JSON_TIMESTAMP_OPTIONS
        )
        (self.folder / f"batch={batch_id}").publish(writer.json)

    def read(self) -> DataFrame:
        """Return all notifications written so far."""
        schema = lifecycle.build_notices(self._no_changes).schema
        return self.folder.spark.read.json(
            self.folder.path, schema, **_JSON_TIMESTAMP_OPTIONS
        ).drop("batch")

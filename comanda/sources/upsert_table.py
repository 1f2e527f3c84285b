"""A merge-on-read Parquet table for streaming upserts, with cost proportional to batch size.

The folder stores a full snapshot under ``base`` and each batch's upserted rows under ``changes``.
Reads return the latest version of each key. Every few batches, the changes are compacted into one
part of the next layer, which keeps both read and write amplification low. Large parts are
hash-bucketed by key, and a lookup scans only the buckets for its keys. Lookups also apply a Bloom
filter to the base before the join, so a large batch does not shuffle unmatched rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from comanda.operators.keyed import (
    build_key_bloom_filter,
    latest_per_key,
    apply_bloom_filter,
    with_keys,
    delete_by_keys,
)
from comanda.sources.folders import Folder

ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 1 << 18
PARTS_PER_MERGE = 8

_LAYERS = ("base", "merged-4", "merged-3", "merged-2", "merged-1", "changes")
_BEFORE_FIRST_BATCH = -1

_Part = tuple[str, int]


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd writer, since the default codec barely compresses string IDs and timestamps."""
    return df.write.option("compression", "zstd")


@dataclass(frozen=True)
class UpsertTable:
    """A table stored in ``folder`` and unique on ``keys``. It is empty until the first write."""

    folder: Folder
    keys: Sequence[str]
    schema: StructType

    @classmethod
    def starting_from(
        cls,
        initial_df: DataFrame,
        folder: Folder,
        keys: Sequence[str],
        for_lookups: bool = True,
    ) -> UpsertTable:
        """Open the table in ``folder``, initializing it from ``initial_df`` if it does not exist.

        The base is bucketed only if ``for_lookups`` is set, since only lookups justify the shuffle.
        """
        table = cls(folder, keys, initial_df.schema)
        if not table._batches("base"):
            base_part = ("base", _BEFORE_FIRST_BATCH)
            if for_lookups:
                table._publish_in_buckets(base_part, initial_df, initial_df.count())
            else:
                table._folder(base_part).publish(_create_writer(initial_df).parquet)
        return table

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows in ``df``. A batch that was already applied is ignored."""
        writer = _create_writer(df.select(*self.schema.names))
        self._folder(("changes", batch_id)).publish(writer.parquet)
        for source_layer, target_layer in pairwise(reversed(_LAYERS)):
            parts = self._parts()
            source_parts = [part for part in parts if part[0] == source_layer]
            if len(source_parts) < PARTS_PER_MERGE:
                break
            self._merge(parts if target_layer == "base" else source_parts, target_layer)

    def read(
        self, matching: DataFrame | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before batch ``before_batch``.

        If ``matching`` is given, return only the rows whose keys appear in it.
        """
        return self._newest(self._parts(before_batch), matching)

    def read_columns(self, *columns: str) -> DataFrame:
        """Read the current keys and ``columns``, pruning all other columns before the shuffle."""
        schema = StructType([self.schema[name] for name in (*self.keys, *columns)])
        return replace(self, schema=schema).read()

    def read_upserted(self) -> DataFrame:
        """Read the latest version of only those rows that a batch has upserted."""
        return latest_per_key(self.read_versions(), self.keys, "batch").drop("batch")

    def read_versions(self) -> DataFrame:
        """Read every upserted row version with its ``batch``. This requires no shuffle."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        paths = [(self.folder / "changes").path] if self._batches("changes") else []
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def compact(self) -> None:
        """Write the current rows as a new base, so that readers skip all older folders."""
        if parts := self._parts():
            self._merge(parts, "base")

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return ``(layer, last batch ID)`` for each active part of the table, oldest first."""
        parts = [("base", batch_id) for batch_id in self._batches("base", before)[-1:]]
        for layer in _LAYERS[1:]:
            last_batch_id = parts[-1][1] if parts else _BEFORE_FIRST_BATCH
            parts += [
                (layer, batch_id)
                for batch_id in self._batches(layer, before)
                if batch_id > last_batch_id
            ]
        return parts

    def _batches(self, layer: str, before: int | None = None) -> list[int]:
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in (self.folder / layer).children()
        ]
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def _folder(self, part: _Part) -> Folder:
        return self.folder / part[0] / f"batch={part[1]}"

    def _key_hash(self) -> Column:
        return xxhash64(
            *[col(name).cast(self.schema[name].dataType) for name in self.keys]
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(self._key_hash(), lit(num_buckets))

    def _merge(self, parts: list[_Part], layer: str) -> None:
        row_count = sum(df.count() for df in self._scans(parts, None))
        self._publish_in_buckets(
            (layer, parts[-1][1]), self._newest(parts, None), row_count
        )

    def _publish_in_buckets(self, part: _Part, df: DataFrame, size: int) -> None:
        num_buckets = min(1 << (size // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS)
        bucket_column = f"bucket_of_{num_buckets}"
        bucketed_df = df.withColumn(
            bucket_column, self._bucket(num_buckets)
        ).repartition(bucket_column)
        writer = (
            _create_writer(bucketed_df).partitionBy(bucket_column)
            if num_buckets > 1
            else _create_writer(df)
        )
        self._folder(part).publish(writer.parquet)

    def _newest(self, parts: list[_Part], matching: DataFrame | None) -> DataFrame:
        """Return the latest row for each key across ``parts``.

        The oldest part is by far the largest, so it is excluded from the aggregation.
        """
        if not parts:
            return self.folder.spark.read.schema(self.schema).parquet()
        df, *delta_dfs = self._scans(parts, matching)
        if delta_dfs:
            latest_df = latest_per_key(
                reduce(DataFrame.union, delta_dfs), self.keys, "batch"
            )
            df = delete_by_keys(df, latest_df, self.keys).union(latest_df)
        return df.drop("batch")

    def _scans(self, parts: list[_Part], matching: DataFrame | None) -> list[DataFrame]:
        """Return one DataFrame per part, filtered to the keys in ``matching`` with bucket pruning."""

        @cache
        def get_matching_bucket_ids() -> list[int]:
            bucket_ids_df = matching.select(self._bucket(MAX_BUCKETS)).distinct()
            return bucket_ids_df.toArrow().column(0).to_pylist()

        part_dfs = []
        for part in parts:
            folder = self._folder(part)
            paths = [folder.path]
            bucket_dirs = {
                name for name in folder.children() if name.startswith("bucket_of_")
            }
            if bucket_dirs and matching is not None:
                bucket_column = min(bucket_dirs).partition("=")[0]
                num_buckets = int(bucket_column.removeprefix("bucket_of_"))
                matching_dirs = bucket_dirs & {
                    f"{bucket_column}={bucket_id % num_buckets}"
                    for bucket_id in get_matching_bucket_ids()
                }
                paths = [(folder / name).path for name in sorted(matching_dirs)]
            df = self.folder.spark.read.schema(self.schema).parquet(*paths)
            df = df.select(*self.schema.names, lit(part[1]).alias("batch"))
            if matching is not None and part[0] == "base":
                df = apply_bloom_filter(
                    df,
                    build_key_bloom_filter(matching, self._key_hash()),
                    self._key_hash(),
                )
            part_dfs.append(
                df if matching is None else with_keys(df, matching, self.keys)
            )
        return part_dfs

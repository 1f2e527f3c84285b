"""Helpers for shuffling many small numeric records as a few rows of packed arrays.

For a record of two or three numbers, Spark's per-row overhead exceeds the payload. A *block* is one
row with a ``bucket`` and one binary value per column, holding a task's records for that bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comanda.llm.batches import binary_array, chunks, to_byte_buffers, map_batches
from comanda.llm.words import run_start_mask

type Columns = tuple[np.ndarray, ...]


def rebatch(batches: Iterable[Columns], min_records: int) -> Iterator[Columns]:
    """Concatenate consecutive batches until they reach ``min_records``. The last may be smaller."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch[0])
        if count >= min_records:
            count = 0
            yield _flush_buffer(buffer)
    if count:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[Columns]) -> Columns:
    columns = tuple(map(np.concatenate, zip(*buffer)))
    buffer.clear()
    return columns


def pack_blocks(
    hashes: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack the records in ``columns`` into blocks. Records with equal ``hashes`` share a bucket."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    bounds = np.append(starts, len(order))
    packed = {
        name: binary_array(values[order], bounds * values.itemsize).cast(pa.binary())
        for name, values in columns.items()
    }
    return chunks(
        [
            pa.record_batch(
                {"bucket": bucket_ids[order[starts]].astype(np.int32), **packed}
            )
        ]
    )


def unpack_column(
    blocks: Iterable[pa.RecordBatch], column: str, dtype: type = np.int64
) -> np.ndarray:
    """Unpack one column from all ``blocks`` into a single array."""
    arrays = [to_byte_buffers(batch[column])[0].view(dtype) for batch in blocks]
    return np.concatenate([np.empty(0, dtype), *arrays])


def map_buckets(
    blocks: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator],
    fields: str,
    order_by: str | None = None,
    combine: Callable[[Iterator], Iterator[pa.RecordBatch]] = iter,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition ``blocks`` by bucket and call ``function`` once per bucket on its batches.

    If ``order_by`` is set, batches are sorted by that column and each holds a single value of it.
    If ``combine`` is set, it is called once per task on the results of all its buckets and produces
    the output rows. ``tasks`` is the number of partitions, which defaults to the session's setting.
    """
    sort_keys = ["bucket", order_by] if order_by else ["bucket"]

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = [
                run_start_mask(batch[key].to_numpy(zero_copy_only=False))
                for key in sort_keys
            ]
            starts = np.flatnonzero(np.any(key_changes, axis=0)).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets = groupby(
            split_by_key(batches), lambda batch: batch["bucket"][0].as_py()
        )
        return combine(
            result
            for _, bucket_batches in buckets
            for result in function(bucket_batches)
        )

    partitioned_df = (
        blocks.repartition(tasks, "bucket") if tasks else blocks.repartition("bucket")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys), process_partition, fields
    )

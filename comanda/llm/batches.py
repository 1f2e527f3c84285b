"""Helpers for running NumPy and Arrow code over a column in size-bounded batches."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so cap the text a task processes at once.
CHUNK_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunks[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], max_bytes: int = CHUNK_BYTES
) -> Iterator[T]:
    """Split ``batches`` in order into slices of at most ``max_bytes``, or one oversized row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            mid = len(batch) // 2
            yield from chunks((batch[:mid], batch[mid:]), max_bytes)
        elif len(batch):
            yield batch


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, sending rows to Python in small batches."""
    _configure_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def _release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit.

    The default batch is 10,000 whole documents, which the JVM and worker each buffer several times.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES * 7 // 8)


def with_batch_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` to ``df``, replacing any with the same name.

    ``compute`` is called once per task with the chunks of ``source``, and yields one array per
    field for each chunk. Only ``source`` is sent to Python, and no shuffle is required.
    """
    _configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(chunks(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        _release_memory()

    # The optimizer would duplicate a deterministic UDF into every filter on one of its fields.
    struct_udf = arrow_udf(compute_structs, schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, struct_udf(source))
        .withColumns({name: col(temp_col)[name] for name in schema.names})
        .drop(temp_col)
    )


def to_utf8_text(column: str) -> Column:
    """Cast the column to string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets buffers. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )

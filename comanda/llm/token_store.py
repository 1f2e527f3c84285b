"""Store a tokenized corpus as one token id stream, in compressed byte planes with a chunk index.

The stream is split into shards at document boundaries, and each shard into blocks with a fixed
number of ids. Each block is transposed into byte planes (all the low bytes first, then all the next
bytes), and each plane is compressed separately with zstandard. A store is a folder with two tables:

``chunks``
    One row per block: ``shard``, ``first`` (the offset of its first id in the shard), ``n_ids``,
    the compressed ``planes``, and the ``spans`` of the documents that overlap it. Parquet is used
    only as a container format, which lets Spark commit the files safely on any file system.
``index``
    One row per block: ``shard``, ``first``, ``n_ids``, ``start`` (its global offset in the stream),
    and ``plane_bytes`` (the compressed size of each plane).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    greatest,
    least,
    length,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comanda.llm.batches import (
    binary_array,
    chunks,
    map_batches,
    lengths_to_offsets,
    to_utf8_text,
)
from comanda.llm.text_encoder import TextEncoder
from comanda.llm.vocabularies import read_tokenizer_definition
from comanda.sources.folders import Folder

# Shard offsets are broadcast, so the shard count is capped. Past the cap, shards get larger.
MAX_SHARDS = 1 << 20

_CHUNKS_SCHEMA = """shard int, first long, n_ids int, plane_bytes array<int>, planes array<binary>,
    spans array<struct<doc_id: long, first: long, n_tokens: long>>"""
_INDEX_SCHEMA = "shard int, first long, n_ids int, start long, plane_bytes array<int>"
_PIECES_SCHEMA = (
    "doc_id long, start long, n_tokens long, piece_start long, token_ids binary"
)


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 17,
    shard_text_bytes: int = 80 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize and write ``docs_df`` in ascending integer id order, ending each with ``end_id``.

    No other special tokens are added, and special token strings in the input are encoded as
    ordinary text. The texts are shuffled once, to partition them into shards. The write is atomic,
    and ``path`` must not already exist.

    A null or empty text is encoded as just ``end_id``, and a long text can span multiple blocks.
    Rows are not deduplicated: rows with the same id are ordered by the CRC-32 of their text, and
    null ids sort last. Other columns are ignored, and an empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} already exists")
    if block_ids < 1 or not 0 <= end_id < 1 << 32:
        raise ValueError(
            "block_ids must be positive, and end_id an unsigned 32-bit integer"
        )
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CHUNKS_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_broadcast.value, end_id)
        for chunk in _encode_shard_chunks(chunks(batches), encoder, block_ids):
            yield pa.RecordBatch.from_pylist([chunk], arrow_schema)

    def write_tables(staging_path: str) -> None:
        texts_df = docs_df.select(
            col(id_col).cast("long").alias("doc_id"),
            to_utf8_text(text_col).alias("text"),
        )
        encoded_df = map_batches(
            _partition_into_shards(texts_df, shard_text_bytes),
            encode_partition,
            _CHUNKS_SCHEMA,
        )
        writer = encoded_df.write.option("parquet.enable.dictionary", False)
        writer.parquet(f"{staging_path}/chunks", compression="none")
        chunks_df = spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{staging_path}/chunks")
        _build_chunk_index(chunks_df).write.parquet(f"{staging_path}/index")

    folder.publish(write_tables)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)`` for every document in a store.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Blocks are decoded map-side, and
    only documents that cross a block boundary are shuffled for reassembly.
    """
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    shard_offsets_df = index_df.where(col("first") == 0).select(
        "shard", col("start").alias("origin")
    )
    chunks_df = spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{path}/chunks")
    pieces_df = map_batches(
        chunks_df.join(broadcast(shard_offsets_df), "shard"),
        _decode_document_pieces,
        _PIECES_SCHEMA,
    )

    is_complete = length("token_ids") == 4 * col("n_tokens")
    concatenated_ids = expr("listagg(token_ids) WITHIN GROUP (ORDER BY piece_start)")
    grouped_pieces = pieces_df.where(~is_complete).groupBy(
        "doc_id", "start", "n_tokens"
    )
    complete_df = pieces_df.where(is_complete).drop("piece_start")
    return complete_df.unionByName(
        grouped_pieces.agg(concatenated_ids.alias("token_ids"))
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return ``(start, token_ids)`` for each block's overlap with stream range ``[start, stop)``.

    The index identifies the first and last matching block, so files outside that range are pruned.
    """
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    overlap_start = greatest(col("start"), lit(start))
    overlap_stop = least(col("start") + col("n_ids"), lit(stop))
    overlapping_df = index_df.where(overlap_start < overlap_stop).select(
        "shard", "first", "start"
    )
    first_shard, last_shard = overlapping_df.agg(F.min("shard"), F.max("shard")).first()

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in chunks(batches) for row in batch.to_pylist()):
            slice_start = max(start, chunk["start"])
            token_ids = _decode_byte_planes(chunk)[
                slice_start - chunk["start"] : stop - chunk["start"]
            ]
            yield pa.record_batch(
                {"start": [slice_start], "token_ids": [token_ids.tobytes()]}
            )

    chunks_df = spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{path}/chunks")
    chunks_df = chunks_df.where(col("shard").between(first_shard, last_shard))
    return map_batches(
        chunks_df.join(overlapping_df, ["shard", "first"]),
        slice_blocks,
        "start long, token_ids binary",
    )


def _partition_into_shards(texts_df: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Range-partition into sorted shards of similar size. The last sort key salts duplicates."""
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    min_shards = min(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / (1 << 20)),
    )
    num_shards = min(
        max(math.ceil(total_bytes / shard_text_bytes), min_shards), MAX_SHARDS
    )
    sort_keys = (
        asc_nulls_last("doc_id"),
        crc32(col("text").cast("binary")),
        col("origin"),
    )
    return (
        texts_df.withColumn("origin", spark_partition_id())
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("shard"), "doc_id", "text")
    )


def _encode_shard_chunks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, block_ids: int
) -> Iterator[dict]:
    """Yield the ``chunks`` table rows for one shard. Only the last block may be partial."""
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    buffered_ids, pending_spans = np.empty(0, "<u4"), deque()
    shard = num_written = 0

    def flush_block() -> dict:
        nonlocal buffered_ids, num_written
        block, buffered_ids = buffered_ids[:block_ids], buffered_ids[block_ids:]
        block_offset, num_written = num_written, num_written + len(block)
        block_spans = []
        while pending_spans and pending_spans[0]["first"] < num_written:
            block_spans.append(pending_spans.popleft())
        if block_spans[-1]["first"] + block_spans[-1]["n_tokens"] > num_written:
            pending_spans.appendleft(block_spans[-1])
        transposed = block.view(np.uint8).reshape(-1, 4).T[: encoder.id_bytes]
        planes = [compressor.compress(plane.tobytes()) for plane in transposed]
        return {
            "shard": shard,
            "first": block_offset,
            "n_ids": len(block),
            "plane_bytes": [len(plane) for plane in planes],
            "planes": planes,
            "spans": block_spans,
        }

    for batch in batches:
        shard = batch["shard"][0].as_py()
        token_ids, token_counts = encoder.encode(batch["text"])
        doc_offsets = num_written + len(buffered_ids) + lengths_to_offsets(token_counts)
        for doc_id, offset, count in zip(
            batch["doc_id"].to_pylist(), doc_offsets, token_counts
        ):
            pending_spans.append(
                {"doc_id": doc_id, "first": int(offset), "n_tokens": int(count)}
            )
        buffered_ids = np.concatenate([buffered_ids, token_ids])
        while len(buffered_ids) >= block_ids:
            yield flush_block()
    if len(buffered_ids):
        yield flush_block()


def _build_chunk_index(chunks_df: DataFrame) -> DataFrame:
    """Compute each block's global offset. The unpartitioned window has only one row per shard."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets_df = (
        chunks_df.groupBy("shard")
        .agg(F.sum("n_ids").alias("total"))
        .select(
            "shard",
            coalesce(F.sum("total").over(preceding_shards), lit(0)).alias("origin"),
        )
    )
    global_offset = (col("origin") + col("first")).alias("start")
    joined_df = chunks_df.join(broadcast(shard_offsets_df), "shard")
    return joined_df.select("shard", "first", "n_ids", global_offset, "plane_bytes")


def _decode_byte_planes(chunk: dict) -> np.ndarray:
    """Decompress a block into token ids. A corrupt plane raises a checksum error."""
    byte_matrix = np.zeros((chunk["n_ids"], 4), np.uint8)
    for plane_index, plane in enumerate(chunk["planes"]):
        byte_matrix[:, plane_index] = np.frombuffer(
            zstandard.decompress(plane), np.uint8
        )
    return byte_matrix.view("<u4").ravel()


def _decode_document_pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in chunks(batches) for row in batch.to_pylist()):
        spans = chunk["spans"]
        doc_offsets = np.array([span["first"] for span in spans])
        piece_offsets = np.append(
            np.maximum(doc_offsets - chunk["first"], 0), chunk["n_ids"]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array([span["doc_id"] for span in spans], pa.int64()),
                "start": chunk["origin"] + doc_offsets,
                "n_tokens": [span["n_tokens"] for span in spans],
                "piece_start": chunk["first"] + piece_offsets[:-1],
                "token_ids": binary_array(
                    _decode_byte_planes(chunk), 4 * piece_offsets
                ).cast(pa.binary()),
            }
        )

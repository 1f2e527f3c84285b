"""Semi joins, anti joins and Bloom filters that avoid shuffling the large table where possible."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from comanda.llm.batches import map_batches
from comanda.llm.blocks import map_buckets, pack_blocks, unpack_column
from comanda.session import materialize_as_table, get_shuffle_partitions

# Key sets up to this size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

# The Bloom filter sets three bits of one 64-bit word per key, and is capped at 32 MB.
MAX_FILTER_WORDS = 1 << 22
KEYS_PER_FILTER_WORD = 4
_BIT_SHIFTS = (40, 46, 52)


def row_key(id_col: str, *content: str) -> Column:
    """Build a non-null key that sorts by id and distinguishes rows sharing an id by ``content``."""
    fingerprint = xxhash64(*(part for name in content for part in (isnull(name), name)))
    return struct(
        isnull(id_col).alias("no_id"),
        col(id_col).alias("id"),
        fingerprint.alias("content"),
    )


def semi_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in the single-column ``keys_df``."""
    return _filter_join(df, key, keys_df, "left_semi")


def anti_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in the single-column ``keys_df``."""
    return _filter_join(df, key, keys_df, "left_anti")


def _filter_join(df: DataFrame, key: Column, keys_df: DataFrame, how: str) -> DataFrame:
    join_col = f"_{uuid.uuid4().hex}"
    keys_df = materialize_as_table(keys_df.toDF(join_col))
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    return df.join(keys_df, key == col(join_col), how)


def build_bloom_filter(hashes_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single column of 64-bit hashes.

    Query it with ``may_contain``. The filter size is capped, so the false positive rate rises when
    there are too many keys. Use it only as a prefilter before an exact join.
    """
    key = col(hashes_df.columns[0])
    num_words = _filter_word_count(hashes_df.count())
    bitmask = lit(0).cast("long")
    for shift in _BIT_SHIFTS:
        bit_index = shiftright(key, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    nonzero_words = (
        hashes_df.groupBy(key.bitwiseAND(num_words - 1).cast("int").alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(words)


def build_bloom_filter_from_blocks(
    blocks_df: DataFrame, column: str, num_keys: int
) -> Broadcast:
    """Like ``build_bloom_filter``, but for ``num_keys`` hashes packed in ``column``.

    The hashes are never exploded into rows. Each bucket of hashes fills its own stripe of the
    filter's words.
    """
    spark = blocks_df.sparkSession
    num_words = _filter_word_count(num_keys)
    num_stripes = min(1 << get_shuffle_partitions(spark).bit_length(), num_words)

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = unpack_column([batch], column)
            yield from pack_blocks(keys, num_stripes, key=keys)

    def build_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words // num_stripes, np.int64)
        for batch in batches:
            keys, stripe = unpack_column([batch], "key"), batch["bucket"][:1]
            bitmasks = np.bitwise_or.reduce(
                [1 << ((keys >> shift) & 63) for shift in _BIT_SHIFTS]
            )
            np.bitwise_or.at(words, (keys & (num_words - 1)) // num_stripes, bitmasks)
        yield pa.record_batch({"stripe": stripe, "words": [words.tobytes()]})

    bucketed_df = map_batches(
        blocks_df.select(column), bucket_keys, "bucket int, key binary"
    )
    stripes = map_buckets(
        bucketed_df, build_stripe, "stripe int, words binary"
    ).toArrow()
    words = np.zeros(num_words, np.int64)
    for stripe, stripe_words in zip(stripes["stripe"].to_pylist(), stripes["words"]):
        words[stripe::num_stripes] = np.frombuffer(stripe_words.as_buffer(), np.int64)
    return spark.sparkContext.broadcast(words)


def _filter_word_count(num_keys: int) -> int:
    return min(1 << (num_keys // KEYS_PER_FILTER_WORD).bit_length(), MAX_FILTER_WORDS)


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the ``hashes`` that pass the Bloom filter ``words`` (no false negatives)."""
    probed_words = words[hashes & (len(words) - 1)]
    mask = np.ones(len(hashes), np.int64)
    for shift in _BIT_SHIFTS:
        mask &= probed_words >> ((hashes >> shift) & 63)
    return mask.astype(bool)

"""Byte-level BPE as a tree reduction: encode each half of a text, then join their tokens.

Encodings form a monoid under ``join``, because joining the encodings of two byte strings gives the
encoding of their concatenation. This relies on a result of Berglund and van der Merwe (2023): a
token sequence is the encoding of its bytes if and only if every adjacent pair, encoded on its own,
yields that same pair. So once a re-encoded boundary window forms such stable pairs with its two
neighbours, no token outside the window can change.

Token ids are stored as binary values of packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from comanda.llm.batches import with_batch_columns, to_utf8_text
from comanda.llm.vocabularies import SPLIT_PATTERN, read_ranks

# Texts and id sequences are recursively split in half until they are at most this long.
LEAF_LENGTH = 1 << 14

# Each task caches the encodings of short strings. Limits are entries per cache and key length.
MAX_REMEMBERED = 1 << 19
MAX_CACHED_LENGTH = 48

# Safe split point: no match of the split pattern crosses the start of a whitespace run.
_SPLIT_BOUNDARY = r"(?<=\S)[ \t\r\n]"

Tokens = tuple[bytes, ...]


def encode_texts(
    docs_df: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to ``docs_df``, using the merge ranks in ``ranks_path``.

    Each match of the split pattern is encoded separately, and there are no special tokens. Merges
    of equal rank are applied left to right. Null or empty text has no tokens, and long texts are
    not truncated. Duplicate rows are preserved. Other columns pass through, unless an output column
    has the same name. Empty input gives an empty result. No shuffle is required.

    ``and_decode`` also adds the output of ``decode_tokens``, without a second worker per task.
    """
    ranks_bc = docs_df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode_batches(texts: Iterator[pa.Array]) -> Iterator[tuple]:
        encoder = TreeEncoder(ranks_bc.value)
        decode = _make_decoder(ranks_bc.value)
        try:
            for chunk in texts:
                encoded = [encoder.encode(text) for text in chunk.to_pylist()]
                columns = encoded, [len(ids) // 4 for ids in encoded]
                yield (*columns, list(map(decode, encoded))) if and_decode else columns
        finally:
            encoder.forget()

    schema_ddl = "token_ids binary, n_tokens long" + (
        ", decoded binary" if and_decode else ""
    )
    return with_batch_columns(
        docs_df, to_utf8_text(text_col), schema_ddl, encode_batches
    )


def decode_tokens(
    df: DataFrame, ranks_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` to bytes and add them as the ``decoded`` column.

    The result is null if the ids are null, truncated, or not all in the vocabulary. Other columns
    pass through as in ``encode_texts``.
    """
    ranks_bc = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode_batches(sequences: Iterator[pa.Array]) -> Iterator[tuple]:
        decode = _make_decoder(ranks_bc.value)
        for chunk in sequences:
            yield (list(map(decode, chunk.to_pylist())),)

    return with_batch_columns(df, col(ids_col), "decoded binary", decode_batches)


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[bytes | None], bytes | None]:
    tokens = {rank: token for token, rank in ranks.items()}

    def decode(packed_ids: bytes | None) -> bytes | None:
        if packed_ids is None or len(packed_ids) % 4:
            return None
        try:
            return _concat_tokens(np.frombuffer(packed_ids, "<u4"), tokens)
        except KeyError:
            return None

    return decode


def _concat_tokens(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    if len(ids) <= LEAF_LENGTH:
        return b"".join(map(tokens.__getitem__, ids.tolist()))
    mid = len(ids) // 2
    return _concat_tokens(ids[:mid], tokens) + _concat_tokens(ids[mid:], tokens)


class _BoundedCache(dict):
    """Memoizes a function for short keys. All entries are evicted when the cache is full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        value = self._function(key)
        if len(key) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[key] = value
        return value


class TreeEncoder:
    """Divide-and-conquer BPE encoder. Subtrees are cached, as they recur throughout a corpus."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._next_seam = regex.compile(_SPLIT_BOUNDARY).search
        self._last_seam = regex.compile(_SPLIT_BOUNDARY, regex.REVERSE).search
        self._piece_ids = _BoundedCache(self._encode_piece)
        self._subtrees = _BoundedCache(self.reduce)
        self._windows = _BoundedCache(self.merge)

    def encode(self, text: str) -> bytes:
        """Encode text as packed ids. Halves split at a piece boundary are simply concatenated."""
        if len(text) > LEAF_LENGTH:
            mid = len(text) // 2
            if boundary := self._next_seam(text, mid) or self._last_seam(text, 0, mid):
                return self.encode(text[: boundary.start()]) + self.encode(
                    text[boundary.start() :]
                )
        return b"".join(map(self._piece_ids.__getitem__, self._pieces(text)))

    def reduce(self, data: bytes) -> Tokens:
        """Tokenize a non-empty byte string by joining the tokens of its two halves."""
        if len(data) == 1:
            return (data,)
        if len(data) > MAX_CACHED_LENGTH:
            return self._reduce_long(data, {})
        mid = len(data) // 2
        return self.join(self._subtrees[data[:mid]], self._subtrees[data[mid:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Return the encoding of the concatenated bytes of ``left`` and ``right``."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            window = self._windows[b"".join(left[-n_left:] + right[:n_right])]
            if n_left < len(left) and not self._stable(left[-n_left - 1], window[0]):
                n_left *= 2
            elif n_right < len(right) and not self._stable(window[-1], right[n_right]):
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def merge(self, data: bytes) -> Tokens:
        """Encode a window from single bytes by repeatedly merging the lowest-ranked pair."""
        size, get_rank = len(data), self._ranks.get
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(start: int, mid: int, end: int) -> None:
            if (rank := get_rank(data[start:end])) is not None:
                heapq.heappush(heap, (rank, start, mid, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, mid, end = heapq.heappop(heap)
            if end_by_start.get(start) == mid and end_by_start.get(mid) == end:
                del end_by_start[mid]
                end_by_start[start], start_by_end[end] = end, start
                if start > 0:
                    push_candidate(start_by_end[start], start, end)
                if end < size:
                    push_candidate(start, end, end_by_start[end])
        return tuple([data[start:end] for start, end in end_by_start.items()])

    def forget(self) -> None:
        """Clear the caches to free memory immediately, as the worker process outlives its task."""
        for cache in (self._piece_ids, self._subtrees, self._windows):
            cache.clear()

    def _reduce_long(
        self, data: bytes, last_by_length: dict[int, tuple[bytes, Tokens]]
    ) -> Tokens:
        """Tokenize long input, caching the last subtree per length to speed up single-byte runs."""
        if len(data) <= MAX_CACHED_LENGTH:
            return self._subtrees[data]
        cached_data, tokens = last_by_length.get(len(data), (None, ()))
        if data != cached_data:
            halves = data[: len(data) // 2], data[len(data) // 2 :]
            tokens = self.join(
                *[self._reduce_long(half, last_by_length) for half in halves]
            )
            last_by_length[len(data)] = data, tokens
        return tokens

    def _stable(self, first: bytes, second: bytes) -> bool:
        return self._windows[first + second] == (first, second)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

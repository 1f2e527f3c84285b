"""Tokenise batches of texts into flat arrays of words and word shingles.

Words and shingles are represented by 64-bit hashes wherever only equality matters.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from comanda.llm.batches import binary_array, to_byte_buffers, lengths_to_offsets

# Word separator sets. Both are ASCII-only, so UTF-8 text can safely be split at the byte level.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Words up to this length use vectorised hashing. Longer words are hashed one at a time.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)
_SEED = 0x6A09E667F3BCC908


@dataclass(frozen=True)
class Words:
    """A tokenised batch. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes.view(np.int64)[encoded.indices.to_numpy()]


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split non-null texts on ``separators``, lower-casing ASCII letters if ``lower`` is set."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, text_offsets = to_byte_buffers(
        pc.binary_join_element_wise(texts, empty, space)
    )
    data = data.tobytes().lower() if lower else data.tobytes()
    word_mask = data.translate(bytes(code not in separators for code in range(256)))
    boundaries = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    values = binary_array(
        data.translate(None, separators), lengths_to_offsets(ends - starts)
    )
    return Words(values, np.searchsorted(starts, text_offsets))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that makes chained hashes order-sensitive."""
    bits = hashes.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def fast_word_hashes(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word, computed from its length and 8-byte chunks.

    This avoids dictionary encoding. The hashes are not compatible with ``Words.hashes``.
    """
    data, offsets = to_byte_buffers(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = data.tobytes() + bytes(8)
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=1)

    def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return int64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")

    hashes = mix_hashes(mix_hashes(read_chunks(starts, lengths) ^ _SEED) + lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix_hashes(
            hashes[pending] + read_chunks(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    long_word_hashes = map(
        xxhash.xxh3_64_intdigest, words.take(pending).to_numpy(zero_copy_only=False)
    )
    hashes[pending] = np.fromiter(long_word_hashes, np.uint64, len(pending)).view(
        np.int64
    )
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit ``hashes``.

    NumPy's sort is much faster than its argsort, so each index is packed into the low bits of its
    hash. A stable sort then orders the few hashes that differ only in those bits, in about one pass.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    shingles = word_hashes[:count]
    for offset in range(1, width):
        shingles = mix_hashes(shingles) ^ word_hashes[offset : offset + count]
    return shingles


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    shingles = shingle_hashes(hashes, width)
    sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start < width:
            sets.append(shingle_hashes(hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return sets


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first occurrence of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask

"""Signature trees for an exact set similarity join within one bounded block of sets.

Each token shared by at least two sets in the block is assigned its own bit. A leaf holds one set's
bitmap, and each internal node holds the bitwise OR of its children's bitmaps and their minimum and
maximum set sizes. Two trees are traversed together, and a node pair is pruned as soon as the upper
bound on its overlap, derived from the bitmaps and sizes, is too small. At the leaves the bound
equals the actual overlap, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from comanda.llm.words import run_start_mask

FAN_OUT = 4

# Batch size for bitmap intersections, in 64-bit words.
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class _Level:
    """One tree level. The children of node ``i`` start at ``FAN_OUT * i`` on the level below."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray

    def parents(self) -> _Level:
        child_offsets = np.arange(0, len(self.bitmaps), FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.min_size, child_offsets),
            np.maximum.reduceat(self.max_size, child_offsets),
        )


def shared_token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, with a bit for each token shared with another set."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    is_run_start = run_start_mask(tokens[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])
    bits = np.cumsum(is_run_start[is_shared]) - 1
    bitmaps = np.zeros((len(sets), bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids[is_shared], bits >> 6), 1 << (bits & 63).astype(np.uint64)
    )
    return bitmaps


def common_bits(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[a]`` and ``right[b]`` for each pair of indexes."""
    counts = np.empty(len(a), np.int64)
    batch_size = max(_WORDS_PER_BATCH // left.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        counts[batch] = np.bitwise_count(left[a[batch]] & right[b[batch]]).sum(axis=1)
    return counts


def find_similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction, left_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indexes and overlap of each pair of sets with Jaccard similarity >= ``threshold``.

    Each pair appears once. With ``left_mask``, only pairs with one set on each side are returned.
    """
    sizes = np.array([len(s) for s in sets])
    bitmaps = shared_token_bitmaps(sets)
    n_shared = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    # Sets with the same minimum hash tend to be similar, so grouping them keeps bitmaps sparse.
    leaves = np.lexsort((sizes, [s[0] for s in sets], np.log2(sizes).astype(int)))
    leaves = leaves[
        (n_shared * threshold.denominator >= sizes * threshold.numerator)[leaves]
    ]
    left = leaves if left_mask is None else leaves[left_mask[leaves]]
    right = leaves if left_mask is None else leaves[~left_mask[leaves]]
    if not len(left) or not len(right):
        return (np.empty(0, np.int64),) * 3

    levels = [
        tuple(_Level(bitmaps[side], sizes[side], sizes[side]) for side in (left, right))
    ]
    while max(len(level.bitmaps) for level in levels[-1]) > FAN_OUT:
        levels.append(tuple(level.parents() for level in levels[-1]))

    a = b = np.zeros(1, np.int64)
    for level_a, level_b in reversed(levels):
        a, b, overlap = _candidate_child_pairs(
            a, b, level_a, level_b, threshold, left_mask is None
        )
    is_distinct = left[a] != right[b]
    return left[a][is_distinct], right[b][is_distinct], overlap[is_distinct]


def _candidate_child_pairs(
    a: np.ndarray,
    b: np.ndarray,
    left: _Level,
    right: _Level,
    threshold: Fraction,
    self_join: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand node pairs ``(a, b)`` into candidate child pairs and their overlap upper bounds."""
    offset_a, offset_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    a = (a[:, None] * FAN_OUT + offset_a).ravel()
    b = (b[:, None] * FAN_OUT + offset_b).ravel()
    is_valid = (
        (a < len(left.bitmaps))
        & (b < len(right.bitmaps))
        & ((a <= b) | (not self_join))
    )
    a, b = a[is_valid], b[is_valid]

    # Jaccard similarity t requires an overlap of at least t / (1 + t) times the sum of the sizes.
    min_sum = left.min_size[a] + right.min_size[b]
    min_overlap = -(
        -min_sum * threshold.numerator // (threshold.numerator + threshold.denominator)
    )
    size_mask = np.minimum(left.max_size[a], right.max_size[b]) >= min_overlap
    a = a[size_mask]
    b = b[size_mask]
    min_overlap = min_overlap[size_mask]
    overlap = common_bits(left.bitmaps, a, right.bitmaps, b)
    overlap_mask = overlap >= min_overlap
    return a[overlap_mask], b[overlap_mask], overlap[overlap_mask]

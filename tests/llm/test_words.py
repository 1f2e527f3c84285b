"""Tests for vectorised word splitting, shingling and the helpers that filter rows by key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comanda.llm import membership
from comanda.llm.batches import chunks
from comanda.llm.words import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    argsort_hashes,
    fast_word_hashes,
    shingle_sets,
    split_words,
)
from tests.llm.corpus import to_sorted_tuples, documents, plain_words, spaced_words

TEXTS = st.lists(
    st.text("abAB1 \n\t\x0b\x00.é\u00a0É_", max_size=30), min_size=2, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_reference(texts):
    for separators, reference_split in (
        (WHITE_SPACE, spaced_words),
        (NON_ALPHANUMERIC, plain_words),
    ):
        words = split_words(pa.array(texts)[1:], separators)
        values = [value.decode() for value in words.values.to_pylist()]
        actual = [
            values[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        assert actual == [reference_split(text) for text in texts[1:]]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    exact = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in map(spaced_words, texts)
    ]
    hashed = [set(shingles.tolist()) for shingles in shingle_sets(pa.array(texts), 3)]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, exact)
    )
    assert actual == expected


def test_fast_hash_uses_every_byte_and_ignores_adjacent_words():
    words = [
        fill * position + bytes([byte]) + fill * (length - position - 1)
        for fill in (b"\x00", b"\xff")
        for length in range(1, 42)
        for position in range(length)
        for byte in (0, 1, 14, 128, 255)
    ]
    hashes = fast_word_hashes(pa.array(words)).tolist()
    assert len(set(hashes)) == len(set(words))
    assert (
        fast_word_hashes(pa.array([b"cut off", *reversed(words)])[1:]).tolist()
        == hashes[::-1]
    )
    assert fast_word_hashes(pa.array([], pa.binary())).tolist() == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_hashes_compares_all_64_bits(hashes):
    expected = sorted(range(len(hashes)), key=hashes.__getitem__)
    assert argsort_hashes(np.array(hashes, np.int64)).tolist() == expected


def test_chunks_preserve_rows_and_respect_size_limit():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 300, 300, 300, 300)])
    parts = list(chunks([texts, texts[:0]], 700))
    assert pa.concat_arrays(parts) == texts
    assert all(len(part) == 1 or part.nbytes <= 700 for part in parts)


@pytest.mark.parametrize("max_words, most_strangers", [(1 << 22, 200), (4, 5000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", max_words)
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 10_000)
    bloom_filter = membership.build_bloom_filter(
        spark.createDataFrame(pa.table({"key": hashes[:5000]}))
    ).value
    assert len(bloom_filter) <= max_words
    assert membership.may_contain(bloom_filter, hashes[:5000]).all()
    assert membership.may_contain(bloom_filter, hashes[5000:]).sum() <= most_strangers


@pytest.mark.parametrize("count", [0, 1, 9, 5000])
def test_bloom_filter_from_blocks_matches_filter_from_rows(spark, count):
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63, count)
    blocks = [part.tobytes() for part in np.array_split(hashes, 3)]
    rows_df, blocks_df = (
        spark.createDataFrame(pa.table({"key": keys})) for keys in (hashes, blocks)
    )
    bloom_filter = membership.build_bloom_filter_from_blocks(
        blocks_df, "key", count
    ).value
    assert (
        bloom_filter.tolist() == membership.build_bloom_filter(rows_df).value.tolist()
    )


@pytest.mark.parametrize("max_keys", [0, 100])
def test_semi_and_anti_joins_with_and_without_broadcast(spark, monkeypatch, max_keys):
    monkeypatch.setattr(membership, "MAX_BROADCAST_KEYS", max_keys)
    rows = [(1, "a"), (None, None), (1, "b"), (None, ""), (None, "a"), (2, "a")]
    docs = documents(spark, rows)
    join_key = membership.row_key("doc_id", "text")
    keys_df = documents(spark, rows[:2]).select(join_key)
    assert to_sorted_tuples(
        membership.semi_join(docs, join_key, keys_df)
    ) == to_sorted_tuples(rows[:2])
    assert to_sorted_tuples(
        membership.anti_join(docs, join_key, keys_df)
    ) == to_sorted_tuples(rows[2:])

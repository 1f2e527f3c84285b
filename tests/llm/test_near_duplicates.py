"""Test the Jaccard similarity join and signature trees against brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comanda.llm import near_duplicates, signature_tree
from comanda.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    spaced_words,
)

THRESHOLDS = st.sampled_from(
    [Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = spaced_words(text)
    n_shingles = max(len(words) - shingle_size + 1, bool(words))
    return frozenset(
        tuple(words[pos : pos + shingle_size]) for pos in range(n_shingles)
    )


def linked(sets, threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def brute_force_clusters(rows, config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(row[1], config.shingle_words) for row in rows]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in linked(shingle_sets, config.ratio):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return to_sorted_tuples(
        zip((row[0] for row in rows), map(len, shingle_sets), cluster_ids, degrees)
    )


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate texts by chaining small edits, so many pairs fall just above or below any threshold."""
    boilerplate, texts = generate_text(rng, 25), []
    for size in (4, 12, 30, 60, 150, 400):
        variants = [generate_text(rng, size).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 3)
            ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return texts + [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 30))}" for _ in range(40)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    THRESHOLDS,
)
def test_signature_trees_match_brute_force_pairs(sets, threshold):
    arrays = [np.array(sorted(values)) for values in sets]
    similar_pairs = linked(sets, threshold)
    is_left = np.arange(len(sets)) % 5 == 0
    cross_side_pairs = [(i, j) for i, j in similar_pairs if is_left[i] != is_left[j]]
    for side_mask, expected in ((None, similar_pairs), (is_left, cross_side_pairs)):
        a, b, overlap = signature_tree.find_similar_sets(arrays, threshold, side_mask)
        assert sorted(map(tuple, map(sorted, zip(a, b)))) == expected
        assert overlap.tolist() == [len(sets[i] & sets[j]) for i, j in zip(a, b)]


def test_signature_trees_prune_unrelated_clusters(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    original_common_bits = signature_tree.common_bits
    base_sets = rng.integers(0, 2**62, (128, 100))
    sets = [
        np.sort(np.append(base, rng.integers(0, 2**62)))
        for base in base_sets
        for _ in range(8)
    ]
    monkeypatch.setattr(
        signature_tree,
        "common_bits",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_common_bits(*args),
    )
    assert len(signature_tree.find_similar_sets(sets, Fraction(9, 10))[0]) == 128 * 28
    assert sum(comparison_counts) < len(sets) ** 2 / 2 / 20


@settings(max_examples=500, deadline=None, database=None)
@given(st.integers(1, 200), st.integers(0, 60), st.integers(0, 60), THRESHOLDS)
def test_prefix_overlap_of_similar_sets_exceeds_ignored_shingle_count(
    n_shared, n_only_a, n_only_b, threshold
):
    """Check the worst-case ordering, where each set's unique shingles precede all shared ones."""
    if n_shared >= threshold * (n_shared + n_only_a + n_only_b):
        prefix = SimilarityConfig(3, float(threshold)).prefix
        (prefix_len_a, n_ignored_a), (prefix_len_b, n_ignored_b) = prefix(
            n_shared + n_only_a
        ), prefix(n_shared + n_only_b)
        assert min(prefix_len_a - n_only_a, prefix_len_b - n_only_b) > max(
            n_ignored_a, n_ignored_b
        )


@pytest.mark.parametrize(
    "similarity, part_sets",
    [
        (SimilarityConfig(3, 0.9), 512),
        (SimilarityConfig(), 7),
        (SimilarityConfig(1, 0.5), 7),
    ],
)
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, similarity, part_sets
):
    monkeypatch.setattr(near_duplicates, "PART_SETS", part_sets)
    rng = random.Random(similarity.shingle_words)
    texts = [*generate_near_duplicates(rng), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = [
        (n, text, 0, 0)
        for n, text in zip(rng.sample(range(-99, 999), len(texts)), texts)
    ]
    rows += [
        *rows[40:44],
        (None, texts[70], 0, 0),
        (None, "alone", 0, 0),
        (rows[0][0], "x", 0, 0),
    ]
    docs_df = documents(spark, rows, ", node int, component_id int")
    assert to_sorted_tuples(
        group_near_duplicates(docs_df, similarity)
    ) == brute_force_clusters(rows, similarity)


def test_pairs_are_unique_and_use_min_doc_id_per_shingle_set(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SETS", 7)
    rows = list(enumerate(generate_near_duplicates(random.Random(9))))
    min_id_by_set = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    sets = sorted(min_id_by_set, key=min_id_by_set.get)
    expected = [
        (
            min_id_by_set[sets[i]],
            min_id_by_set[sets[j]],
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in linked(sets, Fraction(4, 5))
    ]
    assert to_sorted_tuples(
        find_similar_pairs(documents(spark, rows))
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 300_000)
    duplicate_text = generate_text(rng, 50)
    retained_rows = [
        (1, long_text),
        (3, duplicate_text),
        (7, None),
        (8, ""),
        (None, "nameless"),
        (2, "same id"),
    ]
    retained_rows += [
        (10, "a b c d e f g h"),
        (12, "k l m n o p q"),
        (13, "k l m n o p q r"),
    ]
    dropped_rows = [
        (2, f"{long_text} more"),
        (None, duplicate_text),
        (3, duplicate_text),
        (11, "a b c d e f g h i"),
    ]
    dropped_rows += [(100 + n, duplicate_text) for n in range(300)]
    docs_df = documents(
        spark, [(*row, "own") for row in dropped_rows + retained_rows], ", key string"
    )
    assert to_sorted_tuples(drop_near_duplicates(docs_df)) == to_sorted_tuples(
        (*row, "own") for row in retained_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []

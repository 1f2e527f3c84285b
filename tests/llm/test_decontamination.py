"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random

import pytest

from comanda.llm import membership
from comanda.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    plain_words,
    generate_text,
)


def brute_force_search(rows, items, ngram_size: int = 13) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        for pos in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[pos : pos + ngram_size]), set()).add(
                item_id
            )
    results = []
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = plain_words(text), set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for pos in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[pos : pos + length])):
                    hit_positions |= set(range(pos, pos + length))
                    matched_ids |= item_ids - {None}
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        spans = list(
            zip(
                starts,
                sorted(
                    pos + 1 for pos in hit_positions if pos + 1 not in hit_positions
                ),
            )
        )
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                spans,
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return to_sorted_tuples(results)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def found(docs_df, items, **options) -> list[tuple]:
    rows = find_contamination(
        docs_df, benchmark(docs_df.sparkSession, items), **options
    ).collect()
    return to_sorted_tuples(
        (*row[:3], [tuple(span) for span in row.spans], *row[4:]) for row in rows
    )


@pytest.mark.parametrize("width, filter_words", [(13, 1 << 22), (6, 1), (2, 1 << 22)])
def test_matches_brute_force_on_small_vocabulary_with_near_misses(
    spark, monkeypatch, width, filter_words
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(width)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "b", "é"], [9, 4, 4, 1], k=n_words))

    items = [
        (n, make_text(size))
        for n, size in enumerate([3, 4, 5, 7, 9, 12, 13, 14, 30, 60])
    ]
    items += [
        items[4],
        (20, items[4][1]),
        (None, "one two"),
        (21, None),
        (22, "?!"),
        (23, "É"),
    ]
    rows = [(n, make_text(rng.randint(0, 90)), 1, 2) for n in range(80)]
    rows += [(None, text, 1, 2) for text in EDGE_CASE_TEXTS] + rows[:3]
    rows += [(5, text, 1, 2) for _, text in items]
    docs_df = documents(spark, rows, ", key int, n_hit int")
    assert found(docs_df, items, window_words=width) == brute_force_search(
        rows, items, width
    )


def test_threshold_long_texts_and_row_boundaries(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 13)
    first_half = " ".join(passage.split()[:6])
    second_half = " ".join(passage.split()[6:])
    rows = [
        (1, f"{generate_text(rng, 247)} {passage.upper()}"),
        (2, f"{passage} {generate_text(rng, 248)}"),
        (3, f"{generate_text(rng, 20)} {first_half}"),
        (4, f"{second_half} {generate_text(rng, 20)}"),
        (5, f"{generate_text(rng, 400_000)} {passage}"),
        (1, "clean despite its id"),
        (None, passage),
        (None, None),
    ]
    docs_df = documents(spark, rows).coalesce(1)
    items = [(7, passage)]
    assert found(docs_df, items) == brute_force_search(rows, items)
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark(spark, items))
    ) == to_sorted_tuples([*rows[1:6], rows[7]])


def test_handles_empty_benchmark_or_documents(spark):
    assert found(documents(spark, [(1, "a b")]), []) == [(1, 2, 0, [], [], False)]
    assert found(documents(spark, []), [(1, "a b")]) == []

"""Compare token attribution with a brute-force reference that checks every token-section pair."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from comanda.llm.token_counts import count_tokens, line_sections
from comanda.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_tiktoken_encoding,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


def count_tokens_by_section(parts, encoding, rule):
    parts = [part or "" for part in parts or []]
    text = "".join(parts)
    byte_to_char = [index for index, char in enumerate(text) for _ in char.encode()]
    tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    sections = [
        [a, b, 0.0, 0] for a, b in pairwise(accumulate(map(len, parts), initial=0))
    ]
    for byte_start, byte_end in pairwise(accumulate(map(len, tokens), initial=0)):
        start, end = byte_to_char[byte_start], byte_to_char[byte_end - 1] + 1
        overlaps = [(min(end, s[1]) - max(start, s[0]), s) for s in sections]
        matches = [(overlap, section) for overlap, section in overlaps if overlap > 0]
        for overlap, section in matches:
            section[2] += overlap / (end - start) if rule == "proportional" else 0
            section[3] += len(matches) > 1
        if rule != "proportional":
            selected = (
                matches[0]
                if rule == "first_character"
                else max(matches, key=lambda t: t[0])
            )
            selected[1][2] += 1
    return len(tokens), sections


@pytest.mark.parametrize("rule", ["largest_overlap", "first_character", "proportional"])
def test_randomly_split_texts_match_reference(spark, ranks, rule):
    rng = random.Random(0)
    cases = [None, [], [None, ""], ["ab", "", "le"], ["ab", "", "le"]]
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        *(generate_text(rng, 30) for _ in range(30)),
    ]:
        split_points = sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 25)))
        cases.append([text[a:b] for a, b in pairwise([0, *split_points, len(text)])])
    docs = spark.createDataFrame(
        [(c, "x") for c in cases], "parts array<string>, n_tokens string"
    )
    rows = count_tokens(docs, col("parts"), ranks, rule).collect()
    encoding = load_tiktoken_encoding(ranks)
    assert len(rows) == len(cases)
    for row in rows:
        total, sections = count_tokens_by_section(row.parts, encoding, rule)
        assert (
            row.n_tokens
            == total
            == pytest.approx(sum(s.n_tokens for s in row.sections))
        )
        assert [list(s) for s in row.sections] == [pytest.approx(s) for s in sections]


def test_line_sections_concatenate_to_original_text(spark):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, "\n", "\na\n\n"]))
    for text, lines in docs.select("text", line_sections()).collect():
        assert "".join(lines) == (text or "")
        assert all(line.endswith("\n") for line in lines[:-1])
        assert all("\n" not in line[:-1] for line in lines) and (
            lines[-1] or lines == [""]
        )


def test_counts_tokens_in_very_long_texts(spark, ranks):
    long_text = generate_text(random.Random(1), 400_000)
    num_spaces = 2_000_000
    docs = documents(spark, [(1, long_text), (2, "a" + " " * num_spaces + "b")])
    totals = dict(
        count_tokens(docs, line_sections(), ranks)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert totals == {
        1: len(load_tiktoken_encoding(ranks).encode_ordinary(long_text)),
        2: num_spaces + 1,
    }


def test_handles_empty_input_and_rejects_unknown_rule(spark, ranks):
    assert count_tokens(documents(spark, []), line_sections(), ranks).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_tokens(documents(spark, []), line_sections(), ranks, "nearest")

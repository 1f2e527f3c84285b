"""Test license scanning against brute-force template matching."""

from __future__ import annotations

import random

import pytest

from comanda.llm.licenses import (
    COMMON_LICENSE_TEMPLATES,
    NOTICE_TEMPLATES,
    Template,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    get_physical_plan,
    generate_text,
)

TEMPLATES = COMMON_LICENSE_TEMPLATES + NOTICE_TEMPLATES


def brute_force_matches(text: str | None) -> list[tuple]:
    words_by_pos = dict(enumerate(plain_words(text)))
    matches = []
    for template_idx, template in enumerate(TEMPLATES):
        required_words = [
            (offset, word)
            for offset, (word, is_required) in enumerate(template.words())
            if is_required
        ]
        for start in words_by_pos:
            if all(
                words_by_pos.get(start + offset - required_words[0][0]) == word
                for offset, word in required_words
            ):
                matches.append((start, template_idx, template.label))
    return sorted(matches)


def test_matches_brute_force_on_shuffled_and_corrupted_notices(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "MIT License", "mit mit LICENSE license", "license mit"]
    notices = [
        template.wording.replace("{", "").replace("}", "") for template in TEMPLATES
    ]
    for _ in range(120):
        words = " ".join(rng.choices([*notices, generate_text(rng, 9)], k=4)).split()
        texts.append(
            rng.choice(" \n-").join(word for word in words if rng.random() < 0.9)
        )
    texts += [
        "MİT license",
        "permit license",
        "mit\u00a0license",
        "mit licenses",
        *notices * 2,
    ]
    docs_df = documents(
        spark, [(None, t, 1, 2) for t in texts], ", n_words int, words int"
    )
    scanned_df = scan_licenses(docs_df)
    rows = scanned_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.words) == (len(plain_words(row.text)), 2)
        assert [tuple(match)[:3] for match in row.licenses] == brute_force_matches(
            row.text
        )
        assert all(0 < match.score <= 1 for match in row.licenses)
    assert not any(
        operator in get_physical_plan(scanned_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_optional_words_increase_score_and_key_phrases_are_required(spark):
    templates = [Template("own", "{free to use} for all {on any day}")]
    texts = [
        "Free to use for all on any day",
        "free to use by few on any day",
        "free to use for",
    ]
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    full_scores, partial_scores, unmatched_scores = (
        [match.score for match in row.licenses] for row in rows
    )
    assert (
        full_scores == [1.0] and 0.5 < partial_scores[0] < 1 and unmatched_scores == []
    )


def test_finds_matches_at_end_of_long_text(spark):
    text = generate_text(random.Random(1), 300_000) + " Apache License" * 5000
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [match.word for match in row.licenses] == list(range(300_000, 310_000, 2))


def test_accepts_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [Template("vague", "some words")])

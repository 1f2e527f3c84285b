"""License detection using a positional index of the rarest words in each notice template.

Uses only built-in DataFrame functions, so no Python runs on the executors. The first pass computes
the document frequency of each template word. The second matches templates only where a document
contains their rarest words, and requires no shuffle.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    explode,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from comanda.llm.batches import to_utf8_text
from comanda.llm.expressions import bind_once, indexes_where, split_non_empty

# Every ASCII character other than a digit or a lowercase letter is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


@dataclass(frozen=True)
class Template:
    """The text of a license notice, with mandatory key phrases in braces.

    The other words need not match, but they set the distance between key phrases and raise the
    score when they do.
    """

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the template into ``(word, is_mandatory)`` pairs."""
        parts = re.split("[{}]", self.wording.encode().lower().decode())
        return [
            (word, index % 2 == 1)
            for index, part in enumerate(parts)
            for word in re.findall(f"[^{_SEPARATORS}]+", part)
        ]


# The three most common licenses, mentioned by name.
COMMON_LICENSE_TEMPLATES = (
    Template("mit", "released under the {MIT License}"),
    Template("apache", "licensed under the {Apache License}, Version 2.0"),
    Template("gpl", "under the GNU {General Public License}"),
)

# Standard notices, SPDX tags and the names of other licenses.
NOTICE_TEMPLATES = (
    Template("agpl", "under the GNU {Affero General Public License}"),
    Template("agpl", "{SPDX-License-Identifier: AGPL}-3.0"),
    Template("all-rights-reserved", "{all rights reserved}"),
    Template("apache", "http://www.{apache.org/licenses}/LICENSE-2.0"),
    Template("apache", "{SPDX-License-Identifier: Apache}-2.0"),
    Template("boost", "distributed under the {Boost Software License}, Version 1.0"),
    Template(
        "bsd", "{redistribution and use} in {source and binary forms}, with or without"
    ),
    Template("bsd", "under the {BSD License}"),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    Template("cc-by", "licensed under {CC BY 4.0}"),
    Template(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc-by-nc", "licensed under {CC BY-NC}"),
    Template("cc-by-nd", "licensed under {CC BY-ND}"),
    Template("cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-sa", "licensed under {CC BY-SA}"),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("gpl", "{SPDX-License-Identifier: GPL}"),
    Template(
        "isc",
        "{permission to use}, copy, modify, and/or {distribute this software for any}",
    ),
    Template("lgpl", "under the GNU {Lesser General Public License}"),
    Template("lgpl", "{SPDX-License-Identifier: LGPL}"),
    Template(
        "mit", "{permission is hereby granted, free of charge}, to any person obtaining"
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template("mpl", "subject to the terms of the {Mozilla Public License}"),
    Template(
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
)

_TEMPLATES_TYPE = (
    "array<struct<label: string, key_offset: int, words: array<struct<"
    "word: string, offset: int, mandatory: boolean, weight: double>>>>"
)
_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSE_TEMPLATES + NOTICE_TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches, to ``docs``.

    Each match is a ``(word, template, label, score)`` struct, and matches are sorted by those
    fields. ``word`` is the zero-based position of the first key phrase, ``template`` is the template
    index, and ``score`` is the IDF-weighted fraction of template words found at their expected
    positions.

    Each template is indexed by its two mandatory words with the highest IDF in ``docs``, with ties
    broken by the earlier word. When both postings imply the same start position, all key phrases
    are verified word by word. Indexed words are mandatory, so no match is missed.

    Null or empty texts have no words and no matches, and long texts are not truncated. Duplicate
    rows are preserved. Other columns pass through unless their names collide with an output column.
    Empty input returns an empty result.
    """
    if not templates or not all(
        any(mandatory for _, mandatory in template.words()) for template in templates
    ):
        raise ValueError(
            "There must be a template, and each needs a key phrase in braces"
        )
    lowercased = translate(
        to_utf8_text(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    words = split_non_empty(lowercased, _SEPARATORS)
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    idf = _inverse_document_frequencies(docs.select(words.alias("words")), vocabulary)

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _match_templates(words, templates, idf).alias("licenses"),
        )

    return docs.drop("n_words", "licenses").select(
        "*", inline(array(bind_once(words, scan_words)))
    )


def _inverse_document_frequencies(
    words_df: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Compute smoothed IDF, appending an empty-string sentinel to each document to count them."""
    matched_words = array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    grouped_by_word = words_df.select(
        explode(array_append(matched_words, "")).alias("word")
    ).groupBy("word")
    doc_frequencies = dict(grouped_by_word.count().collect())
    num_docs = doc_frequencies.get("", 0)
    return {
        word: 1 + math.log((num_docs + 1) / (doc_frequencies.get(word, 0) + 1))
        for word in vocabulary
    }


def _match_templates(
    words: Column, templates: Sequence[Template], idf: Mapping[str, float]
) -> Column:
    rarest, second_rarest = (_build_postings(templates, idf, rank) for rank in (0, 1))
    template_lookup = _nested_literal(
        [_serialize_template(template, idf) for template in templates], _TEMPLATES_TYPE
    )

    def find_alignments(positions: Column, postings: dict[str, list[dict]]) -> Column:
        """Return each posting's implied start position and template index, packed into a long."""
        index = _nested_literal(postings, _POSTINGS_TYPE)
        alignments = transform(
            positions,
            lambda position: transform(
                try_element_at(index, words[position]),
                lambda posting: shiftleft(
                    (position - posting["offset"]).cast("long"), 32
                )
                + posting["template"],
            ),
        )
        return flatten(array_compact(alignments))

    def verify_alignment(alignment: Column) -> Column:
        start = shiftright(alignment, 32).cast("int")
        template_index = alignment.bitwiseAND(0xFFFFFFFF).cast("int")
        template = template_lookup[template_index]

        def matches_at_offset(entry: Column) -> Column:
            return get(words, start + entry["offset"]).eqNullSafe(entry["word"])

        score = aggregate(
            F.filter(template["words"], matches_at_offset),
            lit(0.0),
            lambda acc, entry: acc + entry["weight"],
        )
        return when(
            forall(
                template["words"],
                lambda entry: ~entry["mandatory"] | matches_at_offset(entry),
            ),
            struct(
                (start + template["key_offset"]).cast("long").alias("word"),
                template_index.alias("template"),
                template["label"].alias("label"),
                F.round(score, 6).alias("score"),
            ),
        )

    candidates = bind_once(
        indexes_where(
            words, lambda word, _: word.isin(sorted({*rarest, *second_rarest}))
        ),
        lambda positions: array_intersect(
            find_alignments(positions, rarest),
            find_alignments(positions, second_rarest),
        ),
    )
    return sort_array(array_compact(transform(candidates, verify_alignment)))


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float], rank: int
) -> dict[str, list[dict]]:
    """Map each template's mandatory word at IDF rank ``rank`` to its template index and offset."""
    postings: dict[str, list[dict]] = {}
    for template_index, template in enumerate(templates):
        ranked = sorted(
            (-idf[word], offset, word)
            for offset, (word, mandatory) in enumerate(template.words())
            if mandatory
        )
        _, offset, word = ranked[min(rank, len(ranked) - 1)]
        postings.setdefault(word, []).append(
            {"template": template_index, "offset": offset}
        )
    return postings


def _serialize_template(template: Template, idf: Mapping[str, float]) -> dict:
    total_idf = sum(idf[word] for word, _ in template.words())
    entries = [
        {
            "word": word,
            "offset": offset,
            "mandatory": mandatory,
            "weight": idf[word] / total_idf,
        }
        for offset, (word, mandatory) in enumerate(template.words())
    ]
    key_offset = min(entry["offset"] for entry in entries if entry["mandatory"])
    return {"label": template.label, "key_offset": key_offset, "words": entries}


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, which the optimizer constant-folds before any row is read."""
    return from_json(lit(json.dumps(value)), data_type)

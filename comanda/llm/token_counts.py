"""Token counts per field or section, attributed from a single encoding of the whole document.

Tokenizing sections separately gives wrong totals, because tokens can cross section boundaries.
Instead, token character spans are joined to section spans within the task that reads the document,
so the section counts sum to the document's count and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import split

from comanda.llm.batches import (
    with_batch_columns,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_text,
)
from comanda.llm.vocabularies import SPLIT_PATTERN, read_ranks

BoundaryRule = Literal["largest_overlap", "first_character", "proportional"]

_SECTION_FIELDS = ("start", "end", "n_tokens", "n_crossing")
_FIELDS = """n_tokens long,
    sections array<struct<start: long, end: long, n_tokens: double, n_crossing: long>>"""


def line_sections(text_col: str = "text") -> Column:
    """Split a text into lines, keeping line breaks. A null or empty text yields one empty line."""
    return split(to_utf8_text(text_col), r"(?<=\n)(?!\z)")


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: BoundaryRule = "largest_overlap",
) -> DataFrame:
    """Add ``n_tokens`` and a per-section token breakdown, ``sections``, to ``docs``.

    The ``sections`` argument is an array of strings that concatenate to the document, such as
    ``line_sections()`` or ``array("title", "body")``. Each output section has its span
    ``[start, end)`` in code points, its ``n_tokens``, and ``n_crossing``, the number of tokens it
    shares with another section. ``rule`` determines how a boundary-crossing token is allocated:

    - ``largest_overlap``: to the section with most of its characters, the earliest on a tie;
    - ``first_character``: to the section in which it starts;
    - ``proportional``: to each section by its share of the characters, giving fractional counts.

    A token that contains part of a character spans that whole character. Null and empty sections
    have an empty span and no tokens, and a null array has no sections. Long texts are encoded
    whole. Duplicate rows are preserved. Other columns pass through unless their names collide with
    an output column. Empty input yields an empty result.
    """
    if rule not in get_args(BoundaryRule):
        raise ValueError(f"rule must be one of {get_args(BoundaryRule)}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        encoder = _SpanEncoder(ranks.value)
        for batch in batches:
            documents = [
                [section or "" for section in document or ()]
                for document in batch.to_pylist()
            ]
            yield _attribute_tokens(documents, encoder, rule)

    return with_batch_columns(
        docs, sections.cast("array<string>"), _FIELDS, count_batches
    )


class _SpanEncoder:
    """Encodes texts and maps tokens back to character spans using their byte lengths."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._encoding = self._encoding_by(SPLIT_PATTERN)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, texts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return per-text token counts and each token's start and end in the concatenated texts."""
        ids = [self._encode(text) for text in texts]
        byte_offsets = lengths_to_offsets(self._token_bytes[np.concatenate(ids)])
        is_char_start = np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80
        cumulative_chars = np.cumsum(is_char_start, dtype=np.int32)
        starts = cumulative_chars[byte_offsets[:-1]] - 1
        return (
            [len(text_ids) for text_ids in ids],
            starts,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on very long runs of whitespace.
            no_split_encoding = self._encoding_by("(?s).+")
            pieces = regex.findall(SPLIT_PATTERN, text)
            return np.concatenate(
                [no_split_encoding.encode_to_numpy(piece) for piece in pieces]
            )

    def _encoding_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "sections", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _attribute_tokens(
    documents: list[list[str]], encoder: _SpanEncoder, rule: BoundaryRule
) -> tuple:
    """Count tokens per section for a batch by joining sorted token and section spans."""
    totals, starts, ends = encoder.spans(["".join(sections) for sections in documents])
    sections_per_doc = np.array([len(sections) for sections in documents])
    boundaries = lengths_to_offsets(
        [len(section) for sections in documents for section in sections]
    )
    n_sections = len(boundaries) - 1

    first_section = np.searchsorted(boundaries, starts, "right") - 1
    is_crossing = ends > boundaries[first_section + 1]
    token_counts = np.bincount(
        first_section[~is_crossing], minlength=n_sections
    ).astype(float)

    first_section = first_section[is_crossing]
    starts = starts[is_crossing]
    ends = ends[is_crossing]
    n_spanned = np.searchsorted(boundaries, ends, "left") - first_section
    token_idx = np.repeat(np.arange(len(first_section)), n_spanned)
    section_idx = concat_ranges(first_section, n_spanned)
    overlap = np.minimum(ends[token_idx], boundaries[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], boundaries[section_idx])
    if rule == "proportional":
        token_counts += np.bincount(
            section_idx, overlap / (ends - starts)[token_idx], n_sections
        )
    elif rule == "first_character":
        token_counts += np.bincount(first_section, minlength=n_sections)
    else:
        max_overlap_idx = np.lexsort((-overlap, token_idx))[
            lengths_to_offsets(n_spanned)[:-1]
        ]
        token_counts += np.bincount(section_idx[max_overlap_idx], minlength=n_sections)

    doc_starts = np.repeat(
        boundaries[lengths_to_offsets(sections_per_doc)[:-1]], sections_per_doc
    )
    crossing_counts = np.bincount(section_idx[overlap > 0], minlength=n_sections)
    columns = [
        boundaries[:-1] - doc_starts,
        boundaries[1:] - doc_starts,
        token_counts,
        crossing_counts,
    ]
    return totals, list_array(
        pa.StructArray.from_arrays(columns, _SECTION_FIELDS), sections_per_doc
    )

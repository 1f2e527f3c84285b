"""Benchmark decontamination using a prefix-filtered containment join.

Each benchmark item is split into sliding windows of words, and each window is a set of word
shingles. A document can contain a window only if it contains all of its shingles, so the prefix
filter needs just the shingle that is rarest in the corpus. That shingle is the join key between
documents and windows. Its offset in the window gives the candidate start position, length and
position filters prune impossible matches, and the remaining candidates are verified word by word.

The benchmark is a regular join input, so it can be of any size. Bounded-size Bloom filters drop
all but the few candidate positions in the corpus before the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    least,
    lit,
    posexplode,
    sha1,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from comanda.llm.batches import (
    chunks,
    list_array,
    map_batches,
    concat_ranges,
    to_utf8_text,
)
from comanda.llm.membership import build_bloom_filter, may_contain, row_key, anti_join
from comanda.llm.words import NON_ALPHANUMERIC, Words, shingle_hashes, split_words
from comanda.session import materialize_as_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 4


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report how much each row of ``docs_df`` overlaps with ``benchmark_df (item_id, text)``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. The output
    columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), ``spans``
    (the matched word ranges ``[start, end)``), the sorted ``item_ids``, and ``contaminated``, which
    is true if at least one word and at least ``min_hit_percent`` percent of the words match.

    Null or empty text has no words: such a document is clean, and such an item matches nothing.
    An item with a null id counts toward matches but is omitted from ``item_ids``. Duplicate items
    count once, while duplicate documents each get an output row, even with null or equal ids. Long
    texts are not truncated, and other columns are ignored. An empty corpus gives an empty result,
    and an empty benchmark marks every document as clean.
    """
    report_df = _build_contamination_report(
        docs_df, benchmark_df, window_words, min_hit_percent, id_col, text_col
    )
    return report_df.select(col("key.id").alias("doc_id"), *report_df.columns[1:])


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs_df`` flagged by ``find_contamination``. Other rows are unchanged."""
    report_df = _build_contamination_report(
        docs_df, benchmark_df, window_words, min_hit_percent, id_col, text_col
    )
    return anti_join(
        docs_df,
        row_key(id_col, text_col),
        report_df.filter("contaminated").select("key"),
    )


def _build_contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int,
    min_hit_percent: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts_df = docs_df.select(
        row_key(id_col, text_col).alias("key"), to_utf8_text(text_col).alias("text")
    )
    windows_df = materialize_as_table(_windows(benchmark_df, window_words))
    width = least(size("words"), lit(SHINGLE_WORDS))
    widths = windows_df.agg(collect_set(width)).first()[0]

    prefixes_df = materialize_as_table(
        _select_window_prefixes(windows_df, texts_df, widths)
    )
    probes_df = materialize_as_table(
        _build_probes(texts_df, prefixes_df, widths, window_words)
    )
    matches_df = materialize_as_table(_verify_matches(probes_df, prefixes_df))
    doc_hits_df = materialize_as_table(
        _merge_spans(matches_df).join(_collect_item_ids(matches_df, windows_df), "key")
    )

    n_hit = coalesce("n_hit", lit(0))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return (
        probes_df.filter(col("shingle").isNull())
        .join(doc_hits_df, "key", "left")
        .select(
            "key",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            is_contaminated.alias("contaminated"),
        )
    )


def _windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return ``(item_id, words, shingles, window)`` per window. ``window`` is a content hash."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 1 << 18):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            hashes = words.hashes()
            lengths = np.minimum(words.counts, window_words)
            for length in set(lengths.tolist()) - {0}:
                item_indexes = np.flatnonzero(lengths == length)
                windows_per_item = words.counts[item_indexes] - length + 1
                starts = concat_ranges(words.offsets[item_indexes], windows_per_item)
                width = min(length, SHINGLE_WORDS)
                shingles_per_window = np.full(len(starts), length - width + 1)
                shingles = shingle_hashes(hashes, width)[
                    concat_ranges(starts, shingles_per_window)
                ]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            np.repeat(item_indexes, windows_per_item)
                        ),
                        "words": _slice_word_lists(words, starts, starts + length),
                        "shingles": list_array(shingles, shingles_per_window),
                    }
                )

    items_df = benchmark_df.select("item_id", to_utf8_text("text").alias("text"))
    id_type = items_df.schema["item_id"].dataType.simpleString()
    schema_ddl = f"item_id {id_type}, words array<string>, shingles array<long>"
    windows_df = map_batches(items_df, extract_windows, schema_ddl)
    return windows_df.withColumn("window", unhex(sha1(array_join("words", " "))))


def _select_window_prefixes(
    windows_df: DataFrame, texts_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's rarest shingle and its offset, or drop it if the corpus lacks one."""
    shingles_df = windows_df.select(
        "window", "words", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter_bc = build_bloom_filter(shingles_df.select("shingle"))

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            for _, _, _, shingles in _find_candidate_shingles(
                words, widths, bloom_filter_bc.value
            ):
                unique_shingles, counts = np.unique(shingles, return_counts=True)
                yield pa.record_batch({"shingle": unique_shingles, "n": counts})

    partial_counts_df = map_batches(
        texts_df.select("text"), count_shingles, "shingle long, n long"
    )
    frequencies_df = materialize_as_table(
        partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    rarest = F.min(
        struct(coalesce("n", lit(0)).alias("n"), "shingle", "offset", "words")
    )
    return (
        shingles_df.join(frequencies_df, "shingle", "left")
        .groupBy("window")
        .agg(rarest.alias("rarest"))
        .filter(col("rarest.n") > 0)
        .select("window", "rarest.shingle", "rarest.offset", "rarest.words")
    )


def _build_probes(
    texts_df: DataFrame,
    prefixes_df: DataFrame,
    widths: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Return a null-shingle row per document, plus a row with context per candidate prefix."""
    bloom_filter_bc = build_bloom_filter(prefixes_df.select("shingle"))
    column_names = ["key", "n_words", "shingle", "position", "context_start", "context"]

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            null_columns = [
                pa.nulls(len(batch), t)
                for t in (*[pa.int64()] * 3, pa.list_(pa.string()))
            ]
            yield pa.record_batch(
                [batch["key"], words.counts, *null_columns], column_names
            )
            for width, rows, positions, shingles in _find_candidate_shingles(
                words, widths, bloom_filter_bc.value
            ):
                padding = window_words - width if width == SHINGLE_WORDS else 0
                doc_starts = words.offsets[rows]
                doc_ends = words.offsets[rows + 1]
                starts = np.maximum(positions - padding, doc_starts)
                context = _slice_word_lists(
                    words, starts, np.minimum(positions + width + padding, doc_ends)
                )
                probe_columns = [
                    doc_ends - doc_starts,
                    shingles,
                    positions - doc_starts,
                    starts - doc_starts,
                    context,
                ]
                yield pa.record_batch(
                    [batch["key"].take(rows), *probe_columns], column_names
                )

    return map_batches(
        texts_df,
        generate_probes,
        f"""key {texts_df.schema["key"].dataType.simpleString()}, n_words long, shingle long,
        position long, context_start long, context array<string>""",
    )


def _find_candidate_shingles(
    words: Words, widths: Sequence[int], bloom_filter: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(width, row indexes, word positions, shingles)`` for the Bloom filter hits."""
    hashes = words.hashes()
    for width in widths:
        shingles = shingle_hashes(hashes, width)
        candidates = np.flatnonzero(may_contain(bloom_filter, shingles))
        for positions in np.array_split(candidates, len(candidates) // 50_000 + 1):
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            in_bounds = positions + width <= words.offsets[rows + 1]
            yield width, rows[in_bounds], positions[in_bounds], shingles[
                positions[in_bounds]
            ]


def _slice_word_lists(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    selected_words = words.values.take(concat_ranges(starts, ends - starts))
    return list_array(selected_words.cast(pa.string()), ends - starts)


def _verify_matches(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return ``(key, window, start, end)`` for every occurrence of a window in a document."""
    length = size("words")
    start = col("position") - col("offset")
    long_enough = col("n_words") >= length
    in_bounds = (start >= col("context_start")) & (start + length <= col("n_words"))
    candidate_words = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), length
    )
    return (
        probes_df.join(prefixes_df, "shingle")
        .filter(when(long_enough & in_bounds, candidate_words == col("words")))
        .select("key", "window", start.alias("start"), (start + length).alias("end"))
        .distinct()
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches into spans and count the words they cover."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _collect_item_ids(matches_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    matched_items_df = (
        matches_df.select("key", "window").distinct().join(windows_df, "window")
    )
    return matched_items_df.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

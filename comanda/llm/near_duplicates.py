"""Exact Jaccard self-join of word shingle sets, using signature trees over bounded blocks.

A single tree over the whole corpus would not fit on one machine, and the bitmaps near its root
would be saturated. The sets are therefore assigned to overlapping blocks such that every similar
pair shares at least one block:

1. Identical sets are deduplicated, so many copies cost no more than a single document.
2. Each set indexes a prefix of its shingles, in a global order that puts boilerplate last (prefix
   filtering). Similar sets must share prefix shingles.
3. Sets that share a prefix shingle are assigned to a block identified by one of those sets. Sets
   that share none, the vast majority, are pruned.
4. A block too large for one task is split into parts, and each pair of parts forms a cell.

Within each cell, ``signature_tree`` finds the similar pairs. A pair that appears in several blocks
is counted only in the first. Cells emit link counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from comanda.llm.batches import (
    with_batch_columns,
    chunks,
    list_array,
    map_batches,
    to_utf8_text,
)
from comanda.llm.membership import (
    build_bloom_filter,
    may_contain,
    row_key,
    semi_join,
    anti_join,
)
from comanda.llm.signature_tree import (
    common_bits,
    shared_token_bitmaps,
    find_similar_sets,
)
from comanda.llm.words import shingle_sets
from comanda.operators.graph import connected_components
from comanda.session import materialize_as_table, get_shuffle_partitions

# Number of one-byte slots in the frequency table that orders shingles, regardless of corpus size.
FREQUENCY_SLOTS = 1 << 22
_SHINGLES_PER_BATCH = 3 << 20

# Approximate limits on the number of shingles and sets in each part of a block.
PART_SHINGLES = 400_000
PART_SETS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words, and the minimum Jaccard similarity for two texts to be linked."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly on it are never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def prefix(self, size: int) -> tuple[int, int]:
        """Return a set's prefix length and how many of its most frequent shingles can be ignored.

        Extending the standard prefix by ``k`` guarantees that two similar sets share ``k + 1``
        prefix shingles (Wang, Li and Feng, SIGMOD 2012), so the rarest of those remains after each
        set ignores ``k``. This prunes candidates that only have a common passage.
        """
        numerator, denominator = self.ratio.as_integer_ratio()

        def max_unmatched(count: int) -> int:
            return count * (denominator - numerator) // denominator

        def extension_length(count: int) -> int:
            return min(
                max_unmatched(count) // 3, max(count - max_unmatched(count) - 1, 0)
            )

        return min(
            max_unmatched(size) + 1 + extension_length(size), size
        ), extension_length(size - max_unmatched(size))


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    Texts are split on ASCII whitespace with A-Z lowercased, and a text shorter than the shingle
    length yields one shingle. ``n_links`` is the number of other rows whose similarity is at or
    above the threshold. ``component_id`` is the smallest id in the row's connected component.

    Null or blank texts have no shingles and no links. Duplicate rows are treated as copies of each
    other, while rows that only share an id are unrelated. Rows with a null id are linked normally,
    but ``component_id`` is null only if the component has no other id. Long texts are not
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    return _assign_duplicate_groups(docs, similarity, id_col, text_col).select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first_key.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``group_near_duplicates`` group."""
    key = row_key(id_col, text_col)
    groups_df = _assign_duplicate_groups(docs, similarity, id_col, text_col)
    duplicates_df = materialize_as_table(
        groups_df.filter(~col("is_first")).select("key", "first_key")
    )
    deduplicated_df = anti_join(docs, key, duplicates_df.select("key").distinct())

    repeated_keys_df = (
        duplicates_df.filter(col("key") == col("first_key")).select("key").distinct()
    )
    if repeated_keys_df.isEmpty():
        return deduplicated_df
    repeated_rows_df = semi_join(docs, key, repeated_keys_df)
    repeated_rows_df = repeated_rows_df.select(
        key.alias("key"), struct("*").alias("row")
    )
    return deduplicated_df.union(
        repeated_rows_df.dropDuplicates(["key"]).select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_a, doc_b, jaccard)`` for each similar pair of distinct shingle sets.

    Each set is identified by the smallest id among its documents.
    """
    texts_df = _keyed_texts(docs, id_col, text_col)
    sketches_df, classes_df = _build_sketches_and_classes(texts_df, similarity)

    def score_pairs(cell: pa.Table) -> pa.Table:
        a, b, overlap = _links(cell, similarity)
        sizes = cell["n_shingles"].to_numpy()
        jaccard = overlap / (sizes[a] + sizes[b] - overlap)
        return pa.table(
            {"a": cell["id"].take(a), "b": cell["id"].take(b), "jaccard": jaccard}
        )

    id_type = docs.schema[id_col].dataType.simpleString()
    pairs_df = _group_into_cells(texts_df, sketches_df, classes_df).applyInArrow(
        score_pairs, f"a {id_type}, b {id_type}, jaccard double"
    )
    sorted_ids = array_sort(array("a", "b"))
    return pairs_df.select(
        sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
    )


def _keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        row_key(id_col, text_col).alias("key"), to_utf8_text(text_col).alias("text")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key and link count, its group's smallest key, and an ``is_first`` flag."""
    texts_df = _keyed_texts(docs, id_col, text_col)
    sketches_df, classes_df = _build_sketches_and_classes(texts_df, similarity)

    def summarize_cell(cell: pa.Table) -> pa.Table:
        return _build_spanning_forest(cell, *_links(cell, similarity)[:2])

    cells = _group_into_cells(texts_df, sketches_df, classes_df)
    forest_df = materialize_as_table(
        cells.applyInArrow(summarize_cell, "a long, b long, n_links long")
    )
    linked_df = forest_df.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_df = linked_df.join(connected_components(forest_df.select("a", "b")), "node")
    duplicate_sets_df = materialize_as_table(
        classes_df.join(linked_df, "node", "left")
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select(
            "digest",
            struct("key", "node").alias("own"),
            coalesce("component", "node").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    representatives_df = materialize_as_table(
        duplicate_sets_df.groupBy("component").agg(F.min("own").alias("first"))
    )
    return sketches_df.join(
        duplicate_sets_df.join(representatives_df, "component"), "digest", "left"
    ).select(
        "key",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first.key", "key").alias("first_key"),
        (coalesce("first.node", "node") == col("node")).alias("is_first"),
    )


def _build_sketches_and_classes(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Build per-row sketches and the equivalence classes of identical shingle sets.

    A sketch holds a row's node id, set digest and prefix. A class holds the first row and the
    number of copies of a distinct set.
    """
    frequencies = _estimate_shingle_frequencies(texts_df, similarity.shingle_words)

    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for chunk in batches:
            sets = shingle_sets(chunk, similarity.shingle_words)
            sizes = [len(shingles) for shingles in sets]
            prefix_lengths, ignorable_counts = zip(*map(similarity.prefix, sizes))
            prefixes = [
                shingles[
                    np.argsort(
                        frequencies.value[shingles & (FREQUENCY_SLOTS - 1)],
                        kind="stable",
                    )[:length]
                ]
                for shingles, length in zip(sets, prefix_lengths)
            ]
            prefix_array = list_array(np.concatenate(prefixes), prefix_lengths)
            yield sizes, [
                _digest(shingles) for shingles in sets
            ], prefix_array, ignorable_counts

    sketch_schema = "n_shingles long, digest binary, prefix array<long>, ignorable long"
    raw_sketches_df = with_batch_columns(
        texts_df, col("text"), sketch_schema, compute_sketches
    ).drop("text")
    sketches_df = materialize_as_table(
        raw_sketches_df.withColumn("node", monotonically_increasing_id())
    )
    first_row = F.min(struct("key", "node", "n_shingles", "ignorable"))
    classes_df = (
        sketches_df.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
        .select("digest", "first.*", "copies")
    )
    return sketches_df, materialize_as_table(classes_df)


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _estimate_shingle_frequencies(texts_df: DataFrame, shingle_words: int) -> Broadcast:
    """Estimate log shingle frequency per hash slot from repeats within each task's documents.

    The shingle order does not affect which links are found. Ordering by this estimate keeps
    boilerplate out of the prefixes without shuffling every shingle in the corpus.
    """

    def count_repeats(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(sets)
        shingles.sort()
        slots = shingles[2:][shingles[2:] == shingles[:-2]] & (FREQUENCY_SLOTS - 1)
        return pa.record_batch(
            list(np.unique(slots, return_counts=True)), ["slot", "n"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in chunks(batches):
            buffer.append(np.concatenate(shingle_sets(batch["text"], shingle_words)))
            if sum(map(len, buffer)) >= _SHINGLES_PER_BATCH:
                yield count_repeats(buffer)
                buffer = []
        if buffer:
            yield count_repeats(buffer)

    nonzero_slots = (
        map_batches(texts_df.select("text"), count_partition, "slot long, n long")
        .groupBy(col("slot").cast("int").alias("slot"))
        .agg((log2(F.sum("n")) + 1).cast("byte").alias("level"))
        .toArrow()
    )
    log_frequencies = np.zeros(FREQUENCY_SLOTS, np.int8)
    log_frequencies[nonzero_slots["slot"].to_numpy()] = nonzero_slots[
        "level"
    ].to_numpy()
    return texts_df.sparkSession.sparkContext.broadcast(log_frequencies)


def _shared_postings(sketches_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return the prefix shingles that each distinct set shares with others and cannot ignore."""
    originals_df = classes_df.filter(col("copies") > 1).select(
        "digest", col("node").alias("original")
    )
    duplicates_df = sketches_df.join(originals_df, "digest").filter(
        col("node") != col("original")
    )
    distinct_df = anti_join(
        sketches_df, col("node"), duplicates_df.select("node")
    ).select("node", "prefix")
    shared_shingles_df = materialize_as_table(
        distinct_df.select(explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    bloom_filter = build_bloom_filter(shared_shingles_df.select("shingle"))

    def prefilter_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            shingles = batch["prefix"].flatten().to_numpy()
            nodes = np.repeat(
                batch["node"].to_numpy(), batch["prefix"].value_lengths().to_numpy()
            )
            mask = may_contain(bloom_filter.value, shingles)
            yield pa.record_batch({"node": nodes[mask], "shingle": shingles[mask]})

    postings_df = map_batches(
        distinct_df, prefilter_postings, "node long, shingle long"
    )
    by_rarity = sort_array(collect_list(struct("holders", "shingle")))
    num_required = (F.size("by_rarity") - col("ignorable")).cast("int")
    return materialize_as_table(
        postings_df.join(shared_shingles_df, "shingle")
        .groupBy("node")
        .agg(by_rarity.alias("by_rarity"))
        .join(classes_df, "node")
        .filter(num_required > 0)
        .select(
            "node",
            num_required.alias("reach"),
            inline(F.slice("by_rarity", 1, num_required)),
        )
    )


def _assign_blocks(postings_df: DataFrame) -> DataFrame:
    """Return ``(node, blocks)``, the blocks in which each set is compared with others.

    Each shingle maps to the block of the set that contains it and has the most shared shingles.
    This concentrates a cluster's sets in a few blocks and limits replication.
    """
    shingle_blocks_df = materialize_as_table(
        postings_df.groupBy("shingle")
        .agg(
            F.max(struct("reach", "node"))["node"].alias("block"),
            F.count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    blocks = collect_set("block").alias("blocks")
    return postings_df.join(shingle_blocks_df, "shingle").groupBy("node").agg(blocks)


def _group_into_cells(
    texts_df: DataFrame, sketches_df: DataFrame, classes_df: DataFrame
) -> GroupedData:
    """Group block members into cells, each made up of one or two size-bounded parts.

    Members are shuffled as raw text, which compresses to half the size of the shingle sets.
    """
    members_df = materialize_as_table(
        _assign_blocks(_shared_postings(sketches_df, classes_df))
        .join(classes_df, "node")
        .select("key", "node", "copies", "n_shingles", "blocks")
    )
    assignments_df = members_df.select(
        "key", "node", "n_shingles", explode("blocks").alias("block")
    )
    part_fraction = greatest(col("n_shingles") / PART_SHINGLES, lit(1 / PART_SETS))
    capped_fraction = least(part_fraction, lit(0.5))
    part_counts_df = materialize_as_table(
        assignments_df.groupBy("block").agg(ceil(F.sum(capped_fraction)).alias("parts"))
    )

    blocks_by_key = assignments_df.join(part_counts_df, "block").groupBy("key")
    blocks_by_key = blocks_by_key.agg(
        collect_list(struct("block", "parts")).alias("places")
    )
    member_texts_df = semi_join(
        texts_df, col("key"), members_df.select("key")
    ).dropDuplicates(["key"])
    part, other_part = col("part"), col("other")
    return (
        member_texts_df.join(members_df, "key")
        .join(blocks_by_key, "key")
        .select(
            "key.id", "node", "copies", "n_shingles", "text", "blocks", inline("places")
        )
        .withColumn("blocks", F.filter("blocks", lambda block: block < col("block")))
        .withColumn("part", pmod(xxhash64("node"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {"low": least(part, other_part), "high": greatest(part, other_part)}
        )
        .repartition(
            get_shuffle_partitions(texts_df.sparkSession), "block", "low", "high"
        )
        .groupBy("block", "low", "high")
    )


def _links(
    cell: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a cell's similar row pairs and overlaps, skipping pairs that share an earlier block."""
    text_chunks = chunks(cell["text"].chunks)
    sets = [
        shingles
        for chunk in text_chunks
        for shingles in shingle_sets(chunk, similarity.shingle_words)
    ]
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    left_mask = None if low == high else cell["part"].to_numpy() == low
    a, b, overlap = find_similar_sets(sets, similarity.ratio, left_mask)
    if not len(a):
        return a, b, overlap
    earlier_blocks = shared_token_bitmaps(cell["blocks"].to_numpy())
    is_first_block = common_bits(earlier_blocks, a, earlier_blocks, b) == 0
    return a[is_first_block], b[is_first_block], overlap[is_first_block]


def _build_spanning_forest(cell: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return an edge from each linked set to its tree's root, with the number of linked rows."""
    nodes = cell["node"].to_numpy()
    copies = cell["copies"].to_numpy()
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    is_linked = link_counts > 0
    return pa.table(
        {
            "a": nodes[is_linked],
            "b": nodes[roots[is_linked]],
            "n_links": link_counts[is_linked],
        }
    )

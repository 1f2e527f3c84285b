"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by an end token. The end
token also serves as the context of the first word. Tokens are represented by 64-bit hashes.

The root assigns each token the probability ``(count + 0.5) / (N + 0.5 * (V + 1))``. A context
becomes a candidate if it is frequent enough, and a state of the tree if its next-token distribution
diverges from that of its suffix. Each state discounts its counts and backs off to its suffix's
distribution with the remaining probability mass.

The contexts, the vocabulary and the states' distributions all grow with the corpus, so they are
stored in tables. For scoring, the log probability under the longest matching state is decomposed
into a sum along that state's path from the root: each state adds its backoff weight, and each
stored ``(state, token)`` entry adds its gain over backing off. Hot (frequent) states and entries
are broadcast, and the remaining cold ones are looked up with a join, which yields the same sum.
The ``far_*`` columns hold the lookup keys and results for the cold part of the model.

Counts, lookups and lookup results can each be as numerous as the tokens, so all are shuffled in
packed blocks. A text's lookups can be larger than the text itself, so the corpus is scored in
splits, and each split's lookups are released when it finishes. The model is shuffled once, and each
split's lookups are co-partitioned with it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from comanda.llm.batches import (
    with_batch_columns,
    binary_array,
    chunks,
    to_byte_buffers,
    map_batches,
    to_utf8_text,
)
from comanda.llm.blocks import Columns, rebatch, map_buckets, pack_blocks, unpack_column
from comanda.llm.membership import (
    build_bloom_filter,
    build_bloom_filter_from_blocks,
    may_contain,
)
from comanda.llm.words import (
    argsort_hashes,
    mix_hashes,
    fast_word_hashes,
    run_start_mask,
    split_words,
)
from comanda.session import (
    materialize_as_table,
    overridden,
    get_shuffle_partitions,
    shuffled_once,
    temporary_tables,
)

# Broadcast an entry or context if it covers at least this fraction of the training tokens. Keys of
# one kind and depth cover each token at most once, which caps them at 2.5 million of 16 bytes each.
BROADCAST_SHARE = 4e-7

# Approximate number of tokens a task pre-aggregates before shuffling their counts.
_TOKENS_PER_BATCH = 4 << 20

# Target size of a scoring split; splits grow beyond it once MAX_PORTIONS is reached. Each split
# rescans the texts and the model, so capping their number keeps the total work linear.
PORTION_BYTES = 16 << 20
MAX_PORTIONS = 8

# Bucket size, in input text bytes (counts) or keys (model). A task loads one bucket at a time.
_TEXT_BYTES_PER_BUCKET = 4 << 20
_KEYS_PER_BUCKET = 1 << 20

# Each scoring task has a fixed overhead, such as indexing the broadcast model. Once every core has
# a task, size tasks by this many text bytes of a split, or this many model keys.
_TEXT_BYTES_PER_TASK = 16 << 20
_KEYS_PER_TASK = 4 << 20

# Approximate number of lookups, lookup results or model keys a task packs per batch.
_KEYS_PER_PACKING = 1 << 20

# Lookup results for this many consecutive rows are shuffled to the same bucket.
_ROWS_PER_ANSWER_BLOCK = 1 << 12

# Each step is materialized as a table, so Spark can delete its shuffle files before the next step.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Allow a shuffled hash join instead of a sort-merge join if every partition of one side fits this.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}

# Each context is identified by a key. An entry's key is its context's key XOR its token.
_ROOT_KEY = 0
_END_TOKEN = 0x5DEECE66D1234567

# Block kinds used during scoring. Model blocks sort first.
_MODEL, _ROOT_LOOKUPS, _CONTEXT_LOOKUPS = range(3)

# Schema of a lookup result: the requesting row and partial sums over its lookups.
_LOOKUP_RESULT_DTYPES = {
    "row": np.int64,
    "far_known": np.int64,
    "far_root_gain": np.float64,
    "far_context_gain": np.float64,
}

type _Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for growing, pruning and smoothing the tree.

    A candidate context has up to ``max_depth`` tokens and occurs at least ``min_context_count``
    times, regardless of corpus size. It is retained if its Kullback-Leibler divergence from its
    suffix is at least ``min_divergence`` nats and, summed over all its occurrences, at least one
    nat per stored token.

    ``discount`` is subtracted from each count. A token seen only once after a context is not stored
    and backs off to the context's suffix.
    """

    max_depth: int = 3
    min_context_count: int = 10
    min_divergence: float = 0.01
    discount: float = 0.9

    def __post_init__(self) -> None:
        if not 0 < self.discount < 2:
            raise ValueError("discount must lie between 0 and 2")


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``contexts (depth, key, n, backoff)`` holds every candidate, with its log10 backoff weight if it
    is a state and null if it was pruned. ``entries (key, n, gain)`` holds every stored token of
    every state, including the root. ``depth`` is the length of the longest candidate.
    """

    n_tokens: int
    n_distinct: int
    depth: int
    contexts: DataFrame
    entries: DataFrame

    @property
    def states(self) -> DataFrame:
        """The contexts retained after pruning."""
        return self.contexts.where(col("backoff").isNotNull())


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings(), text_col: str = "text"
) -> SuffixTree:
    """Fit a suffix tree on all tokens of ``docs``, in one pass per depth.

    A null or empty text contributes only the end token, and duplicate rows are all counted. Empty
    input yields a root-only tree for which every token is out of vocabulary.
    """
    texts = docs.select(to_utf8_text(text_col).alias("text"))
    spark = docs.sparkSession
    with (
        overridden(spark, _SHUFFLE_CLEANUP_CONF | _SHUFFLED_HASH_JOIN_CONF),
        temporary_tables(spark) as store,
    ):
        return _grow_and_prune(texts, settings, store)


def score_texts(
    docs: DataFrame, tree: SuffixTree, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text, with each token scored under the longest
    state that is a suffix of its context. ``base_score`` uses only the root, and ``n_known`` counts
    the tokens seen in training. A null or empty text consists of only the end token. IDs are passed
    through unchanged, including nulls and duplicates. Other columns are ignored, and empty input
    yields an empty result. ``docs`` is scanned several times, so it must be deterministic.
    """
    spark = docs.sparkSession
    text = col(text_col).cast("string")
    total_bytes = _total_text_bytes(docs.select(text.alias("text")))
    n_splits = min(1 + total_bytes // PORTION_BYTES, MAX_PORTIONS)
    is_hot = col("n") >= BROADCAST_SHARE * tree.n_tokens
    broadcast_model = spark.sparkContext.broadcast(
        (
            tree.depth,
            _collect_arrays(tree.contexts.where(is_hot).select("key", "backoff")),
            _collect_arrays(tree.entries.where(is_hot).select("key", "gain")),
        )
    )
    cold_states = tree.states.where(~is_hot).select("key", "backoff")
    cold_entries = tree.entries.where(~is_hot).select("key", "gain")
    cold_model = cold_entries.union(cold_states)
    schema = """n_tokens long, n_known long, root_gain double, context_gain double,
        far_root binary, far_context binary"""

    with overridden(spark, _SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        n_cold_keys = cold_model.count()
        min_tasks = max(
            total_bytes / n_splits / _TEXT_BYTES_PER_TASK, n_cold_keys / _KEYS_PER_TASK
        )
        cores = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        tasks = max(math.ceil(min_tasks), cores)
        buckets = _bucket_count(spark, max(n_cold_keys / _KEYS_PER_BUCKET, 4 * tasks))
        model = stack.enter_context(
            shuffled_once(_pack_model_blocks(cold_model, buckets), tasks, "bucket")
        )
        filters = [
            build_bloom_filter(cold_states.select("key")),
            build_bloom_filter_from_blocks(model, "key", n_cold_keys),
        ]

        def score_batches(texts: Iterator[pa.Array]) -> Iterator[tuple]:
            yield from map(
                _Scorer(
                    *broadcast_model.value, [bloom.value for bloom in filters]
                ).score,
                texts,
            )

        scored_splits = []
        for split_id in range(n_splits):
            texts = docs.where(pmod(xxhash64(text), lit(n_splits)) == split_id)
            texts = texts.select(
                col(id_col).alias("doc_id"), to_utf8_text(text_col).alias("text")
            )
            partial = with_batch_columns(
                texts.coalesce(tasks), col("text"), schema, score_batches
            ).drop("text")
            with temporary_tables(spark) as store_temp:
                partial = store_temp(
                    partial.withColumn("row", monotonically_increasing_id())
                )
                lookup_totals = _fetched(partial, model, buckets, tasks)
                scored_splits.append(
                    materialize_as_table(_combine_scores(partial, lookup_totals, tree))
                )
    return reduce(DataFrame.union, scored_splits)


def _total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the texts in bytes, counting one byte per end token."""
    return texts.agg(zeroifnull(F.sum(octet_length("text"))) + count("*")).first()[0]


def _bucket_count(spark: SparkSession, needed: float) -> int:
    """Return a bucket count of at least ``needed``, large enough to spread across partitions."""
    return max(math.ceil(needed), 4 * get_shuffle_partitions(spark))


def _pack_model_blocks(cold_model: DataFrame, buckets: int) -> DataFrame:
    """Pack ``(key, gain)`` rows into blocks, storing the gains in ``value``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (batch["key"].to_numpy(), batch["gain"].to_numpy()) for batch in batches
        )
        for keys, gains in rebatch(parts, _KEYS_PER_PACKING):
            yield from pack_blocks(keys, buckets, key=keys, value=gains)

    blocks = map_batches(
        cold_model, pack_batches, "bucket int, key binary, value binary"
    )
    return blocks.withColumn("kind", lit(_MODEL))


def _fetched(
    partial: DataFrame, model: DataFrame, buckets: int, tasks: int
) -> DataFrame:
    """Look up the cold keys of ``partial`` in the ``model`` blocks and sum the results by ``row``.

    A text has keys in most buckets, and the bucket count grows with the corpus. Results therefore
    stay packed in blocks until all results for a text are co-located, and only their sum is emitted
    as a row.
    """

    def aggregate_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            tuple(
                unpack_column([batch], *field)
                for field in _LOOKUP_RESULT_DTYPES.items()
            )
            for batch in blocks
        )
        sums = reduce(_sum_by_row, map(_sum_by_row, rebatch(parts, _KEYS_PER_PACKING)))
        return chunks([pa.record_batch(dict(zip(_LOOKUP_RESULT_DTYPES, sums)))])

    result_blocks = _answer_blocks(
        _pack_lookup_blocks(partial, buckets), model, buckets, tasks
    )
    schema = "row long, far_known long, far_root_gain double, far_context_gain double"
    return map_buckets(result_blocks, aggregate_bucket, schema)


def _pack_lookup_blocks(partial: DataFrame, buckets: int) -> DataFrame:
    """Pack the lookup keys of ``partial`` into blocks, with the requesting ``row`` in ``value``."""

    def explode_keys(batch: pa.RecordBatch, column: str, kind: int) -> Columns:
        data, offsets = to_byte_buffers(batch[column])
        keys = data.view(np.int64)
        rows = np.repeat(batch["row"].to_numpy(), np.diff(offsets) // keys.itemsize)
        return keys, rows, np.full(len(rows), kind, np.int8)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_by_column = {"far_root": _ROOT_LOOKUPS, "far_context": _CONTEXT_LOOKUPS}
        parts = (
            explode_keys(batch, *item)
            for batch in batches
            for item in kind_by_column.items()
        )
        for keys, rows, kinds in rebatch(parts, _KEYS_PER_PACKING):
            for kind in kind_by_column.values():
                mask = kinds == kind
                for blocks in pack_blocks(
                    keys[mask], buckets, key=keys[mask], value=rows[mask]
                ):
                    yield blocks.append_column(
                        "kind", pa.array([kind] * len(blocks), pa.int32())
                    )

    lookup_keys = partial.select("row", "far_root", "far_context")
    return map_batches(
        lookup_keys, pack_batches, "bucket int, key binary, value binary, kind int"
    )


def _answer_blocks(
    lookups: DataFrame, model: DataFrame, buckets: int, tasks: int
) -> DataFrame:
    """Join ``lookups`` to ``model`` and return result blocks. A row's results share one bucket."""

    def join_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, gains = pd.Index([], np.int64), np.empty(0)
        for kind, batches in groupby(blocks, lambda batch: batch["kind"][0].as_py()):
            if kind == _MODEL:
                buffered = list(batches)
                index, gains = _build_gain_index(
                    unpack_column(buffered, "key"),
                    unpack_column(buffered, "value", np.float64),
                )
                continue
            for batch in batches:
                indices = index.get_indexer(unpack_column([batch], "key"))
                rows = unpack_column([batch], "value")[indices >= 0]
                starts = np.flatnonzero(run_start_mask(rows))
                match_counts = np.diff(starts, append=len(rows))
                gain = np.add.reduceat(gains[indices[indices >= 0]], starts)
                if kind == _ROOT_LOOKUPS:
                    yield rows[starts], match_counts, gain, np.zeros_like(gain)
                else:
                    yield rows[starts], np.zeros_like(match_counts), np.zeros_like(
                        gain
                    ), gain

    def pack_results(answers: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        for sums in map(_sum_by_row, rebatch(answers, _KEYS_PER_PACKING)):
            columns = dict(zip(_LOOKUP_RESULT_DTYPES, sums))
            yield from pack_blocks(
                mix_hashes(columns["row"] // _ROWS_PER_ANSWER_BLOCK), buckets, **columns
            )

    schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in _LOOKUP_RESULT_DTYPES)]
    )
    # A union of co-partitioned inputs preserves partitioning, so only the lookups are shuffled.
    blocks = model.union(lookups.repartition(tasks, "bucket"))
    return map_buckets(
        blocks, join_bucket, schema, order_by="kind", combine=pack_results, tasks=tasks
    )


def _sum_by_row(*answers: Columns) -> Columns:
    """Group the lookup results in ``answers`` by row and sum each value column."""
    rows, *value_columns = map(np.concatenate, zip(*answers))
    group_ids, unique_rows = pd.factorize(rows)
    return unique_rows, *(
        np.bincount(group_ids, column).astype(column.dtype) for column in value_columns
    )


def _build_gain_index(
    keys: np.ndarray, gains: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return an index of the distinct ``keys`` and their gains, summed on hash collisions."""
    gain_by_key = pd.Series(gains, keys)
    if not gain_by_key.index.is_unique:
        gain_by_key = gain_by_key.groupby(level=0).sum()
    return gain_by_key.index, gain_by_key.to_numpy()


def _combine_scores(
    partial: DataFrame, lookup_totals: DataFrame, tree: SuffixTree
) -> DataFrame:
    """Combine each text's partial scores from the broadcast model with its cold lookup totals."""
    oov_log_prob = math.log10(0.5 / (tree.n_tokens + 0.5 * (tree.n_distinct + 1)))
    base_score = (
        col("n_tokens") * oov_log_prob + col("root_gain") + zeroifnull("far_root_gain")
    )
    return partial.join(lookup_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("far_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("context_gain") + zeroifnull("far_context_gain")).alias(
            "score"
        ),
    )


def _grow_and_prune(
    texts: DataFrame, settings: TreeSettings, store: _Store
) -> SuffixTree:
    """Generate candidate contexts one depth at a time, then prune them bottom-up."""
    spark = texts.sparkSession
    buckets = _bucket_count(spark, _total_text_bytes(texts) / _TEXT_BYTES_PER_BUCKET)
    counts = materialize_as_table(_count_successors(texts, [], buckets, min_count=1))
    n_tokens, n_distinct = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    n = col("n")
    root = counts.select(
        "token",
        col("token").alias("key"),
        lit(_ROOT_KEY).cast("long").alias("key_above"),
        n,
        ((n + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))).alias("p_above"),
        log10(2 * n + 1).alias("gain"),
    )

    entry_key = col("context").bitwiseXOR(col("token"))
    stats_by_depth = [root]
    evaluated_levels = []
    filters = []
    for depth in range(1, settings.max_depth + 1):
        candidates = store(
            _extend_contexts(
                stats_by_depth[-1], depth, max(settings.min_context_count, 2)
            )
        )
        if candidates.isEmpty():
            break
        filters.append(build_bloom_filter(candidates.select("context")))
        with temporary_tables(spark) as store_temp:
            successors = store_temp(
                _count_successors(texts, filters, buckets, min_count=2)
            )
            if depth == 1:
                successor_stats = _join_root_stats(
                    candidates, successors, root, n_tokens
                )
            else:
                successor_stats = _join_suffix_stats(
                    candidates,
                    successors,
                    stats_by_depth[-1],
                    evaluated_levels[-1],
                    settings,
                )
            stats_by_depth.append(store(successor_stats).withColumn("key", entry_key))
        evaluated_levels.append(
            store(_evaluate_divergence(candidates, stats_by_depth[-1], settings))
        )

    entries = root.select("key", "n", "gain")
    # Without limit(0), executors would start a second Python worker pool just to read zero rows.
    contexts = spark.createDataFrame(
        [], "depth int, key long, n long, backoff double"
    ).limit(0)
    for depth, level in enumerate(_mark_retained(evaluated_levels, store), 1):
        backoff = when(col("retained"), log10("backoff"))
        contexts = contexts.union(level.select(lit(depth), "context", "total", backoff))
        level_entries = _smooth_entries(
            level.where("retained"), stats_by_depth[depth], settings
        )
        entries = entries.union(
            materialize_as_table(level_entries.select(*entries.columns))
        )
    return SuffixTree(
        n_tokens,
        n_distinct,
        len(evaluated_levels),
        materialize_as_table(contexts),
        entries,
    )


def _collect_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect the columns of ``df`` as NumPy arrays, converting nulls to NaN."""
    return [column.to_numpy() for column in df.toArrow().columns]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens, prefixed with one end token, and the token count per text."""
    words = split_words(texts)
    return (
        np.insert(fast_word_hashes(words.values), words.offsets, _END_TOKEN),
        words.counts + 1,
    )


def _contexts_at(
    tokens: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the ``positions`` with ``depth`` tokens of context in their text, and the context keys.

    Every input position must already have a context of ``depth - 1`` tokens.
    """
    if depth > 1:
        positions = positions[tokens[positions - depth + 1] != _END_TOKEN]
    keys = np.full(len(positions), _ROOT_KEY)
    for lag in range(depth, 0, -1):
        keys = mix_hashes(keys ^ tokens[positions - lag])
    return positions, keys


def _count_successors(
    texts: DataFrame, filters: Sequence[Broadcast], buckets: int, min_count: int
) -> DataFrame:
    """Return ``(context, token, n)`` counts at depth ``len(filters)``, where 0 is the root.

    ``filters`` holds a Bloom filter of each depth's candidates, so false positives are counted too.
    """

    def extract_pairs(batch: pa.RecordBatch) -> Columns:
        tokens, _ = _tokenize(batch["text"])
        positions, keys = _contexts_at(tokens, np.arange(1, len(tokens)), 0)
        for depth, bloom in enumerate(filters, 1):
            positions, keys = _contexts_at(tokens, positions, depth)
            maybe_candidate = may_contain(bloom.value, keys)
            positions = positions[maybe_candidate]
            keys = keys[maybe_candidate]
        return keys, tokens[positions], np.ones(len(positions), np.int32)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_batches = rebatch(map(extract_pairs, chunks(batches)), _TOKENS_PER_BATCH)
        for contexts, tokens, n in starmap(_sum_pair_counts, pair_batches):
            yield from pack_blocks(
                contexts ^ tokens, buckets, context=contexts, token=tokens, n=n
            )

    def aggregate_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = list(blocks)
        n = unpack_column(buffered, "n", np.int32).astype(np.int64)
        contexts, tokens, n = _sum_pair_counts(
            unpack_column(buffered, "context"), unpack_column(buffered, "token"), n
        )
        counts = pa.record_batch({"context": contexts, "token": tokens, "n": n})
        yield from chunks([counts.filter(pa.array(n >= min_count))])

    partial_counts = map_batches(
        texts, pre_aggregate, "bucket int, context binary, token binary, n binary"
    )
    return map_buckets(
        partial_counts, aggregate_bucket, "context long, token long, n long"
    )


def _sum_pair_counts(
    contexts: np.ndarray, tokens: np.ndarray, n: np.ndarray
) -> Columns:
    """Sum counts per ``(context, token)`` by sorting, which uses less memory than a hash table."""
    keys = contexts ^ tokens
    order = argsort_hashes(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    n = np.add.reduceat(n[order], starts, dtype=n.dtype)
    first_indices = order[starts]
    return contexts[first_indices], tokens[first_indices], n


def _extend_contexts(
    entries: DataFrame, depth: int, min_context_count: int
) -> DataFrame:
    """Build ``(context, suffix, total)`` candidates by appending a frequent token to its context."""

    def compute_context_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, suffix_entry_keys, totals = (
                column.to_numpy() for column in batch.columns
            )
            suffixes = mix_hashes(suffix_entry_keys) if depth > 1 else suffix_entry_keys
            yield pa.record_batch(
                {"context": mix_hashes(keys), "suffix": suffixes, "total": totals}
            )

    frequent = entries.where(col("n") >= min_context_count)
    if depth > 1:
        frequent = frequent.where(col("token") != _END_TOKEN)
    frequent = frequent.select("key", "key_above", "n")
    return map_batches(
        frequent, compute_context_keys, "context long, suffix long, total long"
    )


def _join_successors(
    candidates: DataFrame,
    successors: DataFrame,
    suffix_entries: DataFrame,
    suffix_freq: Column,
    suffix_prob: Column,
) -> DataFrame:
    """Join candidates to their successors, adding each token's statistics under the suffix.

    ``suffix_freq`` (relative frequency) and ``suffix_prob`` (smoothed probability) are expressions
    over the suffix's entry: its count ``n_above`` and the probability ``p_beyond`` it backs off to.
    """
    suffix_stats = suffix_entries.where(col("n") > 1).select("key", "n", "p_above")
    suffix_stats = suffix_stats.toDF("key_above", "n_above", "p_beyond")
    return (
        successors.join(candidates, "context")
        .join(suffix_stats, col("key_above") == col("suffix").bitwiseXOR(col("token")))
        .withColumns({"share_above": suffix_freq, "p_above": suffix_prob})
        .select("context", "total", "token", "n", "key_above", "share_above", "p_above")
    )


def _join_root_stats(
    candidates: DataFrame, successors: DataFrame, root: DataFrame, n_tokens: int
) -> DataFrame:
    """Apply ``_join_successors`` to one-token contexts. Root probabilities are used as is."""
    return _join_successors(
        candidates, successors, root, col("n_above") / n_tokens, col("p_beyond")
    )


def _join_suffix_stats(
    candidates: DataFrame,
    successors: DataFrame,
    suffix_entries: DataFrame,
    suffixes: DataFrame,
    settings: TreeSettings,
) -> DataFrame:
    """Apply ``_join_successors`` to longer contexts, given their evaluated ``suffixes``.

    Each suffix's backoff weight is joined to its candidates, which are far fewer than its entries.
    """
    weights = suffixes.select("context", "total", "backoff")
    weighted_candidates = candidates.join(
        weights.toDF("suffix", "total_above", "backoff_above"), "suffix"
    )
    n, total = col("n_above"), col("total_above")
    suffix_prob = (n - settings.discount) / total + col("backoff_above") * col(
        "p_beyond"
    )
    return _join_successors(
        weighted_candidates, successors, suffix_entries, n / total, suffix_prob
    )


def _evaluate_divergence(
    candidates: DataFrame, successor_stats: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Add the ``diverges`` flag and the ``backoff`` weight to each candidate."""
    freq = col("n") / col("total")
    discounted_prob = (col("n") - settings.discount) / col("total")
    suffix_freq = col("share_above")
    residual, suffix_residual = (
        greatest(1 - F.sum(column), lit(1e-12)) for column in (freq, suffix_freq)
    )
    divergence = F.sum(freq * log(freq / suffix_freq)) + residual * log(
        residual / suffix_residual
    )
    threshold = greatest(count("*") / col("total"), lit(settings.min_divergence))
    evaluated = (
        successor_stats.groupBy("context", "total")
        .agg(
            (divergence >= threshold).alias("diverges"),
            (1 - F.sum(discounted_prob)).alias("backoff"),
        )
        .drop("total")
    )
    return candidates.join(evaluated, "context", "left").fillna(
        {"diverges": False, "backoff": 1.0}
    )


def _smooth_entries(
    contexts: DataFrame, successor_stats: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Compute the smoothed ``(key, n, gain)`` entries of the evaluated ``contexts``."""
    discounted_prob = (col("n") - settings.discount) / col("total")
    backoff_prob = col("backoff") * col("p_above")
    return successor_stats.join(
        contexts.select("context", "backoff"), "context"
    ).select("key", "n", log10(1 + discounted_prob / backoff_prob).alias("gain"))


def _mark_retained(evaluated_levels: list[DataFrame], store: _Store) -> list[DataFrame]:
    """Flag the diverging candidates at each depth, and all their suffixes, as ``retained``."""
    levels = []
    for level in reversed(evaluated_levels):
        retained = col("diverges")
        if levels:
            required_suffixes = (
                levels[0]
                .where("retained")
                .select(col("suffix").alias("context"))
                .distinct()
            )
            level = level.join(
                required_suffixes.withColumn("needed", lit(True)), "context", "left"
            )
            retained |= col("needed").isNotNull()
        levels.insert(0, store(level.withColumn("retained", retained)))
    return levels


class _Scorer:
    """Computes partial scores from the broadcast model and lists the cold keys to look up.

    Frequent pruned contexts are broadcast too, so that no hot key reaches the join. Cold states
    have their own Bloom filter, because the entries would saturate a shared one.
    """

    def __init__(
        self,
        depth: int,
        contexts: Sequence[np.ndarray],
        entries: Sequence[np.ndarray],
        cold_filters: Sequence[np.ndarray],
    ) -> None:
        self._contexts, self._entries = (
            (pd.Index(keys), np.append(values, 0.0), cold_filter)
            for (keys, values), cold_filter in zip((contexts, entries), cold_filters)
        )
        self._depth = depth

    def score(self, texts: pa.Array) -> tuple:
        tokens, counts = _tokenize(texts)
        text_indices = np.repeat(np.arange(-1, len(counts)), np.append(1, counts))

        def sum_by_text(
            positions: np.ndarray, values: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(text_indices[positions], values, len(counts))

        def pack_keys_by_text(positions: np.ndarray, keys: np.ndarray) -> pa.Array:
            offsets = np.append(0, np.cumsum(sum_by_text(positions))) * keys.itemsize
            return binary_array(
                keys[np.argsort(positions, kind="stable")], offsets
            ).cast(pa.binary())

        all_positions = np.arange(1, len(tokens))
        is_hot, gains, cold_indices = self._look_up(self._entries, tokens[1:])
        root_totals = sum_by_text(all_positions[is_hot]), sum_by_text(
            all_positions, gains
        )
        root_lookups = pack_keys_by_text(
            all_positions[cold_indices], tokens[1:][cold_indices]
        )

        context_gain = np.zeros(len(counts))
        cold_positions = [all_positions[:0]]
        cold_keys = [tokens[:0]]
        positions = all_positions
        for depth in range(1, self._depth + 1):
            positions, keys = _contexts_at(tokens, positions, depth)
            is_hot, backoffs, cold_indices = self._look_up(self._contexts, keys)
            maybe_state = is_hot & ~np.isnan(backoffs)
            maybe_state[cold_indices] = True
            cold_positions.append(positions[cold_indices])
            cold_keys.append(keys[cold_indices])

            positions = positions[maybe_state]
            keys = keys[maybe_state] ^ tokens[positions]
            _, gains, cold_indices = self._look_up(self._entries, keys)
            context_gain += sum_by_text(positions, gains + backoffs[maybe_state])
            cold_positions.append(positions[cold_indices])
            cold_keys.append(keys[cold_indices])
        context_lookups = pack_keys_by_text(
            np.concatenate(cold_positions), np.concatenate(cold_keys)
        )
        return counts, *root_totals, context_gain, root_lookups, context_lookups

    def _look_up(
        self, broadcast_table: tuple, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a hit mask, each key's value (0 on a miss), and the indices of likely cold keys."""
        index, values, cold_filter = broadcast_table
        indices = index.get_indexer(keys)
        missing = np.flatnonzero(indices < 0)
        return (
            indices >= 0,
            values[indices],
            missing[may_contain(cold_filter, keys[missing])],
        )

"""Compare the suffix tree with a dictionary-based, token-by-token reference implementation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
import xxhash

from comanda import session
from comanda.llm import membership, suffix_tree
from comanda.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, spaced_words

END = " "
SETTINGS = TreeSettings(min_context_count=6)


class ReferenceTree:
    def __init__(self, texts, settings: TreeSettings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self._positions(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_count = settings.min_context_count
        frequent = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        self.states = {
            c[n:] for c in filter(self._diverges, frequent) for n in range(len(c))
        }
        self.rejected = set(frequent) - self.states
        self.rests = {
            state: 1 - sum(self._kept(state, token) for token in self.after[state])
            for state in self.states
        }

    def score(self, text) -> tuple:
        positions = list(self._positions(text))
        base_score = 0.0
        score = 0.0
        for history, token in positions:
            suffixes = (history[start:] for start in range(len(history)))
            state = next((suffix for suffix in suffixes if suffix in self.states), ())
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(state, token))
        return (
            len(positions),
            sum(token in self.after[()] for _, token in positions),
            base_score,
            score,
        )

    def probability(self, state: tuple, token: str) -> float:
        if state:
            return self._kept(state, token) + self.rests[state] * self.probability(
                state[1:], token
            )
        root = self.after[()]
        return (root[token] + 0.5) / (self.totals.get((), 0) + 0.5 * (len(root) + 1))

    def _kept(self, state: tuple, token: str) -> float:
        count = self.after[state][token]
        return (
            (count - self.settings.discount) / self.totals[state] if count > 1 else 0.0
        )

    def _diverges(self, context: tuple) -> bool:
        stored_tokens = [
            token for token, count in self.after[context].items() if count > 1
        ]
        child, parent = (
            [self.after[ctx][token] / self.totals[ctx] for token in stored_tokens]
            for ctx in (context, context[1:])
        )
        child, parent = (
            [*probs, max(1 - sum(probs), 1e-12)] for probs in (child, parent)
        )
        divergence = sum(p * math.log(p / q) for p, q in zip(child, parent))
        return divergence >= max(
            len(stored_tokens) / self.totals[context], self.settings.min_divergence
        )

    def _positions(self, text):
        tokens = (END, *spaced_words(text), END)
        for i in range(1, len(tokens)):
            yield tokens[max(i - self.settings.max_depth, 0) : i], tokens[i]


def generate_phrase_text(rng: random.Random, num_phrases: int) -> str:
    phrases = [
        "The cat sat down",
        "a cat ran off",
        "the dog sat up",
        "one cat sat still",
        "and",
    ]
    return " ".join(
        rng.choice([*phrases, generate_text(rng, 2)]) for _ in range(num_phrases)
    )


@pytest.fixture(scope="module")
def trees(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *(generate_phrase_text(rng, rng.randint(1, 30)) for _ in range(150)),
    ]
    docs = documents(spark, [(None, text, 0) for text in texts], ", token int")
    return fit_suffix_tree(docs, SETTINGS), ReferenceTree(texts, SETTINGS)


def test_contexts_are_retained_by_divergence(trees):
    tree, reference = trees
    depths = Counter(map(len, reference.states))
    assert Counter(state.depth for state in tree.states.collect()) == depths
    assert ("one", "cat", "sat") in reference.states and (
        "cat",
        "ran",
    ) in reference.rejected


def test_state_probabilities_sum_to_one(trees):
    _, reference = trees
    tokens = [*reference.after[()], "never seen"]
    for state in [(), *reference.states]:
        assert sum(
            reference.probability(state, token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("share, filter_words", [(0, 1 << 22), (0.01, 1 << 22), (1, 1)])
def test_scores_are_independent_of_broadcast_settings(
    spark, monkeypatch, trees, share, filter_words
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", share)
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", filter_words)
    tree, reference = trees
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_phrase_text(rng, size) for size in (1, 2, 5, 40, 30_000)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0])]
    scored = score_texts(
        documents(spark, [(*row, 0) for row in rows], ", row int"), tree
    ).collect()
    assert len(scored) == len(rows)
    for doc_id, *metrics in scored:
        assert metrics == pytest.approx(reference.score(texts[doc_id or 0]), rel=1e-9)
    longest = max(scored, key=lambda row: row.n_tokens)
    assert longest.score > 0.7 * longest.base_score


def test_rare_context_is_retained_in_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 0.01)
    rare_texts = ["red fox runs far", "old fox runs home"]
    texts = [*rare_texts * 10, *["seen too seldom"] * 9, "so on " * 100_000]
    tree = fit_suffix_tree(documents(spark, enumerate(texts)))
    reference = ReferenceTree(texts, TreeSettings())
    assert ("red", "fox", "runs") in reference.states and (
        "too",
    ) not in reference.states
    eval_texts = [*rare_texts, "red fox runs home", "seen too seldom", "so on red fox"]
    scored = sorted(
        score_texts(documents(spark, enumerate(eval_texts)), tree).collect()
    )
    for (_, *metrics), text in zip(scored, eval_texts, strict=True):
        assert metrics == pytest.approx(reference.score(text), rel=1e-9)
    assert tree.states.count() == len(reference.states)


def list_stored_files(spark) -> set[Path]:
    return set(Path(urlparse(session.shared_folder(spark)).path).rglob("*.parquet"))


def get_input_files(*dfs) -> set[Path]:
    return {Path(urlparse(file).path) for df in dfs for file in df.inputFiles()}


def test_intermediate_files_are_cleaned_up(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    unrelated_df = session.materialize_as_table(spark.range(1))
    docs = documents(spark, enumerate(["a b c", "b a c"] * 10))
    files_before = list_stored_files(spark)
    tree = fit_suffix_tree(docs, TreeSettings(max_depth=1))
    scored = score_texts(docs, tree)
    assert files_before == get_input_files(unrelated_df)
    assert list_stored_files(spark) == files_before | get_input_files(
        tree.contexts, tree.entries, scored
    )


def test_lookups_are_materialized_one_batch_at_a_time(spark, monkeypatch, trees):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 1)
    monkeypatch.setattr(suffix_tree, "PORTION_BYTES", 1)
    monkeypatch.setattr(suffix_tree, "MAX_PORTIONS", 3)
    original_fetch = suffix_tree._fetched
    batch_sizes = []
    previous_files = set()

    def spy_fetch(partial_df, *model_args):
        assert not previous_files & list_stored_files(spark)
        previous_files.update(get_input_files(partial_df))
        batch_sizes.append(partial_df.count())
        return original_fetch(partial_df, *model_args)

    monkeypatch.setattr(suffix_tree, "_fetched", spy_fetch)
    (tree, reference), rng = trees, random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(generate_phrase_text(rng, 20) for _ in range(200))]
    scored = sorted(score_texts(documents(spark, enumerate(texts)), tree).collect())
    for (_, *metrics), text in zip(scored, texts, strict=True):
        assert metrics == pytest.approx(reference.score(text), rel=1e-9)
    assert sum(batch_sizes) == len(texts) and max(batch_sizes) < len(texts) / 2


@pytest.mark.parametrize("buckets", [4, 40])
def test_lookup_results_are_combined_per_text_across_buckets(
    spark, monkeypatch, trees, buckets
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 1)
    monkeypatch.setattr(suffix_tree, "_bucket_count", lambda *_: buckets)
    original_map_buckets = suffix_tree.map_buckets
    row_counts = []

    def spy_map_buckets(*args, **kwargs):
        result_df = original_map_buckets(*args, **kwargs)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(suffix_tree, "map_buckets", spy_map_buckets)
    (tree, reference), rng = trees, random.Random(3)
    texts = [generate_phrase_text(rng, 40) for _ in range(200)]
    scored = sorted(score_texts(documents(spark, enumerate(texts)), tree).collect())
    for (_, *metrics), text in zip(scored, texts, strict=True):
        assert metrics == pytest.approx(reference.score(text), rel=1e-9)
    assert len(texts) <= sum(row_counts) < 1.1 * len(texts)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("unites_in_place", [True, False])
def test_batched_lookups_do_not_reshuffle_model(
    spark, monkeypatch, trees, unites_in_place
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 1)
    monkeypatch.setattr(suffix_tree, "PORTION_BYTES", 1)
    monkeypatch.setattr(suffix_tree, "MAX_PORTIONS", 2)
    original_answer_blocks = suffix_tree._answer_blocks
    plans = []

    def spy_answer_blocks(*args):
        result_df = original_answer_blocks(*args)
        plans.append(re.findall("Union|Exchange", get_executed_plan(result_df)))
        return result_df

    monkeypatch.setattr(suffix_tree, "_answer_blocks", spy_answer_blocks)
    (tree, reference), rng = trees, random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *(generate_phrase_text(rng, 20) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0])]
    shared_dir = Path(urlparse(session.shared_folder(spark)).path)
    checkpoints = set(shared_dir.rglob("rdd-*"))
    with session.overridden(
        spark, {"spark.sql.unionOutputPartitioning": str(unites_in_place)}
    ):
        scored = score_texts(documents(spark, rows), tree).collect()
    assert len(scored) == len(rows) and set(shared_dir.rglob("rdd-*")) <= checkpoints
    for doc_id, *metrics in scored:
        assert metrics == pytest.approx(reference.score(texts[doc_id or 0]), rel=1e-9)
    if unites_in_place:
        assert plans == [["Union", "Exchange"]] * 2


def test_entries_are_joined_to_their_weights_once(spark, monkeypatch):
    original_store = session._stored
    join_shuffles = []

    def spy_store(df, path):
        shuffles = get_executed_plan(df).split("Exchange hashpartitioning(")[1:]
        join_shuffles.extend(
            s for s in shuffles if s.startswith("context") and "p_above" in s
        )
        return original_store(df, path)

    monkeypatch.setattr(session, "_stored", spy_store)
    docs = documents(spark, enumerate(["a b c", "b a c", None, ""] * 10))
    with session.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tree = fit_suffix_tree(docs, TreeSettings(max_depth=2))
    assert len(join_shuffles) == tree.depth == 2


def test_lookup_results_are_aggregated_across_small_batches(spark, monkeypatch, trees):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 1)
    monkeypatch.setattr(suffix_tree, "_KEYS_PER_PACKING", 5)
    monkeypatch.setattr(suffix_tree, "_ROWS_PER_ANSWER_BLOCK", 3)
    (tree, reference), rng = trees, random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *(generate_phrase_text(rng, 20) for _ in range(30))]
    with session.overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}
    ):
        scored = sorted(score_texts(documents(spark, enumerate(texts)), tree).collect())
    for (_, *metrics), text in zip(scored, texts, strict=True):
        assert metrics == pytest.approx(reference.score(text), rel=1e-9)


def test_only_long_words_are_hashed_individually(monkeypatch):
    hashed_words = []
    monkeypatch.setattr(
        xxhash, "xxh3_64_intdigest", lambda word: hashed_words.append(word) or 1
    )
    _, counts = suffix_tree._tokenize(
        pa.array([generate_text(random.Random(5), 500), "x" * 100])
    )
    assert counts.tolist() == [501, 2] and hashed_words == [b"x" * 100]


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert score_texts(documents(spark, [(1, "a b")]), tree).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), tree).collect() == []

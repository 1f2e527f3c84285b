"""Hierarchical language identification: predict the family, then the language within it.

Each classifier is a linear support vector machine (SVM) over hashed byte n-grams of the full text.
Families are classified one-vs-rest and languages within a family one-vs-one, so each pairwise
classifier can focus on the features that separate two closely related languages. Classifiers are
trained in parallel, one per task, on a bounded sample. Prediction requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    col,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from comanda.functions.rules import map_value
from comanda.llm.batches import (
    with_batch_columns,
    chunks,
    to_byte_buffers,
    map_batches,
    to_utf8_text,
)
from comanda.llm.words import run_start_mask

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNDETERMINED = "und"

FEATURE_BITS = 16
NGRAM_LENGTHS = (2, 3, 4)
_BUCKET_TYPE = np.min_scalar_type((1 << FEATURE_BITS) - 1)

# Each classifier takes 256 KB, so this caps the broadcast model at 256 MB.
MAX_CLASSIFIERS = 1024

# Scaled so that a text exactly on a classifier's margin gets a confidence of 0.98.
_SIGMOID_SCALE = 4.0

# Lowercases A-Z and maps every non-letter ASCII character to a space.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower()) if chr(code).isalpha() else ord(" ")
    for code in range(256)
)

BinaryProblem = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and SVM weights per ``(positive, negative)`` binary problem."""

    families: tuple[tuple[str, ...], ...]
    machines: Mapping[BinaryProblem, np.ndarray]


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    penalty: float = 10.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``sample_per_language`` full texts per language.

    Sampling is based on a row hash, so it is deterministic. Ids are not used as features, and
    duplicate rows count once. Rows with no label or no letters are ignored; if no rows remain, the
    model has no languages. ``penalty`` is the cost of a margin violation (the SVM's C parameter).
    """
    labelled_df = docs.select(
        col(label_col).cast("string").alias("label"),
        to_utf8_text(text_col).alias("text"),
        pmod(xxhash64(id_col, text_col), lit(1 << 52)).alias("draw"),
    ).filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_count = approx_count_distinct("draw", rsd=0.04)
    label_counts = dict(
        labelled_df.groupBy("label").agg(distinct_count).take(MAX_CLASSIFIERS + 1)
    )

    family_by_language = {
        code: (name,) for name, codes in families.items() for code in codes
    }
    languages_by_family: dict[object, list[str]] = {}
    for language in sorted(label_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    model_families = tuple(tuple(members) for members in languages_by_family.values())
    problems = [
        *_one_vs_rest_problems(model_families),
        *(pair for family in model_families for pair in _one_vs_one_problems(family)),
    ]
    if len(problems) > MAX_CLASSIFIERS:
        raise ValueError(f"These languages need more than {MAX_CLASSIFIERS} machines")
    if not problems:
        return LanguageModel(model_families, {})
    sample_df = _sample_per_language(labelled_df, label_counts, sample_per_language)
    return LanguageModel(
        model_families,
        _train_classifiers(sample_df, problems, 2 * sample_per_language, penalty),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to ``docs``, based only on the full text.

    Selects the family with the largest margin, then the language in it with the most one-vs-one
    votes. Ties are broken by the largest minimum margin, then alphabetically. The score is the
    family confidence multiplied by the language's lowest pairwise confidence.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Duplicate rows are preserved. Other columns pass through unless their names
    collide with an output column. Empty input returns an empty result.
    """
    families = model.families
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(dict(model.machines))

    def predict_batches(texts: Iterator[pa.Array]) -> Iterator[tuple]:
        classifier = _LanguageClassifier(families, weights_broadcast.value)
        for chunk in texts:
            letter_mask = pc.match_substring_regex(chunk, r"\pL").to_pylist()
            predictions = [
                (
                    classifier.decide(*vector)
                    if has_letter and families
                    else (UNDETERMINED, 0.0)
                )
                for vector, has_letter in zip(_vectorize_texts(chunk), letter_mask)
            ]
            yield tuple(zip(*predictions))

    return with_batch_columns(
        docs, to_utf8_text(text_col), "lang_pred string, score double", predict_batches
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, that are classified as one of ``languages`` with at least ``min_score``.

    The defaults accept any language in the model, including an even mix of two, which scores just
    under 0.5. If the model has no languages, only texts with no letters are dropped.
    """
    if not model.families:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    if languages is None:
        languages = [language for family in model.families for language in family]
    wrapped_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    is_confident = (col("score") >= min_score) & (col("score") > 0)
    predictions_df = identify_languages(wrapped_df, model)
    return predictions_df.filter(
        col("lang_pred").isin(list(languages)) & is_confident
    ).select("row.*")


def _one_vs_rest_problems(families: Sequence[tuple[str, ...]]) -> list[BinaryProblem]:
    all_languages = [language for family in families for language in family]
    problems = [
        (family, tuple(name for name in all_languages if name not in family))
        for family in families
    ]
    return problems if len(families) > 1 else []


def _one_vs_one_problems(family: tuple[str, ...]) -> list[BinaryProblem]:
    return [((first,), (second,)) for first, second in combinations(family, 2)]


def _vectorize_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse unit vector per text: n-gram hash buckets and sqrt relative frequencies."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    for chunk in chunks([texts], 1 << 17):
        data, offsets = to_byte_buffers(
            pc.binary_join_element_wise(space, chunk, space, empty)
        )
        folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        keep_mask = (folded != ord(" ")) | run_start_mask(folded)
        keep_mask[offsets[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        normalized = folded[positions].astype(np.uint32)
        offsets = np.searchsorted(positions, offsets)

        buckets, ngrams = {}, normalized
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            ngrams = ngrams[:-1] << 8 | normalized[length - 1 :]
            buckets[length] = ngrams * 0x9E3779B1 >> (32 - FEATURE_BITS)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text_buckets = [
                buckets[n][start : max(end - n + 1, start)] for n in NGRAM_LENGTHS
            ]
            sorted_buckets = np.sort(np.concatenate(text_buckets))
            run_bounds = np.flatnonzero(np.append(run_start_mask(sorted_buckets), True))
            frequencies = (run_bounds[1:] - run_bounds[:-1]).astype(np.float32) / max(
                len(sorted_buckets), 1
            )
            yield sorted_buckets[run_bounds[:-1]].astype(np.intp), np.sqrt(frequencies)


def _sample_per_language(
    labelled_df: DataFrame, label_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Return up to ``limit`` rows per language with the lowest ``draw`` hash, adding ``rank``.

    Rows are prefiltered by hash so that few extra rows are shuffled. Duplicate rows have the same
    hash, so ``label_counts`` must be distinct counts or the sample would be too small.
    """
    cutoffs = {
        label: (1.2 * limit + 20) / count * (1 << 52)
        for label, count in label_counts.items()
    }
    candidates_df = labelled_df.filter(
        col("draw") <= map_value(col("label"), cutoffs)
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= limit)


def _train_classifiers(
    sample_df: DataFrame,
    problems: list[BinaryProblem],
    rows_per_class: int,
    penalty: float,
) -> dict[BinaryProblem, np.ndarray]:
    """Train one SVM per binary problem, each in a single task.

    ``rows_per_class`` is split evenly among the languages in a class. Rows are shuffled as raw
    text, which is several times smaller than the feature vectors.
    """

    def in_class_sample(languages: tuple[str, ...]) -> Column:
        return col("label").isin(*languages) & (
            col("rank") <= math.ceil(rows_per_class / len(languages))
        )

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in chunks(batches):
            ids_and_labels = zip(
                batch["contest"].to_pylist(), batch["label"].to_pylist()
            )
            for (problem_id, label), (buckets, values) in zip(
                ids_and_labels, _vectorize_texts(batch["text"])
            ):
                target = 1 if label in problems[problem_id][0] else -1
                yield problem_id, (buckets.astype(_BUCKET_TYPE), values), target

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for problem_id, examples in groupby(iter_examples(batches), itemgetter(0)):
            _, vectors, targets = zip(*examples)
            weights = _fit_linear_svm(vectors, targets, penalty)
            yield pa.record_batch(
                {"contest": [problem_id], "weights": [weights.tobytes()]}
            )

    problem_ids = [
        when(in_class_sample(pos) | in_class_sample(neg), i)
        for i, (pos, neg) in enumerate(problems)
    ]
    partitioned_df = (
        sample_df.withColumn("contest", explode(array_compact(array(*problem_ids))))
        .repartition(4 * len(problems), "contest")
        .sortWithinPartitions("contest", "rank", "label")
    )
    weights_df = map_batches(
        partitioned_df, train_partition, "contest long, weights binary"
    )
    return {
        problems[i]: np.frombuffer(weights, np.float32)
        for i, weights in weights_df.collect()
    }


def _fit_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: Sequence[int],
    penalty: float,
) -> np.ndarray:
    """Fit hinge-loss SVM weights by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    multipliers = [0.0] * len(targets)
    permutation = np.random.default_rng(0).permutation
    for _ in range(30):
        max_step = 0.0
        for row in permutation(len(targets)).tolist():
            buckets, values = vectors[row]
            slack = 1 - targets[row] * float(weights.take(buckets) @ values)
            if (
                step := min(max(multipliers[row] + slack, 0.0), penalty)
                - multipliers[row]
            ):
                multipliers[row] += step
                weights[buckets] += step * targets[row] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.1:
            break
    return weights


class _LanguageClassifier:
    """Applies all family classifiers, then only the predicted family's one-vs-one classifiers."""

    def __init__(
        self,
        families: Sequence[tuple[str, ...]],
        weights_by_problem: Mapping[BinaryProblem, np.ndarray],
    ) -> None:
        self._families = families
        self._by_family = [
            weights_by_problem[problem] for problem in _one_vs_rest_problems(families)
        ]
        self._by_duel = [
            [weights_by_problem[pair] for pair in _one_vs_one_problems(family)]
            for family in families
        ]

    def decide(self, buckets: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        family_margins = [
            float(weights.take(buckets) @ values) for weights in self._by_family
        ] or [np.inf]
        family_index = family_margins.index(max(family_margins))
        pair_margins = {language: [np.inf] for language in self._families[family_index]}
        for (first, second), weights in zip(
            combinations(pair_margins, 2), self._by_duel[family_index]
        ):
            margin = float(weights.take(buckets) @ values)
            pair_margins[first].append(margin)
            pair_margins[second].append(-margin)
        predicted = max(
            pair_margins,
            key=lambda lang: (
                sum(m > 0 for m in pair_margins[lang]),
                min(pair_margins[lang]),
            ),
        )
        return predicted, _margin_to_confidence(
            family_margins[family_index]
        ) * _margin_to_confidence(min(pair_margins[predicted]))


def _margin_to_confidence(margin: float) -> float:
    return float(0.5 + 0.5 * np.tanh(_SIGMOID_SCALE * margin / 2))

"""Quality filtering: fixed thresholds, then robust outlier detection within each cohort.

Only built-in DataFrame functions are used, so no Python runs on the executors. The text column is
scanned once, and all later passes work on a few numeric statistics per document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    max_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from comanda.llm.batches import to_utf8_text
from comanda.llm.expressions import bind_once, split_non_empty
from comanda.llm.membership import row_key, anti_join
from comanda.llm.robust_covariance import (
    chi_square_quantile,
    fit_models,
    with_squared_distance,
)
from comanda.session import materialize_as_table

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"

# (SQL expression, scale) pairs. The scale is the deviation tolerated even in a uniform cohort.
# The ratio of lines to distinct lines is unbounded: in a cohort with no duplicate lines, it alone
# rejects a text once just over half of its lines are duplicates. Repeated words have a separate
# base rule.
FEATURES = (
    ("ln(word_chars / n_words)", 0.08),
    ("sqrt(n_symbols / n_words)", 0.06),
    ("ln(n_lines / (n_lines - n_dup_lines))", 0.12),
    ("sqrt(n_repeat_words / n_words)", 0.2),
    ("sqrt(n_non_letters / word_chars)", 0.08),
    ("sqrt(n_capitals / word_chars)", 0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    ``support`` is the fraction of a cohort used to fit its model, so up to ``1 - support`` of it
    may be outliers. ``false_alarm_rate`` is the expected false positive rate on normally
    distributed data. A group with fewer than ``min_cohort`` documents falls back to its parent.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    support: float = 0.55
    false_alarm_rate: float = 1e-6
    min_cohort: int = 40

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1:
            raise ValueError("support must be at least 0.5 and below 1")


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` and the quality flags for each input row.

    ``base_failed`` flags texts that are too short or too repetitive. The others get ``distance``,
    their Mahalanobis distance from the minimum covariance determinant estimate of their cohort, and
    are ``kept`` unless it exceeds the chi-square cutoff. A cohort is the documents with the same
    values in ``group_cols``; trailing columns are dropped until the cohort is large enough.

    A null text has no words and fails the base rules, with a null distance. A null language or
    source is a regular group value. Ids are only passed through, so null and duplicate ids are
    preserved and duplicate rows each count. Identical texts in a cohort get identical results. Long
    texts are not truncated, other columns are ignored, and an empty input gives an empty result.
    """
    statistics = text_statistics(to_utf8_text(text_col))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    stats_df = materialize_as_table(
        docs.select(
            col(id_col).alias("doc_id"),
            _nested_groups(group_cols).alias("groups"),
            inline(array(statistics)),
        ).withColumn(
            "base_failed", (col("n_words") < max(rules.min_words, 1)) | too_repetitive
        )
    )
    features = array(*(expr(formula) / scale for formula, scale in FEATURES))
    passed_df = stats_df.filter(~col("base_failed")).withColumn("x", features)

    cohorts = _assign_cohorts(passed_df, rules.min_cohort)
    points = passed_df.select(explode("groups").alias("cohort"), "x")
    points = materialize_as_table(points.join(cohorts, "cohort", "left_semi"))
    models = fit_models(points, len(FEATURES), rules.support)

    cutoff = chi_square_quantile(1 - rules.false_alarm_rate, len(FEATURES))
    group_models = materialize_as_table(cohorts.join(models, "cohort"))
    output_cols = [name for name in stats_df.columns if name != "groups"]
    scored_df = with_squared_distance(
        passed_df.join(group_models, "groups"), len(FEATURES)
    ).select(
        *output_cols,
        (col("squared_distance") <= cutoff).alias("kept"),
        F.round(sqrt("squared_distance"), 6).alias("distance"),
    )
    failed_df = stats_df.filter("base_failed").select(
        *output_cols, lit(False).alias("kept")
    )
    return scored_df.unionByName(failed_df, allowMissingColumns=True)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, unchanged."""
    key = row_key(id_col, text_col, *group_cols)
    keyed_df = docs.select(key.alias(id_col), text_col, *group_cols)
    quality_df = assess_quality(keyed_df, rules, id_col, text_col, group_cols)
    return anti_join(docs, key, quality_df.filter(~col("kept")).select("doc_id"))


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words; ``n_symbols``, ``n_non_letters`` and
    ``n_capitals`` count those in each character class. ``n_lines`` counts the non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words covered
    by any word trigram that occurs more than once in the text.
    """

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_non_letters": regexp_count(
                text, lit(rf"[^\p{{L}}{_WHITE_SPACE}\p{{M}}]")
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]"))
    words = split_non_empty(text, _WHITE_SPACE)
    return bind_once(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, in O(n log n)."""
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda i: struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("text"),
            i.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram["text"] == get(sorted_trigrams, i - 1)["text"])
            | (trigram["text"] == get(sorted_trigrams, i + 1)["text"]),
        )
        positions = transform(repeated, lambda x: sequence(x["at"], x["at"] + 2))
        return size(array_distinct(flatten(positions)))

    return bind_once(sort_array(trigrams), count_covered_words)


def _nested_groups(group_cols: Sequence[str]) -> Column:
    """Return a row's group key at each rollup level, from the whole corpus to the most specific."""
    values = array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    return array(*(to_json(F.slice(values, 1, n)) for n in range(len(group_cols) + 1)))


def _assign_cohorts(passed_df: DataFrame, min_cohort: int) -> DataFrame:
    """Return ``(groups, cohort)``, choosing the most specific group that is large enough."""
    group_counts = materialize_as_table(
        passed_df.groupBy("groups")
        .count()
        .select("groups", "count", posexplode("groups").alias("level", "cohort"))
    )
    eligible_cohorts = materialize_as_table(
        group_counts.groupBy("level", "cohort")
        .agg(F.sum("count").alias("size"))
        .filter((col("size") >= min_cohort) | (col("level") == 0))
    )
    return materialize_as_table(
        group_counts.join(eligible_cohorts, "cohort", "left_semi")
        .groupBy("groups")
        .agg(max_by("cohort", "level").alias("cohort"))
    )

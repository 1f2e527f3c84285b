"""Test text quality metrics against pure Python, and robust covariance estimation against NumPy."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from comanda.llm.quality import assess_quality, drop_low_quality
from comanda.llm.robust_covariance import fit_models, with_squared_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    spaced_words,
)

GROUP_COLUMNS_DDL = ", lang string, source string"


def compute_expected_metrics(text: str | None) -> tuple:
    words = spaced_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(rng, 150_000),
        "so on " * 50_000,
    ]
    texts += [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[:49],
            unique_words[:45] + unique_words[:15],
        )
    ]
    texts += [
        "".join(rng.choices("aAb#<😀  \n\r", k=rng.randint(0, 400))) for _ in range(60)
    ]
    rows = [
        (None if n % 9 == 0 else n % 20, t, None, None, 1, 2)
        for n, t in enumerate(texts * 2)
    ]
    quality_df = assess_quality(
        documents(spark, rows, f"{GROUP_COLUMNS_DDL}, x int, kept int")
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert to_sorted_tuples(quality_df.select("doc_id", *columns)) == to_sorted_tuples(
        (r[0], *compute_expected_metrics(r[1])) for r in rows
    )
    assert quality_df.filter(
        "kept IS NULL OR base_failed AND (kept OR distance >= 0)"
    ).isEmpty()


def test_detects_outliers_per_cohort(spark):
    rng = random.Random(1)

    def make_tabular_text() -> str:
        return generate_text(rng, 90).replace(" ", " | ")

    duplicate_text = generate_text(rng, 120, "de")
    retained_rows = [
        (generate_text(rng, rng.randint(50, 300)), "en", "news") for _ in range(70)
    ]
    retained_rows += [(make_tabular_text(), "en", "tables") for _ in range(45)]
    retained_rows += [
        (generate_text(rng, 99), "en", source)
        for source in ["blogs"] * 90 + ["rare", None]
    ]
    retained_rows += [(duplicate_text, "de", "mirror")] * 60 + [
        (generate_text(rng, 80, "de"), "de", "mirror")
    ]
    retained_rows += [(generate_text(rng, 99), None, None)]
    dropped_rows = [(make_tabular_text(), "en", "news") for _ in range(30)]
    dropped_rows += [
        (generate_text(rng, 99), "en", "tables"),
        (generate_text(rng, 99).upper(), "en", "rare"),
    ]
    dropped_rows += [
        (make_tabular_text(), None, None),
        ("too short", "en", "news"),
        (None, "en", "news"),
    ]
    docs_df = documents(
        spark,
        [(len(row[0] or "") % 5 or None, *row) for row in retained_rows + dropped_rows],
        GROUP_COLUMNS_DDL,
    )
    assert to_sorted_tuples(
        drop_low_quality(docs_df).drop("doc_id")
    ) == to_sorted_tuples(retained_rows)


def test_rejects_documents_with_mostly_duplicate_lines(spark):
    rng = random.Random(3)

    def make_multiline_text(n_distinct: int, n_repeated: int) -> str:
        lines = [generate_text(rng, 5) for _ in range(n_repeated)] * 2
        return "\n".join(
            lines + [generate_text(rng, 20) for _ in range(n_distinct - n_repeated)]
        )

    retained_texts = [make_multiline_text(rng.randint(4, 12), 0) for _ in range(80)] + [
        make_multiline_text(8, 4) for _ in range(5)
    ]
    # Synthetic texts, deliberately padded with duplicate lines for this test.
    rejected_texts = [
        generate_text(rng, 60) + "\nthing" * 40,
        generate_text(rng, 200) + "\nthing" * 6,
    ]
    docs_df = documents(
        spark,
        [
            (n, text, "en", "news")
            for n, text in enumerate(retained_texts + rejected_texts)
        ],
        GROUP_COLUMNS_DDL,
    )
    results = assess_quality(docs_df).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True] * len(retained_texts) + [
        False
    ] * len(rejected_texts)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    mean = np.array([50.0, -20.0])
    covariance = np.array([[400.0, 300.0], [300.0, 900.0]])
    inliers = rng.multivariate_normal(mean, covariance, 8000)
    rows = [
        ("a", x) for x in np.vstack([inliers, rng.normal(400, 5, (4000, 2))]).tolist()
    ]
    points_df = spark.createDataFrame(
        rows + [("b", [3.0, 4.0])] * 9, "cohort string, x array<double>"
    )
    models_df = fit_models(points_df, dimensions=2, support=0.6)
    gaussian_model, constant_model = models_df.orderBy("cohort").collect()
    assert constant_model.centre + constant_model.factor == pytest.approx(
        [3, 4, 1, 0, 1]
    )

    cholesky_factor = np.array(
        [[gaussian_model.factor[0], 0], gaussian_model.factor[1:]]
    )
    estimated_cov = cholesky_factor @ cholesky_factor.T
    assert gaussian_model.centre == pytest.approx(mean, abs=2)
    assert estimated_cov / estimated_cov[0, 0] == pytest.approx(
        covariance / covariance[0, 0], rel=0.15
    )
    assert 1 < estimated_cov[0, 0] / covariance[0, 0] < 2.5

    test_point_df = models_df.filter("cohort = 'a'").withColumn("x", lit([9.0, 77.0]))
    deviation = np.array([9.0, 77.0]) - gaussian_model.centre
    squared_distance = with_squared_distance(test_point_df, 2).first().squared_distance
    assert squared_distance == pytest.approx(
        deviation @ np.linalg.solve(estimated_cov, deviation)
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [], GROUP_COLUMNS_DDL)).collect() == []

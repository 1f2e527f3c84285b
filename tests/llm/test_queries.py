"""Test the queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import html
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from comanda.llm import definitions, queries
from comanda.llm.suffix_tree import TreeSettings
from comanda.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    load_tiktoken_encoding,
    plain_words,
    generate_text,
)
from tests.llm.test_quality import compute_expected_metrics
from tests.llm.test_suffix_tree import ReferenceTree
from tests.llm.test_token_store import encoded

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def folder(datasets) -> str:
    return datasets("sf0.001").path


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "labels"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql) -> dict[int, str]:
    return dict(sql("SELECT doc_id, text FROM documents"))


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
        (queries.jaccard_join, definitions.JACCARD_JOIN_SQL),
    ],
    ids=["benchmark_contamination", "jaccard_join"],
)
def test_queries_match_reference_sql(spark, folder, sql, query, statement):
    assert to_sorted_tuples(query(spark, folder)) == to_sorted_tuples(sql(statement))


def test_language_id(spark, folder, sql):
    expected_langs = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = queries.language_id(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in expected_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_section_token_counts(spark, folder, texts):
    encoding = load_tiktoken_encoding(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    token_counts = Counter()
    for row in queries.section_token_counts(spark, folder).collect():
        text = texts[row.doc_id]
        assert (
            text[row.char_start : row.char_end].rstrip("\n")
            == text.split("\n")[row.section]
        )
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {
        doc_id: len(encoding.encode_ordinary(text)) for doc_id, text in texts.items()
    }


def test_html_main_text(spark, folder, sql):
    expected = []
    for page_id, url, page in sql("SELECT * FROM pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(queries.html_main_text(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_token_store_round_trip(spark, folder, texts):
    encoded_rows = encoded(
        texts.items(), resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    expected = [(*row[:3], zlib.crc32(pack_token_ids(row[3]))) for row in encoded_rows]
    assert to_sorted_tuples(
        queries.token_store_round_trip(spark, folder)
    ) == to_sorted_tuples(expected)


def test_suffix_tree_scores(spark, folder, texts):
    reference_tree = ReferenceTree(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1],
        TreeSettings(),
    )
    rows = queries.suffix_tree_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 5) == 1 for doc_id in texts
    }
    for row in rows:
        metrics = row.n_tokens, row.n_known, row.base_score, row.score
        assert metrics == pytest.approx(
            reference_tree.score(texts[row.doc_id]), rel=1e-9
        )
        assert row.train_tokens == reference_tree.totals[()]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_bpe_round_trip(spark, folder, texts):
    encoding = load_tiktoken_encoding(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = encoding.encode_ordinary(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), text.encode())
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert to_sorted_tuples(queries.bpe_round_trip(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_license_scan(spark, folder, texts):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    rows = queries.license_scan(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = plain_words(texts[row.doc_id])
        labels_by_pos = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        match_bounds = min(labels_by_pos, default=None), max(
            labels_by_pos, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_pos),
            *match_bounds,
            ",".join(sorted(set(labels_by_pos.values()))),
        )
        assert (
            set(labels_by_pos.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_quality_rules(spark, folder, sql, texts):
    quality_labels = dict(sql("SELECT doc_id, quality FROM labels"))
    rows = queries.quality_rules(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (*row[1:6], row.base_failed) == compute_expected_metrics(
            texts[row.doc_id]
        )
        if row.doc_id in quality_labels:
            assert row.kept == (quality_labels[row.doc_id] == 1 and not row.base_failed)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.token_store_round_trip,
        queries.bpe_round_trip,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, tmp_path, query):
    # Synthetic text, deliberately corrupted for this test.
    invalid_utf8 = b"one t\xffo \x80 thr\xc3"
    results = []
    for name, data in {
        "damaged": invalid_utf8,
        "mended": invalid_utf8.decode(errors="replace"),
    }.items():
        df = spark.createDataFrame([(1, 1, data)], ["doc_id", "item_id", "text"])
        df = df.withColumn("text", df["text"].cast("string"))
        for table in ("documents", "benchmark"):
            df.write.parquet(str(tmp_path / name / f"{table}.parquet"))
        results.append(to_sorted_tuples(query(spark, str(tmp_path / name))))
    assert results[0] == results[1] and len(results[0]) == 1


def test_pipeline_applies_each_stage_and_skips_completed_stages(
    spark, tmp_path, out, monkeypatch
):
    rng = random.Random(0)
    languages = ["en", "de", "fr", "es"] * 15
    clean_rows = [
        (doc_id, generate_text(rng, 120, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    benchmark_text, low_quality_text = generate_text(rng, 20), generate_text(
        rng, 80
    ).replace(" ", "# ")
    cyrillic_text = " ".join(
        "".join(rng.choices("абвгдежзиклмн", k=6)) for _ in range(90)
    )
    dropped_by_stage = {
        "quality_rules": [(None, t, None) for t in EDGE_CASE_TEXTS]
        + [(90, low_quality_text, "en")],
        "language_id": [(91, cyrillic_text, None)],
        "near_duplicates": [
            clean_rows[0],
            (92, *clean_rows[1][1:]),
            (93, f"{clean_rows[4][1]} and more", "en"),
        ],
        "decontamination": [(94, f"{generate_text(rng, 100)} {benchmark_text}", "en")],
    }
    rows = [
        (*row, None, None, "own")
        for row in clean_rows + sum(dropped_by_stage.values(), [])
    ]
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(out))
    for stage, dropped_rows in dropped_by_stage.items():
        for row in dropped_rows:
            rows.remove((*row, None, None, "own"))
        assert to_sorted_tuples(
            spark.read.parquet(str(out / stage))
        ) == to_sorted_tuples(rows), stage
    encoding = load_tiktoken_encoding(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    expected = [
        (doc_id, pack_token_ids(encoding.encode_ordinary(text)), True)
        for doc_id, text, _ in clean_rows
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", "token_ids", "round_trips")
    ) == to_sorted_tuples(expected)

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path), str(out))
    ) == to_sorted_tuples(result_df)


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, documents(spark, [], EXTRA_COLUMNS_DDL), folder).collect()
            == []
        )

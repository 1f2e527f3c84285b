"""Queries that run the corpus operators on a data directory with production parameters.

Each query takes a SparkSession and a directory containing ``documents.parquet`` and, where needed,
``pages.parquet`` and ``benchmark.parquet``. Large outputs are reported as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
)

from comanda.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    near_duplicates,
    quality,
    suffix_tree,
    token_counts,
    token_store,
)
from comanda.llm.vocabularies import resolve_tokenizer_path
from comanda.llm.web import extraction, layouts
from comanda.sources.folders import resolve_output_folder

END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document line, with its character span and token count."""
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        token_counts.line_sections(),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir),
    )
    return counts_df.select(
        "doc_id", "n_tokens", posexplode("sections").alias("section", "span")
    ).select(
        "doc_id",
        "section",
        col("span.start").alias("char_start"),
        col("span.end").alias("char_end"),
        col("span.n_tokens").cast("long").alias("n_tokens"),
        "span.n_crossing",
        col("n_tokens").alias("doc_tokens"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the matching item ids."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, threshold=0.9)
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, config)


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on common page layouts."""
    model = extraction.fit_content_model(layouts.generate_synthetic_pages(spark))
    extracted_df = extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), model
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to a store in ``out``, then read and checksum them."""
    path = resolve_output_folder(spark, out, "token_store").path
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored_df = token_store.read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, training without the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    tree = suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded_df = bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks_path)
    return bpe.decode_tokens(encoded_df, ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover the three most common, by name."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    all_matches = col("licenses")
    base = F.filter(
        all_matches, lambda m: m["template"] < len(licenses.COMMON_LICENSE_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["word"]).alias("first_word"),
        array_max(base["word"]).alias("last_word"),
        format_labels(base).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as text, mod ``of``, is ``fold``. False for nulls."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)

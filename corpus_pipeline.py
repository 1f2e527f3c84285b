"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and returns a
DataFrame. All but the last filter ``docs`` without modifying its rows. Each stage fits any models
or statistics it needs on its own input, so it can also be run independently.

Null or empty texts are dropped by the first two stages, kept by the next two, and encoded as zero
tokens by the last. Nulls in other columns and extra columns do not affect filtering. Duplicate rows
are kept or dropped together until the third stage deduplicates them. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from comanda.llm import bpe, decontamination, language, near_duplicates, quality
from comanda.llm.batches import to_utf8_text
from comanda.llm.queries import read_table
from comanda.llm.vocabularies import resolve_tokenizer_path
from comanda.session import build_session
from comanda.sources.folders import resolve_output_folder
from comanda.sources.runs import claim


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are not confidently classified as a language labelled in ``docs``."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    config = near_duplicates.SimilarityConfig(shingle_words=5, threshold=0.8)
    return near_duplicates.drop_near_duplicates(docs, config)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that overlap the ``benchmark`` table in ``sf_dir`` by 5% or more."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, adding SHA-256 digests and a round-trip check."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(docs, tokenizer_path, and_decode=True)
    validation_columns = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
        "round_trips": col("decoded") == to_utf8_text("text").cast("binary"),
    }
    return encoded.withColumns(validation_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as Parquet to a subdirectory named after it, then read back for the next
    stage. Outputs go under ``out`` or, by default, a new directory in ``spark.checkpoint.dir``. An
    interrupted run restarted with the same ``out`` resumes after its last completed stage, unless
    the input files have changed.
    """
    output_dir = resolve_output_folder(spark, out, "corpus_pipeline")
    if out:
        input_paths = [
            f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")
        ]
        claim(
            output_dir,
            "corpus_pipeline",
            {"stages": [name for name, _ in STAGES]},
            input_paths,
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            (output_dir / name).publish(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="the folder for the stages' results")
    args = parser.parse_args()
    encoded = run(build_session("corpus pipeline"), args.data_dir, args.out)
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()

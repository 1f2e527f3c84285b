"""Transforms for bulk-load files, each a JSON array of documents for one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    json_array_length,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from comanda.functions import json_values
from comanda.functions.rules import first_matching_rule, map_value
from comanda.functions.text import null_if_empty
from comanda.operators.json_arrays import split_json_arrays
from comanda.operators.projection import with_columns_no_pushdown
from comanda.session import materialize, materialize_as_table
from comanda.sources.document_files import LoadFiles
from comanda.sources.tables import LOADABLE_TABLES, Table

OUTCOMES = ("loaded", "superseded", "refused", "bad_file")

_FILE_KEY = ["file_id", "table_name"]

# Above this size, Spark's strict JSON parser may fail on valid input.
_MAX_SAFE_PARSE_BYTES = 16 << 20


def split_documents(files: LoadFiles) -> DataFrame:
    """Explode each file into one row per ``document``, with ``fields`` set for JSON objects.

    A file that is not an array, or targets an unknown table, yields one row with a null ``doc_no``.
    Files can be any size, but a single document too large for Spark's JSON parser raises an error.
    """
    arrays = _parse_arrays(
        files.small.withColumns({"first": lit(0), "is_whole": lit(True)})
    )
    if not files.fragments.isEmpty():
        arrays = arrays.unionByName(_parse_fragments(files.fragments))
    documents = (
        arrays.select("*", posexplode_outer("elements").alias("doc_no", "document"))
        .filter(col("doc_no").isNotNull() | col("bad_content").isNotNull())
        .withColumn("doc_no", (col("first") + col("doc_no")).cast("int"))
        .drop("first", "elements")
    )
    return with_columns_no_pushdown(
        documents, fields=json_values.as_object(col("document"))
    )


def _parse_arrays(arrays: DataFrame) -> DataFrame:
    """Parse ``content`` into ``elements``, keeping the raw text as ``bad_content`` on failure."""
    is_known_table = col("table_name").isin(*[table.name for table in LOADABLE_TABLES])
    parsed = with_columns_no_pushdown(
        arrays, elements=when(is_known_table, json_values.parse_array("content"))
    )
    is_valid = array_size("elements") >= when(col("is_whole"), 0).otherwise(1)
    is_oversized = is_known_table & (octet_length("content") > _MAX_SAFE_PARSE_BYTES)
    error_message = format_string(
        "File %s for %s has a document too large to parse", *_FILE_KEY
    )
    bad_content = (
        when(is_valid, None)
        .when(
            is_oversized & json_array_length("content").isNotNull(),
            raise_error(error_message),
        )
        .otherwise(coalesce("content", lit("")))
    )
    elements = when(is_valid, col("elements")).alias("elements")
    return parsed.select(
        *_FILE_KEY, "first", bad_content.alias("bad_content"), elements
    )


def _parse_fragments(fragments: DataFrame) -> DataFrame:
    """Parse large files in chunks.

    Any invalid chunk rejects the whole file, and the first one is reported as ``bad_content``.
    """
    chunks = materialize(_parse_arrays(split_json_arrays(fragments, _FILE_KEY)))
    bad_files = chunks.dropna(subset="bad_content").groupBy(*_FILE_KEY)
    bad_files = bad_files.agg(min_by("bad_content", "first").alias("bad_content"))
    return chunks.join(bad_files, _FILE_KEY, "left_anti").unionByName(
        bad_files, allowMissingColumns=True
    )


def _key_field(index: int) -> Column:
    """Return the name of the key field at ``index`` for the row's table, or null if it has none."""
    field_by_table = {
        table.name: table.key[index]
        for table in LOADABLE_TABLES
        if index < len(table.key)
    }
    return map_value(col("table_name"), field_by_table)


def _key_value(index: int) -> Column:
    return null_if_empty(json_values.as_text(col("fields")[_key_field(index)]))


def classify_documents(documents: DataFrame) -> DataFrame:
    """Add each document's key and ``outcome``. Only the last document for each key is loaded."""
    key_columns = {"key1": _key_value(0), "key2": _key_value(1)}
    keyed = materialize(documents.withColumns(key_columns).drop("fields"))
    has_key = col("key1").isNotNull() & (
        col("key2").isNotNull() | _key_field(1).isNull()
    )
    latest = (
        keyed.filter(has_key)
        .groupBy("table_name", "key1", "key2")
        .agg(F.max(struct("file_id", "doc_no")).alias("last"))
        .select("table_name", "last.*", lit(True).alias("wins"))
    )
    outcome = first_matching_rule(
        {
            "bad_file": col("doc_no").isNull(),
            "refused": ~has_key,
            "loaded": col("wins"),
        },
        "superseded",
    )
    classified = keyed.join(latest, ["file_id", "doc_no", "table_name"], "left")
    classified = classified.withColumn("outcome", outcome).drop("wins")
    # Sorting enables data skipping when the documents are read back one table at a time.
    return materialize_as_table(
        classified.sortWithinPartitions("table_name", "outcome")
    )


def extract_loaded_rows(classified: DataFrame, table: Table) -> DataFrame:
    """Return the documents loaded into ``table``, in its schema. Mistyped fields become null."""
    loaded = classified.filter(
        (col("table_name") == table.name) & (col("outcome") == "loaded")
    )
    return with_columns_no_pushdown(
        loaded, fields=json_values.as_object(col("document"))
    ).select(*json_values.extract_typed_columns(col("fields"), table.schema))


def get_rejected_input(classified: DataFrame) -> DataFrame:
    """Return the content and rejection reason of each invalid file and rejected document."""
    return classified.filter(col("outcome").isin("refused", "bad_file")).select(
        "file_id",
        "doc_no",
        "table_name",
        col("outcome").alias("reason"),
        coalesce("bad_content", to_json("document")).alias("content"),
    )


def compute_fingerprint(classified: DataFrame) -> str:
    """Return a hash of the classified input, independent of its location and row order."""
    row_hash = xxhash64(*_FILE_KEY, "doc_no", "bad_content", to_json("document"))
    return (
        f"{classified.agg(coalesce(bit_xor(row_hash), lit(0))).first()[0] % 2**64:016x}"
    )


def count_key_changes(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Summarize two versions of a table in one row: row counts and keys kept, added and removed."""
    old_keys, new_keys = (
        df.select(*table.key, lit(True).alias(name))
        for name, df in {"old": before, "new": after}.items()
    )
    kept_count = count(col("old") & col("new"))
    return old_keys.join(new_keys, list(table.key), "full").agg(
        lit(table.name).alias("table_name"),
        count("old").alias("rows_before"),
        count("new").alias("rows_after"),
        kept_count.alias("keys_kept"),
        (count("new") - kept_count).alias("keys_added"),
        (count("old") - kept_count).alias("keys_removed"),
    )


def count_outcomes(classified: DataFrame) -> DataFrame:
    """Count the documents or files with each outcome, per table."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return classified.groupBy("table_name").agg(*counts)

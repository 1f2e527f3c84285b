"""Jobs that validate bulk-load files and load them into the tables.

Input is read from the data folder's ``load_files`` archive, falling back to its
``<table>.json`` files if there is no archive.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comanda.periods import LAST_EXPORT_TIME
from comanda.plans.exports import export_snapshot
from comanda.sources import document_files, metastore, versions
from comanda.sources.document_files import LoadFiles
from comanda.sources.exports import format_snapshot_stamp
from comanda.sources.folders import Folder, resolve_output_folder
from comanda.sources.runs import claim
from comanda.sources.tables import (
    EMPLOYEES,
    HISTORY,
    LOAD_FILES,
    LOADABLE_TABLES,
    ORDERS,
    PRODUCTS,
    STORES,
    USERS,
    Table,
)
from comanda.transforms import document_rules, documents, reports


def _has_archive(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, LOAD_FILES.path(data_dir)).exists()


def _find_violations(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    if _has_archive(spark, data_dir):
        files = LoadFiles.of(LOAD_FILES.read(spark, data_dir))
    else:
        files = document_files.read_named_files(Folder(spark, str(data_dir)))
    return document_rules.find_violations(documents.split_documents(files), tables)


def order_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schema violations in order and history documents."""
    return _find_violations(spark, data_dir, ORDERS, HISTORY)


def catalog_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schema violations in product and store documents."""
    return _find_violations(spark, data_dir, PRODUCTS, STORES)


def people_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schema violations in user and employee documents."""
    return _find_violations(spark, data_dir, USERS, EMPLOYEES)


def _classify_input_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document in ``data_dir`` with its outcome. An archive is extracted to files first."""
    if _has_archive(spark, data_dir):
        staging_folder = resolve_output_folder(spark, None, "scratch")
        document_files.write_bundle(staging_folder, LOAD_FILES.read(spark, data_dir))
        files = LoadFiles.of(document_files.read_bundle(staging_folder))
    else:
        files = document_files.read_named_files(Folder(spark, str(data_dir)))
    return documents.classify_documents(documents.split_documents(files))


def _load_tables(
    folder: Folder, classified_docs: DataFrame, fingerprint: str
) -> Folder:
    """Atomically replace the six tables, along with the load's ``quarantine`` and ``counts``."""
    outputs = {
        table.file_name: documents.extract_loaded_rows(classified_docs, table)
        for table in LOADABLE_TABLES
    }
    outputs["quarantine"] = documents.get_rejected_input(classified_docs)
    outputs["counts"] = documents.count_outcomes(classified_docs)
    return versions.replace(folder, fingerprint, outputs)


def bulk_load_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replace the six keyed tables in ``out`` from files of JSON documents, deduplicated by key.

    The load is idempotent: reloading the same documents changes nothing.
    """
    classified_docs = _classify_input_documents(spark, data_dir)
    _load_tables(
        resolve_output_folder(spark, out, "bulk_load_tables"),
        classified_docs,
        documents.compute_fingerprint(classified_docs),
    )
    return classified_docs.select(
        "file_id", "doc_no", "table_name", "key1", "key2", "outcome"
    )


def table_reload(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reload the tables served from ``out``, and reconcile their keys against the previous version.

    If ``out`` has no version yet, the data folder's stored tables are published there first.
    """
    folder = resolve_output_folder(spark, out, "table_reload")
    if not versions.versions(folder):
        stored_tables = {
            table.file_name: table.read(spark, data_dir) for table in LOADABLE_TABLES
        }
        versions.replace(folder, "stored", stored_tables)
    classified_docs = _classify_input_documents(spark, data_dir)
    _load_tables(
        folder, classified_docs, documents.compute_fingerprint(classified_docs)
    )

    *previous_versions, current_version = versions.versions(folder)
    key_changes = []
    for table in LOADABLE_TABLES:
        current_df = table.read(spark, current_version.path)
        previous_df = (
            table.read(spark, previous_versions[-1].path)
            if previous_versions
            else current_df.limit(0)
        )
        key_changes.append(documents.count_key_changes(previous_df, current_df, table))
    outcome_counts = documents.count_outcomes(classified_docs).select(
        "table_name", col("bad_file").alias("bad_files"), "refused", "superseded"
    )
    return (
        reduce(DataFrame.union, key_changes)
        .join(outcome_counts, "table_name", "left")
        .fillna(0)
    )


def initial_load_to_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    at: datetime = LAST_EXPORT_TIME,
    database: str = metastore.DEFAULT_DATABASE,
) -> DataFrame:
    """Run the initial load: validate and load the files, export and register, and report revenue."""
    folder = resolve_output_folder(spark, out, "initial_load_to_report")
    classified_docs = _classify_input_documents(spark, data_dir)
    fingerprint = documents.compute_fingerprint(classified_docs)
    claim(
        folder,
        "initial_load_to_report",
        {"at": at, "documents": fingerprint},
        inputs=[],
    )
    version_folder = _load_tables(folder, classified_docs, fingerprint)
    (folder / "missing_fields").save(
        document_rules.count_missing_fields(classified_docs)
    )
    export_snapshot(spark, version_folder.path, folder.path, at)
    metastore.register_exports(folder / "exports", database)
    orders = metastore.registered_snapshot(
        spark, database, ORDERS.name, format_snapshot_stamp(at)
    )
    return (folder / "revenue_per_store").save(reports.revenue(orders))

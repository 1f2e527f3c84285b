"""Timestamped JSON Lines exports of the orders and order history tables.

An export root contains ``table_name=<table>/snapshot=<stamp>`` folders, each a full table snapshot.
The manifest is published last, so a snapshot with a manifest is complete for both tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    get,
    lit,
    regexp_replace,
    split,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from comanda.functions.numbers import MONEY_TOTAL
from comanda.sources.folders import Folder
from comanda.sources.tables import EXPORTED_TABLES, HISTORY, ORDERS, Table

STAMP_FORMAT = "%Y%m%d_%H%M%S"
_EMPTY_STAMP_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# Schemas exposed to SQL users. Quantity is a double because older exports write values like 2.0.
_EXPORTED_LINES = ArrayType(
    StructType().add("producto_id", "string").add("cantidad", "double")
)
DECLARED_SCHEMAS = {
    ORDERS.name: StructType(
        [
            (
                StructField("productos", _EXPORTED_LINES)
                if column.name == "productos"
                else column
            )
            for column in ORDERS.schema
        ]
    ),
    HISTORY.name: StructType(
        [column for column in HISTORY.schema if column.name != "details"]
    ),
}


def format_snapshot_stamp(exported_at: datetime) -> str:
    """Format an export time as a snapshot stamp. Naive datetimes are treated as UTC."""
    return (
        exported_at.astimezone(timezone.utc) if exported_at.tzinfo else exported_at
    ).strftime(STAMP_FORMAT)


def get_table_folder(root: Folder, table_name: str) -> Folder:
    """Return the folder that contains all snapshots of a table."""
    return root / f"table_name={table_name}"


def write_snapshot(
    root: Folder, tables: Mapping[str, DataFrame], exported_at: datetime
) -> DataFrame:
    """Export the orders and history in ``tables`` and return the manifest.

    Manifest metrics are computed from the written files. An empty table gets no folder and a null
    path. The export is idempotent: rerunning with the same stamp rewrites nothing.
    """
    stamp = format_snapshot_stamp(exported_at)
    manifest_folder = root / "manifests" / stamp
    entries = []
    for table in EXPORTED_TABLES:
        df = tables[table.name]
        folder = get_table_folder(root, table.name) / f"snapshot={stamp}"
        # Unlike isEmpty, take stops at the first non-empty partition.
        if not manifest_folder.exists() and df.select(lit(1)).take(1):
            folder.publish(df.write.json)
        entries.append(_build_manifest_entry(table, stamp, folder))
    return manifest_folder.save(reduce(DataFrame.union, entries))


def _build_manifest_entry(table: Table, stamp: str, folder: Folder) -> DataFrame:
    paths = [folder.path] if folder.exists() else []
    total_cost = F.sum("costo") if table is ORDERS else lit(None)
    return folder.spark.read.json(paths, table.schema).agg(
        lit(table.name).alias("table_name"),
        lit(stamp).alias("snapshot"),
        lit(paths[0] if paths else None).cast("string").alias("path"),
        count("*").alias("total_items"),
        count_distinct("pedido_id").alias("distinct_orders"),
        total_cost.cast(MONEY_TOTAL).alias("total_costo"),
    )


def get_latest_complete_stamp(root: Folder) -> str:
    """Return the snapshot stamp of the latest completed export."""
    stamps = (root / "manifests").children()
    if not stamps:
        raise FileNotFoundError(f"{root.path} holds no complete export.")
    return stamps[-1]


def restore_archive(root: Folder, lines_df: DataFrame, numbered: bool = False) -> None:
    """Write archived export lines to ``root``, each prefixed with its ID and a tab if ``numbered``.

    Embedded line breaks would split a record, so they are replaced with tabs. JSON treats both the
    same way: as whitespace between values, and as an error inside a string.
    """
    known_tables_df = lines_df.filter(col("table_name").isin(*DECLARED_SCHEMAS))
    line = regexp_replace("line", "[\r\n]", "\t")
    line = concat_ws("\t", "line_id", line) if numbered else line
    output_df = known_tables_df.select("table_name", "snapshot", line)
    root.publish(output_df.write.partitionBy("table_name", "snapshot").text)


def restore_empty_stamps(lines_df: DataFrame) -> DataFrame:
    """Restore empty ``snapshot`` partition values, which Spark reads back as null."""
    return lines_df.fillna("", "snapshot")


def read_lines(root: Folder, table_name: str, newest_only: bool = False) -> DataFrame:
    """Read a table's raw export lines from all snapshots, or only the latest if ``newest_only``.

    Every snapshot is a full copy, so aggregating across snapshots overcounts.
    """
    folder = get_table_folder(root, table_name)
    partition_values = [name.removeprefix("snapshot=") for name in folder.children()]
    if not partition_values:
        return root.spark.createDataFrame(
            [], "table_name string, snapshot string, line string"
        )
    lines_df = restore_empty_stamps(
        root.spark.read.schema("line string, snapshot string").text(folder.path)
    )
    if newest_only:
        latest_stamp = max(
            "" if value == _EMPTY_STAMP_FOLDER else unquote(value)
            for value in partition_values
        )
        lines_df = lines_df.filter(col("snapshot") == latest_stamp)
    return lines_df.select(lit(table_name).alias("table_name"), "snapshot", "line")


def read_numbered_lines(root: Folder, table_name: str) -> DataFrame:
    """Read a table's latest lines and their IDs from an archive restored with ``numbered``."""
    parts = split("line", "\t", 2)
    lines_df = read_lines(root, table_name, newest_only=True)
    return lines_df.withColumns(
        {"line_id": parts[0].cast("long"), "line": get(parts, 1)}
    )

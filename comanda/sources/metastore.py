"""External SQL tables over exports and stored tables. Registration never modifies data files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set, lit
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from comanda.sources.exports import (
    DECLARED_SCHEMAS,
    get_table_folder,
    restore_empty_stamps,
)
from comanda.sources.folders import Folder

DEFAULT_DATABASE = "comanda"

# Column types for fields that always have the same JSON type. Any other field becomes a string,
# which preserves a value of any type as JSON text.
_COLUMN_TYPES = {"boolean": BooleanType(), "number": DoubleType()}
_RAW_LINES_SCHEMA = StructType().add("line", "string")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_table_name(database: str, table: str) -> str:
    """Return the fully qualified table name, quoted for SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(root: Folder, database: str) -> None:
    """Create ``database`` under ``root`` if it does not exist."""
    location = _quote_literal((root / f"{database}.db").path)
    root.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )


def replace_external_table(
    name: str,
    folder: Folder,
    file_format: str,
    schema: StructType,
    by_snapshot: bool = False,
) -> None:
    """Drop and recreate the external table ``name`` over ``folder``.

    Raise ``ValueError`` if ``name`` is a managed table, since dropping it would delete its data.
    """
    spark = folder.spark
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} exists and is not an external table.")
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_clause = "PARTITIONED BY (snapshot string)" if by_snapshot else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING {file_format} {partition_clause} "
        f"LOCATION {_quote_literal(folder.absolute_path())}"
    )
    if by_snapshot and folder.exists():
        spark.catalog.recoverPartitions(name)


def register_exports(
    root: Folder, database: str, schemas: Mapping[str, StructType] = DECLARED_SCHEMAS
) -> None:
    """Register each exported table twice: typed as ``<table>``, and raw as ``<table>_lines``.

    Both are partitioned by ``snapshot``. Spark's JSON reader coerces types where it can, so data
    quality checks use the raw table.
    """
    create_database(root, database)
    for table, schema in schemas.items():
        folder = get_table_folder(root, table)
        replace_external_table(
            qualify_table_name(database, table),
            folder,
            "json",
            schema,
            by_snapshot=True,
        )
        raw_table = qualify_table_name(database, f"{table}_lines")
        replace_external_table(
            raw_table, folder, "text", _RAW_LINES_SCHEMA, by_snapshot=True
        )


def registered_snapshot(
    spark: SparkSession, database: str, table: str, stamp: str
) -> DataFrame:
    """Read one snapshot of a registered export, scanning only its partition."""
    snapshots_df = spark.table(qualify_table_name(database, table))
    return snapshots_df.filter(col("snapshot") == stamp).drop("snapshot")


def read_registered_lines(spark: SparkSession, database: str) -> DataFrame:
    """Read the raw lines of all registered exports, with their ``table_name`` and ``snapshot``."""
    table_dfs = [
        spark.table(qualify_table_name(database, f"{table}_lines")).withColumn(
            "table_name", lit(table)
        )
        for table in DECLARED_SCHEMAS
    ]
    return restore_empty_stamps(reduce(DataFrame.union, table_dfs))


def evolve_schemas(drift_df: DataFrame) -> dict[str, StructType]:
    """Return the declared schemas updated with the added and retyped fields of a drift report.

    Fields are never dropped. SQL column names are case-insensitive, so when field names differ
    only in case, the first one is kept.
    """
    changed_fields = (
        drift_df.groupBy("table_name", "field")
        .agg(
            collect_set("found_types").alias("kinds"),
            bool_or(col("change").isin("added", "retyped")).alias("changed"),
        )
        .filter("changed")
        .collect()
    )
    columns_by_table = {
        table: {column.name.lower(): column for column in schema}
        for table, schema in DECLARED_SCHEMAS.items()
    }
    for table, field, json_types, _ in sorted(changed_fields):
        column = StructField(
            field, _COLUMN_TYPES.get(",".join(json_types), StringType())
        )
        if (
            columns_by_table[table].get(field.lower(), column).name == field
            and field.lower() != "snapshot"
        ):
            columns_by_table[table][field.lower()] = column
    return {
        table: StructType(list(columns.values()))
        for table, columns in columns_by_table.items()
    }

"""Parse, profile and diff JSON Lines exports.

Input rows have a ``table_name``, a ``snapshot`` timestamp and the raw ``line``. Old exports contain
dirty data, so lines are parsed explicitly here to avoid type coercion by a permissive reader.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    explode_outer,
    lit,
    struct,
    transform_values,
    try_add,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from comanda.functions import json_values
from comanda.functions.numbers import coalesce_zero
from comanda.functions.rules import all_matching_rules, any_null, first_matching_rule
from comanda.functions.text import trim_to_null
from comanda.operators.joins import skew_join
from comanda.operators.keyed import latest_per_key
from comanda.operators.ordering import lead_struct, position, with_window_measures
from comanda.operators.projection import with_columns_no_pushdown
from comanda.session import materialize, materialize_as_table
from comanda.sources.tables import ORDERS, Table

JSON_KINDS = ("array", "boolean", "number", "object", "string")

# Order fields tracked for changes between snapshots, mapped to their parsers.
TRACKED_FIELDS = {
    "costo": json_values.as_double,
    "direccion": json_values.as_text,
    "estado": json_values.as_text,
}


def _parse_lines(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(lines, fields=json_values.parse_object("line"))


def _field(name: str) -> Column:
    return col("fields")[name]


def _is_malformed() -> Column:
    return col("fields").isNull() & trim_to_null(col("line")).isNotNull()


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither blank nor a JSON object."""
    return _parse_lines(lines).filter(_is_malformed()).drop("fields")


def parse_exported_orders(lines: DataFrame) -> DataFrame:
    """Parse one row per order document. Only missing or mistyped fields become null."""
    string_fields = (
        "local_id",
        "pedido_id",
        "correo",
        "direccion",
        "estado",
        "created_at",
    )

    def add_quantity(total: Column, item: Column) -> Column:
        quantity = json_values.as_whole_number(
            json_values.as_object(item)["cantidad"], "bigint"
        )
        return try_add(total, coalesce_zero(quantity))

    items = json_values.as_array(_field("productos"))
    return (
        _parse_lines(lines)
        .filter(col("fields").isNotNull())
        .withColumn("items", items)
        .select(
            "snapshot",
            *[json_values.as_text(_field(name)).alias(name) for name in string_fields],
            json_values.as_double(_field("costo")).alias("costo"),
            array_size("items").alias("line_count"),
            aggregate("items", lit(0).cast("long"), add_quantity).alias("units"),
        )
    )


def _has_primary_key(table: Table) -> Column:
    return ~any_null(*[json_values.as_text(_field(name)) for name in table.key])


def parse_latest_rows(
    lines: DataFrame, table: Table, **parsers: Callable[[Column], Column]
) -> DataFrame:
    """Parse the key and the fields in ``parsers``, keeping the highest ``line_id`` per key."""
    parsers = {**dict.fromkeys(table.key, json_values.as_text), **parsers}
    fields = [parse(_field(name)).alias(name) for name, parse in parsers.items()]
    rows = (
        _parse_lines(lines).filter(_has_primary_key(table)).select("line_id", *fields)
    )
    return latest_per_key(rows, table.key, "line_id").drop("line_id")


def find_invalid_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines that are neither blank nor a JSON object with the table's primary key."""
    is_invalid = ~_has_primary_key(table) & trim_to_null(col("line")).isNotNull()
    return _parse_lines(lines).filter(is_invalid).drop("fields")


def compute_snapshot_contributions(lines: DataFrame) -> DataFrame:
    """Compute counts per snapshot, along with each table's row total across all snapshots."""
    table_window = Window.partitionBy("table_name")
    return (
        _parse_lines(lines)
        .groupBy("table_name", "snapshot")
        .agg(
            count("fields").alias("total_rows"),
            count_if(_is_malformed()).alias("bad_lines"),
            count_distinct(json_values.as_text(_field("pedido_id"))).alias(
                "distinct_orders"
            ),
        )
        .withColumn(
            "is_latest", col("snapshot") == F.max("snapshot").over(table_window)
        )
        .withColumn("rows_all_snapshots", F.sum("total_rows").over(table_window))
    )


def _to_json_kind(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return "array"
    return "number" if isinstance(data_type, NumericType) else "string"


def detect_schema_drift(
    lines: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Compare each snapshot's top-level fields with its table's declared schema in ``schemas``."""
    field_kinds = transform_values(
        "fields", lambda _, value: json_values.kind_of(value)
    )
    # explode_outer keeps snapshots with no fields, so their declared fields show up as "vanished".
    observed = materialize(
        _parse_lines(lines)
        .select(
            "table_name", "snapshot", explode_outer(field_kinds).alias("field", "kind")
        )
        .groupBy("table_name", "snapshot", "field", "kind")
        .agg(count("kind").alias("filled_rows"))
    )
    declared_fields = lines.sparkSession.createDataFrame(
        [
            (table, column.name, _to_json_kind(column.dataType))
            for table, schema in schemas.items()
            for column in schema
        ],
        "table_name string, field string, declared_type string",
    )
    expected = (
        observed.select("table_name", "snapshot")
        .distinct()
        .join(declared_fields, "table_name")
    )
    has_kind = {kind: bool_or(col("kind") == kind) for kind in JSON_KINDS}
    change = first_matching_rule(
        {
            "added": col("declared_type").isNull(),
            "vanished": col("found_types").isNull(),
            "retyped": col("found_types") != col("declared_type"),
        },
        "same",
    )
    return (
        observed.dropna(subset="field")
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("table_name", "snapshot", "field")
        .agg(
            F.max("declared_type").alias("declared_type"),
            all_matching_rules(has_kind).alias("found_types"),
            coalesce_zero(F.sum("filled_rows")).alias("filled_rows"),
        )
        .withColumn("change", change)
    )


def _map_snapshot_comparisons(lines: DataFrame) -> DataFrame:
    """Map each snapshot to its diffs: the ``new`` side of its own and the old side of the next."""
    snapshots = materialize(lines.select("table_name", "snapshot").distinct())
    sequenced = with_window_measures(
        snapshots,
        ["table_name"],
        ["snapshot"],
        number=position(),
        next=lead_struct("snapshot"),
    )
    own_comparison = when(col("number") > 1, col("snapshot"))
    comparisons = create_map(
        lit(True), own_comparison, lit(False), col("next.snapshot")
    )
    return sequenced.select(
        *snapshots.columns, explode(comparisons).alias("new", "compared_at")
    ).dropna()


def _pair_order_versions(lines: DataFrame) -> DataFrame:
    """Pair the ``old`` and ``new`` versions of each order for every snapshot after the first.

    A single aggregation deduplicates keys (keeping the highest ``line_id``) and pairs the versions.
    """
    tracked_columns = [
        parse(_field(name)).alias(name) for name, parse in TRACKED_FIELDS.items()
    ]
    versions = with_columns_no_pushdown(
        _parse_lines(lines),
        version=struct("line_id", *tracked_columns),
        **{name: json_values.as_text(_field(name)) for name in ORDERS.key},
    ).dropna(subset=ORDERS.key)
    comparisons = materialize_as_table(_map_snapshot_comparisons(lines))
    return (
        skew_join(versions, comparisons, ["table_name", "snapshot"])
        .groupBy(col("compared_at").alias("snapshot"), *ORDERS.key)
        .agg(
            F.max(when(~col("new"), col("version"))).alias("old"),
            F.max(when(col("new"), col("version"))).alias("new"),
        )
    )


def diff_order_snapshots(lines: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between consecutive snapshots."""
    paired = _pair_order_versions(lines)
    old, new = col("old"), col("new")
    changed_fields = all_matching_rules(
        {name: ~old[name].eqNullSafe(new[name]) for name in TRACKED_FIELDS}
    )
    change = first_matching_rule(
        {
            "added": old.isNull(),
            "removed": new.isNull(),
            "changed": changed_fields.isNotNull(),
        }
    )
    return paired.filter(change.isNotNull()).select(
        "snapshot",
        *ORDERS.key,
        change.alias("change"),
        when(change == "changed", changed_fields).alias("changed_fields"),
        old["estado"].alias("old_estado"),
        new["estado"].alias("new_estado"),
        old["costo"].alias("old_costo"),
        new["costo"].alias("new_costo"),
    )

"""Data quality audits of the stored tables: referential integrity and inconsistent field names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    when,
)

from comanda.functions import json_values
from comanda.functions.numbers import coalesce_zero
from comanda.functions.rules import any_null, first_matching_rule
from comanda.functions.text import first_non_empty
from comanda.operators.projection import with_columns_no_pushdown
from comanda.sources.tables import HISTORY, PRODUCTS, TOKENS, USERS, Table
from comanda.vocabulary import CUSTOMER, UNKNOWN


def count_dangling_references(
    orders: DataFrame,
    history: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    users: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Count null and dangling references for each foreign key relationship."""
    lines = orders.select(
        "local_id", explode("productos.producto_id").alias("producto_id")
    )
    foreign_keys = {
        "order_store": (orders.select("local_id"), stores),
        "product_store": (products.select("local_id"), stores),
        "employee_store": (employees.select("local_id"), stores),
        "order_customer": (orders.select("correo"), users),
        "manager_account": (stores.select("gerente.correo"), users),
        "history_order": (history.select("pedido_id"), orders),
        "line_product": (lines, products),
    }
    return reduce(
        DataFrame.union,
        [_audit_foreign_key(name, *tables) for name, tables in foreign_keys.items()],
    )


def _audit_foreign_key(
    name: str, references: DataFrame, target: DataFrame
) -> DataFrame:
    """Check each distinct reference once against the columns of the same name in ``target``."""
    join_keys = references.columns
    target_keys = target.select(*join_keys).distinct().withColumn("found", lit(True))
    is_null = any_null(*join_keys)
    is_dangling = ~is_null & col("found").isNull()
    return (
        references.groupBy(*join_keys)
        .count()
        .join(target_keys, join_keys, "left")
        .agg(
            lit(name).alias("link"),
            coalesce_zero(F.sum("count")).alias("checked"),
            coalesce_zero(F.sum(when(is_null, col("count")))).alias("null_refs"),
            coalesce_zero(F.sum(when(is_dangling, col("count")))).alias("dangling"),
            count_if(is_dangling).alias("dangling_values"),
        )
    )


def harmonize_fields(
    users: DataFrame, tokens: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Coalesce each field stored under multiple aliases and record which alias supplied it."""
    role_aliases = {name: col(name) for name in ("rol", "role")}
    email_aliases = {name: col(name) for name in ("correo", "user_id")}
    image_aliases = {name: col(name) for name in ("imagen_url", "image_url")}

    fields = col("fields")
    history = with_columns_no_pushdown(
        history, fields=json_values.parse_object("details")
    )
    history = with_columns_no_pushdown(
        history,
        own_store=json_values.as_text(fields["local_id"]),
        nested_store=json_values.as_text(
            json_values.as_object(fields["details"])["local_id"]
        ),
    )
    store_aliases = {
        "local_id": col("own_store"),
        "details.local_id": col("nested_store"),
    }
    return reduce(
        DataFrame.union,
        [
            _coalesce_field_aliases(users, USERS, "role", role_aliases, CUSTOMER),
            _coalesce_field_aliases(tokens, TOKENS, "role", role_aliases, CUSTOMER),
            _coalesce_field_aliases(tokens, TOKENS, "correo", email_aliases),
            _coalesce_field_aliases(products, PRODUCTS, "imagen_url", image_aliases),
            _coalesce_field_aliases(
                history, HISTORY, "local_id", store_aliases, UNKNOWN
            ),
        ],
    )


def _coalesce_field_aliases(
    df: DataFrame,
    table: Table,
    field: str,
    aliases: Mapping[str, Column],
    default: str | None = None,
) -> DataFrame:
    key_values = array(*table.key)
    non_empty_rules = {name: value != "" for name, value in aliases.items()}
    return df.select(
        lit(table.name).alias("table_name"),
        get(key_values, 0).alias("key1"),
        get(key_values, 1).alias("key2"),
        lit(field).alias("field"),
        coalesce(first_non_empty(*aliases.values()), lit(default)).alias("value"),
        first_matching_rule(non_empty_rules, "default").alias("taken_from"),
    )

"""Schema rules and validation for the documents in bulk-load files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    inline,
    lit,
    map_keys,
    parse_json,
    regexp_replace,
    struct,
    to_json,
)

from comanda.functions import json_values
from comanda.functions.rules import map_value
from comanda.functions.text import EMAIL_PATTERN, matches
from comanda.functions.times import iso_timestamp
from comanda.operators.projection import with_columns_no_pushdown
from comanda.operators.validation import (
    array_of,
    validate_fields,
    money,
    object_of,
    optional,
    text,
    whole_number,
)
from comanda.sources.tables import (
    EMPLOYEES,
    HISTORY,
    ORDERS,
    PRODUCTS,
    STORES,
    USERS,
    Table,
)
from comanda.transforms.orders import MIN_PRODUCT_ID_LENGTH
from comanda.transforms.users import MIN_PASSWORD_LENGTH
from comanda.vocabulary import (
    CATEGORIES,
    FAILED,
    LEGACY_STAGES,
    LEGACY_TO_LIVE_STAGE,
    STAFF_ROLES,
    STAGES,
    USER_ROLES,
)

# Format rules for string fields.
_ISO_TIME_RULE = text(form=lambda value: iso_timestamp(value).isNotNull())
_EMAIL_RULE = text(form=partial(matches, pattern=EMAIL_PATTERN))
_URI_RULE = text(
    form=partial(matches, pattern=r"[A-Za-z][A-Za-z0-9+.-]*+:\P{IsWhite_Space}*+")
)
_PHONE_RULE = text(form=partial(matches, pattern=r"[0-9\p{IsWhite_Space}+-]{6,20}"))
_TIME_OF_DAY_RULE = text(form=partial(matches, pattern="([01][0-9]|2[0-3]):[0-5][0-9]"))

_ORDER_LINE_RULES = {
    "producto_id": text(MIN_PRODUCT_ID_LENGTH),
    "cantidad": whole_number(minimum=1),
}

DOCUMENT_RULES = {
    ORDERS.name: {
        "local_id": text(),
        "pedido_id": text(),
        "correo": text(),
        "productos": array_of(object_of(_ORDER_LINE_RULES), min_length=1),
        "costo": money(minimum=0),
        "direccion": text(),
        "estado": text(one_of=LEGACY_STAGES),
        "created_at": _ISO_TIME_RULE,
    },
    HISTORY.name: {
        "pedido_id": text(),
        "estado_id": text(),
        "estado": text(one_of=LEGACY_STAGES),
        "hora_inicio": _ISO_TIME_RULE,
        "hora_fin": _ISO_TIME_RULE,
        "empleado": optional(text()),
    },
    PRODUCTS.name: {
        "local_id": text(),
        "producto_id": text(min_length=1),
        "nombre": text(min_length=1),
        "precio": money(minimum=0),
        "descripcion": optional(text()),
        "categoria": text(one_of=CATEGORIES),
        "stock": whole_number(minimum=0),
        "imagen_url": _URI_RULE,
    },
    STORES.name: {
        "local_id": text(),
        "direccion": text(),
        "telefono": optional(_PHONE_RULE),
        "hora_apertura": _TIME_OF_DAY_RULE,
        "hora_finalizacion": _TIME_OF_DAY_RULE,
        "gerente": object_of(
            {
                "nombre": text(),
                "correo": _EMAIL_RULE,
                "contrasena": text(MIN_PASSWORD_LENGTH),
            },
            allow_extra=True,
        ),
    },
    USERS.name: {
        "nombre": text(),
        "correo": _EMAIL_RULE,
        "contrasena": text(MIN_PASSWORD_LENGTH),
        "role": text(one_of=USER_ROLES),
    },
    EMPLOYEES.name: {
        "local_id": text(),
        "dni": text(),
        "nombre": text(),
        "apellido": text(),
        "role": text(one_of=STAFF_ROLES),
    },
}

# The live service writes data that load files do not allow: its own states, open history rows,
# product names on order lines, and alternate spellings of two field names.
_LIVE_STATE_RULE = text(one_of=(*STAGES, FAILED, *LEGACY_TO_LIVE_STAGE))
_LIVE_RULE_OVERRIDES = {
    ORDERS.name: {
        "estado": _LIVE_STATE_RULE,
        "productos": array_of(
            object_of({**_ORDER_LINE_RULES, "nombre": optional(text())}), min_length=1
        ),
    },
    HISTORY.name: {
        "estado": _LIVE_STATE_RULE,
        "hora_fin": optional(_ISO_TIME_RULE),
        "details": optional(text()),
    },
    PRODUCTS.name: {"image_url": optional(_URI_RULE)},
    USERS.name: {"rol": optional(text(one_of=USER_ROLES))},
}


def find_violations(documents: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return one row per rule violation in the documents of ``tables``, omitting field values."""

    def validate_table(table: Table) -> DataFrame:
        violations = validate_fields(
            col("fields"), DOCUMENT_RULES[table.name], prefix=lit("")
        )
        table_docs = documents.filter(
            (col("table_name") == table.name) & col("fields").isNotNull()
        )
        return table_docs.select("file_id", "doc_no", "table_name", inline(violations))

    return reduce(DataFrame.union, map(validate_table, tables))


def count_stored_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count a stored table's violations by path and rule, treating nulls as missing fields."""
    rules = {**DOCUMENT_RULES[table.name], **_LIVE_RULE_OVERRIDES.get(table.name, {})}
    document = parse_json(to_json(struct(*df.columns), {"ignoreNullFields": "true"}))
    normalized_path = regexp_replace("path", r"\[\d+\]", "[]").alias("path")
    return (
        with_columns_no_pushdown(df, fields=json_values.as_object(document))
        .select(inline(validate_fields(col("fields"), rules, prefix=lit(""))))
        .groupBy(lit(table.name).alias("table_name"), normalized_path, "rule")
        .agg(count("*").alias("breaches"))
    )


def count_missing_fields(documents: DataFrame) -> DataFrame:
    """Count the documents missing each required top-level field, per table."""
    required = {
        table: [name for name, rule in rules.items() if rule.required]
        for table, rules in DOCUMENT_RULES.items()
    }
    present = map_keys(json_values.as_object(col("document")))
    missing = array_except(map_value(col("table_name"), required), present)
    return (
        documents.select("table_name", explode(missing).alias("field"))
        .groupBy("table_name", "field")
        .agg(count("*").alias("documents"))
    )

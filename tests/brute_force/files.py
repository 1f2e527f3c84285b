"""Brute-force reference implementations for the bulk load and export pipelines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from itertools import pairwise
from operator import itemgetter

from tests.brute_force import values as v
from tests.brute_force.events import STAGE_SEQUENCE
from tests.support.datasets import Dataset

TABLE_KEYS = {
    "pedidos": ("local_id", "pedido_id"),
    "historial_estados": ("pedido_id", "estado_id"),
    "productos": ("local_id", "producto_id"),
    "empleados": ("local_id", "dni"),
    "locales": ("local_id",),
    "usuarios": ("correo",),
}
ORDER_STRING_FIELDS = (
    "local_id",
    "pedido_id",
    "correo",
    "direccion",
    "estado",
    "created_at",
)
HISTORY_STRING_FIELDS = (
    "pedido_id",
    "estado_id",
    "estado",
    "hora_inicio",
    "hora_fin",
    "empleado",
)


def _iter_documents(data: Dataset) -> Iterator[tuple[dict, object]]:
    """Yield (metadata, document) per array element. An invalid file yields once, with a null ``doc_no``."""
    for file in sorted(data["load_files"], key=itemgetter("file_id")):
        documents = (
            v.parse_json(file["content"], list)
            if file["table_name"] in TABLE_KEYS
            else None
        )
        for doc_no, document in (
            [(None, None)] if documents is None else enumerate(documents)
        ):
            yield {
                **v.select_fields(file, "file_id", "table_name"),
                "doc_no": doc_no,
            }, document


def _evaluate_documents(data: Dataset) -> Iterator[tuple[dict, object]]:
    seen_keys = set()
    for metadata, document in reversed(list(_iter_documents(data))):
        fields = document if isinstance(document, dict) else {}
        key = [
            v.text(fields.get(name)) or None
            for name in TABLE_KEYS.get(metadata["table_name"], "?")
        ]
        dedup_key = (metadata["table_name"], *key)
        if None in key:
            outcome = "bad_file" if metadata["doc_no"] is None else "refused"
        else:
            outcome = "superseded" if dedup_key in seen_keys else "loaded"
        seen_keys.add(dedup_key)
        yield {
            **metadata,
            **dict(zip(("key1", "key2"), [*key, None])),
            "outcome": outcome,
        }, document


def bulk_load_tables(data: Dataset) -> list[dict]:
    return [result for result, _ in _evaluate_documents(data)]


def loaded(data: Dataset, table: str) -> list[dict]:
    filters = {"table_name": table, "outcome": "loaded"}
    return [
        document
        for result, document in _evaluate_documents(data)
        if v.select_fields(result, *filters) == filters
    ]


def table_reload(data: Dataset) -> Iterator[dict]:
    load_results = bulk_load_tables(data)
    for table, key_cols in TABLE_KEYS.items():
        old_keys = set(v.index_by_key(data[table], *key_cols))
        new_keys = set(v.index_by_key(loaded(data, table), *key_cols))
        outcomes = [
            row["outcome"] for row in load_results if row["table_name"] == table
        ]
        yield {
            "table_name": table,
            "rows_before": len(old_keys),
            "rows_after": len(new_keys),
            "keys_kept": len(old_keys & new_keys),
            "keys_added": len(new_keys - old_keys),
            "keys_removed": len(old_keys - new_keys),
            "bad_files": outcomes.count("bad_file"),
            "refused": outcomes.count("refused"),
            "superseded": outcomes.count("superseded"),
        }


def initial_load_to_report(data: Dataset) -> Iterator[dict]:
    for store_id, orders in v.group_by_key(
        loaded(data, "pedidos"), itemgetter("local_id")
    ).items():
        costs = [
            cost
            for order in orders
            if (cost := v.money(order.get("costo"))) is not None
        ]
        yield {
            "local_id": store_id,
            "total_pedidos": len(orders),
            "ganancias_totales": float(sum(costs)) if costs else None,
            "ganancia_promedio": float(sum(costs) / len(costs)) if costs else None,
        }


def _pattern_rule(pattern: str) -> tuple:
    return v.text, "format", lambda value: re.fullmatch(pattern, value)


def _enum_rule(choices) -> tuple:
    return v.text, "enum", lambda value: value in choices


def _min_length_rule(length: int) -> tuple:
    return v.text, "length", lambda value: len(value) >= length


TEXT_RULE = v.text, None, lambda value: True
TIMESTAMP_RULE = v.text, "format", v.instant
AMOUNT_RULE = v.money, "minimum", lambda value: value >= 0
STATE_RULE = _enum_rule(
    ["procesando", "cocinando", "empacando", "enviando", "recibido"]
)
TIME_OF_DAY_RULE = _pattern_rule("([01][0-9]|2[0-3]):[0-5][0-9]")
PERSON_SCHEMA = {
    "nombre": TEXT_RULE,
    "correo": _pattern_rule(v.EMAIL_PATTERN),
    "contrasena": _min_length_rule(6),
}
ORDER_LINE_SCHEMA = {
    "producto_id": _min_length_rule(3),
    "cantidad": (v.whole, "minimum", lambda value: value >= 1),
}
OPTIONAL_FIELDS = ("empleado", "descripcion", "telefono")
TABLE_SCHEMAS = {
    "pedidos": {
        **dict.fromkeys(ORDER_STRING_FIELDS, TEXT_RULE),
        "estado": STATE_RULE,
        "created_at": TIMESTAMP_RULE,
        "costo": AMOUNT_RULE,
        "productos": [ORDER_LINE_SCHEMA],
    },
    "historial_estados": {
        **dict.fromkeys(HISTORY_STRING_FIELDS, TEXT_RULE),
        "estado": STATE_RULE,
        "hora_inicio": TIMESTAMP_RULE,
        "hora_fin": TIMESTAMP_RULE,
    },
    "productos": {
        "local_id": TEXT_RULE,
        "producto_id": _min_length_rule(1),
        "nombre": _min_length_rule(1),
        "precio": AMOUNT_RULE,
        "stock": (v.whole, "minimum", lambda value: value >= 0),
        "descripcion": TEXT_RULE,
        "categoria": _enum_rule(v.CATEGORIES),
        "imagen_url": _pattern_rule(r"[A-Za-z][A-Za-z0-9+.-]*:\S*"),
    },
    "locales": {
        "local_id": TEXT_RULE,
        "direccion": TEXT_RULE,
        "telefono": _pattern_rule(r"[0-9\s+-]{6,20}"),
        "hora_apertura": TIME_OF_DAY_RULE,
        "hora_finalizacion": TIME_OF_DAY_RULE,
        "gerente": PERSON_SCHEMA,
    },
    "usuarios": {**PERSON_SCHEMA, "role": _enum_rule(v.USER_ROLES)},
    "empleados": {
        **dict.fromkeys(["local_id", "dni", "nombre", "apellido"], TEXT_RULE),
        "role": _enum_rule(v.STAFF_ROLES),
    },
}


def _validate_value(
    value: object, schema: object, path: str, optional_fields=OPTIONAL_FIELDS
) -> Iterator[tuple[str, str]]:
    if isinstance(schema, tuple):
        parse, rule, is_valid = schema
        if parse(value) is None:
            yield path, "type"
        elif not is_valid(value):
            yield path, rule
    elif not isinstance(value, type(schema)):
        yield path, "type"
    elif isinstance(schema, list):
        if not value:
            yield path, "length"
        for index, item in enumerate(value):
            yield from _validate_value(
                item, schema[0], f"{path}[{index}]", optional_fields
            )
    else:
        for name in {*schema, *value}:
            field_path = f"{path}.{name}" if path else name
            if name in schema and name in value:
                yield from _validate_value(
                    value[name], schema[name], field_path, optional_fields
                )
            elif name in schema and name not in optional_fields:
                yield field_path, "required"
            elif name in value and path != "gerente":
                yield field_path, "extra"


def _find_schema_violations(data: Dataset, *tables: str) -> Iterator[dict]:
    for metadata, document in _iter_documents(data):
        if metadata["table_name"] in tables and isinstance(document, dict):
            for path, rule in _validate_value(
                document, TABLE_SCHEMAS[metadata["table_name"]], ""
            ):
                yield {**metadata, "path": path, "rule": rule}


def order_contract_violations(data: Dataset) -> Iterator[dict]:
    return _find_schema_violations(data, "pedidos", "historial_estados")


def catalog_contract_violations(data: Dataset) -> Iterator[dict]:
    return _find_schema_violations(data, "productos", "locales")


def people_contract_violations(data: Dataset) -> Iterator[dict]:
    return _find_schema_violations(data, "usuarios", "empleados")


def _drop_nulls(value: object) -> object:
    if isinstance(value, dict):
        return {
            name: _drop_nulls(child)
            for name, child in value.items()
            if child is not None
        }
    return [_drop_nulls(item) for item in value] if isinstance(value, list) else value


def stored_row_violations(data: Dataset) -> Iterator[dict]:
    state_rule = _enum_rule(
        [*STAGE_SEQUENCE, "fallido", "cocinando", "empacando", "enviando"]
    )
    schema_overrides = {
        "pedidos": {
            "estado": state_rule,
            "productos": [{**ORDER_LINE_SCHEMA, "nombre": TEXT_RULE}],
        },
        "historial_estados": {"estado": state_rule, "details": TEXT_RULE},
        "productos": {"image_url": TABLE_SCHEMAS["productos"]["imagen_url"]},
        "usuarios": {"rol": TABLE_SCHEMAS["usuarios"]["role"]},
    }
    for table, schema in TABLE_SCHEMAS.items():
        schema = {**schema, **schema_overrides.get(table, {})}
        optional_fields = [*OPTIONAL_FIELDS, "hora_fin", "details", "image_url", "rol"]
        optional_fields += ["nombre"] if table == "pedidos" else []
        violation_counts = Counter(
            (re.sub(r"\d+", "", path), rule)
            for row in data[table]
            for path, rule in _validate_value(
                _drop_nulls(row), schema, "", optional_fields
            )
        )
        for (path, rule), count in violation_counts.items():
            yield {"table_name": table, "path": path, "rule": rule, "breaches": count}


def snapshots(data: Dataset, table: str) -> dict[str, list[str]]:
    """Return a table's export lines grouped by snapshot, oldest snapshot first."""
    rows = sorted(data["export_lines"], key=itemgetter("snapshot", "line_id"))
    rows_by_snapshot = v.group_by_key(
        (row for row in rows if row["table_name"] == table), itemgetter("snapshot")
    )
    return {
        snapshot: [row["line"] for row in group]
        for snapshot, group in rows_by_snapshot.items()
    }


def _parse_json_objects(lines: list[str]) -> list[dict]:
    return [
        record for line in lines if (record := v.parse_json(line, dict)) is not None
    ]


def _to_double(value: object) -> float | None:
    return None if v.number(value) is None else float(value)


def get_latest_exported_rows(data: Dataset, table: str) -> list[dict]:
    lines = [row for row in data["export_lines"] if row["table_name"] == table]
    latest_snapshot = max((row["snapshot"] for row in lines), default=None)
    lines = sorted(
        (row["line_id"], row["line"])
        for row in lines
        if row["snapshot"] == latest_snapshot
    )
    rows = [
        {
            name: v.text(record.get(name))
            for name in (*TABLE_KEYS[table], *HISTORY_STRING_FIELDS)
        }
        | {"costo": _to_double(record.get("costo"))}
        for record in _parse_json_objects([line for _, line in lines])
    ]
    return [
        row
        for key, row in v.index_by_key(rows, *TABLE_KEYS[table]).items()
        if None not in key
    ]


def register_export_tables(data: Dataset) -> Iterator[dict]:
    for table in ("pedidos", "historial_estados"):
        lines_by_snapshot = snapshots(data, table)
        for snapshot, lines in lines_by_snapshot.items():
            records = _parse_json_objects(lines)
            yield {
                "table_name": table,
                "snapshot": snapshot,
                "total_rows": len(records),
                "bad_lines": sum(bool(line.strip()) for line in lines) - len(records),
                "distinct_orders": len(
                    {v.text(record.get("pedido_id")) for record in records} - {None}
                ),
                "is_latest": snapshot == max(lines_by_snapshot),
                "rows_all_snapshots": sum(
                    len(_parse_json_objects(group))
                    for group in lines_by_snapshot.values()
                ),
            }


def read_latest_export(data: Dataset) -> Iterator[dict]:
    for snapshot, lines in list(snapshots(data, "pedidos").items())[-1:]:
        for order in _parse_json_objects(lines):
            items, item_counts = order.get("productos"), {
                "line_count": None,
                "units": None,
            }
            if isinstance(items, list):
                units = sum(
                    v.whole(item.get("cantidad")) or 0
                    for item in items
                    if isinstance(item, dict)
                )
                item_counts = {"line_count": len(items), "units": units}
            string_fields = {
                name: v.text(order.get(name)) for name in ORDER_STRING_FIELDS
            }
            yield {
                "snapshot": snapshot,
                **string_fields,
                "costo": _to_double(order.get("costo")),
                **item_counts,
            }


def export_schema_drift(data: Dataset) -> Iterator[dict]:
    json_type_names = {
        list: "array",
        bool: "boolean",
        int: "number",
        Decimal: "number",
        dict: "object",
        str: "string",
    }
    schemas = {
        "pedidos": {
            **dict.fromkeys(ORDER_STRING_FIELDS, "string"),
            "productos": "array",
            "costo": "number",
        },
        "historial_estados": dict.fromkeys(HISTORY_STRING_FIELDS, "string"),
    }
    for table, declared_types in schemas.items():
        for snapshot, lines in snapshots(data, table).items():
            records = _parse_json_objects(lines)
            for field in set(declared_types).union(*records):
                non_null_types = [
                    json_type_names[type(record[field])]
                    for record in records
                    if record.get(field) is not None
                ]
                observed_types = ",".join(sorted(set(non_null_types))) or None
                change_type = {declared_types.get(field): "same", None: "vanished"}.get(
                    observed_types, "retyped"
                )
                yield {
                    "table_name": table,
                    "snapshot": snapshot,
                    "field": field,
                    "declared_type": declared_types.get(field),
                    "found_types": observed_types,
                    "filled_rows": len(non_null_types),
                    "change": change_type if field in declared_types else "added",
                }


def _index_orders_by_key(lines: list[str]) -> dict[tuple, dict]:
    orders = {
        (v.text(order.get("local_id")), v.text(order.get("pedido_id"))): {
            "costo": _to_double(order.get("costo")),
            "direccion": v.text(order.get("direccion")),
            "estado": v.text(order.get("estado")),
        }
        for order in _parse_json_objects(lines)
    }
    return {key: order for key, order in orders.items() if None not in key}


def snapshot_diff(data: Dataset) -> Iterator[dict]:
    for (_, previous), (snapshot, current) in pairwise(
        snapshots(data, "pedidos").items()
    ):
        previous = _index_orders_by_key(previous)
        current = _index_orders_by_key(current)
        for key in {*previous, *current}:
            old, new = previous.get(key), current.get(key)
            if old != new:
                yield {
                    "snapshot": snapshot,
                    **dict(zip(TABLE_KEYS["pedidos"], key)),
                    "change": (
                        "added" if not old else "removed" if not new else "changed"
                    ),
                    "changed_fields": old
                    and new
                    and ",".join(name for name in old if old[name] != new[name]),
                    **{
                        f"old_{name}": value
                        for name, value in v.select_fields(
                            old, "estado", "costo"
                        ).items()
                    },
                    **{
                        f"new_{name}": value
                        for name, value in v.select_fields(
                            new, "estado", "costo"
                        ).items()
                    },
                }

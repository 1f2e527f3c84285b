"""Value parsers and row helpers for the brute-force reference implementations."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

UTC = timezone.utc
ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"
USER_ROLES = ("Cliente", "Gerente", "Admin")
STAFF_ROLES = ("Repartidor", "Cocinero", "Despachador")
CATEGORIES = (
    "Entradas Sopas Ensaladas Arroces Pastas Parrillas Pescados Guisos Bocadillos Vegetales Combos "
    "Infantil Postres Bebidas Salsas Desayunos"
).split()


def instant(value: str | None) -> datetime | None:
    if value is None or not re.fullmatch(ISO_TIMESTAMP_PATTERN, value):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_json(document: str | None, expected_type: type):
    """Parse ``document`` as JSON, returning None if it is invalid or not of ``expected_type``.

    Floats are parsed as ``Decimal`` to preserve precision.
    """
    try:
        value = json.loads(document or "", parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def strip_to_none(value: object) -> str | None:
    return (text(value) or "").strip() or None


def number(value: object) -> int | Decimal | None:
    return value if type(value) in (int, Decimal) else None


def integer(value: object) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def whole(value: object) -> int | None:
    return (
        integer(int(value))
        if number(value) is not None and value == int(value)
        else None
    )


def count(value: object) -> int | None:
    return integer(int(value) if re.fullmatch("[0-9]+", text(value) or "") else value)


def money(value: object) -> Decimal | None:
    if number(value) is None or abs(value) >= 10**16:
        return None
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def get_effective_role(row: dict) -> str:
    return row["rol"] or row["role"] or "Cliente"


def index_by_key(rows: Iterable[dict], *key_columns: str) -> dict[tuple, dict]:
    return {tuple(row[name] for name in key_columns): dict(row) for row in rows}


def deduplicate(rows: Iterable[dict], key_column: str) -> list[dict]:
    return list(index_by_key(rows, key_column).values())


def group_by_key(rows: Iterable, key_func: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def select_fields(row: dict | None, *names: str) -> dict:
    """Return the named fields of ``row``, using None if the row or a field is missing."""
    return {name: (row or {}).get(name) for name in names}

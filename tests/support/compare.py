"""Engine-agnostic helpers for comparing query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame


def rows_of(result: DataFrame | Iterable[dict]) -> list[dict]:
    """Return rows as dicts with timezone-aware timestamps, treating naive timestamps as UTC."""
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def select_columns(result: DataFrame | Iterable[dict], *columns: str) -> list[tuple]:
    """Return the given columns as tuples, preserving row order."""
    return [tuple(row[name] for name in columns) for row in rows_of(result)]


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    ordered: bool = False,
) -> None:
    """Assert that both results have the same columns and rows, within floating-point tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _to_utc(value: object) -> object:
    if not isinstance(value, datetime):
        return value
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: dict) -> list[str]:
    def format_value(value: object) -> str:
        is_number = isinstance(value, (int, float, Decimal))
        return f"{round(float(value), 6) + 0.0:.12g}" if is_number else str(value)

    return [format_value(row[name]) for name in sorted(row)]

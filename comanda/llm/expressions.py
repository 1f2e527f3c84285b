"""Column expressions shared by the operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, split, transform, when


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a lambda."""
    return transform(array(value), func)[0]


def split_non_empty(text: Column, separators: str) -> Column:
    """Split ``text`` on the regex character class ``separators`` and drop empty tokens."""
    return array_remove(split(text, f"[{separators}]+"), "")


def indexes_where(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indexes of the items for which ``predicate(item, index)`` is true."""
    return array_remove(
        transform(
            items, lambda item, index: when(predicate(item, index), index).otherwise(-1)
        ),
        -1,
    )

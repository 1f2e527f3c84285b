"""Building blocks for decision rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    isnull,
    lit,
    nullif,
    try_element_at,
    when,
)


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that it is safe to negate."""
    return coalesce(condition, lit(False))


def any_null(*values: Column | str) -> Column:
    """Check whether any of ``values`` is null."""
    return reduce(or_, map(isnull, values))


def first_matching_rule(
    rules: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true, or ``default`` if none is."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all rules whose condition is true, or null if none is."""
    names = [when(condition, name) for name, condition in rules.items()]
    return nullif(concat_ws(",", *names), lit(""))


def map_value(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small constant ``mapping``, returning null if it is missing."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), value)


def mask_columns_unless(condition: Column, *column_names: str) -> list[Column]:
    """Return the named columns, each set to null unless ``condition`` is true."""
    return [when(condition, col(name)).alias(name) for name in column_names]

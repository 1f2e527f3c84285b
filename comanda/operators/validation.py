"""Validate JSON documents against declarative rules, in one pass and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    flatten,
    length,
    lit,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from comanda.functions import json_values


@dataclass(frozen=True)
class Rule:
    """The expected type and constraints of a JSON value."""

    read: Callable[[Column], Column]
    """Returns the typed value, or null if the JSON type is wrong."""
    checks: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    """Named constraints that a correctly typed value must satisfy."""
    parts: Callable[[Column, Column], Column] | None = None
    """For arrays and objects: returns nested violations, given the typed value and its path."""
    required: bool = True


def optional(rule: Rule) -> Rule:
    """Return a copy of ``rule`` that allows a missing field. An explicit null is still invalid."""
    return replace(rule, required=False)


def text(
    min_length: int = 0,
    one_of: Sequence[str] = (),
    form: Callable[[Column], Column] | None = None,
) -> Rule:
    """Build a string rule with optional minimum length, enum and format (``form``) checks."""
    checks = {}
    if min_length:
        checks["length"] = lambda value: length(value.cast("string")) >= min_length
    if one_of:
        checks["enum"] = lambda value: value.cast("string").isin(*one_of)
    if form:
        checks["format"] = lambda value: form(value.cast("string"))
    return Rule(json_values.as_text, checks)


def money(minimum: float) -> Rule:
    """Build a rule for a number that fits a money column and is at least ``minimum``."""
    return Rule(
        json_values.as_money, {"minimum": lambda value: value.cast("double") >= minimum}
    )


def whole_number(minimum: int) -> Rule:
    """Build a rule for a whole number that fits an integer column and is at least ``minimum``."""
    return Rule(
        json_values.as_whole_number,
        {"minimum": lambda value: value.cast("int") >= minimum},
    )


def array_of(item_rule: Rule, min_length: int = 0) -> Rule:
    """Build a rule for an array whose elements must each satisfy ``item_rule``."""

    def validate_items(items: Column, path: Column) -> Column:
        def validate_item(value: Column, index: Column) -> Column:
            return breaches(value, item_rule, concat(path, lit("["), index, lit("]")))

        return flatten(transform(items, validate_item))

    checks = {"length": lambda value: size(json_values.as_array(value)) >= min_length}
    return Rule(json_values.as_array, checks, validate_items)


def object_of(rules: Mapping[str, Rule], allow_extra: bool = False) -> Rule:
    """Build a rule for an object whose fields must satisfy ``rules``."""

    def validate_object(fields: Column, path: Column) -> Column:
        return validate_fields(fields, rules, concat(path, lit(".")), allow_extra)

    return Rule(json_values.as_object, parts=validate_object)


def validate_fields(
    fields: Column, rules: Mapping[str, Rule], prefix: Column, allow_extra: bool = False
) -> Column:
    """Return an array of ``(path, rule)`` violations for the ``fields`` of an object."""
    violations = [
        breaches(fields[name], rule, concat(prefix, lit(name)))
        for name, rule in rules.items()
    ]
    if not allow_extra:
        extra_fields = array_except(map_keys(fields), lit(list(rules)))
        violations.append(
            transform(
                extra_fields,
                lambda name: _build_violation(concat(prefix, name), "extra"),
            )
        )
    return concat(*violations)


def breaches(value: Column, rule: Rule, path: Column) -> Column:
    """Return an array of ``(path, rule)`` violations for a value. Type errors skip other checks."""
    missing_violations = (
        array(_build_violation(path, "required")) if rule.required else array()
    )
    typed_value = rule.read(value)
    violations = when(value.isNull(), missing_violations).when(
        typed_value.isNull(), array(_build_violation(path, "type"))
    )
    for name, check in rule.checks.items():
        violations = violations.when(~check(value), array(_build_violation(path, name)))
    if rule.parts is None:
        return violations.otherwise(array())
    # Bind the value to a lambda variable so it is converted once, however many nested rules use it.
    nested_violations = transform(
        array(typed_value), lambda container: rule.parts(container, path)
    )
    return violations.otherwise(flatten(nested_violations))


def _build_violation(path: Column, rule_name: str) -> Column:
    return struct(path.alias("path"), lit(rule_name).alias("rule"))

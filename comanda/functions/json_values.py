"""Strictly typed JSON parsing.

``from_json`` coerces numbers to strings, cannot distinguish a missing field from a null one, and
lets one malformed field invalidate others. Request and document validation must avoid all three, so
values stay variants until an accessor requests a type. Accessors return null on a type mismatch.
An object is a ``map<string,variant>``, in which a missing field is SQL null and a JSON null is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from comanda.functions.numbers import MONEY
from comanda.functions.text import matches

_OBJECT = "map<string,variant>"
_ARRAY = "array<variant>"


def parse_object(text: Column | str) -> Column:
    """Parse ``text`` as a JSON object, returning null for any other input."""
    return _parse_strict(text, _OBJECT)


def parse_array(text: Column | str) -> Column:
    """Parse ``text`` as a JSON array, returning null for any other input."""
    return _parse_strict(text, _ARRAY)


def _parse_strict(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as a single JSON value, returning null if it has trailing content.

    Spark's parser stops after the first value and ignores the rest. Parsing ``[text, checksum]``
    and checking that the second element is the checksum verifies that there is no trailing content.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    parsed = array(try_parse_json(wrapped))
    verified = F.filter(
        parsed, lambda pair: try_variant_get(pair, "$[1]", "bigint") == checksum
    )
    return try_variant_get(get(verified, 0), "$[0]", data_type)


def kind_of(value: Column) -> Column:
    """Return the JSON type (object, array, string, boolean or number), or null for a JSON null."""
    type_prefix = substring(schema_of_variant(value), 1, 4)
    return (
        when(type_prefix == "STRI", "string")
        .when(type_prefix == "OBJE", "object")
        .when(type_prefix == "ARRA", "array")
        .when(type_prefix == "BOOL", "boolean")
        .when(type_prefix != "VOID", "number")
    )


def is_number(value: Column) -> Column:
    """Check whether ``value`` is a JSON number."""
    return substring(schema_of_variant(value), 1, 6).isin("BIGINT", "DECIMA", "DOUBLE")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants."""
    return value.try_cast(_OBJECT)


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast(_ARRAY)


def as_text(value: Column) -> Column:
    """Cast a JSON string to a Spark string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_double(value: Column) -> Column:
    """Cast any JSON number to a double."""
    return when(is_number(value), value.try_cast("double"))


def as_money(value: Column) -> Column:
    """Cast a JSON number to ``MONEY``, rounding half up to cents. Overflow returns null."""
    return when(is_number(value), value.try_cast(MONEY))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to a 32-bit int. Fractions and exponents, even ``2.0``, return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_whole_number(value: Column, data_type: str = "int") -> Column:
    """Cast a whole JSON number to ``data_type`` if it fits. Accepts ``2.0`` but not ``2.5``."""
    int_value = value.try_cast(data_type)
    return when(as_double(value) == int_value, int_value)


def as_count(value: Column) -> Column:
    """Cast a JSON integer, or a string of digits as sent by web forms, to a 32-bit int."""
    digits = as_text(value)
    return coalesce(
        as_integer(value), when(matches(digits, "[0-9]+"), digits.try_cast("int"))
    )


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Recursively cast ``value`` to ``data_type``. A type mismatch nulls only the affected part."""
    match data_type:
        case StringType():
            return as_text(value)
        case DecimalType():
            return as_money(value)
        case DoubleType():
            return as_double(value)
        case IntegerType():
            return as_whole_number(value)
        case ArrayType():
            return transform(
                as_array(value),
                lambda item: cast_json_value(item, data_type.elementType),
            )
        case StructType():
            fields = as_object(value)
            return when(
                fields.isNotNull(), struct(*extract_typed_columns(fields, data_type))
            )
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")


def extract_typed_columns(fields: Column, schema: StructType) -> list[Column]:
    """Extract one column per ``schema`` field from a JSON object, ignoring extra fields."""
    return [
        cast_json_value(fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]

"""String helpers for handling empty and blank values and validating email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    sha2,
)

# Every code point with the Unicode White_Space property. Spark's trim only strips U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches x@y.z with no second @ and no whitespace. The lookahead keeps matching linear-time.
EMAIL_PATTERN = r"[^@\p{IsWhite_Space}]++@(?=[^@\p{IsWhite_Space}]++\z).+\..+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` matches in full. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return null_if_empty(trim_whitespace(text))


def first_non_empty(*candidates: Column | str) -> Column:
    """Return the first candidate that is neither null nor empty."""
    return coalesce(*[null_if_empty(candidate) for candidate in candidates])


def stable_uuid(namespace: str, seed: Column) -> Column:
    """Derive a deterministic UUID-formatted id from the arguments, so reruns yield the same id."""
    digest = sha2(concat_ws(":", lit(namespace), seed.cast("string")), 256)
    return regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )

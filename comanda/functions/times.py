"""Timestamp, duration and UTC date helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from comanda.functions.numbers import integer_divide
from comanda.functions.text import matches

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_PATTERN = (
    rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,6}}+)?+(?:Z|[+-]\d\d:\d\d)?+"
)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. A naive datetime is treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null.

    Spark's cast alone is too lenient: it also accepts ``2025`` and ``2025-3-1 9:00``.
    """
    text = col(text) if isinstance(text, str) else text
    return when(matches(text, _ISO_PATTERN), _cast_assuming_utc(text))


def parse_plain_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp. Any other format returns null."""
    return when(
        matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"), _cast_assuming_utc(text)
    )


def _cast_assuming_utc(text: Column) -> Column:
    """Cast to timestamp, ignoring the session time zone. In UTC this optimizes to a plain cast."""
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    can_cast_directly = current_timezone().isin("UTC", "Etc/UTC", "GMT") | has_zone
    since_epoch = text.try_cast("timestamp_ntz") - expr(_EPOCH_NTZ)
    as_utc = timestamp_micros(integer_divide(since_epoch, expr(_MICROSECOND)))
    return when(can_cast_directly, text.try_cast("timestamp")).otherwise(as_utc)


def format_iso_timestamp(ts: Column) -> Column:
    """Format ``ts`` as ISO 8601 in UTC with microseconds, so the strings sort chronologically."""
    utc_ntz = expr(_EPOCH_NTZ) + expr(_MICROSECOND) * unix_micros(ts)
    seconds = replace(substring(utc_ntz.cast("string"), 1, 19), lit(" "), lit("T"))
    fraction = lpad(pmod(unix_micros(ts), SECOND).cast("string"), 6, "0")
    return concat(seconds, lit("."), fraction)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def whole_units_between(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the elapsed whole units, truncated toward zero: 10:00:50 to 10:01:10 is 0 minutes."""
    return integer_divide(micros_between(start, end), lit(unit))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + micros)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    micros = unix_micros(ts)
    return date_from_unix_date(
        integer_divide(micros - pmod(micros, DAY), lit(DAY)).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return integer_divide(pmod(unix_micros(ts), DAY), lit(HOUR)).cast("int")


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``ts``."""
    return trunc(utc_date(ts), "week")

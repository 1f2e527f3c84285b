"""Tests for the column functions that parse, validate and convert scalar values."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
import regex
from pyspark.sql.functions import col, lit, map_keys, parse_json

from comanda.functions import json_values, numbers, text, times
from comanda.session import overridden
from tests.support.compare import select_columns


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def assert_column_function(spark, function, cases):
    """Assert that ``function`` maps each input string in ``cases`` to its expected value."""
    input_df = spark.createDataFrame([(case,) for case in cases], "given string")
    assert (
        dict(
            select_columns(
                input_df.withColumn("got", function(col("given"))), "given", "got"
            )
        )
        == cases
    )


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(0x3100)))
    assert "".join(regex.findall(r"\p{White_Space}", all_chars)) == text.WHITE_SPACE


def test_email_pattern(spark):
    cases = {
        "a@b.c": True,
        "a@.b.c": True,
        "a@b.": False,
        "a@.c": False,
        "a@b@c.d": False,
    }
    cases |= {"a@b.c\n": False, "a @b.c": False, "a@" + "." * 200_000 + "@": False}
    assert_column_function(
        spark, lambda value: text.matches(value, text.EMAIL_PATTERN), cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_iso_timestamp_parses_strictly_in_any_session_time_zone(spark, zone):
    cases = {
        "2025-04-01T10:00:00": utc(2025, 4, 1, 10),
        "2025-09-07T00:30:00.5": utc(2025, 9, 7, 0, 30, 0, 500_000),
        "2025-04-01T10:00:00.000001Z": utc(2025, 4, 1, 10, 0, 0, 1),
        "2025-04-01T23:00:00-05:30": utc(2025, 4, 2, 4, 30),
        "1500-01-01T00:00:00": utc(1500, 1, 1),
    }
    invalid = [
        "2025",
        "2025-04-01 10:00:00",
        "2025-02-29T10:00:00",
        "2025-04-01T24:00:00",
    ]
    invalid += [
        " 2025-04-01T10:00:00",
        "2025-04-01T10:00:00.1234567",
        "2025-04-01T10:00:00+05",
    ]
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert_column_function(
            spark, times.iso_timestamp, cases | dict.fromkeys(invalid)
        )


def test_iso_timestamp_round_trip(spark):
    timestamps = ["2025-09-07T00:30:00.000000", "1969-12-31T23:59:59.000010"]
    assert_column_function(
        spark,
        lambda value: times.format_iso_timestamp(times.iso_timestamp(value)),
        dict(zip(timestamps, timestamps)),
    )


def test_weeks_begin_on_monday_in_utc(spark):
    cases = {
        "2025-03-09T23:59:59.999999": date(2025, 3, 3),
        "2025-03-09T19:00:00-05:00": date(2025, 3, 10),
        "1969-12-28T23:00:00": date(1969, 12, 22),
    }
    assert_column_function(
        spark, lambda value: times.utc_week(times.iso_timestamp(value)), cases
    )


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}, 2',
        '{"a": 1}]',
        "{'a': 1}",
        "[{}]",
        "null",
        "",
    ]
    cases = {' {"a": null}\n': ["a"], "{}": [], **dict.fromkeys(invalid)}
    assert_column_function(
        spark, lambda value: map_keys(json_values.parse_object(value)), cases
    )


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (json_values.as_text, {'"7"': "7", '""': "", "7": None, "null": None}),
        (
            json_values.as_integer,
            {"2": 2, "2.0": None, "2e0": None, "2147483648": None, "true": None},
        ),
        (
            json_values.as_whole_number,
            {"2.0": 2, "2e1": 20, "2.5": None, "1e12": None, '"2"': None},
        ),
        (
            json_values.as_count,
            {"-3": -3, '"003"': 3, '"-3"': None, '" 3"': None, "3.0": None},
        ),
        (
            json_values.as_money,
            {"1.005": Decimal("1.01"), "-5e-3": Decimal("-0.01"), "1e16": None},
        ),
        (
            json_values.kind_of,
            {"1e3": "number", "[]": "array", "{}": "object", "null": None},
        ),
    ],
)
def test_json_readers(spark, read, cases):
    assert_column_function(spark, lambda value: read(parse_json(value)), cases)


def test_mean_money_rounds_down_just_below_midpoint(spark):
    count = lit(2 * 10**15)
    cases = {
        "9999999999999.99": 0,
        "10000000000000": Decimal("0.01"),
        "-10000000000000": Decimal("-0.01"),
    }
    assert_column_function(
        spark,
        lambda total: numbers.mean_money(total.cast(numbers.MONEY_TOTAL), count),
        cases,
    )

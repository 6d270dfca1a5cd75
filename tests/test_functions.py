"""Single-value coercion rules: dates, years, text, missing tokens, digit codes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from syncframe.functions.csv import split_fields, unquote
from syncframe.functions.text import (
    MISSING_TOKENS,
    canonical_digits,
    clean_text,
    nullify_tokens,
    parse_date_dayfirst,
    parse_whole_number,
    trim_ws,
)


def one_column(spark, values, func, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(func(F.col("v"))).collect()]


APRIL_3 = dt.date(2024, 4, 3)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/04/2024", APRIL_3),
        ("3/4/2024", APRIL_3),
        ("03-04-2024", APRIL_3),
        ("2024-04-03", APRIL_3),
        ("2024-4-3", APRIL_3),
        ("03/04/2024 10:15", APRIL_3),
        ("03/04/2024 10:15:00", APRIL_3),
        ("03/04/2024 10:15:00.123", APRIL_3),
        ("03/04/2024 10:15:00.123456", APRIL_3),
        ("31/12/9999", dt.date(9999, 12, 31)),
        ("29/02/2024 23:59:59", dt.date(2024, 2, 29)),
        ("31/02/2024", None),
        ("29/02/2023", None),
        ("04/13/2024", None),
        ("03/04/24", None),
        ("20240403", None),
        ("03/04-2024", None),
        ("003/04/2024", None),
        ("03/04/2024 25:00", None),
        ("03/04/2024 10:15:00.1234567", None),
        ("03/04/2024T10:15", None),
        ("x", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_dates(spark, text, expected):
    assert one_column(spark, [text], parse_date_dayfirst) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024", 2024),
        ("2024.0", 2024),
        ("2.024e3", 2024),
        ("+2024", 2024),
        ("-0", 0),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None),
        ("abc", None),
        ("2024,0", None),
        ("inf", None),
        ("NaN", None),
        ("1e30", None),
        ("2024.5", None),
        ("2.024", None),
        ("", None),
    ],
)
def test_whole_numbers(spark, text, expected):
    assert one_column(spark, [text], parse_whole_number) == [expected]


def test_padded_year_is_read_after_trimming(spark):
    assert one_column(spark, [" 2024\t"], lambda c: parse_whole_number(clean_text(c))) == [2024]


@pytest.mark.parametrize("pad", [" ", "\t", "\x85", "\xa0", "　", " \t\xa0 "])
def test_trim_unicode_white_space(spark, pad):
    assert one_column(spark, [f"{pad}a{pad}"], trim_ws) == ["a"]


def test_trim_keeps_inner_space_and_case(spark):
    assert one_column(spark, ["  a B  "], trim_ws) == ["a B"]


def test_every_missing_token_is_null_and_others_are_kept(spark):
    values = list(MISSING_TOKENS) + [" NA ", "NAN", "n.a.", "0"]
    got = one_column(spark, values, nullify_tokens)
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == [" NA ", "NAN", "n.a.", "0"]


@pytest.mark.parametrize(
    "code, expected",
    [("007", "7"), ("000", "0"), ("+12", "12"), ("-007", "-7"), ("-0", "0"), ("A1", "A1"), ("1.5", "1.5"),
     ("123456789012345678901234567890123456789012", "123456789012345678901234567890123456789012")],
)
def test_canonical_digits(spark, code, expected):
    assert one_column(spark, [code], canonical_digits) == [expected]


@pytest.mark.parametrize(
    "record, fields",
    [
        ("a;;b", ["a", None, "b"]),
        ("a;", ["a", None]),
        (";", [None, None]),
        ('"x;y";z', ["x;y", "z"]),
        ('"a""b";c', ['a"b', "c"]),
        ('"";c', ["", "c"]),
        (' "a" ;b', [' "a" ', "b"]),
        ('p;"q\nr";s', ["p", "q\nr", "s"]),
        ('a"b;c', ['a"b', "c"]),
    ],
)
def test_csv_fields(spark, record, fields):
    got = one_column(spark, [record], lambda c: F.transform(split_fields(c), unquote))
    assert got == [fields]

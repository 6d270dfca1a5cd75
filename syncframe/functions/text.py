"""Column functions that coerce report text into typed contract fields.

Everything here returns a ``Column`` built from Spark's own expressions, so
the coercions run inside whole-stage code generation with no Python in the
data path. ANSI mode stays on: only ``try_`` casts and parsers are used, so a
bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space stripped from both ends of codes, years, dates and
# statuses: the characters Python's ``str.isspace`` accepts (tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, NEL, no-break space and the wider Unicode spaces).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Field values that mean "missing" in report exports. A raw field equal to one
# of these, before trimming, is read as null (the usual CSV reader defaults).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# An optionally signed string of ASCII digits.
DIGITS_PATTERN = r"^[+-]?[0-9]+$"

# Time of day that may follow a date: H:mm, H:mm:ss or H:mm:ss.f (1-6 digits).
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?"

# Accepted day-first date shapes, with an optional time: d/M/yyyy and d-M-yyyy
# (the same separator twice), and yyyy-M-d.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}([/-])[0-9]{1,2}\1[0-9]{4}" + _TIME + "$"
YEAR_FIRST_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME + "$"


def trim_ws(col: Column) -> Column:
    """Strip Unicode white space from both ends; case and inner spaces stay."""
    return F.btrim(col, F.lit(WHITESPACE))


def nullify_tokens(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the raw value equals a missing-value token exactly."""
    return F.when(~col.isin(*tokens), col)


def clean_text(col: Column) -> Column:
    """Missing-value tokens to null, then trimmed: the report text rule."""
    return trim_ws(nullify_tokens(col))


def is_digit_string(col: Column) -> Column:
    """True when the value is an optionally signed string of digits."""
    return col.rlike(DIGITS_PATTERN)


def canonical_digits(col: Column) -> Column:
    """Rewrite an optionally signed digit string as its integer in plain digits.

    ``'007'`` becomes ``'7'``, ``'+12'`` becomes ``'12'`` and ``'-0'`` becomes
    ``'0'``. Other values pass through unchanged. Works on any length, so no
    digit string overflows.
    """
    digits = F.regexp_extract(col, r"^[+-]?0*([0-9]+)$", 1)
    negative = col.startswith("-") & (digits != "0")
    plain = F.when(negative, F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(is_digit_string(col), plain).otherwise(col)


# A number that a cast reads as it is: most years are.
_PLAIN_NUMBER = r"^\s*[+-]?[0-9]{1,18}\s*$"

# Sign, digits before and after the point, and exponent.
_DECIMAL_NUMBER = r"^\s*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*$"
_LONGEST_BIGINT = 19


def parse_whole_number(col: Column) -> Column:
    """Read a decimal number (exponent allowed) as a bigint when it is whole.

    ``'2024'``, ``'2024.0'`` and ``'2.024e3'`` give 2024. Fractions, comma
    decimals, letters, infinities and values outside the signed 64-bit range
    give null. Any number of digits is read exactly.
    """
    parts = F.struct(*(F.regexp_extract(col, _DECIMAL_NUMBER, i).alias(name) for i, name in enumerate(("sign", "whole", "fraction", "exponent"), 1)))

    def exact(number: Column) -> Column:
        digits = F.concat(number["whole"], number["fraction"])
        return F.struct(
            number["sign"].alias("sign"),
            digits.alias("digits"),
            F.ltrim(digits, F.lit("0")).alias("significant"),
            # Digits of the value before its point, counted from the first of ``digits``.
            (F.char_length(number["whole"]) + F.when(number["exponent"] == "", 0).otherwise(number["exponent"].try_cast("int")).cast("bigint")).alias("point"),
        )

    def value(number: Column) -> Column:
        significant = number["significant"]
        before = (number["point"] - F.char_length(number["digits"]) + F.char_length(significant)).cast("int")
        is_whole = (before > 0) & (before <= _LONGEST_BIGINT) & (F.rtrim(F.substring(significant, before + 1, F.char_length(significant)), F.lit("0")) == "")
        whole = F.concat(number["sign"], F.rpad(F.substring(significant, F.lit(1), before), before, "0"))
        return F.when(number["digits"] == "", None).when(significant == "", F.lit(0).cast("bigint")).when(is_whole, whole.try_cast("bigint"))

    # As elements of an array, the parts are found once and then named.
    rare = F.get(F.transform(F.transform(F.array(parts), exact), value), F.lit(0))
    return F.when(col.rlike(_PLAIN_NUMBER), col.try_cast("bigint")).otherwise(rare)


def parse_date_dayfirst(col: Column) -> Column:
    """Read a day-first date, with an optional time that is dropped.

    Accepts d/M/yyyy, d-M-yyyy and yyyy-M-d with one- or two-digit day and
    month and a four-digit year. Impossible dates (31/02/2024), two-digit
    years and month-first values whose second number exceeds 12 give null.
    The shape is checked with one regular expression; the parts are then
    reassembled as an ISO date and parsed strictly.
    """
    parts = F.split(F.substring_index(col, " ", 1), "[/-]")

    def iso(year: int, month: int, day: int) -> Column:
        return F.concat_ws(
            "-", parts[year], F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0")
        )

    text = F.when(col.rlike(DAY_FIRST_SHAPE), iso(2, 1, 0)).when(col.rlike(YEAR_FIRST_SHAPE), iso(0, 1, 2))
    return F.try_to_date(text, "yyyy-MM-dd")


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

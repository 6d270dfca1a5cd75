"""Coerce raw report fields into typed contract keys, dates and statuses.

Digit-only codes are a property of a whole delivery: when every non-null code
(or status) of a delivery is an optionally signed digit string, all of them
are rewritten as plain integers (``'007'`` to ``'7'``), as a type-inferring
CSV reader would. The per-delivery flags come from one aggregate pass and
reach the records through the small delivery table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    canonical_digits,
    clean_text,
    is_digit_string,
    parse_date_dayfirst,
    parse_whole_number,
)

KEY = ("cod_contrato", "ano_contrato")
CLEAN_COLUMNS = ("delivery_id", "line_no", "cod_contrato", "ano_contrato", "inicio_vigencia", "cod_situ")

# Reject reasons, in the order they are tested.
REASONS = ("blank_code", "bad_year", "bad_date")


def code_text() -> Column:
    return clean_text(F.col("cod_cotc"))


def status_text() -> Column:
    return clean_text(F.col("cod_situ_cotc_atu"))


def readings(raw: DataFrame) -> DataFrame:
    """Add the trimmed and typed readings of the four raw report fields.

    Adds ``code_t`` and ``status_t`` (tokens nulled, trimmed), the typed
    ``ano_contrato`` and ``inicio_vigencia``, and ``fractional_year`` (a year
    that reads as a number but not as a whole 64-bit one). Each field is
    trimmed once, in its own projection, and the typed values are read from
    that column.
    """
    texts = raw.select(
        "*",
        code_text().alias("code_t"),
        status_text().alias("status_t"),
        clean_text(F.col("ano_cotc")).alias("_year_t"),
        clean_text(F.col("dt_inic_vig")).alias("_start_t"),
    )
    typed = texts.select(
        *[c for c in texts.columns if c != "_start_t"],
        parse_whole_number(F.col("_year_t")).alias("ano_contrato"),
        parse_date_dayfirst(F.col("_start_t")).alias("inicio_vigencia"),
    )
    fractional = F.col("ano_contrato").isNull() & F.col("_year_t").try_cast("decimal(38,18)").isNotNull()
    return typed.withColumn("fractional_year", fractional).drop("_year_t")


def all_digits(col: Column) -> Column:
    """Aggregate: every non-null value is a digit string (true when none)."""
    return F.coalesce(F.bool_and(col.isNull() | is_digit_string(col)), F.lit(True))


def coerce(parsed: DataFrame) -> DataFrame:
    """Final contract fields of each parsed record, plus ``reason`` (null when clean).

    ``parsed`` carries the trimmed ``code_t`` and ``status_t``, the typed
    ``ano_contrato`` and ``inicio_vigencia``, and the delivery flags
    ``codes_numeric`` and ``statuses_numeric`` that decide the digit rule.
    """
    code, status = F.col("code_t"), F.col("status_t")
    typed = parsed.select(
        "*",
        F.when(F.col("codes_numeric"), canonical_digits(code)).otherwise(code).alias("cod_contrato"),
        F.when(F.col("statuses_numeric"), canonical_digits(status)).otherwise(status).alias("cod_situ"),
    )
    reason = (
        F.when(F.col("cod_contrato").isNull() | (F.col("cod_contrato") == ""), F.lit(REASONS[0]))
        .when(F.col("ano_contrato").isNull(), F.lit(REASONS[1]))
        .when(F.col("inicio_vigencia").isNull(), F.lit(REASONS[2]))
    )
    return typed.withColumn("reason", reason)

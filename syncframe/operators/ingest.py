"""Header layouts, delivery validation and raw field extraction.

Every report file has its own header, so columns are found by name per
delivery: the header record is parsed once per delivery into a small layout
table (names, positions of the wanted columns, missing and repeated names),
which is joined back to the data records. The layout table has one row per
delivery; it is broadcast when its size check passes and shuffled otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.csv import split_fields, unquote
from ..functions.text import trim_ws


@dataclass(frozen=True)
class ReportSpec:
    """Which report columns the sync needs, by normalised header name, and how to read them.

    ``digit_codes`` decides when digit-only codes and statuses are rewritten
    as plain integers (``'007'`` to ``'7'``): ``"auto"`` when every non-null
    value of the delivery is a digit string (what a type-inferring CSV
    reader does), ``"always"`` for every digit-string value, ``"never"`` to
    keep them as sent. ``extra`` names optional columns that a job needs
    besides; if a header repeats one, the first counts. With ``strict_years`` a report holding a fractional
    year such as ``2024.5`` is refused instead of having that record dropped.
    """

    code: str = "cod_cotc"
    year: str = "ano_cotc"
    start: str = "dt_inic_vig"
    status: str = "cod_situ_cotc_atu"
    sep: str = ";"
    digit_codes: str = "auto"
    strict_years: bool = False
    extra: tuple[str, ...] = ()

    def __post_init__(self):
        if self.digit_codes not in ("auto", "always", "never"):
            raise ValueError("digit_codes must be 'auto', 'always' or 'never'")

    @property
    def required(self) -> tuple[str, ...]:
        return (self.code, self.year, self.start)

    @property
    def wanted(self) -> tuple[str, ...]:
        return (self.code, self.year, self.start, self.status)


CONTRACTS_REPORT = ReportSpec()

# Output column of each wanted report field, in report_ingest order.
RAW_COLUMNS = ("cod_cotc", "ano_cotc", "dt_inic_vig", "cod_situ_cotc_atu")


def normalize_name(field: Column) -> Column:
    """Header name as compared: unquoted, white space trimmed, lower-cased."""
    return F.lower(trim_ws(F.coalesce(unquote(field), F.lit(""))))


def header_layouts(headers: DataFrame, spec: ReportSpec = CONTRACTS_REPORT) -> DataFrame:
    """One row per delivery describing its header.

    Columns: ``delivery_id``, ``header_columns`` (normalised names in file
    order), ``n_header``, ``pos_<name>`` (1-based position of the first
    occurrence of each wanted column, 0 when absent), ``missing_columns`` and
    ``duplicate_columns`` (sorted).
    """
    names = F.transform(split_fields(F.col("text"), spec.sep), normalize_name)
    laid = headers.select("delivery_id", names.alias("header_columns"))
    required = F.array(*[F.lit(n) for n in sorted(spec.required)])
    wanted = F.array(*[F.lit(n) for n in sorted(spec.wanted)])
    cols = F.col("header_columns")
    return laid.select(
        "delivery_id",
        "header_columns",
        F.size(cols).alias("n_header"),
        *[F.array_position(cols, F.lit(n)).alias(f"pos_{n}") for n in (*spec.wanted, *spec.extra)],
        F.filter(required, lambda n: ~F.array_contains(cols, n)).alias("missing_columns"),
        F.filter(wanted, lambda n: F.size(F.filter(cols, lambda c: c == n)) > 1).alias(
            "duplicate_columns"
        ),
    )


def extract_fields(records: DataFrame, layouts: DataFrame, spec: ReportSpec = CONTRACTS_REPORT) -> DataFrame:
    """Raw text of the wanted fields of each data record, by header name.

    Adds ``n_fields`` (the record's field count) and ``n_header``. A field
    beyond a short record's end, a column absent from the header and an
    empty unquoted field are null; values are unquoted but not trimmed.
    """
    fields = split_fields(F.col("text"), spec.sep)
    with_fields = records.select("delivery_id", "line_no", "text", fields.alias("_fields"))
    layout_cols = ["delivery_id", "n_header", *[f"pos_{n}" for n in (*spec.wanted, *spec.extra)]]
    joined = with_fields.join(layouts.select(*layout_cols), "delivery_id")

    def pick(name: str) -> Column:
        pos = F.col(f"pos_{name}")
        return F.when(pos > 0, unquote(F.try_element_at(F.col("_fields"), pos.cast("int"))))

    return joined.select(
        "delivery_id",
        "line_no",
        "text",
        F.size("_fields").alias("n_fields"),
        "n_header",
        *[pick(n).alias(out) for n, out in zip(spec.wanted, RAW_COLUMNS)],
        *[pick(n).alias(n) for n in spec.extra],
    )

"""The shared plan from delivered report lines to clean, ordered records.

``ReportSet`` builds, lazily and once per set of inputs:

* ``records``  - CSV records of every delivery, one row each;
* ``layouts``  - each delivery's parsed header (small, size-checked broadcast);
* ``parsed``   - wanted raw fields of every data record with their trimmed
  and typed readings, parsed once and written to the work folder (without
  the record text);
* ``deliveries_info`` - one row per delivery: attributes, header checks,
  record counts and digit-code flags, from a single aggregate pass;
* ``ingest``   - parsed records of accepted deliveries;
* ``coerced``  - the same records with final fields and a reject reason;
* ``clean``    - usable records with their delivery's ordering columns.

Everything else stays a lazy DataFrame; the two small per-delivery tables are
persisted and counted for the broadcast size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators.clean import all_digits, coerce, readings
from ..operators.ingest import CONTRACTS_REPORT, RAW_COLUMNS, ReportSpec, extract_fields, header_layouts
from ..operators.records import data_records, header_records
from ..session import bounded_broadcast, new_run_dir
from ..sources.tables import SyncInputs

# Order in which report records supersede each other: later wins.
RECORD_ORDER = ("report_date", "delivered_at", "delivery_id", "line_no")
DELIVERY_ORDER = ("report_date", "delivered_at", "delivery_id")


class ReportSet:
    """Lazy, shared stages of report processing for one set of deliveries."""

    def __init__(self, lines: DataFrame, deliveries: DataFrame, spec: ReportSpec = CONTRACTS_REPORT):
        self.lines = lines.select("delivery_id", "line_no", "line")
        self.deliveries = deliveries
        self.spec = spec

    @classmethod
    def from_inputs(cls, inputs: SyncInputs, spec: ReportSpec = CONTRACTS_REPORT) -> "ReportSet":
        return cls(inputs.lines, inputs.deliveries, spec)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ReportSet":
        return cls.from_inputs(SyncInputs.from_folder(spark, folder))

    @property
    def records(self) -> DataFrame:
        """Whole CSV records with their text; a quoted field may hold line breaks."""
        return self.lines.select("delivery_id", "line_no", F.col("line").alias("text"))

    @cached_property
    def layouts(self) -> DataFrame:
        return bounded_broadcast(header_layouts(header_records(self.records), self.spec))

    @cached_property
    def raw_all(self) -> DataFrame:
        """Wanted raw fields of every data record of every delivery with a header."""
        return extract_fields(data_records(self.records), self.layouts, self.spec)

    @cached_property
    def parsed(self) -> DataFrame:
        """Raw fields plus their trimmed and typed readings, parsed once and written.

        The result is written as a table in the shared work folder and read back:
        later stages start from it (a short lineage that survives executor
        loss) instead of parsing again. Every report set parses its present
        input; nothing is kept for later runs. The record text is left out; the
        per-delivery digit rule is applied later, in :attr:`coerced`.
        """
        path = new_run_dir(self.lines.sparkSession, "parsed")
        readings(self.raw_all.drop("text")).write.parquet(path)
        return self.lines.sparkSession.read.parquet(path)

    @cached_property
    def deliveries_info(self) -> DataFrame:
        """One row per delivery of ``report_deliveries`` with its checks and counts.

        ``accepted`` is true when no required column is missing, none of the
        wanted columns repeats, no record has more fields than the header and,
        with ``strict_years``, no year is fractional.
        A delivery without any line has no header, so all required columns
        are missing.
        """
        code, status = F.col("code_t"), F.col("status_t")
        year, start = F.col("ano_contrato"), F.col("inicio_vigencia")
        stats = self.parsed.groupBy("delivery_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("n_fields") > F.col("n_header")).alias("long_records"),
            F.count_if(F.col("n_fields") < F.col("n_header")).alias("short_records"),
            F.count_if(code.isNull() | (code == "")).alias("null_codes"),
            F.count_if(year.isNull()).alias("null_years"),
            F.count_if(start.isNull()).alias("null_dates"),
            F.count_if(status.isNull()).alias("null_statuses"),
            F.count_if(code.isNotNull() & (code != "") & year.isNotNull() & start.isNotNull()).alias(
                "clean"
            ),
            all_digits(code).alias("codes_numeric"),
            all_digits(status).alias("statuses_numeric"),
            F.count_if("fractional_year").alias("fractional_years"),
        )
        rule = self.spec.digit_codes
        flag = {"auto": None, "always": F.lit(True), "never": F.lit(False)}[rule]
        required = F.array(*[F.lit(n) for n in sorted(self.spec.required)])
        info = (
            self.deliveries.join(self.layouts, "delivery_id", "left")
            .join(stats, "delivery_id", "left")
            .select(
                "delivery_id",
                "report_series",
                "file_name",
                "report_date",
                "delivered_at",
                "header_columns",
                "n_header",
                *[F.coalesce(f"pos_{n}", F.lit(0)).alias(f"pos_{n}") for n in self.spec.wanted],
                F.coalesce("missing_columns", required).alias("missing_columns"),
                F.coalesce("duplicate_columns", F.array().cast("array<string>")).alias(
                    "duplicate_columns"
                ),
                *[
                    F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                    for c in (
                        "records",
                        "long_records",
                        "short_records",
                        "null_codes",
                        "null_years",
                        "null_dates",
                        "null_statuses",
                        "clean",
                        "fractional_years",
                    )
                ],
                (flag if flag is not None else F.coalesce("codes_numeric", F.lit(True))).alias("codes_numeric"),
                (flag if flag is not None else F.coalesce("statuses_numeric", F.lit(True))).alias(
                    "statuses_numeric"
                ),
            )
            .withColumn(
                "accepted",
                (F.size("missing_columns") == 0)
                & (F.size("duplicate_columns") == 0)
                & (F.col("long_records") == 0)
                & (F.lit(not self.spec.strict_years) | (F.col("fractional_years") == 0)),
            )
        )
        return bounded_broadcast(info)

    def release(self) -> None:
        """Drop every table this set persisted; later use recomputes from the inputs.

        Jobs that publish call this once their output is written, since what
        they return is read back from the published files.
        """
        for name in ("layouts", "deliveries_info"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    def accepted_info(self) -> DataFrame:
        return self.deliveries_info.where("accepted")

    def _accepted_flags(self) -> DataFrame:
        return self.accepted_info().select(
            "delivery_id", "report_series", "report_date", "delivered_at", "codes_numeric", "statuses_numeric"
        )

    @cached_property
    def ingest(self) -> DataFrame:
        """Parsed records of accepted deliveries, with their delivery's attributes and flags."""
        return self.parsed.join(self._accepted_flags(), "delivery_id")

    def ingest_table(self) -> DataFrame:
        """The report_ingest columns: one row per data record of an accepted delivery."""
        return self.ingest.select("delivery_id", "line_no", *RAW_COLUMNS)

    @cached_property
    def coerced(self) -> DataFrame:
        return coerce(self.ingest)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean records with the delivery's series and ordering columns, and the text of extra ones."""
        return self.coerced.where(F.col("reason").isNull()).select(
            "delivery_id",
            "line_no",
            "cod_contrato",
            "ano_contrato",
            "inicio_vigencia",
            "cod_situ",
            "report_series",
            "report_date",
            "delivered_at",
            *[clean_text(F.col(name)).alias(name) for name in self.spec.extra],
        )

    def rejects(self) -> DataFrame:
        """Records of accepted deliveries that are not clean, with reason and record text.

        Parses the records again rather than keeping every record's text in
        the persisted table; only this job needs the text.
        """
        raw = self.raw_all.join(self._accepted_flags(), "delivery_id")
        typed = coerce(readings(raw))
        return typed.where(F.col("reason").isNotNull()).select(
            "delivery_id", "line_no", "reason", F.col("text").alias("line")
        )

"""Report intake jobs: validation, raw ingest, coercion and quarantine.

These expose the stages of :class:`~syncframe.plans.reports.ReportSet` as
tables: which deliveries are accepted, the raw wanted fields of every data
record, the typed usable records (the update set before deduplication) and
the rejected records with the reason they were dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from .reports import ReportSet
from .stages_sql import STAGES_SQL

# Reference SQL: acceptance of every delivery from its header and record widths.
DELIVERY_CHECKS_SQL = STAGES_SQL + """
SELECT delivery_id, accepted, missing_columns, duplicate_columns, long_records FROM delivery_checks
"""

# Reference SQL: raw wanted fields of every data record of accepted deliveries.
RAW_REPORT_FIELDS_SQL = STAGES_SQL + """
SELECT delivery_id, line_no, cod_cotc, ano_cotc, dt_inic_vig, cod_situ_cotc_atu FROM ingest
"""

# Reference SQL: typed, usable records of accepted deliveries.
CLEAN_REPORT_RECORDS_SQL = STAGES_SQL + """
SELECT delivery_id, line_no, cod_contrato, ano_contrato, inicio_vigencia, cod_situ FROM clean
"""

# Reference SQL: records of accepted deliveries that are dropped, with the first reason.
REJECTED_RECORDS_SQL = STAGES_SQL + """
SELECT delivery_id, line_no,
       CASE WHEN cod_contrato IS NULL OR cod_contrato = '' THEN 'blank_code'
            WHEN ano_contrato IS NULL THEN 'bad_year'
            ELSE 'bad_date' END AS reason,
       text AS line
FROM typed
WHERE cod_contrato IS NULL OR cod_contrato = '' OR ano_contrato IS NULL OR inicio_vigencia IS NULL
"""


def validation_table(reports: ReportSet) -> DataFrame:
    return reports.deliveries_info.select(
        "delivery_id", "accepted", "missing_columns", "duplicate_columns", "long_records"
    )


def delivery_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: accepted, missing and repeated wanted columns, long records."""
    return validation_table(ReportSet.from_folder(spark, folder))


def report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text fields of every data record of accepted deliveries, written as a table."""
    table = ReportSet.from_folder(spark, folder).ingest_table()
    path = new_run_dir(spark, "report_ingest")
    table.write.parquet(path)
    return spark.read.parquet(path)


def report_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, usable records of accepted deliveries: the update set before deduplication."""
    clean = ReportSet.from_folder(spark, folder).clean
    return clean.select("delivery_id", "line_no", "cod_contrato", "ano_contrato", "inicio_vigencia", "cod_situ")


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped records of accepted deliveries with their reason, written to a quarantine table."""
    rejects = ReportSet.from_folder(spark, folder).rejects()
    path = new_run_dir(spark, "report_rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)

"""Contract-key audits between the reports and the registry.

Keys compare exactly: case, inner spaces and the registry's own padding
matter, and null key parts never match. Every job here is a grouping or an
equi-join on the key, so hot keys are combined map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical_digits, trim_ws
from ..operators.clean import KEY
from ..sources.tables import SyncInputs
from .reports import ReportSet
from .stages_sql import STAGES_SQL

# Reference SQL: every clean report key, when and how often it appears, and if registered.
KEY_PRESENCE_SQL = STAGES_SQL + """
SELECT c.cod_contrato, c.ano_contrato, count(DISTINCT c.delivery_id) AS deliveries,
       count(*) AS records, min(c.report_date) AS first_report_date,
       max(c.report_date) AS last_report_date,
       bool_or(r.cod_contrato IS NOT NULL) AS in_registry
FROM clean c
LEFT JOIN (SELECT DISTINCT cod_contrato, ano_contrato FROM contract_registry) r
  ON c.cod_contrato = r.cod_contrato AND c.ano_contrato = r.ano_contrato
GROUP BY c.cod_contrato, c.ano_contrato
"""

# Reference SQL: report keys that match no registry row.
UNMATCHED_REPORT_KEYS_SQL = STAGES_SQL + """
SELECT cod_contrato, ano_contrato, count(*) AS records, count(DISTINCT delivery_id) AS deliveries,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM contract_registry r
                  WHERE r.cod_contrato = c.cod_contrato AND r.ano_contrato = c.ano_contrato)
GROUP BY cod_contrato, ano_contrato
"""

# Reference SQL: registry rows that no clean report record mentions.
UNREPORTED_REGISTRY_ROWS_SQL = STAGES_SQL + """
SELECT contract_id, cod_contrato, ano_contrato, inicio_vigencia, cod_situ
FROM contract_registry r
WHERE NOT EXISTS (SELECT 1 FROM clean c
                  WHERE r.cod_contrato = c.cod_contrato AND r.ano_contrato = c.ano_contrato)
"""

# Reference SQL: registry rows whose key cannot match or matches ambiguously.
REGISTRY_KEY_ISSUES_SQL = """
WITH shared AS (
  SELECT cod_contrato, ano_contrato, count(*) AS n FROM contract_registry
  WHERE cod_contrato IS NOT NULL AND ano_contrato IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT contract_id, 'null_code' AS issue, cod_contrato, ano_contrato, 1::BIGINT AS rows_with_key
FROM contract_registry WHERE cod_contrato IS NULL
UNION ALL
SELECT contract_id, 'null_year', cod_contrato, ano_contrato, 1 FROM contract_registry WHERE ano_contrato IS NULL
UNION ALL
SELECT contract_id, 'padded_code', cod_contrato, ano_contrato, 1 FROM contract_registry
WHERE cod_contrato <> trim(cod_contrato, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)
      ||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)
      ||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
      ||chr(8239)||chr(8287)||chr(12288))
UNION ALL
SELECT r.contract_id, 'shared_key', r.cod_contrato, r.ano_contrato, s.n
FROM contract_registry r JOIN shared s USING (cod_contrato, ano_contrato)
"""

# Reference SQL: registry rows that an unmatched report key probably means.
NEAR_MISS_CODES_SQL = STAGES_SQL + """
, unmatched AS (
  SELECT DISTINCT cod_contrato, ano_contrato FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM contract_registry r
                    WHERE r.cod_contrato = c.cod_contrato AND r.ano_contrato = c.ano_contrato)
), reg AS (
  SELECT contract_id, cod_contrato, ano_contrato,
         upper(trim(cod_contrato, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)
               ||chr(31)||' '||chr(133)||chr(160))) AS u
  FROM contract_registry WHERE ano_contrato IS NOT NULL AND cod_contrato IS NOT NULL
)
SELECT m.cod_contrato, m.ano_contrato, reg.contract_id, reg.cod_contrato AS registry_code
FROM unmatched m JOIN reg ON m.ano_contrato = reg.ano_contrato
 AND (CASE WHEN regexp_full_match(reg.u, '[+-]?[0-9]+') THEN CAST(CAST(reg.u AS HUGEINT) AS VARCHAR) ELSE reg.u END)
   = (CASE WHEN regexp_full_match(upper(m.cod_contrato), '[+-]?[0-9]+')
           THEN CAST(CAST(upper(m.cod_contrato) AS HUGEINT) AS VARCHAR) ELSE upper(m.cod_contrato) END)
"""

# Reference SQL: report codes that only differ as digit strings ('007' and '7').
CODE_FORM_CONFLICTS_SQL = STAGES_SQL + """
, forms AS (
  SELECT cod_contrato, ano_contrato,
         CASE WHEN regexp_full_match(cod_contrato, '[+-]?[0-9]+')
              THEN CAST(CAST(cod_contrato AS HUGEINT) AS VARCHAR) ELSE cod_contrato END AS code_number
  FROM clean
), grouped AS (
  SELECT code_number, ano_contrato, list_sort(list(DISTINCT cod_contrato)) AS codes, count(*) AS records
  FROM forms GROUP BY 1, 2 HAVING count(DISTINCT cod_contrato) >= 2
)
SELECT g.code_number, g.ano_contrato, g.codes, g.records,
       (SELECT count(*) FROM (SELECT unnest(g.codes) AS code) u
        WHERE EXISTS (SELECT 1 FROM contract_registry r
                      WHERE r.cod_contrato = u.code AND r.ano_contrato = g.ano_contrato)) AS in_registry
FROM grouped g
"""


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct non-null registry keys."""
    return registry.select(*KEY).where(F.col("cod_contrato").isNotNull() & F.col("ano_contrato").isNotNull()).distinct()


def key_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean report key: deliveries, records, first and last report date, registered or not."""
    inputs = SyncInputs.from_folder(spark, folder)
    clean = ReportSet.from_inputs(inputs).clean
    per_key = clean.groupBy(*KEY).agg(
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
    )
    known = registry_keys(inputs.registry).withColumn("in_registry", F.lit(True))
    return per_key.join(known, list(KEY), "left").select(
        *KEY, "deliveries", "records", "first_report_date", "last_report_date",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
    )


def unmatched_keys(clean: DataFrame, registry: DataFrame) -> DataFrame:
    return clean.join(registry_keys(registry), list(KEY), "left_anti")


def unmatched_report_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Clean report keys that match no registry row, with where they were seen."""
    inputs = SyncInputs.from_folder(spark, folder)
    clean = ReportSet.from_inputs(inputs).clean
    return unmatched_keys(clean, inputs.registry).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
    )


def registry_rows_unreported(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows no clean report record mentions; null keys always qualify."""
    inputs = SyncInputs.from_folder(spark, folder)
    reported = ReportSet.from_inputs(inputs).clean.select(*KEY).distinct()
    return inputs.registry.join(reported, list(KEY), "left_anti").select(
        "contract_id", *KEY, "inicio_vigencia", "cod_situ"
    )


def registry_key_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows with a null key part, a padded code, or a key shared with other rows."""
    registry = SyncInputs.from_folder(spark, folder).registry.select("contract_id", *KEY)
    code, year = F.col("cod_contrato"), F.col("ano_contrato")
    shared = (
        registry.where(code.isNotNull() & year.isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rows_with_key"))
        .where(F.col("rows_with_key") > 1)
    )
    one = F.lit(1).cast("bigint").alias("rows_with_key")
    simple = registry.select(
        "contract_id",
        *KEY,
        F.explode(
            F.array_compact(
                F.array(
                    F.when(code.isNull(), F.lit("null_code")),
                    F.when(year.isNull(), F.lit("null_year")),
                    F.when(code != trim_ws(code), F.lit("padded_code")),
                )
            )
        ).alias("issue"),
    ).select("contract_id", "issue", *KEY, one)
    shared_rows = registry.join(shared, list(KEY)).select(
        "contract_id", F.lit("shared_key").alias("issue"), *KEY, "rows_with_key"
    )
    return simple.unionByName(shared_rows)


def code_number(code) -> F.Column:
    """A code's number form: digit strings as plain integers, other codes unchanged."""
    return canonical_digits(code)


def _compared_code(code) -> F.Column:
    """Codes made only of digits by their integer value, other codes (signed ones too) unchanged."""
    return F.when(code.rlike("^[0-9]+$"), F.regexp_extract(code, "^0*([0-9]+)$", 1)).otherwise(code)


def near_miss_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows an unmatched report key probably means (case, padding or leading zeros)."""
    inputs = SyncInputs.from_folder(spark, folder)
    clean = ReportSet.from_inputs(inputs).clean
    unmatched = unmatched_keys(clean, inputs.registry).select(*KEY).distinct()
    report_side = unmatched.withColumn("_form", _compared_code(F.upper("cod_contrato")))
    registry = inputs.registry.where(
        F.col("cod_contrato").isNotNull() & F.col("ano_contrato").isNotNull()
    ).select(
        "contract_id",
        F.col("cod_contrato").alias("registry_code"),
        "ano_contrato",
        _compared_code(F.upper(trim_ws(F.col("cod_contrato")))).alias("_form"),
    )
    return report_side.join(registry, ["ano_contrato", "_form"]).select(
        "cod_contrato", "ano_contrato", "contract_id", "registry_code"
    )


def code_form_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Number forms reached by several distinct report codes in the same year."""
    inputs = SyncInputs.from_folder(spark, folder)
    clean = ReportSet.from_inputs(inputs).clean
    forms = clean.select(*KEY, code_number(F.col("cod_contrato")).alias("code_number"))
    per_code = forms.groupBy("code_number", *KEY).agg(F.count(F.lit(1)).alias("n"))
    grouped = (
        per_code.groupBy("code_number", "ano_contrato")
        .agg(
            F.array_sort(F.collect_list("cod_contrato")).alias("codes"),
            F.sum("n").alias("records"),
        )
        .where(F.size("codes") >= 2)
    )
    in_registry = (
        per_code.join(registry_keys(inputs.registry), list(KEY), "left_semi")
        .groupBy("code_number", "ano_contrato")
        .agg(F.count(F.lit(1)).alias("in_registry"))
    )
    return grouped.join(in_registry, ["code_number", "ano_contrato"], "left").select(
        "code_number",
        "ano_contrato",
        "codes",
        "records",
        F.coalesce("in_registry", F.lit(0)).cast("bigint").alias("in_registry"),
    )

"""Stewards' decisions on report keys: sync what they place, and draft what they found in no registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import KEY
from ..operators.ingest import ReportSpec
from ..operators.update import add_missing_columns
from ..session import new_run_dir
from ..sinks.publish import read_published
from ..sources.tables import SyncInputs, read_table
from .reports import RECORD_ORDER, ReportSet
from .stages_sql import STAGES_SQL, other_field
from .sync import ASSIGNED, registry_root, run_sync

CORRECTIONS = "key_corrections"
DESCRIPTION, SUPPLIER = "desc_objt", "nom_forn"

_MEANINGS_SQL = STAGES_SQL + """
, holding AS (
  SELECT * FROM key_corrections WHERE confirmed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cod_contrato, ano_contrato, contract_id ORDER BY decided_at DESC, correction_id DESC) = 1
),
meanings AS (
  SELECT cod_contrato, ano_contrato, contract_id FROM holding WHERE confirmed
  QUALIFY row_number() OVER (PARTITION BY cod_contrato, ano_contrato ORDER BY decided_at DESC, correction_id DESC) = 1
),
unregistered AS (
  SELECT c.* FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM contract_registry r WHERE r.cod_contrato = c.cod_contrato AND r.ano_contrato = c.ano_contrato)
)
"""

# Reference SQL: the registry synced with records under corrected keys as well.
CORRECTED_REGISTRY_SQL = _MEANINGS_SQL + """
, belonging AS (
  SELECT r.contract_id AS id, c.* FROM clean c JOIN contract_registry r ON r.cod_contrato = c.cod_contrato AND r.ano_contrato = c.ano_contrato
  UNION ALL
  SELECT m.contract_id AS id, c.* FROM unregistered c JOIN meanings m ON m.cod_contrato = c.cod_contrato AND m.ano_contrato = c.ano_contrato
),
last_record AS (
  SELECT * FROM belonging
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY report_date DESC, delivered_at DESC, delivery_id DESC, line_no DESC) = 1
)
SELECT r.contract_id, r.cod_contrato, r.ano_contrato, r.orgao, r.objeto, r.fornecedor, r.valor_contratado, r.criado_em,
       CASE WHEN w.id IS NULL THEN r.inicio_vigencia ELSE w.inicio_vigencia END AS inicio_vigencia,
       CASE WHEN w.id IS NULL THEN r.cod_situ ELSE w.cod_situ END AS cod_situ
FROM contract_registry r LEFT JOIN last_record w ON w.id = r.contract_id
"""

# Reference SQL: entries for reported contracts that are confirmed to be in no registry.
REGISTRATION_DRAFTS_SQL = _MEANINGS_SQL + f"""
, described AS (
  SELECT u.*, {other_field(DESCRIPTION)} AS description, {other_field(SUPPLIER)} AS supplier,
         (u.report_date, u.delivered_at, u.delivery_id, u.line_no) AS place
  FROM unregistered u JOIN (SELECT delivery_id, line_no, names, fields FROM typed) t USING (delivery_id, line_no)
  JOIN meanings m ON m.cod_contrato = u.cod_contrato AND m.ano_contrato = u.ano_contrato AND m.contract_id IS NULL
)
SELECT cod_contrato, ano_contrato, arg_max(description, place) FILTER (WHERE description <> '') AS objeto,
       arg_max(supplier, place) FILTER (WHERE supplier <> '') AS fornecedor,
       arg_max(inicio_vigencia, place) AS inicio_vigencia, max({{'place': place, 'situ': cod_situ}}).situ AS cod_situ, min(report_date) AS first_report_date
FROM described GROUP BY 1, 2
"""


def key_meanings(corrections: DataFrame) -> DataFrame:
    """(key, contract_id) that each report key means; a null contract_id stands for "in no registry".

    Of several decisions on a key and a registry row only the last holds; undecided ones
    don't count. Of those that hold and confirm, again the last decides.
    """
    decision = F.struct("decided_at", "correction_id", "confirmed")
    holding = corrections.where("confirmed is not null").groupBy(*KEY, "contract_id").agg(F.max(decision).alias("last"))
    confirmed = holding.where("last.confirmed").groupBy(*KEY).agg(F.max(F.struct("last", "contract_id")).alias("meant"))
    return confirmed.select(*KEY, F.col("meant.contract_id").alias("contract_id"))


def _unregistered(records: DataFrame, registry: DataFrame) -> DataFrame:
    return records.join(registry.select(*KEY).distinct(), list(KEY), "left_anti")


def apply_corrected(registry: DataFrame, clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """The registry with the last record of each row, with ``_matched`` and the former values as ``_old_<column>``.

    A record belongs to all rows with exactly its key, or if there are none, to the row that its
    key means. Records are reduced to one per key first, so corrected keys add little to a sync.
    """
    registry = add_missing_columns(registry)
    latest = clean.groupBy(*KEY).agg(F.max(F.struct(*RECORD_ORDER, *ASSIGNED)).alias("_own"))
    placed = _unregistered(latest, registry).join(key_meanings(corrections), list(KEY))
    placed = placed.where("contract_id is not null").groupBy("contract_id").agg(F.max("_own").alias("_placed"))
    rows = registry.join(latest, list(KEY), "left").join(placed, "contract_id", "left").withColumn("_last", F.greatest("_own", "_placed"))
    matched = F.col("_last").isNotNull()
    new = [F.when(matched, F.col("_last")[c]).otherwise(F.col(c)).alias(c) if c in ASSIGNED else F.col(c) for c in registry.columns]
    return rows.select(*new, matched.alias("_matched"), *[F.col(c).alias(f"_old_{c}") for c in ASSIGNED])


def corrected_key_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync and publish the registry with records under a wrong code or year placed by the stewards' corrections."""
    corrections, root = read_table(spark, folder, CORRECTIONS), registry_root(spark, folder, name="corrected_key_sync")
    run_sync(spark, SyncInputs.from_folder(spark, folder), root, lambda registry, clean: apply_corrected(registry, clean, corrections))
    return read_published(spark, root, "registry")


def registration_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries for reported contracts that are confirmed to be in no registry, written as a table. The registry stays as it is."""
    inputs = SyncInputs.from_folder(spark, folder)
    clean = ReportSet.from_inputs(inputs, ReportSpec(extra=(DESCRIPTION, SUPPLIER))).clean
    absent = key_meanings(read_table(spark, folder, CORRECTIONS)).where("contract_id is null").select(*KEY)
    records = clean.join(_unregistered(absent, inputs.registry), list(KEY), "left_semi")

    def last(name: str, filled: bool) -> Column:
        value = F.struct(*RECORD_ORDER, name)
        return F.max(F.when(F.col(name) != "", value) if filled else value)[name]

    drafts = records.groupBy(*KEY).agg(
        last(DESCRIPTION, True).alias("objeto"),
        last(SUPPLIER, True).alias("fornecedor"),
        *[last(name, False).alias(name) for name in ASSIGNED],
        F.min("report_date").alias("first_report_date"),
    )
    path = new_run_dir(spark, "registration_drafts")
    drafts.write.parquet(path)
    return spark.read.parquet(path)

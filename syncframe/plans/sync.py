"""Report-to-registry synchronisation jobs.

The sync reads every delivered report file, keeps accepted deliveries,
coerces their records, picks one winning record per contract key (the last
in report date, arrival time, delivery id and line order) and writes its
start date and status onto every registry row with exactly that key.
Nothing is inserted or deleted. The new registry is published
all-or-nothing together with the list of refused deliveries and the counts.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import KEY
from ..operators.update import latest_per_key, update_matched
from ..session import work_dir
from ..sinks.publish import Publication, read_published
from ..sources.report_files import read_delivery_folder
from ..sources.tables import SyncInputs, deliveries_fingerprint
from .reports import RECORD_ORDER, ReportSet
from .stages_sql import STAGES_SQL

log = logging.getLogger("syncframe")

ASSIGNED = ("inicio_vigencia", "cod_situ")
REGISTRY_COLUMNS = (
    "contract_id",
    "cod_contrato",
    "ano_contrato",
    "orgao",
    "objeto",
    "fornecedor",
    "valor_contratado",
    "criado_em",
    "inicio_vigencia",
    "cod_situ",
)

# Reference SQL: the registry after applying every accepted delivery.
SYNCED_REGISTRY_SQL = STAGES_SQL + """
SELECT r.contract_id, r.cod_contrato, r.ano_contrato, r.orgao, r.objeto, r.fornecedor,
       r.valor_contratado, r.criado_em,
       CASE WHEN w.cod_contrato IS NOT NULL THEN w.inicio_vigencia ELSE r.inicio_vigencia END AS inicio_vigencia,
       CASE WHEN w.cod_contrato IS NOT NULL THEN w.cod_situ ELSE r.cod_situ END AS cod_situ
FROM contract_registry r
LEFT JOIN winners w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
"""

# Reference SQL: registry rows whose start date or status the sync changes.
CHANGED_REGISTRY_ROWS_SQL = STAGES_SQL + """
SELECT r.contract_id, r.cod_contrato, r.ano_contrato,
       r.inicio_vigencia AS old_inicio_vigencia, w.inicio_vigencia AS new_inicio_vigencia,
       r.cod_situ AS old_cod_situ, w.cod_situ AS new_cod_situ
FROM contract_registry r
JOIN winners w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
WHERE r.inicio_vigencia IS DISTINCT FROM w.inicio_vigencia OR r.cod_situ IS DISTINCT FROM w.cod_situ
"""

# Reference SQL: the winning clean record of every contract key.
LATEST_RECORD_PER_KEY_SQL = STAGES_SQL + """
SELECT cod_contrato, ano_contrato, inicio_vigencia, cod_situ, delivery_id, line_no FROM winners
"""


def winners(clean: DataFrame) -> DataFrame:
    """The update set: the last clean record of each key, in record order."""
    return latest_per_key(clean, KEY, RECORD_ORDER, ("inicio_vigencia", "cod_situ", "report_series"))


def report_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Winning record per contract key across all accepted deliveries."""
    reports = ReportSet.from_folder(spark, folder)
    return winners(reports.clean).select(
        *KEY, "inicio_vigencia", "cod_situ", "delivery_id", "line_no"
    )


def apply_reports(registry: DataFrame, clean: DataFrame, keep_previous: bool = False) -> DataFrame:
    """Registry with the winners applied, plus a ``_matched`` flag per row."""
    return update_matched(registry, winners(clean), KEY, ASSIGNED, keep_previous)


def changes_of(updated: DataFrame) -> DataFrame:
    """Rows of an :func:`apply_reports` result (with former values) whose values changed.

    Null equals null and differs from any value; a matched row whose values
    stay the same is not a change.
    """
    return updated.where(
        F.col("_matched")
        & (
            ~F.col("_old_inicio_vigencia").eqNullSafe(F.col("inicio_vigencia"))
            | ~F.col("_old_cod_situ").eqNullSafe(F.col("cod_situ"))
        )
    ).select(
        "contract_id",
        *KEY,
        F.col("_old_inicio_vigencia").alias("old_inicio_vigencia"),
        F.col("inicio_vigencia").alias("new_inicio_vigencia"),
        F.col("_old_cod_situ").alias("old_cod_situ"),
        F.col("cod_situ").alias("new_cod_situ"),
    )


@dataclass(frozen=True)
class SyncResult:
    version: str
    rows_read: int
    rows_clean: int
    rows_updated: int
    refused: int


def registry_root(spark: SparkSession, folder: str, name: str = "contract_registry") -> str:
    """Publication root of a synced registry for a given input folder."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/published/{name}-{digest}"


def state_root(spark: SparkSession, folder: str, name: str) -> str:
    """Root of the state that a job resumes, for an input folder as its reports are now."""
    return f"{registry_root(spark, folder, name)}-{deliveries_fingerprint(spark, folder)}"


def run_sync(
    spark: SparkSession, inputs: SyncInputs, root: str, apply: Callable[[DataFrame, DataFrame], DataFrame] = partial(apply_reports, keep_previous=True)
) -> SyncResult:
    """Sync the registry from every accepted delivery and publish it at ``root``.

    Header checks run first on the header records alone; refused deliveries
    are skipped and published as ``refused_deliveries`` next to the
    ``registry`` and the one-row ``counts`` table. ``apply`` makes the new
    registry, with its former values, from the present one and the clean records.
    """
    reports = ReportSet.from_inputs(inputs)
    info = reports.deliveries_info
    totals = info.agg(
        F.sum("records").alias("rows_read"),
        F.sum(F.when(F.col("accepted"), F.col("clean")).otherwise(0)).alias("rows_clean"),
        F.count_if(~F.col("accepted")).alias("refused"),
    ).first()
    refused = info.where(~F.col("accepted")).select(
        "delivery_id", "file_name", "missing_columns", "duplicate_columns", "long_records"
    )

    updated = apply(inputs.registry, reports.clean).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    observed = Observation("sync")
    updated = updated.observe(observed, F.count_if(F.col("_matched")).alias("rows_updated"))
    registry = updated.select(*[c for c in updated.columns if not c.startswith("_")])
    rows_read, rows_clean = int(totals["rows_read"] or 0), int(totals["rows_clean"] or 0)
    publication = Publication(spark, root)
    publication.write("registry", registry)
    publication.write("refused_deliveries", refused)
    publication.write("change_log", changes_of(updated))
    updated.unpersist()
    rows_updated = int(observed.get.get("rows_updated", 0))
    counts = spark.createDataFrame(
        [(rows_read, rows_clean, rows_updated, int(totals["refused"] or 0))],
        "rows_read bigint, rows_clean bigint, rows_updated bigint, deliveries_refused bigint",
    )
    publication.write("counts", counts)
    version = publication.commit()
    reports.release()
    log.info(
        "sync published %s: rows read %d, rows clean %d, registry rows updated %d, deliveries refused %d",
        version, rows_read, rows_clean, rows_updated, totals["refused"] or 0,
    )
    return SyncResult(version, rows_read, rows_clean, rows_updated, int(totals["refused"] or 0))


def contract_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all accepted deliveries in ``folder`` to its registry; return the published registry."""
    inputs = SyncInputs.from_folder(spark, folder)
    root = registry_root(spark, folder)
    run_sync(spark, inputs, root)
    return read_published(spark, root, "registry")


def sync_archive(spark: SparkSession, registry: DataFrame, deliveries: DataFrame, archive: str, root: str) -> DataFrame:
    """Apply the report files of an archive to ``registry``; return the registry published at ``root``.

    Report text comes from the files only, ``<archive>/<delivery_id>/<file_name>``,
    as they are now. If the file of a delivery is missing, the run fails
    before anything is read or published.
    """
    lines = read_delivery_folder(spark, deliveries, archive)
    run_sync(spark, SyncInputs(lines, deliveries, registry), root)
    return read_published(spark, root, "registry")


def sync_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sync and return the change log published next to the registry."""
    inputs = SyncInputs.from_folder(spark, folder)
    root = registry_root(spark, folder)
    run_sync(spark, inputs, root)
    return read_published(spark, root, "change_log")

"""Operational checks of the sync's building blocks on the real tables.

* ``atomic_publish`` publishes the synced registry, then attempts a second
  publication that fails while it is being written, and returns what
  readers see: still the first one.
* ``add_missing_columns`` shows the idempotent column addition on the
  registry reduced to the columns it had before any sync (the assigned
  columns are added back as nulls, twice, with the same result).
* ``stage_counts`` and ``update_counts`` are the totals the job logs:
  records read and kept, and update rows submitted against registry rows
  updated, counted over the whole run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import KEY
from ..operators.update import add_missing_columns as add_columns
from ..sinks.publish import Publication, current_version, read_published
from ..sources.tables import SyncInputs
from .reports import ReportSet
from .stages_sql import STAGES_SQL
from .sync import ASSIGNED, apply_reports, registry_root, winners

log = logging.getLogger("syncframe")

# Reference SQL: records read over all deliveries and clean records of accepted ones.
STAGE_TOTALS_SQL = STAGES_SQL + """
SELECT CAST((SELECT coalesce(sum(records), 0) FROM delivery_checks) AS BIGINT) AS rows_read,
       (SELECT count(*) FROM clean) AS rows_clean
"""

# Reference SQL: update rows submitted (clean records) and registry rows they update.
UPDATE_TOTALS_SQL = STAGES_SQL + """
SELECT (SELECT count(*) FROM clean) AS rows_submitted,
       (SELECT count(*) FROM contract_registry r JOIN winners w
          ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato) AS rows_updated
"""

# Reference SQL: the registry without its assigned columns, given them back as nulls.
BARE_REGISTRY_EXTENDED_SQL = """
SELECT contract_id, cod_contrato, ano_contrato, orgao, objeto, fornecedor, valor_contratado, criado_em,
       CAST(NULL AS DATE) AS inicio_vigencia, CAST(NULL AS VARCHAR) AS cod_situ
FROM contract_registry
"""


def atomic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the synced registry, fail a second publication mid-write, return the visible one."""
    inputs = SyncInputs.from_folder(spark, folder)
    synced = apply_reports(inputs.registry, ReportSet.from_inputs(inputs).clean).drop("_matched")
    root = registry_root(spark, folder, name="atomic_publish")
    first = Publication(spark, root)
    first.write("registry", synced)
    first.commit()
    broken = synced.withColumn(
        "cod_situ", F.when(F.col("contract_id") >= 0, F.raise_error(F.lit("write interrupted"))).otherwise(F.col("cod_situ"))
    )
    second = Publication(spark, root)
    try:
        second.write("registry", broken)
        second.commit()
    except Exception as error:
        log.info("second publication failed as intended: %s", str(error).splitlines()[0])
    if current_version(spark, root) != first.folder:
        raise RuntimeError("a failed publication became visible")
    return read_published(spark, root, "registry")


def add_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The registry stripped of the assigned columns, then given them back twice."""
    registry = SyncInputs.from_folder(spark, folder).registry
    bare = registry.drop(*ASSIGNED)
    once = add_columns(bare)
    twice = add_columns(once)
    if twice.columns != once.columns:
        raise RuntimeError("adding columns is not idempotent")
    return twice


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records read (all deliveries) and clean records kept (accepted deliveries)."""
    info = ReportSet.from_folder(spark, folder).deliveries_info
    return info.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("clean"))), F.lit(0)).cast("bigint").alias("rows_clean"),
    )


def update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows submitted (clean records, before one per key) and registry rows updated."""
    inputs = SyncInputs.from_folder(spark, folder)
    reports = ReportSet.from_inputs(inputs)
    submitted = reports.clean.count()
    updated = inputs.registry.select(*KEY).join(winners(reports.clean).select(*KEY), list(KEY), "left_semi").count()
    return spark.createDataFrame([(submitted, updated)], "rows_submitted bigint, rows_updated bigint")

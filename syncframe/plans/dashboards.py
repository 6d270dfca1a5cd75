"""Counts and dashboards around the sync, computed without publishing.

The dry-run totals, the per-delivery counts the job logs and the
post-sync dashboards are aggregates over the same lazy plan the sync runs;
nothing here writes to the registry or to any published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import KEY
from ..sources.tables import SyncInputs
from .keys import registry_keys
from .reports import ReportSet
from .stages_sql import STAGES_SQL
from .sync import apply_reports, winners

# Reference SQL: per delivery, the counts the sync logs when that delivery is applied alone.
DELIVERY_SYNC_COUNTS_SQL = STAGES_SQL + """
, reg AS (
  SELECT cod_contrato, ano_contrato, count(*) AS n FROM contract_registry
  WHERE cod_contrato IS NOT NULL AND ano_contrato IS NOT NULL GROUP BY 1, 2
), dk AS (
  SELECT DISTINCT delivery_id, cod_contrato, ano_contrato FROM clean
), per AS (
  SELECT dk.delivery_id, count(*) AS keys_distinct, count(*) FILTER (WHERE reg.n IS NULL) AS keys_unmatched,
         coalesce(sum(reg.n), 0) AS rows_updated
  FROM dk LEFT JOIN reg USING (cod_contrato, ano_contrato) GROUP BY 1
), cl AS (
  SELECT delivery_id, count(*) AS rows_clean FROM clean GROUP BY 1
)
SELECT c.delivery_id, c.accepted, c.records AS rows_read,
       CAST(coalesce(cl.rows_clean, 0) AS BIGINT) AS rows_clean,
       CAST(coalesce(per.keys_distinct, 0) AS BIGINT) AS keys_distinct,
       CAST(coalesce(per.keys_unmatched, 0) AS BIGINT) AS keys_unmatched,
       CAST(coalesce(per.rows_updated, 0) AS BIGINT) AS rows_updated
FROM delivery_checks c LEFT JOIN cl USING (delivery_id) LEFT JOIN per USING (delivery_id)
"""

# Reference SQL: dry-run totals of the whole sync.
SYNC_TOTALS_SQL = STAGES_SQL + """
, synced AS (
  SELECT r.*, w.cod_contrato IS NOT NULL AS matched,
         CASE WHEN w.cod_contrato IS NOT NULL THEN w.inicio_vigencia ELSE r.inicio_vigencia END AS new_start,
         CASE WHEN w.cod_contrato IS NOT NULL THEN w.cod_situ ELSE r.cod_situ END AS new_status
  FROM contract_registry r
  LEFT JOIN winners w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
)
SELECT
  (SELECT count(*) FROM delivery_checks WHERE accepted) AS deliveries_accepted,
  (SELECT count(*) FROM delivery_checks WHERE NOT accepted) AS deliveries_refused,
  (SELECT CAST(coalesce(sum(records), 0) AS BIGINT) FROM delivery_checks) AS rows_read,
  (SELECT count(*) FROM clean) AS rows_clean,
  (SELECT count(*) FROM winners) AS keys_distinct,
  (SELECT count(*) FROM winners w WHERE NOT EXISTS (
     SELECT 1 FROM contract_registry r
     WHERE r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato)) AS keys_unmatched,
  (SELECT count(*) FROM synced WHERE matched) AS rows_updated,
  (SELECT count(*) FROM synced WHERE inicio_vigencia IS DISTINCT FROM new_start
                                  OR cod_situ IS DISTINCT FROM new_status) AS rows_changed
"""

# Reference SQL: synced registry rows per contract year and status.
CONTRACTS_BY_STATUS_SQL = STAGES_SQL + """
SELECT ano_contrato, cod_situ, count(*) AS contracts, count(inicio_vigencia) AS with_start_date
FROM (
  SELECT r.ano_contrato,
         CASE WHEN w.cod_contrato IS NOT NULL THEN w.cod_situ ELSE r.cod_situ END AS cod_situ,
         CASE WHEN w.cod_contrato IS NOT NULL THEN w.inicio_vigencia ELSE r.inicio_vigencia END AS inicio_vigencia
  FROM contract_registry r
  LEFT JOIN winners w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
)
GROUP BY 1, 2
"""

# Reference SQL: synced coverage per agency unit.
COVERAGE_BY_UNIT_SQL = STAGES_SQL + """
SELECT orgao, count(*) AS contracts, count(*) FILTER (WHERE matched) AS matched,
       count(inicio_vigencia) AS with_start_date, count(cod_situ) AS with_status
FROM (
  SELECT r.orgao, w.cod_contrato IS NOT NULL AS matched,
         CASE WHEN w.cod_contrato IS NOT NULL THEN w.cod_situ ELSE r.cod_situ END AS cod_situ,
         CASE WHEN w.cod_contrato IS NOT NULL THEN w.inicio_vigencia ELSE r.inicio_vigencia END AS inicio_vigencia
  FROM contract_registry r
  LEFT JOIN winners w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
)
GROUP BY 1
"""


def sync_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: records read, clean records, distinct and unmatched keys, rows updated.

    Each delivery is counted as if applied alone to the registry as given.
    Refused deliveries report only their records read.
    """
    inputs = SyncInputs.from_folder(spark, folder)
    reports = ReportSet.from_inputs(inputs)
    info = reports.deliveries_info
    registry_counts = (
        inputs.registry.where(F.col("cod_contrato").isNotNull() & F.col("ano_contrato").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_delivery = (
        reports.clean.select("delivery_id", *KEY)
        .distinct()
        .join(registry_counts, list(KEY), "left")
        .groupBy("delivery_id")
        .agg(
            F.count(F.lit(1)).alias("keys_distinct"),
            F.count_if(F.col("_rows").isNull()).alias("keys_unmatched"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_updated"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return info.join(per_delivery, "delivery_id", "left").select(
        "delivery_id",
        "accepted",
        F.col("records").alias("rows_read"),
        F.when(F.col("accepted"), F.col("clean")).otherwise(zero).alias("rows_clean"),
        *[
            F.when(F.col("accepted"), F.coalesce(F.col(c), zero)).otherwise(zero).cast("bigint").alias(c)
            for c in ("keys_distinct", "keys_unmatched", "rows_updated")
        ],
    )


def sync_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the whole sync: one row of totals; nothing is written."""
    inputs = SyncInputs.from_folder(spark, folder)
    reports = ReportSet.from_inputs(inputs)
    info = reports.deliveries_info
    deliveries = info.agg(
        F.count_if("accepted").alias("deliveries_accepted"),
        F.count_if(~F.col("accepted")).alias("deliveries_refused"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("clean"))), F.lit(0)).alias("rows_clean"),
    ).first()
    known = registry_keys(inputs.registry).withColumn("_known", F.lit(True))
    keys = (
        winners(reports.clean)
        .join(known, list(KEY), "left")
        .agg(
            F.count(F.lit(1)).alias("keys_distinct"),
            F.count_if(F.col("_known").isNull()).alias("keys_unmatched"),
        )
        .first()
    )
    updated = apply_reports(inputs.registry, reports.clean, keep_previous=True)
    rows = updated.agg(
        F.count_if("_matched").alias("rows_updated"),
        F.count_if(
            ~F.col("_old_inicio_vigencia").eqNullSafe(F.col("inicio_vigencia"))
            | ~F.col("_old_cod_situ").eqNullSafe(F.col("cod_situ"))
        ).alias("rows_changed"),
    ).first()
    values = (
        deliveries["deliveries_accepted"],
        deliveries["deliveries_refused"],
        deliveries["rows_read"],
        deliveries["rows_clean"],
        keys["keys_distinct"],
        keys["keys_unmatched"],
        rows["rows_updated"],
        rows["rows_changed"],
    )
    schema = (
        "deliveries_accepted bigint, deliveries_refused bigint, rows_read bigint, rows_clean bigint, "
        "keys_distinct bigint, keys_unmatched bigint, rows_updated bigint, rows_changed bigint"
    )
    return spark.createDataFrame([tuple(int(v or 0) for v in values)], schema)


def synced_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry as the sync would leave it, with the ``_matched`` flag (not published)."""
    inputs = SyncInputs.from_folder(spark, folder)
    return apply_reports(inputs.registry, ReportSet.from_inputs(inputs).clean)


def contracts_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """After the sync: registry rows per contract year and status, and how many have a start date."""
    return synced_registry(spark, folder).groupBy("ano_contrato", "cod_situ").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("inicio_vigencia").alias("with_start_date"),
    )


def sync_coverage_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """After the sync: per agency unit, registry rows matched and rows with a start date or status."""
    return synced_registry(spark, folder).groupBy("orgao").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if("_matched").alias("matched"),
        F.count("inicio_vigencia").alias("with_start_date"),
        F.count("cod_situ").alias("with_status"),
    )

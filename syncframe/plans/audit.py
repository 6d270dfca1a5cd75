"""Published versions of the registry: what each sync read and changed, and how to get a version back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..operators.clean import KEY
from ..operators.sequence import null_safe_differs
from ..operators.update import add_missing_columns, latest_per_key, update_matched
from ..session import bounded_broadcast
from ..sinks.publish import Publication, read_published
from ..sources.tables import SyncInputs
from .reports import RECORD_ORDER, ReportSet
from .stages_sql import STAGES_SQL
from .sync import ASSIGNED, registry_root

# Reference SQL: every version computed anew from all deliveries that had arrived by its day.
PUBLICATION_AUDIT_SQL = STAGES_SQL + """
, days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS version FROM (SELECT DISTINCT CAST(delivered_at AS DATE) AS day FROM report_deliveries)
),
held AS (
  SELECT v.version, r.contract_id, w.inicio_vigencia, w.cod_situ
  FROM days v, contract_registry r
  JOIN clean w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
  WHERE CAST(w.delivered_at AS DATE) <= v.day
  QUALIFY row_number() OVER (PARTITION BY v.version, r.contract_id
    ORDER BY w.report_date DESC, w.delivered_at DESC, w.delivery_id DESC, w.line_no DESC) = 1
),
states AS (
  SELECT v.version, r.contract_id, CASE WHEN h.contract_id IS NULL THEN r.inicio_vigencia ELSE h.inicio_vigencia END AS inicio,
         CASE WHEN h.contract_id IS NULL THEN r.cod_situ ELSE h.cod_situ END AS situ
  FROM (SELECT version FROM days UNION ALL SELECT 0) v CROSS JOIN contract_registry r
  LEFT JOIN held h ON h.version = v.version AND h.contract_id = r.contract_id
),
changed AS (
  SELECT b.version, count(*) AS n FROM states a JOIN states b ON a.contract_id = b.contract_id AND b.version = a.version + 1
  WHERE a.inicio IS DISTINCT FROM b.inicio OR a.situ IS DISTINCT FROM b.situ GROUP BY 1
),
touched AS (
  SELECT CAST(c.delivered_at AS DATE) AS day, count(DISTINCT r.contract_id) AS n
  FROM clean c JOIN contract_registry r ON r.cod_contrato = c.cod_contrato AND r.ano_contrato = c.ano_contrato GROUP BY 1
),
cleaned AS (SELECT CAST(delivered_at AS DATE) AS day, count(*) AS n FROM clean GROUP BY 1)
SELECT v.version, v.day AS published_on, count(*) FILTER (WHERE c.accepted) AS deliveries_accepted,
       coalesce(list(c.delivery_id ORDER BY c.delivery_id) FILTER (WHERE NOT c.accepted), []) AS refused_deliveries,
       CAST(sum(c.records) AS BIGINT) AS rows_read, coalesce(any_value(k.n), 0) AS rows_clean,
       coalesce(any_value(t.n), 0) AS rows_updated, coalesce(any_value(g.n), 0) AS rows_changed
FROM days v JOIN delivery_checks c ON CAST(c.delivered_at AS DATE) = v.day
LEFT JOIN cleaned k ON k.day = v.day LEFT JOIN touched t ON t.day = v.day LEFT JOIN changed g ON g.version = v.version
GROUP BY 1, 2
"""


def audit_root(spark: SparkSession, folder: str) -> str:
    return registry_root(spark, folder, name="publication_audit")


def publication_audit(spark: SparkSession, inputs: SyncInputs, root: str) -> DataFrame:
    """Replay the daily syncs of all deliveries and publish their audit at ``root``.

    A sync runs after the last arrival of each UTC day with deliveries. Its result is not computed
    anew for every day: per key, the records that a day adds are reduced to the last one, and the
    running maximum over the days tells when a key changed hands. That history is published with
    the registry as it was before, so that :func:`restored_registry` can rebuild any version.
    """
    reports = ReportSet.from_inputs(inputs)
    info = reports.deliveries_info.withColumn("day", utc_day(F.col("delivered_at")))
    refused = F.when(~F.col("accepted"), F.col("delivery_id"))
    per_day = info.groupBy("day").agg(
        F.count_if("accepted").alias("deliveries_accepted"),
        F.sort_array(F.collect_list(refused)).alias("refused_deliveries"),
        F.sum("records").alias("rows_read"),
        F.sum(F.when(F.col("accepted"), F.col("clean")).otherwise(0)).alias("rows_clean"),
    )
    versions = bounded_broadcast(per_day.withColumn("version", F.row_number().over(Window.orderBy("day")).cast("bigint")))

    clean = reports.clean.withColumn("day", utc_day(F.col("delivered_at")))
    daily = latest_per_key(clean, (*KEY, "day"), RECORD_ORDER, ASSIGNED).join(versions.select("day", "version"), "day")
    record = F.struct(*RECORD_ORDER, *ASSIGNED)
    by_version = Window.partitionBy(*KEY).orderBy("version")
    held = F.max(record).over(by_version.rowsBetween(Window.unboundedPreceding, 0))
    history = daily.select(*KEY, "version", held.alias("held")).withColumn("previous", F.lag("held").over(by_version))

    publication = Publication(spark, root)
    path = publication.write("history", history.select(*KEY, "version", *[F.col("held")[c].alias(c) for c in ASSIGNED], F.col("previous").isNull().alias("first"), *[F.col("previous")[c].alias(f"previous_{c}") for c in ASSIGNED]))
    publication.write("registry_before", inputs.registry)
    history = spark.read.parquet(path)

    rows = add_missing_columns(inputs.registry).select(*KEY, *[F.col(c).alias(f"own_{c}") for c in ASSIGNED]).join(history, list(KEY))
    differs = [null_safe_differs(F.col(c), F.when(F.col("first"), F.col(f"own_{c}")).otherwise(F.col(f"previous_{c}"))) for c in ASSIGNED]
    touched = rows.groupBy("version").agg(F.count("*").alias("rows_updated"), F.count_if(differs[0] | differs[1]).alias("rows_changed"))
    none = F.lit(0).cast("bigint")
    publication.write(
        "audit",
        versions.join(touched, "version", "left").select(
            "version",
            F.col("day").alias("published_on"),
            "deliveries_accepted",
            "refused_deliveries",
            "rows_read",
            "rows_clean",
            F.coalesce("rows_updated", none).alias("rows_updated"),
            F.coalesce("rows_changed", none).alias("rows_changed"),
        ),
    )
    publication.commit()
    versions.unpersist()
    reports.release()
    return read_published(spark, root, "audit")


def restored_registry(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The registry as the sync published it in ``version`` (0: before the first), from the audit at ``root``."""
    listed = read_published(spark, root, "audit").where(F.col("version") == version)
    if version != 0 and listed.isEmpty():
        raise ValueError(f"no version {version} in the audit under {root}")
    by_then = read_published(spark, root, "history").where(F.col("version") <= version)
    registry = read_published(spark, root, "registry_before")
    return update_matched(registry, latest_per_key(by_then, KEY, ("version",), ASSIGNED), KEY, ASSIGNED).drop("_matched")


def registry_publication_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per daily version of the synced registry: its deliveries, refused ones, and rows read, clean, updated and changed."""
    return publication_audit(spark, SyncInputs.from_folder(spark, folder), audit_root(spark, folder))

"""What the registry would lose if a delivered report were withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import KEY
from ..operators.sequence import null_safe_differs
from ..operators.update import add_missing_columns, latest_per_key
from ..sources.tables import SyncInputs
from .reports import RECORD_ORDER, ReportSet
from .stages_sql import STAGES_SQL
from .sync import ASSIGNED

# Reference SQL: rows that change without the delivery they rest on, and what they fall back to.
WITHDRAWN_ROWS_SQL = STAGES_SQL + """
, fallback AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY c.cod_contrato, c.ano_contrato
      ORDER BY c.report_date DESC, c.delivered_at DESC, c.delivery_id DESC, c.line_no DESC) AS k
    FROM clean c JOIN winners w USING (cod_contrato, ano_contrato)
    WHERE c.delivery_id <> w.delivery_id)
  WHERE k = 1
),
compared AS (
  SELECT r.contract_id, w.delivery_id, f.delivery_id AS fallback_delivery_id,
         w.inicio_vigencia AS synced_inicio_vigencia,
         CASE WHEN f.delivery_id IS NULL THEN r.inicio_vigencia ELSE f.inicio_vigencia END AS fallback_inicio_vigencia,
         w.cod_situ AS synced_cod_situ,
         CASE WHEN f.delivery_id IS NULL THEN r.cod_situ ELSE f.cod_situ END AS fallback_cod_situ
  FROM contract_registry r
  JOIN winners w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
  LEFT JOIN fallback f ON r.cod_contrato = f.cod_contrato AND r.ano_contrato = f.ano_contrato
)
SELECT * FROM compared
WHERE synced_inicio_vigencia IS DISTINCT FROM fallback_inicio_vigencia OR synced_cod_situ IS DISTINCT FROM fallback_cod_situ
"""


def best_two_deliveries(clean: DataFrame) -> DataFrame:
    """Per key the record that the sync takes, as ``first``, and the last one of any other delivery, as ``second``.

    Records are first reduced to one per key and delivery, before the shuffle. So even a
    contract that fills a third of all records takes one row per delivery from there on.
    """
    order = [name for name in RECORD_ORDER if name != "delivery_id"]
    per_delivery = latest_per_key(clean, (*KEY, "delivery_id"), order, ASSIGNED)
    record = F.struct(*RECORD_ORDER, *ASSIGNED)
    first = per_delivery.groupBy(*KEY).agg(F.max(record).alias("first"))
    others = per_delivery.join(first, list(KEY)).where(F.col("delivery_id") != F.col("first.delivery_id"))
    return first.join(others.groupBy(*KEY).agg(F.max(record).alias("second")), list(KEY), "left")


def withdrawal_effects(registry: DataFrame, clean: DataFrame) -> DataFrame:
    """Registry rows that withdrawing the delivery behind them would change, with both pairs of values."""
    rows = add_missing_columns(registry).join(best_two_deliveries(clean), list(KEY))

    def fallback(name: str) -> F.Column:
        return F.when(F.col("second").isNull(), F.col(name)).otherwise(F.col("second")[name])

    changed = [null_safe_differs(F.col("first")[name], fallback(name)) for name in ASSIGNED]
    return rows.where(changed[0] | changed[1]).select(
        "contract_id",
        F.col("first.delivery_id").alias("delivery_id"),
        F.col("second.delivery_id").alias("fallback_delivery_id"),
        *[column for name in ASSIGNED for column in (F.col("first")[name].alias(f"synced_{name}"), fallback(name).alias(f"fallback_{name}"))],
    )


def delivery_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry row that rests on one delivery alone: its synced values, and those it would fall back to."""
    inputs = SyncInputs.from_folder(spark, folder)
    return withdrawal_effects(inputs.registry, ReportSet.from_inputs(inputs).clean)

"""Figures for contract managers: contracts in force, and money committed by contract and supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, clean_text, parse_date_dayfirst, trim_ws
from ..operators.clean import KEY
from ..operators.ingest import ReportSpec
from ..operators.update import latest_per_key, update_matched
from ..sources.tables import SyncInputs
from .reports import RECORD_ORDER, ReportSet
from .stages_sql import STAGES_SQL, day_first_date, other_field
from .sync import ASSIGNED

END_DATE = "dt_fim_vig"
NUMBER, VALUE, SUPPLIER = "num_emph", "vlr_emph", "nom_forn"

MONEY = "decimal(28,2)"

# Amounts such as 1.234.567,89 or 1234,5.
_AMOUNT = r"^-?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]{1,2})?$"

# Reference SQL: contracts in force per month and unit, tested row by row and month by month.
CONTRACTS_IN_FORCE_SQL = STAGES_SQL + f"""
, ends AS (
  SELECT delivery_id, line_no, {day_first_date("end_text")} AS fim
  FROM (SELECT delivery_id, line_no, {other_field(END_DATE)} AS end_text FROM typed)
),
synced AS (
  SELECT r.orgao, r.valor_contratado,
         CASE WHEN w.cod_contrato IS NULL THEN r.inicio_vigencia ELSE w.inicio_vigencia END AS inicio, e.fim
  FROM contract_registry r
  LEFT JOIN winners w ON r.cod_contrato = w.cod_contrato AND r.ano_contrato = w.ano_contrato
  LEFT JOIN ends e ON e.delivery_id = w.delivery_id AND e.line_no = w.line_no
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(report_date)), date_trunc('month', max(report_date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM delivery_checks WHERE accepted
)
SELECT month, orgao, count(*) AS contracts, CAST(sum(valor_contratado) AS DECIMAL(28,2)) AS value,
       count(*) FILTER (WHERE date_trunc('month', inicio) = month) AS starting,
       count(*) FILTER (WHERE date_trunc('month', fim) = month) AS ending
FROM synced JOIN months ON inicio <= last_day(month) AND (fim IS NULL OR (fim >= month AND fim >= inicio))
GROUP BY month, orgao
"""

_COMMITMENTS_SQL = STAGES_SQL + f"""
, amounts AS (
  SELECT delivery_id, line_no, report_date, delivered_at, cod_contrato, ano_contrato,
         {other_field(NUMBER)} AS number, {other_field(VALUE)} AS amount, {other_field(SUPPLIER)} AS supplier
  FROM typed WHERE cod_contrato <> '' AND ano_contrato IS NOT NULL
),
valued AS (
  SELECT *, CASE WHEN regexp_full_match(amount, '-?([0-9]+|[0-9]{{1,3}}([.][0-9]{{3}})+)(,[0-9]{{1,2}})?')
                 THEN TRY_CAST(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS committed
  FROM amounts
),
commitments AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cod_contrato, ano_contrato, number
      ORDER BY report_date DESC, delivered_at DESC, delivery_id DESC, line_no DESC) AS k
    FROM valued WHERE number <> '' AND committed IS NOT NULL)
  WHERE k = 1
)
"""

# Reference SQL: commitments and what is left of its value, per registry row.
COMMITMENT_BALANCE_SQL = _COMMITMENTS_SQL + """
SELECT r.contract_id, r.cod_contrato, r.ano_contrato, r.valor_contratado, count(c.number) AS commitments,
       CAST(coalesce(sum(c.committed), 0) AS DECIMAL(28,2)) AS committed,
       CAST(r.valor_contratado - coalesce(sum(c.committed), 0) AS DECIMAL(28,2)) AS balance
FROM contract_registry r LEFT JOIN commitments c ON r.cod_contrato = c.cod_contrato AND r.ano_contrato = c.ano_contrato
GROUP BY 1, 2, 3, 4
"""

# Reference SQL: contracts and committed money per supplier.
SUPPLIER_COMMITMENTS_SQL = _COMMITMENTS_SQL + """
SELECT nullif(trim(regexp_replace(upper(supplier), '[\\s\\x{a0}\\x{85}]+', ' ', 'g')), '') AS supplier,
       count(DISTINCT (cod_contrato, ano_contrato)) AS contracts, count(*) AS commitments,
       CAST(sum(committed) AS DECIMAL(28,2)) AS committed,
       CAST(sum(committed) AS DOUBLE) / nullif((SELECT CAST(sum(committed) AS DOUBLE) FROM commitments), 0) AS share
FROM commitments GROUP BY 1
"""


def _month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def contracts_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and unit: contracts in force after the sync, their value, and how many start or end.

    A contract counts from the month of its start to that of its end, over the months of accepted
    reports. It is not repeated for each of them: it adds to its first month and takes off after
    its last, and running totals over the months of a unit do the rest.
    """
    inputs = SyncInputs.from_folder(spark, folder)
    reports = ReportSet.from_inputs(inputs, ReportSpec(extra=(END_DATE,)))
    assigned = (*ASSIGNED, END_DATE)
    latest = latest_per_key(reports.clean, KEY, RECORD_ORDER, assigned)
    synced = update_matched(inputs.registry.drop(END_DATE), latest, KEY, assigned)
    months = reports.accepted_info().agg(_month(F.min("report_date")).alias("first"), _month(F.max("report_date")).alias("last")).first()
    return in_force_by_month(
        synced.select("orgao", "valor_contratado", "inicio_vigencia", parse_date_dayfirst(F.col(END_DATE)).alias("end")), months["first"], months["last"]
    )


def in_force_by_month(contracts: DataFrame, first, last) -> DataFrame:
    """Monthly totals from ``first`` to ``last`` month of contracts (orgao, valor_contratado, inicio_vigencia, end)."""
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    start, end = F.col("inicio_vigencia"), F.col("end")
    spans = contracts.where(start.isNotNull() & (end.isNull() | (end >= start))).select(
        "orgao",
        F.col("valor_contratado").alias("value"),
        F.greatest(_month(start), first).alias("from"),
        F.add_months(F.least(F.coalesce(_month(end), last), last), 1).alias("until"),
        (_month(start) >= first).cast("int").alias("starts"),
        (_month(end) <= last).cast("int").alias("ends"),
    )
    valued = F.col("value").isNotNull().cast("int")

    def event(month: str | Column, sign: int, starting: Column, ending: Column) -> Column:
        return F.struct(
            F.lit(month).alias("month") if isinstance(month, str) else month.alias("month"),
            F.lit(sign).alias("contracts"),
            (F.coalesce("value", F.lit(0)) * sign).cast(MONEY).alias("value"),
            (valued * sign).alias("valued"),
            starting.alias("starting"),
            ending.alias("ending"),
        )

    none = F.lit(0)
    events = spans.where(F.col("from") < F.col("until")).select(
        "orgao",
        F.inline(
            F.array(
                event(F.col("from"), 1, F.col("starts"), none),
                event(F.col("until"), -1, none, none),
                # The last month itself, for the contracts that end in it.
                event(F.add_months("until", -1), 0, none, F.coalesce("ends", none)),
            )
        ),
    )
    sums = ["contracts", "value", "valued", "starting", "ending"]
    changes = events.groupBy("orgao", "month").agg(*(F.sum(name).alias(name) for name in sums))
    # Months of a unit in which nothing changes.
    every = changes.select("orgao").distinct().select("orgao", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    zero = every.select("orgao", "month", *(F.lit(0).alias(name) for name in sums))
    monthly = changes.union(zero).groupBy("orgao", "month").agg(*(F.sum(name).alias(name) for name in sums))
    so_far = Window.partitionBy("orgao").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select("orgao", "month", *(F.sum(name).over(so_far).alias(name) for name in sums[:3]), "starting", "ending")
    return running.where((F.col("contracts") > 0) & (F.col("month") <= last)).select(
        "month",
        "orgao",
        F.col("contracts").cast("bigint").alias("contracts"),
        F.when(F.col("valued") > 0, F.col("value").cast(MONEY)).alias("value"),
        F.col("starting").cast("bigint").alias("starting"),
        F.col("ending").cast("bigint").alias("ending"),
    )


def parse_amount(text: Column) -> Column:
    """An amount with ``.`` between thousands and ``,`` before cents; anything else is null."""
    plain = F.translate(text, ",.", ".")
    return F.when(text.rlike(_AMOUNT), plain.try_cast("decimal(18,2)"))


def commitments(reports: ReportSet) -> DataFrame:
    """The last record of each commitment with a number and a value: key, number, value, supplier.

    ``reports`` must have been read with the three columns as extra ones. Records count
    whatever their start date. A file sent again repeats its commitments' numbers, and so adds nothing.
    """
    typed = reports.coerced.where((F.col("cod_contrato") != "") & F.col("ano_contrato").isNotNull())
    found = typed.select(
        *KEY,
        *RECORD_ORDER,
        clean_text(F.col(NUMBER)).alias("number"),
        parse_amount(clean_text(F.col(VALUE))).alias("committed"),
        clean_text(F.col(SUPPLIER)).alias("supplier"),
    )
    found = found.where((F.col("number") != "") & F.col("committed").isNotNull())
    return latest_per_key(found, (*KEY, "number"), RECORD_ORDER, ("committed", "supplier"))


def _commitments_of(inputs: SyncInputs) -> DataFrame:
    return commitments(ReportSet.from_inputs(inputs, ReportSpec(extra=(NUMBER, VALUE, SUPPLIER))))


def commitment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry row: its commitments in the reports, and what they leave of the contract's value."""
    inputs = SyncInputs.from_folder(spark, folder)
    totals = _commitments_of(inputs).groupBy(*KEY).agg(F.count("*").alias("commitments"), F.sum("committed").alias("committed"))
    committed = F.coalesce("committed", F.lit(0)).cast(MONEY)
    return inputs.registry.join(totals, list(KEY), "left").select(
        "contract_id",
        *KEY,
        "valor_contratado",
        F.coalesce("commitments", F.lit(0)).alias("commitments"),
        committed.alias("committed"),
        (F.col("valor_contratado") - committed).cast(MONEY).alias("balance"),
    )


def supplier_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: contracts, commitments, committed money and its share of all. Case and spacing of names don't matter."""
    name = trim_ws(F.regexp_replace(F.upper("supplier"), f"[{WHITESPACE}]+", " "))
    per_contract = _commitments_of(SyncInputs.from_folder(spark, folder)).groupBy(F.when(name != "", name).alias("supplier"), *KEY)
    per_contract = per_contract.agg(F.count("*").alias("commitments"), F.sum("committed").alias("committed"))
    totals = per_contract.groupBy("supplier").agg(
        F.count("*").alias("contracts"), F.sum("commitments").alias("commitments"), F.sum("committed").cast(MONEY).alias("committed")
    )
    whole = totals.agg(F.sum("committed").cast("double")).first()[0]
    return totals.withColumn("share", F.col("committed").cast("double") / F.lit(whole or None).cast("double"))

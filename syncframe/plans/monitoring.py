"""Monitoring of report intake: quality profiles, layouts, coercion audits, arrivals.

These jobs watch the exports rather than the registry: per-file quality
counts, header layouts over time, how raw dates and years are read, which
status codes are sent, files that arrive late, and files delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text, parse_date_dayfirst, parse_whole_number
from ..operators.clean import KEY
from ..operators.records import HEADER_LINE
from ..session import bounded_broadcast
from ..sources.tables import DELIVERIES, LINES, read_table
from .reports import ReportSet
from .stages_sql import STAGES_SQL

# Reference SQL: per accepted delivery, quality counts for each field and stage.
REPORT_PROFILE_SQL = STAGES_SQL + """
, lines_after AS (
  SELECT delivery_id,
         count(*) FILTER (WHERE text = '') AS empty_lines
  FROM records WHERE line_no > 1 GROUP BY 1
), repeats AS (
  SELECT delivery_id, sum(n - 1) AS repeated_records
  FROM (SELECT delivery_id, text, count(*) AS n FROM data GROUP BY 1, 2) GROUP BY 1
), per AS (
  SELECT delivery_id, count(*) AS records,
         count(*) FILTER (WHERE n_fields < n_header) AS short_records,
         count(*) FILTER (WHERE cod_contrato IS NULL OR cod_contrato = '') AS null_codes,
         count(*) FILTER (WHERE ano_contrato IS NULL) AS null_years,
         count(*) FILTER (WHERE inicio_vigencia IS NULL) AS null_dates,
         count(*) FILTER (WHERE cod_situ IS NULL) AS null_statuses,
         count(*) FILTER (WHERE cod_contrato <> '' AND ano_contrato IS NOT NULL
                          AND inicio_vigencia IS NOT NULL) AS clean
  FROM typed GROUP BY 1
), keys AS (
  SELECT delivery_id, count(DISTINCT (cod_contrato, ano_contrato)) AS distinct_keys FROM clean GROUP BY 1
)
SELECT c.delivery_id,
       coalesce(per.records, 0) AS records,
       coalesce(lines_after.empty_lines, 0) AS empty_lines,
       coalesce(per.short_records, 0) AS short_records,
       CAST(coalesce(repeats.repeated_records, 0) AS BIGINT) AS repeated_records,
       coalesce(per.null_codes, 0) AS null_codes,
       coalesce(per.null_years, 0) AS null_years,
       coalesce(per.null_dates, 0) AS null_dates,
       coalesce(per.null_statuses, 0) AS null_statuses,
       coalesce(per.clean, 0) AS clean,
       coalesce(keys.distinct_keys, 0) AS distinct_keys
FROM delivery_checks c
LEFT JOIN per USING (delivery_id) LEFT JOIN lines_after USING (delivery_id)
LEFT JOIN repeats USING (delivery_id) LEFT JOIN keys USING (delivery_id)
WHERE c.accepted
"""

# Reference SQL: distinct header layouts and the deliveries that used them.
HEADER_LAYOUTS_SQL = STAGES_SQL + """
SELECT l.names AS header_columns, count(*) AS deliveries, count(*) FILTER (WHERE NOT c.accepted) AS refused,
       min(c.report_date) AS first_report_date, max(c.report_date) AS last_report_date
FROM layouts l JOIN delivery_checks c USING (delivery_id)
GROUP BY l.names
"""

# Reference SQL: every distinct raw start-date text and how it is read.
DATE_READINGS_SQL = STAGES_SQL + """
SELECT dt_inic_vig AS dt_raw, any_value(inicio_vigencia) AS inicio_vigencia, count(*) AS records
FROM typed WHERE dt_inic_vig IS NOT NULL GROUP BY 1
"""

# Reference SQL: every distinct raw contract-year text and how it is read.
YEAR_READINGS_SQL = STAGES_SQL + """
SELECT ano_cotc AS ano_raw, any_value(ano_contrato) AS ano_contrato, count(*) AS records
FROM typed WHERE ano_cotc IS NOT NULL GROUP BY 1
"""

# Reference SQL: status codes sent in clean records, with how many records, keys and deliveries.
STATUS_VALUES_SQL = STAGES_SQL + """
SELECT cod_situ, count(*) AS records, count(DISTINCT (cod_contrato, ano_contrato)) AS keys,
       count(DISTINCT delivery_id) AS deliveries
FROM clean GROUP BY 1
"""

# Reference SQL: deliveries that arrived after a newer report of their series.
LATE_DELIVERIES_SQL = """
SELECT d.delivery_id, d.report_series, d.report_date, d.delivered_at, count(*) AS newer_arrived
FROM report_deliveries d JOIN report_deliveries e
  ON e.report_series = d.report_series AND e.report_date > d.report_date AND e.delivered_at < d.delivered_at
GROUP BY 1, 2, 3, 4
"""

# Reference SQL: deliveries identical, line by line, to an earlier-arrived delivery.
REPEATED_DELIVERIES_SQL = """
WITH content AS (
  SELECT delivery_id, count(*) AS n, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM report_lines GROUP BY 1
), ranked AS (
  SELECT c.delivery_id, d.delivered_at,
         first_value(c.delivery_id) OVER (PARTITION BY c.n, c.body ORDER BY d.delivered_at, c.delivery_id) AS original
  FROM content c JOIN report_deliveries d USING (delivery_id)
)
SELECT delivery_id, original AS original_delivery_id FROM ranked WHERE delivery_id <> original
"""


def report_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted delivery: record, empty-line, short, repeated, null-field, clean and key counts."""
    reports = ReportSet.from_folder(spark, folder)
    after_header = reports.records.where(F.col("line_no") > HEADER_LINE)
    # Records are grouped by a 96-bit fingerprint of their text (two independent
    # hashes and the length) rather than the text itself, so the shuffle moves a
    # few bytes per record instead of every line.
    texts = after_header.groupBy(
        "delivery_id",
        F.xxhash64("text").alias("_h1"),
        F.hash("text").alias("_h2"),
        F.length("text").alias("_len"),
    ).agg(F.count(F.lit(1)).alias("n"))
    shapes = texts.groupBy("delivery_id").agg(
        F.sum(F.when(F.col("_len") == 0, F.col("n")).otherwise(0)).alias("empty_lines"),
        F.sum(F.when(F.col("_len") > 0, F.col("n") - 1).otherwise(0)).alias("repeated_records"),
    )
    keys = reports.clean.select("delivery_id", *KEY).distinct().groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("distinct_keys")
    )
    zero = F.lit(0).cast("bigint")
    return (
        reports.accepted_info()
        .join(shapes, "delivery_id", "left")
        .join(keys, "delivery_id", "left")
        .select(
            "delivery_id",
            "records",
            F.coalesce("empty_lines", zero).cast("bigint").alias("empty_lines"),
            "short_records",
            F.coalesce("repeated_records", zero).cast("bigint").alias("repeated_records"),
            "null_codes",
            "null_years",
            "null_dates",
            "null_statuses",
            "clean",
            F.coalesce("distinct_keys", zero).alias("distinct_keys"),
        )
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts (normalised names in file order) and their deliveries."""
    info = ReportSet.from_folder(spark, folder).deliveries_info
    return (
        info.where(F.col("header_columns").isNotNull())
        .groupBy("header_columns")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~F.col("accepted")).alias("refused"),
            F.min("report_date").alias("first_report_date"),
            F.max("report_date").alias("last_report_date"),
        )
    )


def date_dayfirst_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw start-date text of accepted deliveries, its day-first reading and record count."""
    raw = ReportSet.from_folder(spark, folder).ingest_table()
    counted = raw.where(F.col("dt_inic_vig").isNotNull()).groupBy(F.col("dt_inic_vig").alias("dt_raw")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return counted.select("dt_raw", parse_date_dayfirst(clean_text(F.col("dt_raw"))).alias("inicio_vigencia"), "records")


def year_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw contract-year text of accepted deliveries, its whole-number reading and count."""
    raw = ReportSet.from_folder(spark, folder).ingest_table()
    counted = raw.where(F.col("ano_cotc").isNotNull()).groupBy(F.col("ano_cotc").alias("ano_raw")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return counted.select("ano_raw", parse_whole_number(clean_text(F.col("ano_raw"))).alias("ano_contrato"), "records")


def status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Status codes sent in clean records (null as one value), with records, keys and deliveries."""
    clean = ReportSet.from_folder(spark, folder).clean
    return clean.groupBy("cod_situ").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(*KEY).alias("keys"),
        F.count_distinct("delivery_id").alias("deliveries"),
    )


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived after a newer report of the same series had arrived.

    For each delivery, a window over its series in arrival order gives the
    newest report date already delivered. Only deliveries behind it are
    late; for those, the report dates between theirs and that newest one are
    enumerated and matched with the deliveries of those dates, so the work
    follows how late the files are, never all pairs of a series.
    """
    deliveries = read_table(spark, folder, DELIVERIES).select(
        "delivery_id", "report_series", "report_date", "delivered_at"
    )
    arrived_before = (
        Window.partitionBy("report_series")
        .orderBy(F.unix_micros("delivered_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    behind = deliveries.withColumn("_newest", F.max("report_date").over(arrived_before)).where(
        F.col("_newest") > F.col("report_date")
    )
    wanted = behind.select(
        "delivery_id",
        "report_series",
        "report_date",
        "delivered_at",
        F.explode(F.sequence(F.date_add("report_date", 1), F.col("_newest"))).alias("_newer_date"),
    )
    newer = deliveries.select(
        "report_series",
        F.col("report_date").alias("_newer_date"),
        F.col("delivered_at").alias("_newer_arrival"),
    )
    return (
        wanted.join(newer, ["report_series", "_newer_date"])
        .where(F.col("_newer_arrival") < F.col("delivered_at"))
        .groupBy("delivery_id", "report_series", "report_date", "delivered_at")
        .agg(F.count(F.lit(1)).alias("newer_arrived"))
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose lines are identical to an earlier-arrived delivery's, with that original.

    Each delivery gets a content fingerprint (line count and two independent
    order-aware hashes of its lines) from one aggregate pass; deliveries
    sharing a fingerprint are candidates, and each candidate is confirmed by
    comparing its lines with the original's line by line.
    """
    lines = read_table(spark, folder, LINES).select("delivery_id", "line_no", "line")
    deliveries = read_table(spark, folder, DELIVERIES).select("delivery_id", "delivered_at")
    prints = lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.hash("line", "line_no")).alias("h2"),
    )
    arrival = Window.partitionBy("n_lines", "h1", "h2").orderBy("delivered_at", "delivery_id")
    candidates = (
        prints.join(deliveries, "delivery_id")
        .withColumn("original_delivery_id", F.first("delivery_id").over(arrival))
        .where(F.col("delivery_id") != F.col("original_delivery_id"))
        .select("delivery_id", "original_delivery_id", "n_lines")
    )
    pairs = bounded_broadcast(candidates)
    copy_lines = lines.join(pairs, "delivery_id").select("delivery_id", "original_delivery_id", "line_no", "line")
    originals = pairs.select(F.col("original_delivery_id")).distinct()
    original_lines = lines.join(originals, lines["delivery_id"] == originals["original_delivery_id"]).select(
        "original_delivery_id", "line_no", "line"
    )
    same = copy_lines.join(original_lines, ["original_delivery_id", "line_no", "line"]).groupBy(
        "delivery_id", "original_delivery_id"
    ).agg(F.count(F.lit(1)).alias("same"))
    return (
        pairs.join(same, ["delivery_id", "original_delivery_id"])
        .where(F.col("same") == F.col("n_lines"))
        .select("delivery_id", "original_delivery_id")
    )

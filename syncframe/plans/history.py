"""How reported contract states evolve from one report to the next.

A key's *state* in a delivery is the start date and status of its last clean
record there (greatest line number). States are ordered by the delivery's
report date, arrival time and id. Comparing each state with the key's
previous one uses :func:`~syncframe.operators.sequence.neighbor`, which
chunks each key's sequence by report date, so a contract present in every
delivery is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.clean import KEY
from ..operators.sequence import neighbor, null_safe_differs
from ..operators.update import latest_per_key
from ..sinks.publish import Publication, current_version, read_published
from .reports import DELIVERY_ORDER, RECORD_ORDER, ReportSet
from .stages_sql import STAGES_SQL
from .sync import state_root, winners

STATE = ("inicio_vigencia", "cod_situ")

_STATES_SQL = STAGES_SQL + """
, states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cod_contrato, ano_contrato, delivery_id ORDER BY line_no DESC) AS k
    FROM clean)
  WHERE k = 1
), seq AS (
  SELECT *,
         lag(inicio_vigencia) OVER w AS prev_start, lag(cod_situ) OVER w AS prev_status,
         lag(delivery_id) OVER w AS prev_delivery,
         lead(report_date) OVER w AS next_date
  FROM states
  WINDOW w AS (PARTITION BY cod_contrato, ano_contrato ORDER BY report_date, delivered_at, delivery_id)
)
"""

# Reference SQL: runs of equal states per key, each with its validity interval.
STATE_HISTORY_SQL = _STATES_SQL + """
, starts AS (
  SELECT * FROM seq
  WHERE prev_delivery IS NULL OR inicio_vigencia IS DISTINCT FROM prev_start
     OR cod_situ IS DISTINCT FROM prev_status
)
SELECT cod_contrato, ano_contrato, delivery_id, report_date AS valid_from,
       lead(report_date) OVER (PARTITION BY cod_contrato, ano_contrato
                               ORDER BY report_date, delivered_at, delivery_id) AS valid_to,
       inicio_vigencia, cod_situ
FROM starts
"""

# Reference SQL: changes of reported start date between consecutive reports of a key.
START_DATE_REVISIONS_SQL = _STATES_SQL + """
SELECT cod_contrato, ano_contrato, delivery_id, report_date,
       prev_start AS old_inicio_vigencia, inicio_vigencia AS new_inicio_vigencia,
       CAST(inicio_vigencia - prev_start AS BIGINT) AS days_shift
FROM seq
WHERE prev_delivery IS NOT NULL AND inicio_vigencia <> prev_start
"""

# Reference SQL: status moves between consecutive reports of a key.
STATUS_TRANSITIONS_SQL = _STATES_SQL + """
SELECT prev_status AS from_status, cod_situ AS to_status, count(*) AS transitions,
       count(DISTINCT (cod_contrato, ano_contrato)) AS keys
FROM seq
WHERE prev_delivery IS NOT NULL AND cod_situ IS DISTINCT FROM prev_status
GROUP BY 1, 2
"""

# Reference SQL: per delivery, keys added, removed or changed against the series' previous delivery.
DELIVERY_DIFF_SQL = STAGES_SQL + """
, states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cod_contrato, ano_contrato, delivery_id ORDER BY line_no DESC) AS k
    FROM clean)
  WHERE k = 1
), chain AS (
  SELECT delivery_id,
         lag(delivery_id) OVER (PARTITION BY report_series
                                ORDER BY report_date, delivered_at, delivery_id) AS prev_id
  FROM delivery_checks WHERE accepted
), pairs AS (
  SELECT * FROM chain WHERE prev_id IS NOT NULL
), cur AS (
  SELECT p.delivery_id, s.cod_contrato, s.ano_contrato, s.inicio_vigencia, s.cod_situ
  FROM pairs p JOIN states s ON s.delivery_id = p.delivery_id
), prv AS (
  SELECT p.delivery_id, s.cod_contrato, s.ano_contrato, s.inicio_vigencia, s.cod_situ
  FROM pairs p JOIN states s ON s.delivery_id = p.prev_id
)
SELECT coalesce(c.delivery_id, o.delivery_id) AS delivery_id,
       coalesce(c.cod_contrato, o.cod_contrato) AS cod_contrato,
       coalesce(c.ano_contrato, o.ano_contrato) AS ano_contrato,
       CASE WHEN o.cod_contrato IS NULL THEN 'added' WHEN c.cod_contrato IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.inicio_vigencia AS old_inicio_vigencia, c.inicio_vigencia AS new_inicio_vigencia,
       o.cod_situ AS old_cod_situ, c.cod_situ AS new_cod_situ
FROM cur c FULL OUTER JOIN prv o
  ON c.delivery_id = o.delivery_id AND c.cod_contrato = o.cod_contrato AND c.ano_contrato = o.ano_contrato
WHERE o.cod_contrato IS NULL OR c.cod_contrato IS NULL
   OR c.inicio_vigencia IS DISTINCT FROM o.inicio_vigencia OR c.cod_situ IS DISTINCT FROM o.cod_situ
"""

# Reference SQL: keys repeated within a delivery whose records disagree.
CONFLICTING_RECORDS_SQL = STAGES_SQL + """
SELECT delivery_id, cod_contrato, ano_contrato, count(*) AS records,
       count(DISTINCT inicio_vigencia) AS distinct_dates,
       count(DISTINCT coalesce(cod_situ, chr(0) || 'null')) AS distinct_statuses,
       max(line_no) AS winning_line_no
FROM clean
GROUP BY 1, 2, 3
HAVING count(DISTINCT (inicio_vigencia, cod_situ)) > 1
"""

# Reference SQL: keys whose latest state disagrees between export series.
CROSS_SERIES_CONFLICTS_SQL = STAGES_SQL + """
, per_series AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY report_series, cod_contrato, ano_contrato
      ORDER BY report_date DESC, delivered_at DESC, delivery_id DESC, line_no DESC) AS k
    FROM clean)
  WHERE k = 1
)
SELECT p.cod_contrato, p.ano_contrato, count(*) AS series,
       count(DISTINCT (p.inicio_vigencia, p.cod_situ)) AS distinct_states,
       any_value(w.report_series) AS winning_series
FROM per_series p JOIN winners w USING (cod_contrato, ano_contrato)
GROUP BY 1, 2
HAVING count(*) >= 2 AND count(DISTINCT (p.inicio_vigencia, p.cod_situ)) > 1
"""


def key_states(clean: DataFrame) -> DataFrame:
    """One row per (key, delivery): the state of the key's last clean record there."""
    return latest_per_key(
        clean,
        (*KEY, "delivery_id"),
        ("line_no",),
        (*STATE, "report_date", "delivered_at", "report_series"),
    ).drop("line_no")


def states_with_previous(clean: DataFrame) -> DataFrame:
    """Key states with ``prev``: the key's state in the previous delivery holding it."""
    return neighbor(
        key_states(clean),
        KEY,
        DELIVERY_ORDER,
        "report_date",
        ("delivery_id", *STATE),
        "prev",
    )


def _changed(prev_col: str) -> F.Column:
    return F.col("prev").isNull() | null_safe_differs(F.col(f"prev.{prev_col}"), F.col(prev_col))


def history_from_states(states: DataFrame) -> DataFrame:
    """Runs of equal states per key with ``valid_from`` and ``valid_to`` report dates."""
    seq = neighbor(states, KEY, DELIVERY_ORDER, "report_date", ("delivery_id", *STATE), "prev")
    starts = seq.where(_changed("inicio_vigencia") | _changed("cod_situ")).drop("prev")
    runs = neighbor(starts, KEY, DELIVERY_ORDER, "report_date", ("report_date",), "next", "next")
    return runs.select(
        *KEY,
        "delivery_id",
        F.col("report_date").alias("valid_from"),
        F.col("next.report_date").alias("valid_to"),
        *STATE,
    )


def status_history(clean: DataFrame) -> DataFrame:
    """Runs of equal states per key, from clean records."""
    return history_from_states(key_states(clean))


def extend_history(spark: SparkSession, reports: ReportSet, root: str) -> DataFrame:
    """Extend the history published under ``root`` with the deliveries it has not seen.

    The publication keeps, next to the history, every key state it was built
    from and the ids of the deliveries it covers. A run adds the states of
    new accepted deliveries and recomputes the runs of the keys they touch
    only; other keys keep their rows. A late delivery whose report date
    falls inside a key's history is placed where it belongs.
    """
    state_columns = ("delivery_id", *KEY, *STATE, "report_date", "delivered_at", "report_series")
    accepted = reports.accepted_info().select("delivery_id")
    previous = current_version(spark, root)
    if previous is not None and not _has_tables(spark, previous, ("states", "history", "deliveries")):
        previous = None
    if previous is not None:
        covered = spark.read.parquet(f"{previous}/deliveries")
        new_ids = accepted.join(covered, "delivery_id", "left_anti")
        if new_ids.isEmpty():
            return spark.read.parquet(f"{previous}/history")
        old_states = spark.read.parquet(f"{previous}/states")
        old_history = spark.read.parquet(f"{previous}/history")
    else:
        covered, new_ids, old_states, old_history = None, accepted, None, None
    new_states = key_states(reports.clean.join(new_ids, "delivery_id", "left_semi")).select(*state_columns)
    if old_states is None:
        states, history = new_states, history_from_states(new_states)
    else:
        touched = new_states.select(*KEY).distinct()
        states = old_states.select(*state_columns).unionByName(new_states)
        recomputed = history_from_states(states.join(touched, list(KEY), "left_semi"))
        history = old_history.join(touched, list(KEY), "left_anti").unionByName(recomputed)
    publication = Publication(spark, root)
    publication.write("states", states)
    publication.write("history", history)
    publication.write("deliveries", new_ids if covered is None else covered.unionByName(new_ids))
    publication.commit()
    reports.release()
    return read_published(spark, root, "history")


def _has_tables(spark: SparkSession, folder: str, names: tuple[str, ...]) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        if not path.getFileSystem(conf).exists(path):
            return False
    return True


def contract_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated history of each key's reported start date and status, kept as a table runs extend."""
    reports = ReportSet.from_folder(spark, folder)
    return extend_history(spark, reports, state_root(spark, folder, "status_history"))


def start_date_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a key's reported start date from one report holding it to the next."""
    seq = states_with_previous(ReportSet.from_folder(spark, folder).clean)
    return seq.where(
        F.col("prev").isNotNull() & (F.col("prev.inicio_vigencia") != F.col("inicio_vigencia"))
    ).select(
        *KEY,
        "delivery_id",
        "report_date",
        F.col("prev.inicio_vigencia").alias("old_inicio_vigencia"),
        F.col("inicio_vigencia").alias("new_inicio_vigencia"),
        F.datediff("inicio_vigencia", "prev.inicio_vigencia").cast("bigint").alias("days_shift"),
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status moves between consecutive reports of a key; null is a status."""
    seq = states_with_previous(ReportSet.from_folder(spark, folder).clean)
    moves = seq.where(F.col("prev").isNotNull() & null_safe_differs(F.col("prev.cod_situ"), F.col("cod_situ")))
    return moves.groupBy(F.col("prev.cod_situ").alias("from_status"), F.col("cod_situ").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(*KEY).alias("keys"),
    )


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys added, removed or changed by each delivery against its series' previous one."""
    reports = ReportSet.from_folder(spark, folder)
    accepted = reports.accepted_info().select("delivery_id", "report_series", *DELIVERY_ORDER[:2])
    chain = accepted.select(
        "delivery_id",
        F.lag("delivery_id").over(Window.partitionBy("report_series").orderBy(*DELIVERY_ORDER)).alias("prev_id"),
    ).where(F.col("prev_id").isNotNull())
    states = key_states(reports.clean).select("delivery_id", *KEY, *STATE)
    current = states.join(chain.select("delivery_id"), "delivery_id").select(
        "delivery_id", *KEY, *[F.col(c).alias(f"new_{c}") for c in STATE], F.lit(True).alias("_new")
    )
    following = chain.select(F.col("prev_id").alias("_state_delivery"), F.col("delivery_id").alias("_next_id"))
    previous = (
        states.withColumnRenamed("delivery_id", "_state_delivery")
        .join(following, "_state_delivery")
        .select(
            F.col("_next_id").alias("delivery_id"),
            *KEY,
            *[F.col(c).alias(f"old_{c}") for c in STATE],
            F.lit(True).alias("_old"),
        )
    )
    both = current.join(previous, ["delivery_id", *KEY], "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    differs = null_safe_differs(F.col("old_inicio_vigencia"), F.col("new_inicio_vigencia")) | null_safe_differs(
        F.col("old_cod_situ"), F.col("new_cod_situ")
    )
    return both.where(F.col("_old").isNull() | F.col("_new").isNull() | differs).select(
        "delivery_id",
        *KEY,
        change.alias("change"),
        "old_inicio_vigencia",
        "new_inicio_vigencia",
        "old_cod_situ",
        "new_cod_situ",
    )


def conflicting_report_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated within one delivery whose clean records disagree on date or status."""
    clean = ReportSet.from_folder(spark, folder).clean
    grouped = clean.groupBy("delivery_id", *KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("inicio_vigencia").alias("distinct_dates"),
        (F.count_distinct("cod_situ") + F.max(F.col("cod_situ").isNull().cast("int"))).alias("distinct_statuses"),
        F.max("line_no").alias("winning_line_no"),
    )
    return grouped.where((F.col("distinct_dates") > 1) | (F.col("distinct_statuses") > 1)).select(
        "delivery_id",
        *KEY,
        "records",
        "distinct_dates",
        F.col("distinct_statuses").cast("bigint").alias("distinct_statuses"),
        "winning_line_no",
    )


def cross_series_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by several export series whose latest states disagree."""
    clean = ReportSet.from_folder(spark, folder).clean
    per_series = latest_per_key(clean, (*KEY, "report_series"), RECORD_ORDER, STATE)
    grouped = per_series.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("series"),
        F.count_distinct(F.struct(*STATE)).alias("distinct_states"),
    )
    conflicts = grouped.where((F.col("series") >= 2) & (F.col("distinct_states") > 1))
    return conflicts.join(winners(clean).select(*KEY, F.col("report_series").alias("winning_series")), list(KEY))

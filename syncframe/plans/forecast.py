"""Forecast contract statuses from how fast contracts have moved between statuses so far."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import KEY
from ..operators.sequence import neighbor
from ..operators.update import latest_per_key
from .history import key_states
from .reports import DELIVERY_ORDER, ReportSet

# Rarer statuses are pooled: their moves are learned together. This bounds the matrix of moves between statuses.
MAX_STATUSES = 100
STEPS_A_DAY = 32


def outlook(moves: np.ndarray, days: np.ndarray, horizons: list[int]) -> dict[int, np.ndarray]:
    """For each horizon in days, the chance to go from each status to each other.

    ``moves`` counts the moves between statuses, and ``days`` is how long contracts were seen in each.
    Their ratio is the daily rate of a continuous-time Markov chain.
    """
    rates = moves * (1 - np.eye(len(days))) / np.maximum(days, 1)[:, None]
    rates -= np.diag(rates.sum(axis=1))
    day = np.linalg.matrix_power(np.eye(len(days)) + rates / STEPS_A_DAY, STEPS_A_DAY)
    found, reached = {}, np.eye(len(days))
    for horizon in range(max(horizons, default=-1) + 1):
        if horizon in horizons:
            found[horizon] = reached
        reached = reached @ day
    return found


def forecast_statuses(states: DataFrame, on: dt.date) -> DataFrame:
    """The status to expect of each key in a report of date ``on``, with the chance that it is right.

    ``states`` are the keys' reported states. Each pair of consecutive states counts once, and only
    counts per pair of statuses reach the driver. Null and empty statuses are left out.
    """
    spark = states.sparkSession
    states = states.where("cod_situ <> ''")
    common = states.groupBy("cod_situ").count().orderBy(F.desc("count"), "cod_situ").limit(MAX_STATUSES)
    names = [row["cod_situ"] for row in common.collect()]
    place = {name: i for i, name in enumerate([*names, None])}

    def pooled(status: str) -> F.Column:
        return F.when(F.col(status).isin(names), F.col(status))

    steps = neighbor(states, KEY, DELIVERY_ORDER, "report_date", ("report_date", "cod_situ"), "prev")
    steps = steps.withColumn("days", F.datediff("report_date", "prev.report_date")).where("days > 0")
    counts = steps.groupBy(pooled("prev.cod_situ").alias("old"), pooled("cod_situ").alias("new")).agg(F.count("*").alias("n"), F.sum("days").alias("days"))
    moves, days = np.zeros((len(place), len(place))), np.zeros(len(place))
    for row in counts.collect():
        moves[place[row["old"]], place[row["new"]]] += row["n"]
        days[place[row["old"]]] += row["days"]

    last = latest_per_key(states, KEY, DELIVERY_ORDER, ("cod_situ",))
    last = last.select(*KEY, F.col("report_date").alias("last_report_date"), F.col("cod_situ").alias("last_cod_situ"))
    horizons = [(on - row[0]).days for row in states.select("report_date").distinct().collect()]
    expected = [
        (horizon, name, [*names, None][int(chances[i].argmax())], float(min(1.0, chances[i].max())))
        for horizon, chances in outlook(moves, days, horizons).items()
        for name, i in place.items()
    ]
    expected = spark.createDataFrame(expected, "horizon int, status string, forecast string, probability double")
    found = last.join(expected, (F.datediff(F.lit(on), "last_report_date") == F.col("horizon")) & pooled("last_cod_situ").eqNullSafe(F.col("status")))
    # A forecast among the pooled statuses is the contract's own, or for want of one the commonest.
    forecast = F.coalesce("forecast", F.when(F.col("status").isNull(), F.col("last_cod_situ")), F.lit(names[0] if names else None))
    return found.select(*KEY, "last_report_date", "last_cod_situ", forecast.alias("forecast_cod_situ"), "probability")


def status_forecast(spark: SparkSession, folder: str, on: dt.date | None = None, days_ahead: int = 90) -> DataFrame:
    """Forecast each contract's status on a date (default: that of the newest report) from what was reported ``days_ahead`` days before it."""
    reports = ReportSet.from_folder(spark, folder)
    on = on or reports.accepted_info().agg(F.max("report_date")).first()[0] or dt.date.today()
    known = reports.clean.where(F.col("report_date") <= F.lit(on - dt.timedelta(days=days_ahead)))
    return forecast_statuses(key_states(known), on)

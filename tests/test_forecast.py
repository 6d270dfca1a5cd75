"""Status forecasts: against what later reports said, and on small made-up histories."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from syncframe.operators.clean import KEY
from syncframe.plans import forecast
from syncframe.plans.history import key_states
from syncframe.plans.reports import ReportSet
from tests.conftest import data_root

STATES = "cod_contrato string, ano_contrato bigint, delivery_id bigint, report_date date, delivered_at timestamp, cod_situ string"


def test_forecasts_beat_the_last_status(spark):
    folder = os.path.join(data_root(), "sf0.1")
    states = key_states(ReportSet.from_folder(spark, folder).clean).persist()
    dates = sorted(row[0] for row in states.select("report_date").distinct().collect())
    on = dates[-2]
    known = states.where(states["report_date"] <= on - dt.timedelta(days=90))
    seen = {tuple(r[k] for k in KEY): r["cod_situ"] for r in states.where(states["report_date"] == on).orderBy("delivered_at", "delivery_id").collect()}
    found = [r for r in forecast.forecast_statuses(known, on).collect() if seen.get((r["cod_contrato"], r["ano_contrato"]))]
    states.unpersist()
    right = np.array([r["forecast_cod_situ"] == seen[r["cod_contrato"], r["ano_contrato"]] for r in found])
    unchanged = np.array([r["last_cod_situ"] == seen[r["cod_contrato"], r["ano_contrato"]] for r in found])
    surest = np.argsort([-r["probability"] for r in found], kind="stable")
    half = len(found) // 2
    assert len(found) > 1_000 and right.mean() > unchanged.mean()
    assert right[surest[:half]].mean() > right[surest[half:]].mean()


def test_small_histories(spark, monkeypatch):
    day = dt.date(2025, 1, 1)

    def state(code: str, delivery: int, status: str | None) -> tuple:
        date = day + dt.timedelta(days=30 * delivery)
        return code, 2024, delivery, date, dt.datetime.combine(date, dt.time()), status

    # Ten contracts start within a month and stay under way; one has a status of its own, and one has none.
    rows = [state(f"C{i}", d, "planned" if d == 0 else "under way") for i in range(10) for d in range(3)]
    rows += [state("new", 2, "planned"), state("odd", 1, "odd one"), state("odd", 2, "odd one"), state("none", 2, None), state("blank", 2, "")]
    states, on = spark.createDataFrame(rows, STATES), day + dt.timedelta(days=150)
    for limit in (100, 2):
        monkeypatch.setattr(forecast, "MAX_STATUSES", limit)
        found = {r["cod_contrato"]: r for r in forecast.forecast_statuses(states, on).collect()}
        assert len(found) == 12 and all(0 <= r["probability"] <= 1 for r in found.values())
        assert (found["new"]["last_cod_situ"], found["new"]["forecast_cod_situ"]) == ("planned", "under way")
        assert found["odd"]["forecast_cod_situ"] == "odd one" and found["C1"]["forecast_cod_situ"] == "under way"
    assert forecast.forecast_statuses(states.limit(0), on).count() == 0

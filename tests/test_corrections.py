"""Corrected keys and drafted registrations against reference SQL."""

from __future__ import annotations

import pytest

from syncframe.plans import corrections
from syncframe.plans.reports import ReportSet
from syncframe.plans.sync import SYNCED_REGISTRY_SQL
from syncframe.sources.tables import SyncInputs, read_table
from tests.oracle import assert_same

JOBS = [
    (corrections.corrected_key_sync, corrections.CORRECTED_REGISTRY_SQL),
    (corrections.registration_drafts, corrections.REGISTRATION_DRAFTS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_jobs_equal_reference_sql(spark, odd, job, sql):
    found = job(spark, odd)
    assert_same(found, odd, sql)
    assert found.count() > 0


def test_without_corrections_the_sync_is_the_plain_one(spark, odd):
    inputs = SyncInputs.from_folder(spark, odd)
    none = read_table(spark, odd, corrections.CORRECTIONS).limit(0)
    found = corrections.apply_corrected(inputs.registry, ReportSet.from_inputs(inputs).clean, none)
    assert_same(found.select(inputs.registry.columns), odd, SYNCED_REGISTRY_SQL)


def test_the_last_decision_that_holds_gives_the_meaning(spark):
    # Made-up decisions: (id, code, year, registry row, confirmed, time).
    rows = [
        (1, "A", 1, 10, True, 1), (2, "A", 1, 10, False, 2), (3, "A", 1, 11, True, 1),
        (4, "B", 1, 10, True, 1), (5, "B", 1, None, True, 1), (6, "B", 1, 12, None, 9),
        (7, "C", 1, None, True, 1), (8, "C", 1, None, False, 2),
    ]
    table = spark.createDataFrame(rows, "correction_id bigint, cod_contrato string, ano_contrato bigint, contract_id bigint, confirmed boolean, decided_at bigint")
    found = {r["cod_contrato"]: r["contract_id"] for r in corrections.key_meanings(table).collect()}
    assert found == {"A": 11, "B": None}

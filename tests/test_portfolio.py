"""Withdrawn reports, registry versions, contracts in force and commitments against reference SQL and their own laws."""

from __future__ import annotations

import pytest

from syncframe.plans import audit, portfolio, withdrawal
from syncframe.plans.reports import ReportSet
from syncframe.plans.sync import ASSIGNED, SYNCED_REGISTRY_SQL, apply_reports
from syncframe.sources.tables import SyncInputs
from tests.oracle import assert_same

JOBS = [
    (withdrawal.delivery_withdrawal, withdrawal.WITHDRAWN_ROWS_SQL),
    (portfolio.contracts_in_force, portfolio.CONTRACTS_IN_FORCE_SQL),
    (portfolio.commitment_balance, portfolio.COMMITMENT_BALANCE_SQL),
    (portfolio.supplier_commitments, portfolio.SUPPLIER_COMMITMENTS_SQL),
    (audit.registry_publication_audit, audit.PUBLICATION_AUDIT_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_jobs_equal_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_withdrawing_a_delivery_changes_exactly_its_rows(spark, odd):
    inputs = SyncInputs.from_folder(spark, odd)
    clean = ReportSet.from_inputs(inputs).clean
    listed = withdrawal.withdrawal_effects(inputs.registry, clean).collect()
    withdrawn = max({r["delivery_id"] for r in listed}, key=lambda d: sum(r["delivery_id"] == d for r in listed))

    def values(records) -> dict:
        return {r["contract_id"]: tuple(r[c] for c in ASSIGNED) for r in apply_reports(inputs.registry, records).collect()}

    before, after = values(clean), values(clean.where(f"delivery_id <> {withdrawn}"))
    changed = {i: after[i] for i in before if before[i] != after[i]}
    assert changed == {r["contract_id"]: tuple(r[f"fallback_{c}"] for c in ASSIGNED) for r in listed if r["delivery_id"] == withdrawn}


def test_any_version_can_be_restored(spark, odd, tmp_path):
    root = str(tmp_path / "audit")
    versions = audit.publication_audit(spark, SyncInputs.from_folder(spark, odd), root)
    assert_same(audit.restored_registry(spark, root, versions.count()), odd, SYNCED_REGISTRY_SQL)
    assert_same(audit.restored_registry(spark, root, 0), odd, "SELECT * FROM contract_registry")
    until = versions.where("version = 2").first()["published_on"]
    arrived = SYNCED_REGISTRY_SQL.replace("FROM report_deliveries d", f"FROM (SELECT * FROM report_deliveries WHERE CAST(delivered_at AS DATE) <= DATE '{until}') d")
    assert_same(audit.restored_registry(spark, root, 2), odd, arrived)
    with pytest.raises(ValueError, match="no version 99"):
        audit.restored_registry(spark, root, 99)


@pytest.mark.parametrize(
    ("text", "amount"),
    [("1.234.567,89", "1234567.89"), ("-12,5", "-12.50"), ("0012", "12.00"), ("1.23", None), ("12,345", None), ("", None), (",5", None), ("9" * 17, None), ("1 000", None)],
)
def test_amounts(spark, text, amount):
    found = spark.createDataFrame([(text,)], "t string").select(portfolio.parse_amount(portfolio.F.col("t"))).first()[0]
    assert (None if found is None else str(found)) == amount

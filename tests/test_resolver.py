"""Proposals for unmatched keys against held-out corrections, and code meanings against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from syncframe.operators.clean import KEY
from syncframe.operators.ingest import ReportSpec
from syncframe.plans import corrections, keys, resolver, status_codes
from syncframe.plans.reports import ReportSet
from syncframe.sources.tables import SyncInputs, read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_code_meanings_equal_reference_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(status_codes.status_code_meanings(spark, folder), folder, status_codes.STATUS_CODE_MEANINGS_SQL)


def test_a_code_means_the_text_most_contracts_show(spark):
    rows = [(1, "A", 1, "02"), (1, "A", 1, "open"), (1, "A", 1, "OPEN"), (1, "B", 1, "2"), (1, "B", 1, "Closed"), (2, "A", 1, "2"), (2, "A", 1, "Open"), (2, "C", 1, "00"), (2, "C", 1, None)]
    clean = spark.createDataFrame(rows, "delivery_id bigint, cod_contrato string, ano_contrato bigint, cod_situ string")
    assert {tuple(row) for row in status_codes.code_meanings(clean).collect()} == {("2", "OPEN", 2, 1, 3), ("0", None, 0, 0, 1)}


def test_held_out_corrections_are_found_better_than_by_rule(spark, sf01):
    inputs = SyncInputs.from_folder(spark, sf01)
    clean = ReportSet.from_inputs(inputs, ReportSpec(extra=(corrections.SUPPLIER,))).clean
    meanings = corrections.key_meanings(read_table(spark, sf01, corrections.CORRECTIONS))
    held_out = F.pmod(F.xxhash64(*KEY), F.lit(2)) == 1
    unmatched = resolver.keys_to_resolve(clean, inputs.registry)
    found = {tuple(r[k] for k in KEY): r for r in resolver.resolve(unmatched, inputs.registry, meanings.where(~held_out)).collect()}
    truth = {tuple(r[k] for k in KEY): r["contract_id"] for r in meanings.where(held_out).join(unmatched, list(KEY), "left_semi").collect()}
    by_rule = {(r["cod_contrato"], r["ano_contrato"], r["contract_id"]) for r in keys.near_miss_codes(spark, sf01).collect()}

    placed = {key: row for key, row in truth.items() if row is not None}
    right = sum(key in found and found[key]["contract_id"] == row and found[key]["score"] >= 0.5 for key, row in placed.items())
    wrong = sum(key in found and found[key]["contract_id"] != row and found[key]["score"] >= 0.5 for key, row in truth.items())
    assert right > sum((*key, row) in by_rule for key, row in placed.items())
    assert right >= 0.9 * len(placed) and wrong <= 0.1 * len(truth), (right, wrong, len(placed), len(truth))


def test_candidates_of_odd_codes(spark):
    registry = spark.createDataFrame(
        [(1, " 000120 ", 2020, "Acme"), (2, "OBR-0012", 2021, None), (3, None, 2020, "Acme"), (4, "000121", None, "x"), (5, "z" * 60, 2019, "x"), (6, "120", 2020, "Acme")],
        "contract_id bigint, cod_contrato string, ano_contrato bigint, fornecedor string",
    )
    asked = spark.createDataFrame([("120", 2021, "ACME"), ("obr-12", 2021, None), ("z" * 60, 2020, "x"), ("0", 2020, "x")], "cod_contrato string, ano_contrato bigint, supplier string")
    found = {(r["cod_contrato"], r["contract_id"]): (r["code_match"], r["year_match"], r["supplier_match"]) for r in resolver.candidates(asked, registry).collect()}
    assert found == {
        ("120", 1): ("same form", "one off", "same"),
        ("120", 6): ("same", "one off", "same"),
        ("obr-12", 2): ("same form", "same", "unknown"),
        ("z" * 60, 5): ("same", "one off", "same"),
    }
    none = resolver.resolve(asked, registry, spark.createDataFrame([], "cod_contrato string, ano_contrato bigint, contract_id bigint"))
    assert {(r["cod_contrato"], r["contract_id"]) for r in none.collect()} == {("120", 1), ("obr-12", 2), ("z" * 60, 5)}

"""Properties of the matched-only update on generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syncframe.operators.update import latest_per_key, update_matched

codes = st.sampled_from(["A", "a", "A ", "B", None])
years = st.sampled_from([2023, 2024, None])
targets = st.lists(st.tuples(codes, years, st.sampled_from(["x", None])), min_size=0, max_size=12)
updates = st.lists(
    st.tuples(st.sampled_from(["A", "a", "B", "C"]), st.sampled_from([2023, 2024]), st.integers(0, 50), st.sampled_from(["s", None])),
    min_size=0,
    max_size=12,
)

TARGET = "cod_contrato string, ano_contrato bigint, cod_situ string"
UPDATES = "cod_contrato string, ano_contrato bigint, line_no int, cod_situ string"


def brute_force(target_rows, update_rows):
    winners = {}
    for code, year, line, status in update_rows:
        if (code, year) not in winners or line >= winners[(code, year)][0]:
            winners[(code, year)] = (line, status)
    out = []
    for code, year, status in target_rows:
        if code is not None and year is not None and (code, year) in winners:
            out.append((code, year, winners[(code, year)][1]))
        else:
            out.append((code, year, status))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target_rows=targets, update_rows=updates, parts=st.integers(1, 4))
def test_update_matches_brute_force_under_any_partitioning(spark, target_rows, update_rows, parts):
    unique_updates = list({(c, y, line): (c, y, line, s) for c, y, line, s in update_rows}.values())
    target = spark.createDataFrame(target_rows, TARGET).repartition(parts)
    upd = spark.createDataFrame(unique_updates, UPDATES).repartition(parts)
    winners = latest_per_key(upd, ("cod_contrato", "ano_contrato"), ("line_no",), ("cod_situ",))
    result = update_matched(target, winners, ("cod_contrato", "ano_contrato"), ("cod_situ",))
    got = sorted(
        [tuple(r) for r in result.select("cod_contrato", "ano_contrato", "cod_situ").collect()], key=repr
    )
    assert result.count() == len(target_rows)
    assert got == brute_force(target_rows, unique_updates)
    again = update_matched(
        result.drop("_matched"), winners, ("cod_contrato", "ano_contrato"), ("cod_situ",)
    ).select("cod_contrato", "ano_contrato", "cod_situ")
    assert sorted([tuple(r) for r in again.collect()], key=repr) == got
    assert result.columns[:3] == ["cod_contrato", "ano_contrato", "cod_situ"]
    assert result.where(F.col("_matched") & F.col("cod_contrato").isNull()).count() == 0

"""Many waiting report files cost few passes, with the results of taking them one by one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from syncframe.sources.tables import SyncInputs
from syncframe.streaming import streams
from syncframe.streaming.ledger import BatchLedger

HEADER = "COD_COTC;ANO_COTC;DT_INIC_VIG;COD_SITU_COTC_ATU"
FILES = 20


@pytest.fixture(scope="module")
def inputs(spark):
    """Twenty small files about three contracts; the fifth lacks a column, the tenth is older than what came before."""
    lines, deliveries = [], []
    for i in range(1, FILES + 1):
        arrived = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)
        reported = dt.date(2023, 1, 1) if i == 10 else arrived.date()
        deliveries.append((i, "A", f"r{i}.csv", reported, arrived))
        lines += [(i, 1, HEADER.replace("ANO_COTC;", "") if i == 5 else HEADER), (i, 2, f"c{i % 3};2024;0{i % 9 + 1}/01/2024;S{i // 6}")]
    return SyncInputs(
        spark.createDataFrame(lines, "delivery_id bigint, line_no bigint, line string").coalesce(1),
        spark.createDataFrame(deliveries, "delivery_id bigint, report_series string, file_name string, report_date date, delivered_at timestamp"),
        spark.createDataFrame([(k, f"c{k}", 2024) for k in range(4)], "contract_id bigint, cod_contrato string, ano_contrato bigint"),
    )


@pytest.fixture(scope="module")
def landing(inputs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    inputs.lines.repartitionByRange(FILES, "delivery_id").write.mode("append").parquet(folder)
    return folder


def rows(df):
    return sorted(map(repr, df.collect()))


def jobs_of(spark, group, run):
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, spark.sparkContext.statusTracker().getJobIdsForGroup(group)


def test_arrival_counts_take_waiting_files_in_one_batch(spark, inputs, landing, tmp_path):
    together = streams.arrival_monitor_stream(spark, landing, inputs.deliveries, str(tmp_path / "days"))
    assert len(BatchLedger(spark, str(tmp_path / "days")).tokens()) == 1
    assert together.agg(F.sum("deliveries"), F.sum("refused"), F.sum("clean")).first()[:] == (FILES, 1, FILES - 1)


def test_status_events_are_the_same_in_one_batch_and_in_many(spark, inputs, landing, tmp_path):
    together = streams.status_change_stream(spark, landing, inputs.deliveries, str(tmp_path / "all"))
    assert len(BatchLedger(spark, str(tmp_path / "all")).tokens()) == 1
    found = {(r["delivery_id"], r["first_seen"], r["old_cod_situ"], r["new_cod_situ"]) for r in together.collect()}
    assert (1, True, None, "S0") in found and (6, False, "S0", "S1") in found and len(found) == 3 + 3 * 3


def test_registry_can_be_read_as_it_was_after_each_file(spark, inputs, landing, tmp_path):
    root = str(tmp_path / "sync")
    latest = streams.report_folder_stream(spark, landing, inputs.deliveries, inputs.registry, root)
    assert len(BatchLedger(spark, root).tokens()) == 1
    assert [r["delivery_id"] for r in streams.refused_files(spark, root).collect()] == [5]
    after = {i: {r["cod_contrato"]: r["cod_situ"] for r in streams.registry_after(spark, inputs.registry, root, i).collect()} for i in (1, 4, 5, 9, 10)}
    assert after[1] == {"c0": None, "c1": "S0", "c2": None, "c3": None}
    assert after[4] == after[5] == {"c0": "S0", "c1": "S0", "c2": "S0", "c3": None}
    assert after[9] == after[10] == {"c0": "S1", "c1": "S1", "c2": "S1", "c3": None}
    assert rows(streams.registry_after(spark, inputs.registry, root, FILES)) == rows(latest)
    with pytest.raises(FileNotFoundError):
        streams.registry_after(spark, inputs.registry, root, FILES + 1)

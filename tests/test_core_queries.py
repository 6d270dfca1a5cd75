"""The core report stages and the sync agree with their reference SQL."""

from __future__ import annotations

import pytest

from syncframe.plans import ingest, sync
from tests.oracle import assert_same

CASES = [
    (ingest.delivery_validation, ingest.DELIVERY_CHECKS_SQL),
    (ingest.report_ingest, ingest.RAW_REPORT_FIELDS_SQL),
    (ingest.report_clean, ingest.CLEAN_REPORT_RECORDS_SQL),
    (ingest.report_rejects, ingest.REJECTED_RECORDS_SQL),
    (sync.report_latest_per_key, sync.LATEST_RECORD_PER_KEY_SQL),
    (sync.contract_sync, sync.SYNCED_REGISTRY_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)

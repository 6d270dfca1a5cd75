"""Publication under failure, column addition and run totals agree with reference SQL."""

from __future__ import annotations

import pytest

from syncframe.plans import operations, sync
from tests.oracle import assert_same

CASES = [
    (operations.atomic_publish, sync.SYNCED_REGISTRY_SQL),
    (operations.add_missing_columns, operations.BARE_REGISTRY_EXTENDED_SQL),
    (operations.stage_counts, operations.STAGE_TOTALS_SQL),
    (operations.update_counts, operations.UPDATE_TOTALS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)

"""Key audits, counts and dashboards agree with their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from syncframe.plans import dashboards, keys, sync
from tests.oracle import assert_same

CASES = [
    (keys.key_presence, keys.KEY_PRESENCE_SQL),
    (keys.unmatched_report_keys, keys.UNMATCHED_REPORT_KEYS_SQL),
    (keys.registry_rows_unreported, keys.UNREPORTED_REGISTRY_ROWS_SQL),
    (keys.registry_key_issues, keys.REGISTRY_KEY_ISSUES_SQL),
    (keys.near_miss_codes, keys.NEAR_MISS_CODES_SQL),
    (keys.code_form_conflicts, keys.CODE_FORM_CONFLICTS_SQL),
    (dashboards.sync_counts, dashboards.DELIVERY_SYNC_COUNTS_SQL),
    (dashboards.sync_preview, dashboards.SYNC_TOTALS_SQL),
    (dashboards.contracts_by_status, dashboards.CONTRACTS_BY_STATUS_SQL),
    (dashboards.sync_coverage_by_unit, dashboards.COVERAGE_BY_UNIT_SQL),
    (sync.sync_change_log, sync.CHANGED_REGISTRY_ROWS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)

"""State history, revisions, transitions and conflicts agree with their reference SQL."""

from __future__ import annotations

import pytest

from syncframe.plans import history
from tests.oracle import assert_same

CASES = [
    (history.contract_status_history, history.STATE_HISTORY_SQL),
    (history.start_date_revisions, history.START_DATE_REVISIONS_SQL),
    (history.status_transitions, history.STATUS_TRANSITIONS_SQL),
    (history.delivery_diff, history.DELIVERY_DIFF_SQL),
    (history.conflicting_report_records, history.CONFLICTING_RECORDS_SQL),
    (history.cross_series_conflicts, history.CROSS_SERIES_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_history_extends_with_new_and_late_deliveries(spark, sf01):
    import tempfile

    from pyspark.sql import functions as F

    from syncframe.plans.reports import ReportSet
    from syncframe.sources.tables import SyncInputs

    inputs = SyncInputs.from_folder(spark, sf01)
    root = tempfile.mkdtemp(prefix="history-")
    # Deliveries 3 and 4 arrive after 5 in this run order; their report date falls earlier.
    for batch in ([1, 2], [1, 2, 5], [1, 2, 3, 4, 5, 6]):
        deliveries = inputs.deliveries.where(F.col("delivery_id").isin(batch))
        lines = inputs.lines.join(deliveries.select("delivery_id"), "delivery_id", "left_semi")
        result = history.extend_history(spark, ReportSet(lines, deliveries), root)
    assert_same(result, sf01, history.STATE_HISTORY_SQL)
    again = history.extend_history(spark, ReportSet.from_inputs(inputs), root)
    assert_same(again, sf01, history.STATE_HISTORY_SQL)

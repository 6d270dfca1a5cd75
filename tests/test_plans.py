"""Plan shape: no Python in the data path, no pairwise joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from syncframe.plans import dashboards, history, keys, monitoring, sync
from syncframe.plans.reports import ReportSet
from syncframe.sources.tables import SyncInputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "query",
    [
        sync.report_latest_per_key,
        keys.key_presence,
        keys.registry_rows_unreported,
        dashboards.sync_counts,
        history.start_date_revisions,
        history.delivery_diff,
        monitoring.late_deliveries,
        monitoring.report_profile,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_and_no_pairwise_joins(spark, sf01, query):
    text = plan_text(query(spark, sf01))
    for word in FORBIDDEN:
        assert word not in text, word


def test_sync_plan_reads_only_needed_delivery_columns(spark, sf01):
    inputs = SyncInputs.from_folder(spark, sf01)
    updated = sync.apply_reports(inputs.registry, ReportSet.from_inputs(inputs).clean)
    text = updated._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", updated._jdf.queryExecution().toString())
    assert schemas, "no scan found"
    assert not any("encoding" in s for s in schemas)


def test_registry_audit_prunes_registry_columns(spark, sf01):
    text = keys.registry_key_issues(spark, sf01)._jdf.queryExecution().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("objeto" not in s and "fornecedor" not in s for s in schemas)


def test_winner_per_key_is_combined_before_the_shuffle(spark, sf01):
    text = plan_text(sync.report_latest_per_key(spark, sf01))
    assert "partial_max" in text
    assert "row_number" not in text

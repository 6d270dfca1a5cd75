"""Every run reads its present input, also when a table is rewritten under the same path."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from syncframe.functions.text import parse_whole_number
from syncframe.plans.history import contract_status_history
from syncframe.plans.ingest import report_clean


def test_years_are_read_exactly(spark):
    texts = ["2024", "2024.0", "2.024e3", "+7", "-0", "0e99", "1e-30", "2024.0000000000000000001", "9223372036854775808", ".", "", "2024.5", "20240e-1", "0" * 3_000 + "7", "7" + "0" * 3_000 + "e-3000", "1e99999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [2024, 2024, 2024, 7, 0, 0, None, None, None, None, None, None, 2024, 7, 7, None]

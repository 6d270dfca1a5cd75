"""Repeated deliveries against a brute-force comparison (lines made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from syncframe.plans.monitoring import repeated_deliveries

BODY = ["COD_COTC;ANO_COTC;DT_INIC_VIG", "A1;2024;01/01/2024", "", "B2;2024;02/01/2024"]
FILES = {
    1: BODY,
    2: BODY,  # an exact copy, arriving later
    3: BODY[:-1],  # one line short
    4: BODY[:-1] + ["B2;2024;02/01/2025"],  # one line differs
    5: BODY,  # another copy, same arrival time as 6
    6: BODY[:-1],  # a copy of 3
    7: [line.lower() for line in BODY],  # case differs
}
ARRIVALS = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 6}


def test_repeated_deliveries_match_brute_force(spark):
    folder = tempfile.mkdtemp(prefix="repeats-")
    lines = [(d, i, text) for d, rows in FILES.items() for i, text in enumerate(rows, start=1)]
    spark.createDataFrame(lines, "delivery_id bigint, line_no bigint, line string").coalesce(1).write.parquet(
        os.path.join(folder, "report_lines.parquet")
    )
    base = dt.datetime(2025, 1, 1)
    deliveries = [
        (d, "S", f"f{d}.csv", dt.date(2025, 1, 1), base + dt.timedelta(hours=ARRIVALS[d]), "ISO-8859-1")
        for d in FILES
    ]
    spark.createDataFrame(
        deliveries,
        "delivery_id bigint, report_series string, file_name string, report_date date, "
        "delivered_at timestamp, encoding string",
    ).coalesce(1).write.parquet(os.path.join(folder, "report_deliveries.parquet"))
    order = sorted(FILES, key=lambda d: (ARRIVALS[d], d))
    expected = {}
    for position, d in enumerate(order):
        earlier = [e for e in order[:position] if FILES[e] == FILES[d]]
        if earlier:
            expected[d] = earlier[0]
    got = {r["delivery_id"]: r["original_delivery_id"] for r in repeated_deliveries(spark, folder).collect()}
    assert got == expected == {2: 1, 5: 1, 6: 3}

"""Late deliveries against a brute-force count on deliveries built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from syncframe.plans.monitoring import late_deliveries


def test_late_deliveries_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1, 6, 0, 0)
    rows = []
    for i in range(1, 121):
        series = rng.choice(["A", "B", "C"])
        report = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        arrival = base + dt.timedelta(days=(report - dt.date(2025, 1, 1)).days, hours=rng.choice([0, 0, 1]))
        if rng.random() < 0.2:
            arrival += dt.timedelta(days=rng.randint(1, 20))
        rows.append((i, series, f"f{i}.csv", report, arrival, "ISO-8859-1"))
    folder = tempfile.mkdtemp(prefix="deliveries-")
    spark.createDataFrame(
        rows,
        "delivery_id bigint, report_series string, file_name string, report_date date, "
        "delivered_at timestamp, encoding string",
    ).coalesce(1).write.parquet(os.path.join(folder, "report_deliveries.parquet"))
    expected = {}
    for d in rows:
        newer = sum(1 for e in rows if e[1] == d[1] and e[3] > d[3] and e[4] < d[4])
        if newer:
            expected[d[0]] = newer
    got = {r["delivery_id"]: r["newer_arrived"] for r in late_deliveries(spark, folder).collect()}
    assert expected and got == expected

"""Size-checked broadcasts."""

from __future__ import annotations

from syncframe.session import bounded_broadcast


def hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_within_the_row_bound(spark):
    small = spark.range(10)
    assert hinted(bounded_broadcast(small, max_rows=10))
    assert not hinted(bounded_broadcast(spark.range(11), max_rows=10))

"""Matched-only update of a table from an update set keyed on a composite key.

The target is never modified in place: a left join with the (unique per
key) update set produces the new table, which a sink then publishes. Row
count, column order and every unassigned column are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

# Columns the contract sync writes, with their types.
ASSIGNED_TYPES: Mapping[str, DataType] = {"inicio_vigencia": DateType(), "cod_situ": StringType()}


def latest_per_key(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """The last record per key in ``order``, with its ``order`` and ``values`` columns.

    Uses a max over a struct that leads with the ordering columns: a hash
    aggregate with a map-side partial step, so a hot key is combined before
    the shuffle and never lands whole in one task. ``order`` must be unique
    within a key and never null.
    """
    packed = F.struct(*[F.col(c) for c in (*order, *values)]).alias("_w")
    return records.groupBy(*keys).agg(F.max(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in (*values, *order)]
    )


def add_missing_columns(target: DataFrame, columns: Mapping[str, DataType] = ASSIGNED_TYPES) -> DataFrame:
    """Add each absent column as typed nulls, after the existing ones; idempotent."""
    present = set(target.columns)
    extra = {name: F.lit(None).cast(dtype) for name, dtype in columns.items() if name not in present}
    return target.withColumns(extra) if extra else target


def update_matched(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    assign: Sequence[str],
    keep_previous: bool = False,
) -> DataFrame:
    """Rows of ``target`` whose keys equal an update's take its ``assign`` values.

    ``updates`` holds at most one row per key. Keys compare with ``=``, so
    null key parts never match and text compares exactly. A matched row takes
    the new value even when it is null. All target rows sharing a key are
    updated; unmatched rows are unchanged; nothing is inserted or deleted.
    The result also has ``_matched``, and with ``keep_previous`` the former
    values as ``_old_<column>``.
    """
    missing = {c: ASSIGNED_TYPES.get(c, StringType()) for c in assign}
    target = add_missing_columns(target, missing)
    hit = updates.select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in assign], F.lit(True).alias("_hit")
    )
    joined = target.join(hit, list(keys), "left")
    out = []
    for c in target.columns:
        if c in assign:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    previous = [F.col(c).alias(f"_old_{c}") for c in assign] if keep_previous else []
    return joined.select(*out, F.coalesce(F.col("_hit"), F.lit(False)).alias("_matched"), *previous)

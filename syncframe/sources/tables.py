"""Readers for the Parquet tables the sync works on.

``report_lines`` holds delivered report files as text, one row per physical
line (``delivery_id``, ``line_no``, ``line``); ``report_deliveries`` describes
each delivered file; ``contract_registry`` is the target table. Only the
columns a query uses are read, so Parquet prunes the rest.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY = "contract_registry"
DELIVERIES = "report_deliveries"
LINES = "report_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def deliveries_fingerprint(spark: SparkSession, folder: str) -> str:
    """A short text that changes with the content of the delivered reports, whatever their files are called.

    Jobs that keep state between runs file it under this, so state that was
    built from other content is never resumed.
    """
    parts = []
    for name in (DELIVERIES, LINES):
        table = read_table(spark, folder, name)
        hashes = F.xxhash64(*sorted(table.columns)).cast("decimal(20,0)")
        rows, total = table.agg(F.count("*"), F.sum(hashes)).first()
        parts.append(f"{rows}:{total}")
    return hashlib.sha256("/".join(parts).encode()).hexdigest()[:12]


@dataclass(frozen=True)
class SyncInputs:
    """The three inputs of a sync: report lines, delivery list and registry."""

    lines: DataFrame
    deliveries: DataFrame
    registry: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SyncInputs":
        return cls(
            lines=read_table(spark, folder, LINES),
            deliveries=read_table(spark, folder, DELIVERIES),
            registry=read_table(spark, folder, REGISTRY),
        )

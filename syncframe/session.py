"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("syncframe")

# Largest number of rows a delivery-level or key-level side table may have
# and still be broadcast to every executor. Beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 200_000


# Sub-folder of the checkpoint folder holding this library's tables and state.
# Its name carries the storage layout version, so state written in an older
# layout is never resumed by newer code.
STATE_LAYOUT = "syncframe-v4"


def work_dir(spark: SparkSession) -> str:
    """The library's shared work folder: ``<spark.checkpoint.dir>/<STATE_LAYOUT>``."""
    return f"{checkpoint_base(spark)}/{STATE_LAYOUT}"


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for published tables, state and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` as configured (not the
    per-application folder Spark creates inside it), so state written by one
    run is found by the next. Only a local session without
    one gets a fresh private folder, so tests and laptops work unchanged; a
    cluster session without the setting is an error, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="syncframe-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Persist a small side table and broadcast it if its row count is within bounds.

    The count is an explicit size check; a table above the limit is returned
    unhinted, so the join falls back to a shuffle (with adaptive skew handling).
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = df.count()
    log.debug("side table of %d rows", rows)
    return F.broadcast(df) if rows <= max_rows else df

"""Reading tables, cutting lineage with written tables, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.session import new_run_dir

# Largest side table, in rows of a few numbers each, that is sent to every executor.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared work folder and read it back.

    The result no longer depends on the plan that made it, so a lost executor
    costs only the tasks that were running.
    """
    path = new_run_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``limit`` rows; above that the join shuffles.

    ``df`` should be a stored or otherwise cheap table, since it is counted here.
    """
    return F.broadcast(df) if df.count() <= limit else df

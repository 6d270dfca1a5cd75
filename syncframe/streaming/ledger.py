"""Exactly-once outputs for ``foreachBatch`` micro-batches.

Each micro-batch writes its outputs under a fresh token
``<batch id>-<random>`` and then drops an empty marker file named by the
token. Only marked tokens are ever read. A batch that Spark replays after a
failure finds its marker and is skipped, or, if it failed before marking,
is recomputed from the state of the latest marked batch before it and
written under a new token. Stale unmarked folders are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_committed"


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def tokens(self) -> list[str]:
        """Committed tokens in batch order."""
        fs, markers = self._fs(f"{self.root}/{MARKERS}")
        if not fs.exists(markers):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(markers)]
        return sorted(n for n in names if not n.startswith("."))

    @staticmethod
    def batch_of(token: str) -> int:
        return int(token.split("-", 1)[0])

    def is_committed(self, batch_id: int) -> bool:
        return any(self.batch_of(t) == batch_id for t in self.tokens())

    def latest_before(self, batch_id: int) -> str | None:
        earlier = [t for t in self.tokens() if self.batch_of(t) < batch_id]
        return earlier[-1] if earlier else None

    def latest(self) -> str | None:
        tokens = self.tokens()
        return tokens[-1] if tokens else None

    @staticmethod
    def new_token(batch_id: int, run: str | None = None) -> str:
        """A token of ``batch_id``; tokens whose outputs were written together share their ``run``."""
        return f"{batch_id:020d}-{run or uuid.uuid4().hex[:8]}"

    def path(self, kind: str, token: str) -> str:
        return f"{self.root}/{kind}/{token}"

    def commit(self, token: str) -> None:
        fs, marker = self._fs(f"{self.root}/{MARKERS}/{token}")
        fs.createNewFile(marker)

    def read(self, kind: str, token: str) -> DataFrame:
        return self.spark.read.parquet(self.path(kind, token))

    def read_all(self, kind: str, schema: str) -> DataFrame:
        """Union of one output kind over every committed batch."""
        paths = [self.path(kind, t) for t in self.tokens()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

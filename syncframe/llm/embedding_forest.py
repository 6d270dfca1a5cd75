"""Near-duplicate embeddings by a forest of random-projection trees with overlapping splits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.components import connected_components
from syncframe.llm.storage import read_table, small_side, stored

MIN_COSINE = 0.98
TREES = 3
LEAF_ROWS = 1_000
DIRECTIONS = 256
SAMPLE_ROWS = 5_000

# Rows this near to a split, in deviations of the distance that a linked pair has along a random direction, go to both sides.
# A split then parts 1 linked pair in 700 at most, and a pair is lost only if all trees part it.
SPILL = 1.0


@dataclass
class Forest:
    """Random directions, the median of a sample along each, and the depth of all trees."""

    directions: np.ndarray
    medians: np.ndarray
    spill: float
    depth: int

    def cells(self, unit: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that each row reaches. A node's direction is drawn by its path from the root."""
        along = unit @ self.directions.T - self.medians
        rows, paths = np.arange(len(unit)), np.full(len(unit), tree + 1, np.uint64)
        for _ in range(self.depth):
            drawn = (paths * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(len(self.directions))
            place = along[rows, drawn.astype(np.int64)]
            low, high = place <= self.spill, place >= -self.spill
            rows = np.concatenate([rows[low], rows[high]])
            paths = np.concatenate([paths[low] * np.uint64(2), paths[high] * np.uint64(2) + np.uint64(1)]) * np.uint64(TREES + 2)
        return rows, paths


def similar_embeddings(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors of the same label are linked when their cosine, in double
    precision, is at least 0.98. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id reachable and ``kept``
    marks it.

    All rows go through every tree; only the splits are placed by the medians
    of a sample of about 5,000 rows. Rows are compared within leaves. A leaf
    that stays large, since its vectors are alike, is compared block by block,
    each pair of blocks in a task of its own. A pair that shares several
    leaves counts in the first.

    Null, zero and non-finite vectors, and rows without a label or vec_id, link
    with nothing. Rows that repeat a vec_id are one vector, which links if any
    of them does. Vectors of different lengths aren't compared. Other columns
    are ignored; an empty table gives no rows.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = (
        vectors.where("vec_id is not null and label is not null and size(vector) > 0")
        .withColumn("norm", F.sqrt(size))
        .where("norm > 0 and norm < double('infinity')")
        .dropDuplicates(["vec_id", "label", "vector"])
        .select("vec_id", F.xxhash64("label", F.size("vector")).alias("group"), F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))
    )
    usable = stored(usable, "unit-vectors")
    groups = {r["group"]: r["count"] for r in usable.groupBy("group").count().orderBy(F.desc("count")).limit(1).collect()}
    if not groups:
        links = None
    else:
        links = stored(_links(usable, max(groups.values())), "vector-links")
    ids = vectors.select("vec_id")
    if links is None:
        return ids.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).distinct())
    found = stored(counts.join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left"), "linked-vectors")
    return (
        ids.join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``embeddings`` table."""
    return similar_embeddings(read_table(spark, folder, "embeddings"))


def plant_forests(sample: dict[int, np.ndarray], rows: int) -> dict[int, Forest]:
    """A forest for each length of vectors, deep enough for ``rows`` rows in the largest group."""
    forests = {}
    for length, unit in sample.items():
        directions = np.random.default_rng(length).normal(size=(DIRECTIONS, length))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        spill = SPILL * np.sqrt((2 - 2 * MIN_COSINE) / length)
        depth = max(0, int(np.ceil(np.log2(max(1, rows / LEAF_ROWS)))))
        forests[length] = Forest(directions, np.median(unit @ directions.T, axis=0), spill, depth)
    return forests


def _links(usable: DataFrame, largest_group: int) -> DataFrame:
    """(vec_id, n_links, root): what each leaf finds for its rows."""
    total = usable.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / total)) + 1
    sample: dict[int, list] = {}
    for row in usable.where(share).select("unit").collect():
        sample.setdefault(len(row["unit"]), []).append(row["unit"])
    lengths = [r[0] for r in usable.select(F.size("unit")).distinct().collect()]
    forests = plant_forests({n: np.array(sample.get(n, np.zeros((1, n)))) for n in lengths}, largest_group)

    leaves = stored(
        usable.mapInArrow(lambda batches: _leaves(batches, forests), "cell bigint, vec_id bigint, unit array<double>, cells array<bigint>"),
        "leaves",
    )
    blocks = leaves.groupBy("cell").agg(F.ceil(F.count("*") / (2 * LEAF_ROWS)).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    rows = leaves.join(small_side(stored(blocks, "leaf-blocks")), "cell").withColumn("own", F.pmod(F.xxhash64("vec_id", F.lit(5)), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
    return (
        rows.select("cell", "one", "two", "own", "vec_id", "unit", "cells")
        .groupBy("cell", "one", "two")
        .applyInPandas(_compared, "vec_id bigint, n_links bigint, root bigint")
    )


def _leaves(batches: Iterator[pa.RecordBatch], forests: dict[int, Forest]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = batch.to_pandas()
        for length, part in frame.groupby(frame["unit"].map(len)):
            unit = np.stack(part["unit"].to_numpy())
            groups = part["group"].to_numpy().view(np.uint64)
            found = [forests[length].cells(unit, tree) for tree in range(TREES)]
            rows = np.concatenate([rows for rows, _ in found])
            cells = np.concatenate([paths for _, paths in found]) * np.uint64(0xD6E8FEB86659FD93) ^ groups[rows]
            order = np.lexsort([cells, rows])
            rows, cells = rows[order], cells[order].view(np.int64)
            bounds = np.searchsorted(rows, np.arange(len(part) + 1))
            own = [cells[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch(
                [
                    pa.array(cells),
                    pa.array(part["vec_id"].to_numpy()[rows]),
                    pa.array([unit[r] for r in rows], pa.list_(pa.float64())),
                    pa.array([own[r] for r in rows], pa.list_(pa.int64())),
                ],
                ["cell", "vec_id", "unit", "cells"],
            )


def _compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one block, or between two blocks, of a leaf."""
    cell, one, two = key
    ids, unit = rows["vec_id"].to_numpy(), np.stack(rows["unit"].to_numpy())
    linked = (unit @ unit.T >= MIN_COSINE) & (ids[:, None] != ids)
    if one != two:
        own = rows["own"].to_numpy()
        linked &= own[:, None] != own
    roots = np.arange(len(ids))
    rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    lowest = rank.copy()
    while True:
        nearest = np.minimum(lowest, np.where(linked, lowest, len(ids)).min(axis=1))
        if (nearest == lowest).all():
            break
        lowest = nearest
    roots = np.sort(ids, kind="stable")[lowest]

    counts = np.array([len(cells) for cells in rows["cells"]])
    flat = np.concatenate(rows["cells"].to_numpy())
    earlier = flat < cell
    names, places = np.unique(flat[earlier], return_inverse=True)
    shared = np.zeros((len(ids), len(names)), np.float32)
    shared[np.repeat(np.arange(len(ids)), counts)[earlier], places] = 1
    linked &= shared @ shared.T == 0
    found = pd.DataFrame({"vec_id": ids, "n_links": linked.sum(axis=1), "root": roots})
    return found[(found["n_links"] > 0) | (found["root"] != found["vec_id"])]

"""Connected components of links between rows, by repeated contraction of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find over ``links`` (a, b): one row (id, component) per linked id.

    ``component`` is the smallest id reachable. Each step merges every id into
    its lowest neighbour and keeps only the links between different merged
    ids. Links that already form stars around their smallest id take one step.
    From the third step on, every other step orders ids by a fresh hash, which
    removes a constant share of the ids whatever the shape of the graph, so
    long chains end after a logarithmic number of steps. Ids are never gathered:
    minima are combined before each shuffle and both sides of each join are
    plain tables, so adaptive execution can split a very frequent id.
    """
    edges = links.select("a", "b").where("a <> b")
    parents: list[DataFrame] = []
    while True:
        shuffled_order = len(parents) >= 2 and len(parents) % 2 == 0
        parent = stored(_lowest_neighbour(edges, len(parents) if shuffled_order else None), "parents")
        parents.append(parent)
        edges = stored(
            edges.join(parent.select(F.col("id").alias("a"), F.col("label").alias("to_a")), "a")
            .join(parent.select(F.col("id").alias("b"), F.col("label").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b"))
            .distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
    found = parents[0]
    for parent in parents[1:]:
        onward = parent.select(F.col("id").alias("label"), F.col("label").alias("next"))
        found = found.join(onward, "label", "left").select("id", F.coalesce("next", "label").alias("label"))
    if len(parents) <= 2:
        return found.withColumnRenamed("label", "component")
    found = stored(found, "labels")
    lowest = stored(found.groupBy("label").agg(F.min("id").alias("component")), "roots")
    return found.join(lowest, "label").select("id", "component")


def _lowest_neighbour(edges: DataFrame, seed: int | None) -> DataFrame:
    """(id, label): the lowest of each id and its neighbours, by value or by a seeded hash."""
    both = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).union(edges.select("b", "a"))
    if seed is None:
        return both.groupBy("id").agg(F.min("other").alias("low")).select("id", F.least("id", "low").alias("label"))

    def ranked(name: str):
        return F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("value"))

    return (
        both.groupBy("id")
        .agg(F.min(ranked("other")).alias("low"))
        .select("id", F.least(ranked("id"), "low")["value"].alias("label"))
    )

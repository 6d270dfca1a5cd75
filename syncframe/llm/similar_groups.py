"""Components of similar rows, from nodes of a candidate search and an exact test of pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm.components import connected_components
from syncframe.llm.storage import stored

# Members of a node that meet each other in one block, and how often blocks are dealt at most.
BLOCK_ROWS = 16
BLOCK_ROUNDS = 3


def similar_components(
    members: DataFrame,
    words: int,
    differing_bits: Callable[[str, str], F.Column],
    max_bits: int,
    confirm: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """(id, component) for every id that a confirmed link joins to another.

    ``members`` (node, id, bits) says which rows share a node of the candidate
    search; ``bits`` is a sketch, an array of ``words`` 64-bit numbers. ``differing_bits``
    counts how much two sketches differ, and pairs above ``max_bits`` are too
    far apart to be linked. ``confirm`` keeps the truly similar pairs (a, b).

    Pairs of a node are not listed all at once. First every member meets the
    node's most central one, the source of the copies if it is there. Then
    members of different components meet in random blocks of the node, dealt
    anew each round; this joins what is left of a large group after a few
    links each. Last, as soon as that takes no more comparisons than new blocks,
    members still outside the central one's component meet all others. So a
    group of n similar rows costs a multiple of n comparisons, and yet every
    pair of a node is compared, ruled out by its sketch, or already joined.
    """
    centres = stored(members.groupBy("node").agg(F.count("*").alias("size"), *bit_counts(words)).where("size > 1").select("node", "size", _majority(words)), "centres")
    members = stored(members.join(centres, "node").withColumn("off_centre", differing_bits("bits", "centre")).drop("centre"), "members")
    nearest = F.min(F.struct("off_centre", "id", "bits")).alias("head")
    heads = stored(members.groupBy("node").agg(nearest), "heads")
    members = members.join(heads.select("node", F.col("head.id").alias("head")), "node")
    near = differing_bits("bits", "head_bits") <= max_bits
    tried = stored(
        members.where("id <> head")
        .join(heads.select("node", F.col("head.bits").alias("head_bits")), "node")
        .where(near)
        .select(F.greatest("id", "head").alias("a"), F.least("id", "head").alias("b"))
        .distinct(),
        "star-pairs",
    )
    joined = stored(connected_components(stored(confirm(tried), "star-links")), "star-components")

    def crossing(dealt: DataFrame, others: DataFrame, by: list[str]) -> DataFrame:
        """Pairs of different components that share ``by``, are near enough and weren't tried."""
        dealt = dealt.select(*by, F.col("id").alias("a"), F.col("bits").alias("a_bits"), F.col("component").alias("a_component"))
        pairs = dealt.join(others, by).where(F.col("component") != F.col("a_component")).where(differing_bits("bits", "a_bits") <= max_bits)
        return pairs.select(F.greatest("a", "id").alias("a"), F.least("a", "id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")

    for step in range(BLOCK_ROUNDS + 1):
        # A small node is a single block, and so done after the first step.
        unfinished = members.where(F.col("size") > BLOCK_ROWS) if step else members
        placed = stored(_placed(unfinished, joined), "placed")
        last = step == BLOCK_ROUNDS or (step > 0 and _nearly_joined(placed))
        if not last:
            block = F.pmod(F.xxhash64("id", F.lit(step)), F.ceil(F.col("size") / BLOCK_ROWS))
            blocks = placed.withColumn("block", block)
            pairs = stored(crossing(blocks, blocks, ["node", "block"]), "block-pairs")
        else:
            pairs = stored(crossing(placed.where("component <> main"), placed, ["node"]), "crossing-pairs")
        if not pairs.isEmpty():
            joined = _joined_further(joined, stored(confirm(pairs), "crossing-links"))
            tried = tried.union(pairs)
        if last:
            break
    return joined


def _joined_further(joined: DataFrame, links: DataFrame) -> DataFrame:
    """``joined`` after new ``links``; only the components that they connect are searched, each as one node."""
    if links.isEmpty():
        return joined
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    known = stored(joined.join(ends, "id", "full").select("id", F.coalesce("component", "id").alias("component")), "known-components")
    between = (
        links.join(known.select(F.col("id").alias("a"), F.col("component").alias("to_a")), "a")
        .join(known.select(F.col("id").alias("b"), F.col("component").alias("to_b")), "b")
        .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        .distinct()
    )
    merged = connected_components(stored(between, "component-links")).select(F.col("id").alias("component"), F.col("component").alias("lowest"))
    return stored(known.join(merged, "component", "left").select("id", F.coalesce("lowest", "component").alias("component")), "joined")


def _nearly_joined(placed: DataFrame) -> bool:
    """Whether comparing what is outside the central components takes no more than another step of blocks."""
    outside = F.sum(F.when(F.col("component") != F.col("main"), F.col("size")).otherwise(0))
    return placed.agg(F.coalesce(outside, F.lit(0)) <= BLOCK_ROWS * F.count("*")).first()[0]


def _placed(members: DataFrame, joined: DataFrame) -> DataFrame:
    """``members`` with their own component and that of their node's central member."""
    of_head = joined.select(F.col("id").alias("head"), F.col("component").alias("main"))
    found = members.join(joined, "id", "left").join(of_head, "head", "left")
    own, main = F.coalesce("component", "id").alias("component"), F.coalesce("main", "head").alias("main")
    return found.select("node", "size", "id", "bits", own, main)


def bit_counts(words: int) -> list[F.Column]:
    """How many sketches of a node have each bit set."""
    return [
        F.sum(F.shiftrightunsigned(F.get("bits", F.lit(w)), k).bitwiseAND(F.lit(1))).alias(f"set_{w}_{k}")
        for w in range(words)
        for k in range(64)
    ]


def _majority(words: int) -> F.Column:
    """The sketch that has each bit as most sketches of the node have it."""

    def word(w: int) -> F.Column:
        bits = [F.shiftleft((F.col(f"set_{w}_{k}") * 2 > F.col("size")).cast("bigint"), k) for k in range(64)]
        return reduce(F.Column.bitwiseOR, bits)

    return F.array(*map(word, range(words))).alias("centre")

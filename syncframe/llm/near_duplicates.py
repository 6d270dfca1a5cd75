"""Near-duplicate documents by chosen-path trees over minwise tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.shingles import mixed, shingle_hashes, shingle_sets
from syncframe.llm.similar_groups import bit_counts, similar_components
from syncframe.llm.storage import read_table, small_side, stored
from syncframe.llm.text_bytes import text_slices

MIN_PERCENT = 75

# Each tree starts from one minwise token, which a pair of similarity s shares with probability s. A large
# node is branched by two more tokens. A pair of similarity 0.75 then follows 1.5 branches together on average, so
# it stays together to any depth in two of three trees: 16 trees miss 1 pair in 40 million, or fewer if nodes are small.
TREES = 16
BRANCHES = 2
DEPTH = 8
SMALL_NODE = 40
PLACES = 128
SKETCH_WORDS = PLACES // 64  # one more number follows them in ``bits``: the size of the set

# Two branches repeat the pairs of a node whose members are more alike than this, so it is compared as it is.
ALIKE = 1 / BRANCHES

# Two texts of similarity 0.75 differ in 16 of 128 one-bit sketches on average, and in over 40 in 1 of 100 million cases.
MAX_DIFFERING_BITS = 40

# An odd factor for each place puts the shingles in an order of its own.
_FACTORS = np.random.default_rng(7).integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, tokens array<int>, bits array<bigint>"


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when they share at least 75% of the union of
    their distinct five-word shingles, tested on the full sets. Exact copies of
    a set are one class, searched once. The others are branched by minwise
    tokens, level by level, until a node is small, its members are much alike,
    or the last level is reached.

    ``component_id`` is the smallest doc_id reachable and ``kept`` marks it.
    A null, empty or blank text has no shingles and is its own component. Rows
    that repeat a doc_id each get a result. Rows without a doc_id are classed
    by their text and are kept only when nothing else is like them. Columns
    other than doc_id and text are ignored; an empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(documents.mapInArrow(_sketch, SKETCH), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep")), "classes")
    distinct = (
        filled.join(classes, ["set_a", "set_b"])
        .where("doc_id = rep")
        .dropDuplicates(["doc_id", "set_a", "set_b"])
        .select(F.col("doc_id").alias("id"), "tokens", "bits")
    )
    found = similar_components(
        _leaves(distinct), SKETCH_WORDS, _differing_bits, MAX_DIFFERING_BITS, lambda pairs: _confirmed(pairs, documents)
    )
    classed = stored(
        classes.join(found, classes["rep"] == found["id"], "left").select(
            "set_a", "set_b", F.coalesce("component", "rep").alias("component_id")
        ),
        "class-components",
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(classed, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without near copies: the row with the smallest doc_id of each component stays."""
    dropped = near_duplicates(documents).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    dropped = small_side(stored(dropped, "near-copies"))
    return documents.join(dropped, documents["doc_id"] == dropped["copy_id"], "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            ids = batch.column("doc_id").slice(row, len(texts))
            yield pa.record_batch([ids, *_sketch_columns(texts)], ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "bits"])


def _sketch_columns(texts: pa.Array) -> list[pa.Array]:
    hashes, starts = shingle_hashes(texts)
    sizes, digests = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.uint64)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        own = np.unique(hashes[a:b])
        sizes[i] = len(own)
        digests[0, i], digests[1, i] = own.sum(dtype=np.uint64), mixed(own ^ _FACTORS[0]).sum(dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    lowest = np.zeros((len(texts), PLACES), np.uint64)
    for k, factor in enumerate(_FACTORS):
        if len(filled):
            lowest[filled, k] = np.minimum.reduceat(hashes * factor, starts[:-1][filled])
    lowest = mixed(lowest)
    bits = np.packbits((lowest & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
    bits = np.column_stack([bits, sizes])
    tokens = (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)
    places = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * PLACES)
    return [
        pa.array(sizes),
        *(pa.array(d.view(np.int64)) for d in digests),
        pa.ListArray.from_arrays(places, pa.array(tokens.ravel())),
        pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * (SKETCH_WORDS + 1)), pa.array(bits.ravel())),
    ]


def _leaves(distinct: DataFrame) -> DataFrame:
    """(node, id, bits): branch every tree wherever a node has over ``SMALL_NODE`` documents that are little alike."""
    open_rows = distinct.select("id", "bits", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token"))
    open_rows = open_rows.select("id", "bits", F.xxhash64("tree", "token").alias("node"))
    done = None
    for level in range(1, DEPTH + 1):
        sizes = stored(open_rows.groupBy("node").count().where("count > 1"), "node-sizes")
        sized = open_rows.join(sizes, "node")
        leaves = sized if level == DEPTH else sized.where(F.col("count") <= SMALL_NODE)
        leaves = leaves.select("node", "id", "bits")
        done = leaves if done is None else done.union(leaves)
        if level == DEPTH or sizes.where(F.col("count") > SMALL_NODE).isEmpty():
            return done
        large = stored(sized.where(F.col("count") > SMALL_NODE).select("node", "id", "bits"), "large-nodes")
        likeness = large.groupBy("node").agg(F.count("*").alias("size"), *bit_counts(SKETCH_WORDS)).select("node", _likeness().alias("likeness"))
        large = large.join(small_side(stored(likeness, "node-likeness")), "node")
        done = done.union(large.where(F.col("likeness") >= ALIKE).select("node", "id", "bits"))
        branches = F.explode(F.array(*map(_branch, range(BRANCHES)))).alias("node")
        unlike = large.where(F.col("likeness") < ALIKE).join(distinct, ["id", "bits"])
        open_rows = stored(unlike.select("id", "bits", branches), "open-nodes")
    return done


def _branch(number: int) -> F.Column:
    """The node that a document goes on to; which of its tokens decides is drawn for each node and branch."""
    place = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(PLACES)).cast("int")
    return F.xxhash64("node", F.lit(number), F.get("tokens", place))


def _likeness() -> F.Column:
    """The average similarity of a node's pairs, from how evenly each bit of their sketches is set."""
    counts = [F.col(f"set_{w}_{k}") for w in range(SKETCH_WORDS) for k in range(64)]
    return sum((2 * count / F.col("size") - 1) ** 2 for count in counts) / PLACES


def _differing_bits(one: str, other: str) -> F.Column:
    """In how many places two sketches differ: in all of them if the sets are too unequal in size to be similar."""
    sizes = [F.get(sketch, F.lit(SKETCH_WORDS)) for sketch in (one, other)]
    unequal = 100 * F.least(*sizes) < MIN_PERCENT * F.greatest(*sizes)
    differing = sum(F.bit_count(F.get(one, F.lit(w)).bitwiseXOR(F.get(other, F.lit(w)))) for w in range(SKETCH_WORDS))
    return F.when(unequal, F.lit(PLACES)).otherwise(differing)


def _confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets. Each text is cut into shingles once."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    texts = documents.join(small_side(wanted), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_shingle_sets, "doc_id bigint, shingles array<bigint>").where("size(shingles) > 0"), "shingle-sets")
    one, other = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    # 100 * shared >= MIN_PERCENT * (both sizes - shared), with the costly count on one side only.
    shared, sizes = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    similar = (100 + MIN_PERCENT) * shared.cast("bigint") >= MIN_PERCENT * sizes.cast("bigint")
    return pairs.join(one, "a").join(other, "b").where(similar).select("a", "b").distinct()


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            sets = shingle_sets(texts)
            places = np.concatenate([[0], np.cumsum([len(own) for own in sets])]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.record_batch([batch.column("doc_id").slice(row, len(texts)), shingles], ["doc_id", "shingles"])

"""Fuzzy line deduplication by MinHash, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.similar_groups import similar_components
from syncframe.llm.storage import read_table, small_side, stored

SHINGLE_CHARS = 8
STRIDE = 16
MIN_SIMILARITY = 0.8

# Eight bands of three hashes bring 99.7% of the line pairs of similarity 0.8 together, and more above it.
BANDS = 8
BAND_ROWS = 3

# Two bits of each of the 24 hashes. At similarity 0.8, 3.6 of them differ on average, and over 12 in 1 of 100,000 cases.
MAX_DIFFERING_HASHES = 12
_LOW_BITS = 0x5555555555555555

# Odd factors below 2^31: their products with 32 bits of a hash don't overflow, and the low 40 bits keep hashes apart.
_FACTORS = [int(x) * 2 + 1 for x in np.random.default_rng(11).integers(2**28, 2**30, BANDS * BAND_ROWS)]
_HASH_BITS = 2**32 - 1
_ORDER_BITS = 2**40 - 1


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with one copy of every group of similar lines, plus n_lines and n_removed.

    Lines are compared in lower case without surrounding blanks. Two lines are
    linked when their sets of eight-character shingles have a Jaccard
    similarity of at least 0.8 (a shorter line is one shingle). Of all lines
    that links connect, the first by (doc_id, line number) stays, wherever the
    others are.

    Blank lines always stay. A null text stays null, with n_lines 0. Fully
    repeated rows keep and lose the same lines. Rows without a doc_id are left
    as they are and take no part. Other columns pass through, but
    for earlier ones named n_lines or n_removed; an empty table gives no rows.
    """
    places = stored(_lines(documents).drop("line"), "line-places")
    components = stored(_line_components(documents), "line-components")
    repeated = stored(places.groupBy("line_id").count().where("count > 1").select("line_id"), "repeated-lines")
    groups = repeated.join(components, "line_id", "full").select("line_id", F.coalesce("component", "line_id").alias("group"))
    place = F.struct("doc_id", "text_hash", "line_no")
    grouped = places.join(small_side(stored(groups, "line-groups")), "line_id").select("group", place.alias("place"))
    grouped = stored(grouped, "grouped-lines")
    first = stored(grouped.groupBy("group").agg(F.min("place").alias("first")), "first-places")
    surplus = (
        grouped.join(first, "group")
        .where("place <> first")
        .groupBy(F.col("place.doc_id").alias("surplus_id"), F.col("place.text_hash").alias("surplus_hash"))
        .agg(F.collect_set("place.line_no").alias("surplus"))
    )
    kept_places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "surplus")
    kept_text = F.array_join(F.transform(kept_places, lambda i: F.get("lines", i)), "\n")
    # The row travels as one value, so that none of its columns can clash with those of the join.
    rows = documents.select(F.struct("*").alias("row"), F.split("text", "\n", -1).alias("lines"))
    own_surplus = (F.col("row.doc_id") == F.col("surplus_id")) & (F.xxhash64("row.text") == F.col("surplus_hash"))
    new = {
        "text": F.when(F.col("surplus").isNull(), F.col("row.text")).otherwise(kept_text),
        "n_lines": F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("bigint"),
        "n_removed": F.when(F.col("surplus").isNull(), 0).otherwise(F.size("surplus")).cast("bigint"),
    }
    others = [F.col("row")[name].alias(name) for name in documents.columns if name not in new]
    return rows.join(small_side(stored(surplus, "surplus-lines")), own_surplus, "left").select(
        *others, *(column.alias(name) for name, column in new.items())
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with one copy of every group of similar lines."""
    return deduplicate_lines(read_table(spark, folder, "documents"))


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no, line, line_id) of every line that is not blank."""
    return (
        documents.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
        .withColumn("line", F.lower(F.trim("line")))
        .where("line <> ''")
        .withColumn("line_id", F.unhex(F.md5("line")))
    )


def _line_components(documents: DataFrame) -> DataFrame:
    """(line_id, component) for all different lines that a link joins to another."""
    signatures = stored(_signatures(_lines(documents)), "signatures")
    nodes = signatures.select(F.explode("bands").alias("node"), F.col("line_id").alias("id"), "bits")
    shared = stored(nodes.groupBy("node").count().where("count > 1").select("node"), "shared-bands")
    members = stored(nodes.join(small_side(shared), "node", "left_semi"), "band-members")
    candidates = members.select(F.col("id").alias("line_id")).distinct()
    texts = _texts(documents, signatures.select("line_id", "in_doc").join(candidates, "line_id", "left_semi"))
    found = similar_components(members, 1, _differing_hashes, MAX_DIFFERING_HASHES, lambda pairs: _confirmed(pairs, texts))
    return found.withColumnRenamed("id", "line_id")


def _shingle(utf16: F.Column, place: F.Column) -> F.Column:
    """The hash of the shingle at ``place``; with two bytes a character, its offset in the line is fixed."""
    return F.xxhash64(F.substring(utf16, place * 2 + 1, F.lit(2 * SHINGLE_CHARS)))


def _last_place() -> F.Column:
    return F.greatest(F.lit(0), F.char_length("line") - SHINGLE_CHARS)


def _signatures(lines: DataFrame) -> DataFrame:
    """(line_id, in_doc, bands, bits) of each different line: minimum hashes under 24 orders.

    An order is the shingle's hash times a factor, without the high bits. A row holds ``STRIDE``
    neighbouring shingles, so that few rows are aggregated; the last shingle
    fills up the last row, which changes no minimum.
    """
    starts = lines.select("line_id", "doc_id", F.encode("line", "UTF-16BE").alias("utf16"), _last_place().alias("last"))
    starts = starts.select("*", F.explode(F.sequence(F.lit(0), "last", F.lit(STRIDE))).alias("start"))
    hashes = [f"hash_{k}" for k in range(STRIDE)]
    hashed = starts.select(
        "line_id", "doc_id", *(_shingle(F.col("utf16"), F.least(F.col("start") + k, "last")).bitwiseAND(F.lit(_HASH_BITS)).alias(name) for k, name in enumerate(hashes))
    )
    lowest = hashed.groupBy("line_id").agg(
        F.min("doc_id").alias("in_doc"),
        *(
            F.min(F.least(*((F.col(name) * F.lit(factor)).bitwiseAND(F.lit(_ORDER_BITS)) for name in hashes))).alias(f"low_{i}")
            for i, factor in enumerate(_FACTORS)
        ),
    )
    bands = [F.xxhash64(F.lit(b), *(f"low_{b * BAND_ROWS + r}" for r in range(BAND_ROWS))) for b in range(BANDS)]
    bits = [F.shiftleft(F.xxhash64(f"low_{i}").bitwiseAND(F.lit(3)), 2 * i) for i in range(len(_FACTORS))]
    return lowest.select("line_id", "in_doc", F.array(*bands).alias("bands"), F.array(reduce(F.Column.bitwiseOR, bits)).alias("bits"))


def _differing_hashes(one: str, other: str) -> F.Column:
    differing = F.get(one, F.lit(0)).bitwiseXOR(F.get(other, F.lit(0)))
    return F.bit_count(differing.bitwiseOR(F.shiftrightunsigned(differing, 1)).bitwiseAND(F.lit(_LOW_BITS)))


def _texts(documents: DataFrame, homes: DataFrame) -> DataFrame:
    """(line_id, line, size) of each line of ``homes``, with the number of its different shingles.

    ``homes`` names a document that holds each line, so only those are split again.
    """
    homes = stored(homes, "candidate-lines")
    holders = stored(homes.select(F.col("in_doc").alias("doc_id")).distinct(), "candidate-docs")
    lines = _lines(documents.join(small_side(holders), "doc_id", "left_semi"))
    lines = lines.join(small_side(homes.select("line_id", F.col("in_doc").alias("doc_id"))), ["line_id", "doc_id"], "left_semi")
    texts = lines.groupBy("line_id").agg(F.first("line").alias("line"))
    return stored(texts.withColumn("size", F.size(F.array_distinct(_shingles("line")))), "candidate-texts")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "compared-lines")
    texts = texts.join(small_side(wanted), "line_id", "left_semi")
    one, other = (texts.select(F.col("line_id").alias(x), F.struct("size", "line").alias(f"text_{x}")) for x in "ab")
    sizes = [F.col("text_a.size"), F.col("text_b.size")]
    compared = (
        pairs.join(one, "a")
        .join(other, "b")
        # The smaller set can't share more than all it has.
        .where(F.least(*sizes) >= MIN_SIMILARITY * F.greatest(*sizes))
        .select("a", "b", sum(sizes).alias("sizes"), F.size(F.array_intersect(_shingles("text_a.line"), _shingles("text_b.line"))).alias("shared"))
    )
    # Stored before the filter, which would otherwise build the sets once for each use of ``shared``.
    return stored(compared, "compared-pairs").where(F.col("shared") >= MIN_SIMILARITY * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _shingles(line: str) -> F.Column:
    """The shingle hashes of a line. As a lambda's variable, the line isn't copied for each shingle."""

    def hashes(text: F.Column) -> F.Column:
        last = F.greatest(F.lit(0), (F.octet_length(text) / 2).cast("int") - SHINGLE_CHARS)
        return F.transform(F.sequence(F.lit(0), last), lambda place: _shingle(text, place))

    return F.transform(F.array(F.encode(line, "UTF-16BE")), hashes)[0]

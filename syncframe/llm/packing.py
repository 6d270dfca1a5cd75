"""Packing tokenised documents into sequences by exact-complement hashing of their lengths."""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.llm.storage import read_table, small_side, stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PIECES_PER_BUCKET = 50_000

# How byte_bpe_50k splits a text before it merges bytes.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pack_documents(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per piece of a document: where it is in its document and in which sequence it lies.

    Texts are encoded with the vocabulary ``byte_bpe_50k`` in ``tokenizer_dir``
    and end with token 2. A document over 1024 tokens is cut into pieces of
    1024, of which the first may be shorter. Pieces are packed gaplessly into
    sequences of at most 1024 tokens.

    Packing is planned on the number of pieces of each length. That table has
    1024 rows whatever the input, and so the plan has a few thousand. Each
    piece then finds its sequence from its length and its rank among pieces of
    that length.

    A null text counts as empty and gives one piece of one token. Rows that
    repeat a doc_id, or lack one, are packed like any other. Other columns are
    ignored; an empty table gives no rows.
    """
    vocabulary = os.path.join(tokenizer_dir, "byte_bpe_50k")
    pieces = stored(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(lambda batches: _pieces(batches, vocabulary), PIECES),
        "pieces",
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts)

    buckets = max(1, sum(counts.values()) // PIECES_PER_BUCKET)
    order = ["doc_id", "piece", "ids_crc32", "start"]
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    ranked = bucketed.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order)) - 1)
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = stored(sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "bucket-starts")
    placed = ranked.join(small_side(before), ["length", "bucket"]).withColumn("rank", F.col("rank") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return placed.select(*columns, "rank").mapInArrow(
        lambda batches: _placed(batches, plan), f"{PIECES}, sequence_id bigint, offset bigint"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table, packed with the tokenizer that ``TOKENIZER_DIR`` names."""
    return pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): which sequences its pieces go to.

    Sequences start with the longest piece left. The gap is looked up among
    the lengths, then among sums of two and of three lengths; a combination
    that fills it exactly is used as often as its pieces last. Where none is
    left, the longest piece that fits is added and the smaller gap looked up
    in turn. All sequences of one pattern are planned at once.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    used: dict[int, int] = defaultdict(int)
    rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    sequence = 0
    while lengths:
        pattern = [lengths[-1]]
        gap = size - lengths[-1]
        while gap and lengths[0] <= gap:
            exact = _filling(gap, lengths, left, pattern)
            if exact:
                pattern += exact
                break
            at = bisect_left(lengths, gap + 1) - 1
            while at >= 0 and left[lengths[at]] <= pattern.count(lengths[at]):
                at -= 1
            if at < 0:
                break
            pattern.append(lengths[at])
            gap -= lengths[at]
        times = min(left[length] // pattern.count(length) for length in set(pattern))
        offset = 0
        for length in pattern:
            rows[length].append((used[length], sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        lengths = [length for length in lengths if left[length]]
        sequence += times
    return {length: np.array(found, np.int64) for length, found in rows.items()}


def _filling(gap: int, lengths: list[int], left: dict[int, int], pattern: list[int]) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, longest first."""

    def available(*wanted: int) -> bool:
        return all(left.get(x, 0) >= wanted.count(x) + pattern.count(x) for x in wanted)

    if available(gap):
        return [gap]
    fitting = lengths[: bisect_left(lengths, gap)]
    for one in reversed(fitting):
        if 2 * one < gap:
            break
        if available(one, gap - one):
            return [one, gap - one]
    for one in reversed(fitting):
        if 3 * one < gap:
            break
        for two in reversed(fitting[: bisect_left(fitting, min(one, gap - one - 1) + 1)]):
            three = gap - one - two
            if three > two:
                break
            if available(one, two, three):
                return [one, two, three]
    return None


class _Encoder:
    """Token ids of whole texts, as the tokenizer file ``<vocabulary>.json`` gives them.

    The same ranks and special tokens in a faster encoder do nearly all the work. It
    gives up on very long runs of white space, which the tokenizer itself then encodes.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
        special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> _Encoder:
    return _Encoder(vocabulary)


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(encoder.encode(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
            total = len(ids)
            cuts = [0, *range(total % SEQUENCE_TOKENS or SEQUENCE_TOKENS, total + 1, SEQUENCE_TOKENS)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b])))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])


def _placed(batches: Iterator[pa.RecordBatch], plan: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            own = lengths == length
            rows = plan[int(length)]
            at = np.searchsorted(rows[:, 0], ranks[own], "right") - 1
            sequences[own] = rows[at, 1] + ranks[own] - rows[at, 0]
            offsets[own] = rows[at, 2]
        names = [name for name in batch.schema.names if name != "rank"]
        columns = [batch.column(name) for name in names]
        yield pa.record_batch([*columns, pa.array(sequences), pa.array(offsets)], [*names, "sequence_id", "offset"])

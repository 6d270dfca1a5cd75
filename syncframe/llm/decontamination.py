"""Benchmark passages in training documents, found by spaced-seed hashing in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.storage import read_table, small_side, stored

# A leak repeats three quarters of an item in place, or 15 words if it has more than 20, within 63 words in a row.
# Items under WHOLE_BELOW words are repeated word for word, and those under three words can't be told from chance.
MIN_SHARE = 0.75
LONG_ENOUGH = 20
STRETCH = 63
WHOLE_BELOW = 10

# A seed is three words, the last at most REACH after the first; those between may differ. 15 equal words have
# seven separate pairs of gaps, so in 63 words the shortest pair spans at most 8: every such leak holds a seed.
REACH = 8
SEEDS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]

# Words of a document that travel together when hits are verified, besides those of the longest item.
CHUNK_WORDS = 1_024


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat a benchmark item: doc_id, item_id, first_word, equal_words, item_words.

    Words are compared in lower case, without punctuation. Spaced seeds of
    three words are hashed in both tables, enough of them that one matches
    wherever the other words of an item were replaced. A match fixes how
    the item lies on the document; all of the item's words are then compared
    in place. Of several places of an item in a document, the one with the
    most equal words is returned (the first of equals).

    A null text gives no rows, and so does an item of one or two words. Repeated
    rows give one result. Other columns are ignored.
    """
    items = stored(_hashed_words(benchmark, "item_id", "item_words").where(F.size("item_words") > 2).distinct(), "benchmark-words")
    longest = items.agg(F.coalesce(F.max(F.size("item_words")), F.lit(0))).first()[0]
    windows = _windows(items, "item_id", "item_words", F.size("item_words").alias("n_words"))
    seeds = stored(_seeds(windows, "item_id", "n_words").distinct().withColumnRenamed("place", "item_place"), "benchmark-seeds")
    vocabulary = stored(items.select(F.explode("item_words").alias("word_0")).distinct(), "benchmark-vocabulary")

    words = _hashed_words(documents, "doc_id", "doc_words")
    hits = (
        _seeds(_windows(words, "doc_id", "doc_words").join(small_side(vocabulary), "word_0", "left_semi"), "doc_id")
        .join(small_side(seeds), "seed")
        .select("doc_id", "item_id", "n_words", (F.col("place") - F.col("item_place")).alias("first_word"))
        .distinct()
    )
    size = max(CHUNK_WORDS, longest)
    hits = small_side(stored(hits.withColumn("chunk", F.floor(F.col("first_word") / size).cast("int")), "seed-hits"))
    placed = _chunks(words, size, longest).join(hits, ["doc_id", "chunk"])
    compared = placed.join(small_side(items), "item_id").where(F.size("item_words") == F.col("n_words"))

    def equal(k: F.Column) -> F.Column:
        return F.get("chunk_words", F.col("first_word") - F.col("chunk_start") + k) == F.get("item_words", k)

    equal_places = F.filter(F.sequence(F.lit(0), F.col("n_words") - 1), equal)
    needed = F.when(F.col("n_words") < WHOLE_BELOW, F.col("n_words")).otherwise(MIN_SHARE * F.least("n_words", F.lit(LONG_ENOUGH)))
    compared = compared.select("doc_id", "item_id", "first_word", "n_words", needed.alias("needed"), equal_places.alias("equal_places"))
    # In a longer item, enough of the equal words must lie within one stretch.
    near = F.exists("equal_places", lambda first: F.size(F.filter("equal_places", lambda k: (k >= first) & (k < first + STRETCH))) >= F.col("needed"))
    leaks = compared.where(F.size("equal_places") >= F.col("needed")).where((F.col("n_words") <= STRETCH) | near)
    best = F.max(F.struct(F.size("equal_places").alias("equal_words"), (-F.col("first_word")).alias("place"), "n_words")).alias("best")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best)
        .select(
            "doc_id",
            "item_id",
            (-F.col("best.place")).cast("bigint").alias("first_word"),
            F.col("best.equal_words").cast("bigint").alias("equal_words"),
            F.col("best.n_words").cast("bigint").alias("item_words"),
        )
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that repeat a benchmark item."""
    leaking = stored(benchmark_leaks(documents, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct(), "leaking-docs")
    leaking = small_side(leaking)
    return documents.join(leaking, documents["doc_id"] == leaking["leaking_id"], "left_anti")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark leaks in the whole ``documents`` table."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _hashed_words(texts: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): the hash of each word in order."""
    words = F.array_remove(F.split(F.lower("text"), r"[\s\p{Punct}]+"), "")
    return texts.where(F.col(key).isNotNull() & F.col("text").isNotNull()).select(key, F.transform(words, lambda w: F.xxhash64(w)).alias(name))


def _chunks(words: DataFrame, size: int, longest: int) -> DataFrame:
    """(doc_id, chunk, chunk_start, chunk_words): every document in parts, so that a hit never carries a whole one.

    Chunk c holds all words under any item that starts ``size`` * c words into the document, or up to ``size`` - 1 later.
    """
    parts = words.select("doc_id", "doc_words", F.explode(F.sequence(F.lit(-1), F.floor(F.size("doc_words") / size).cast("int"))).alias("chunk"))
    parts = parts.withColumn("chunk_start", F.greatest(F.lit(0), F.col("chunk") * size))
    end = (F.col("chunk") + 1) * size + longest
    return parts.select("doc_id", "chunk", "chunk_start", F.slice("doc_words", F.col("chunk_start") + 1, end - F.col("chunk_start")).alias("chunk_words"))


def _windows(hashed: DataFrame, key: str, words: str, *others: F.Column) -> DataFrame:
    """(key, others, place, word_0 to word_8) from every word on that two others follow; null after the end."""
    places = hashed.where(F.size(words) > 2).select(key, *others, words, F.explode(F.sequence(F.lit(0), F.size(words) - 3)).alias("place"))
    row = [F.get(words, F.col("place") + k).alias(f"word_{k}") for k in range(REACH + 1)]
    return places.select(*[name for name in places.columns if name != words], *row)


def _seeds(windows: DataFrame, *keys: str) -> DataFrame:
    """(keys, place, seed) of every window; a seed that would pass the end is left out.

    The words are hashes already, so a seed only rotates them by their distance and combines them.
    """

    def rotated(word: str, bits: int) -> F.Column:
        left = F.call_function("shiftleft", F.col(word), F.lit(bits))
        return left.bitwiseOR(F.shiftrightunsigned(word, 64 - bits))

    turned = windows.select(
        *keys, "place", "word_0", *(rotated(f"word_{a}", 3 * a).alias(f"second_{a}") for a in range(1, REACH)), *(rotated(f"word_{b}", 30 + 3 * b).alias(f"third_{b}") for b in range(2, REACH + 1))
    )
    seeds = [F.col("word_0").bitwiseXOR(F.col(f"second_{a}")).bitwiseXOR(F.col(f"third_{b}")) for a, b in SEEDS]
    return turned.select(*keys, "place", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")

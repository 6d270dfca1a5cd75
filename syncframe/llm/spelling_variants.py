"""Spelling variants: rare words that are one edit from a much more frequent one."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm.edit_pairs import one_edit_pairs
from syncframe.llm.storage import stored

# Shorter words have neighbours by chance, and words this rare are mostly noise.
MIN_LETTERS = 6
MIN_COUNT = 5
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 5


def word_occurrences(documents: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters, accented ones included, with A-Z in lower case. A null text has none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word")).where("word <> ''")


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """One row per different word: word, form, root, n, n_near and form_n.

    ``occurrences`` has one row per use of a ``word``; words of under six
    characters or fewer than five uses are left out. Two words are near if one
    inserted, deleted or replaced character turns one into the other. ``n`` counts
    the word's uses and ``n_near`` its near words. ``form`` is its near word
    with the most uses, the first in code-point order among equals, and ``form_n`` its uses;
    both are null if that is not five times as frequent as the word itself. ``root`` is where
    forms lead from word to word, the word itself if it has no form.

    Null words and other columns are ignored; an empty table gives no rows.
    """
    counts = occurrences.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counts.where(F.col("n") >= MIN_COUNT), "word-counts")
    pairs = stored(near_words(words.select("word")), "near-words")
    both = pairs.select("word", "near").union(pairs.select("near", "word"))
    weighed = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = weighed.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): each pair of different ``words`` that is one edit apart, once.

    One edit leaves the first or the last half of a word as it is. So words are
    dealt by length and first half, and again by length and last half, read backwards. Words of one
    group share the state that the half leads to; from there, an automaton of
    their other halves is composed with the edit and with itself. A group
    holds words of one length and those one longer, and finds the pairs whose shorter word has that length.
    """
    length = F.char_length("word")
    sizes = words.select("word", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    sizes = sizes.withColumn("half", F.floor(F.col("size") / 2).cast("int"))
    ways = [F.struct(F.lit(backwards).alias("backwards"), word.alias("word")) for backwards, word in ((False, F.col("word")), (True, F.reverse("word")))]
    sides = sizes.select("size", "half", F.explode(F.array(*ways)).alias("side"))
    dealt = sides.select(
        "size",
        "side.backwards",
        F.substring("side.word", F.lit(1), F.col("half")).alias("start"),
        F.substring("side.word", F.col("half") + 1, F.char_length("side.word")).alias("rest"),
    )
    group = ["size", "backwards", "start"]
    return dealt.repartition(*group).sortWithinPartitions(*group, "rest").mapInArrow(_paired, "word string, near string")


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each group of rows with equal size, direction and start."""
    current, rests = None, []
    for batch in batches:
        found: list[tuple[str, str]] = []
        for size, backwards, start, rest in zip(*(column.to_pylist() for column in batch.columns)):
            if (size, backwards, start) != current:
                found.extend(_group_pairs(current, rests))
                current, rests = (size, backwards, start), []
            rests.append(rest)
        yield _as_batch(found)
    yield _as_batch(list(_group_pairs(current, rests)))


def _group_pairs(group: tuple[int, bool, str] | None, rests: list[str]) -> Iterator[tuple[str, str]]:
    if len(rests) < 2:
        return
    size, backwards, start = group
    own = size - len(start)
    for one, other in one_edit_pairs([r for r in rests if len(r) == own], [r for r in rests if len(r) > own]):
        one, other = start + one, start + other
        if not backwards:
            yield one, other
        elif one[::-1][: size // 2] != other[::-1][: size // 2]:
            # Pairs that share the first half too are found there.
            yield one[::-1], other[::-1]


def _as_batch(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)], ["word", "near"])


def _roots(steps: DataFrame) -> DataFrame:
    """(word, root): where steps from word to root end. Each round doubles the steps taken; counts grow fivefold a step, so few are needed."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")

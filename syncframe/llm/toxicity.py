"""Toxicity of documents, scored window by window with a recurrent network over words and their characters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.labelled import balanced_sample, held_out
from syncframe.llm.recurrent import GRAM_BUCKETS, WORD_BUCKETS, RecurrentScorer, train
from syncframe.llm.storage import read_table, small_side, stored
from syncframe.llm.text_bytes import runs, text_slices, utf8_bytes, word_bounds

TRAINING_DOCUMENTS = 3_000
WINDOW = 24
STRIDE = 12
TOXIC_SCORE = 0.7
WINDOWS_PER_DOCUMENT = 3

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Words:
    """The words of some texts: each different word once, and the texts as windows over them."""

    words: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray
    windows: np.ndarray
    text_of_window: np.ndarray


@dataclass
class ToxicityModel:
    scorer: RecurrentScorer
    slope: float = 1.0
    middle: float = 0.0

    def raw(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text."""
        words = read_words(texts)
        gates, _ = self.scorer.word_gates(words.words, words.grams, words.gram_starts)
        highest = np.full(len(texts), -np.inf, np.float32)
        for part in range(0, len(words.windows), 4_096):
            rows = slice(part, part + 4_096)
            np.maximum.at(highest, words.text_of_window[rows], self.scorer.score(gates, words.windows[rows]))
        return highest

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; ``TOXIC_SCORE`` lies midway between the labels in training."""
        at_middle = np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.raw(texts).astype(np.float64) - self.middle) + at_middle, -30, 30)))


def read_words(texts: pa.Array) -> Words:
    """Cut texts into overlapping windows of ``WINDOW`` words. Short texts, also empty ones, fill up with an empty word."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = word_bounds(data, offsets, _IN_WORD)
    lower = np.concatenate([_LOWER[data], np.zeros(3, np.uint32)])
    codes = lower[:-3] | lower[1:-2] << np.uint32(8) | lower[2:-1] << np.uint32(16) | lower[3:] << np.uint32(24)
    counts = np.maximum(ends - starts - 3, 1)
    grams = codes[runs(starts, counts)]
    gram_starts = np.cumsum(counts) - counts
    sizes = ends - starts
    short = sizes < 4
    grams[gram_starts[short]] &= (np.uint32(1) << (8 * sizes[short]).astype(np.uint32)) - np.uint32(1)

    mixed = (grams * np.uint32(2654435761)).astype(np.uint64) * (np.uint64(2) * runs(np.zeros_like(counts), counts).astype(np.uint64) + np.uint64(1))
    hashes = np.add.reduceat(mixed, gram_starts) if len(starts) else mixed
    _, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    own_grams = np.append(grams[runs(gram_starts[where], counts[where])], np.uint32(0))
    words = np.append(hashes[where] % np.uint64(WORD_BUCKETS - 1) + np.uint64(1), np.uint64(0)).astype(np.int64)
    empty = len(where)

    per_text = np.maximum(1, -(-(np.diff(first) - WINDOW) // STRIDE) + 1)
    text_of_window = np.repeat(np.arange(len(texts)), per_text)
    place = first[text_of_window] + STRIDE * runs(np.zeros_like(per_text), per_text)
    places = place[:, None] + np.arange(WINDOW)
    inside = places < first[text_of_window + 1][:, None]
    windows = np.where(inside, np.append(inverse, empty)[np.where(inside, places, len(inverse))], empty)
    buckets = (own_grams * np.uint32(2654435761) >> np.uint32(32 - 15)).astype(np.int64) % GRAM_BUCKETS
    return Words(words, buckets, np.append(np.cumsum(counts[where]) - counts[where], len(own_grams) - 1), windows, text_of_window)


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train on whole documents whose labels don't say which windows earned them.

    First the window of a toxic document whose words are most particular to
    toxic documents stands for it; the same measure starts off the vectors of
    character sequences. Then the network itself chooses the windows of both
    kinds of documents that it scores highest, and learns again.
    """
    words = read_words(texts)
    data = (words.words, words.grams, words.gram_starts)
    window_labels = labels[words.text_of_window].astype(np.float32)
    model = ToxicityModel(RecurrentScorer())
    random = np.random.default_rng(3)
    telling = _telling_grams(words, labels)
    model.scorer.weights["grams"][:, 0] = 4 * telling
    ranks = np.maximum.reduceat(telling[words.grams], words.gram_starts)[words.windows].max(axis=1)
    for epochs in (5, 3, 3):
        noisy = ranks + random.normal(0, 1e-3, len(ranks))
        order = np.lexsort([-noisy, words.text_of_window])
        place = np.arange(len(order)) - np.searchsorted(words.text_of_window[order], words.text_of_window[order])
        leading = np.full(len(texts), -np.inf)
        np.maximum.at(leading, words.text_of_window, ranks)
        like_leading = ranks[order] >= leading[words.text_of_window[order]] - 0.3 * np.ptp(ranks)
        top = order[(place < WINDOWS_PER_DOCUMENT) & (like_leading | (window_labels[order] == 0))]
        others = np.flatnonzero(window_labels == 0)
        chosen = np.unique(np.concatenate([top, random.choice(others, min(len(others), len(top)), replace=False)]))
        positive = chosen[window_labels[chosen] == 1]
        repeats = max(1, (len(chosen) - len(positive)) // (3 * max(1, len(positive))))
        chosen = np.concatenate([chosen, *[positive] * (repeats - 1)])
        train(model.scorer, data, words.windows[chosen], window_labels[chosen], epochs)
        gates, _ = model.scorer.word_gates(*data)
        ranks = np.concatenate([model.scorer.score(gates, words.windows[i : i + 4_096]) for i in range(0, len(words.windows), 4_096)])
    highest = np.full(len(texts), -np.inf)
    np.maximum.at(highest, words.text_of_window, ranks)
    toxic, clean = np.median(highest[labels == 1]), np.quantile(highest[labels == 0], 0.99)
    model.middle, model.slope = float((toxic + clean) / 2), float(6 / max(1e-3, abs(toxic - clean)))
    return model


def _telling_grams(words: Words, labels: np.ndarray) -> np.ndarray:
    """For each character sequence, how particular it is to toxic documents, at most 1 in size."""
    per_word = np.diff(np.append(words.gram_starts, len(words.grams)))
    width = len(words.words)
    seen = np.unique(np.repeat(words.text_of_window, WINDOW) * width + words.windows.ravel())
    text, word = seen // width, seen % width
    pairs = np.unique(np.repeat(text, per_word[word]) * GRAM_BUCKETS + words.grams[runs(words.gram_starts[word], per_word[word])])
    toxic = labels[pairs // GRAM_BUCKETS] == 1
    n_toxic = np.bincount(pairs[toxic] % GRAM_BUCKETS, minlength=GRAM_BUCKETS)
    n_clean = np.bincount(pairs[~toxic] % GRAM_BUCKETS, minlength=GRAM_BUCKETS)
    rarer = np.log((n_toxic + 0.1) / (labels == 1).sum() / ((n_clean + 0.5) / (labels == 0).sum()))
    telling = rarer * np.sqrt(n_toxic)
    return (telling / max(1e-9, np.abs(telling).max())).astype(np.float32)


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from about 3,000 labelled documents that are not held out, or None without both labels."""
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = documents.select("doc_id", "text").where(F.col("text").isNotNull() & ~held_out())
    known = stored(known.join(small_side(stored(marked, "toxic-labels")), "doc_id").select("doc_id", "toxic"), "labelled-ids")
    sample = balanced_sample(known, "toxic", TRAINING_DOCUMENTS).distinct()
    rows = documents.select("doc_id", "text").join(small_side(stored(sample, "training-ids")), "doc_id").where("text is not null").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    found = np.array([r["toxic"] for r in rows])
    if len(set(found)) < 2:
        return None
    return fit(pa.array([r["text"] for r in rows], pa.large_string()), found)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    Each window of 24 words, every 12 words, is scored; a document has the
    score of its worst window and is predicted toxic from 0.7 on. Null and
    empty texts are scored as one empty window. Repeated rows, and rows without
    a doc_id, each get a result. Without a model every score is 0. Other
    columns are ignored.
    """
    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), "text")
    scored = columns.mapInArrow(lambda batches: _scored(batches, model), "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those predicted toxic."""
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    toxic = stored(scored.where("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct(), "toxic-docs")
    toxic = small_side(toxic)
    return documents.join(toxic, documents["doc_id"] == toxic["toxic_id"], "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text in the whole ``documents`` table, learned from ``labels``."""
    documents = read_table(spark, folder, "documents")
    return score_toxicity(documents, train_toxicity(documents, read_table(spark, folder, "labels")))


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            scores = model.scores(texts) if model else np.zeros(len(texts))
            part = batch.slice(row, len(texts))
            yield pa.record_batch([part.column("doc_id"), part.column("held_out"), pa.array(scores)], ["doc_id", "held_out", "score"])

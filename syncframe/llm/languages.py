"""Language of documents: first the family, then support vector machines between its languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.labelled import balanced_sample, held_out
from syncframe.llm.storage import read_table
from syncframe.llm.text_bytes import text_slices, utf8_bytes

# Families of the languages in wide use on the web, by ISO 639-1 code. Other languages are families of their own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

TRAINING_DOCUMENTS = 3_000
FEATURES = 2_048
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(65), *range(91, 97), *range(123, 128)]] = 32
_LETTER = _LOWER != 32


@dataclass
class LanguageModel:
    """One linear machine per family against the rest, and one per pair of languages within a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, features: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row and a score from 0 to 1, the confidence of the closest decision on its way."""
        margins = features @ self.family_weights.T
        chosen = margins.argmax(axis=1)
        rest = np.where(np.arange(len(self.families)) == chosen[:, None], -np.inf, margins).max(axis=1)
        closest = np.where(np.isfinite(rest), margins.max(axis=1) - rest, np.inf)
        languages = np.empty(len(features), object)
        for f, members in enumerate(self.families):
            own = np.flatnonzero(chosen == f)
            votes = np.zeros((len(own), len(members)))
            for (a, b), weights in self.pair_weights.items():
                if a in members:
                    margin = features[own] @ weights
                    votes[:, members.index(a)] += np.tanh(margin) + (margin > 0)
                    votes[:, members.index(b)] += np.tanh(-margin) + (margin <= 0)
            order = np.sort(votes, axis=1)
            if len(members) > 1:
                closest[own] = np.minimum(closest[own], order[:, -1] - order[:, -2])
            languages[own] = np.array(members, object)[votes.argmax(axis=1)] if len(own) else None
        return list(languages), 1 / (1 + np.exp(-2 * np.minimum(closest, 20)))


def detect_languages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score.

    The model learns from about 3,000 documents with a language that are not
    held out, spread over the languages. Every whole text is then scored by its
    character sequences alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is nothing to learn from. Repeated rows, and rows
    without a doc_id, each get a result. Other columns are ignored.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    sample = balanced_sample(known.where(~held_out()), "lang", TRAINING_DOCUMENTS)
    rows = sample.select("lang", "text").mapInArrow(_labelled_features, "lang string, features binary").collect()
    features = np.array([np.frombuffer(r["features"], np.float32) for r in rows]).reshape(-1, FEATURES)
    model = fit([r["lang"] for r in rows], features) if rows else None
    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), "text")
    return columns.mapInArrow(
        lambda batches: _predicted(batches, model), "doc_id bigint, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text in the whole ``documents`` table."""
    return detect_languages(read_table(spark, folder, "documents"))


def fit(languages: list[str], features: np.ndarray) -> LanguageModel:
    """Train all machines on the given rows."""
    labels, features = np.array(languages), features.astype(np.float64)
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    members: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        members.setdefault(family_of.get(language, language), []).append(language)
    families = list(members.values())
    family_weights = np.array([_machine(features, np.isin(labels, own)) for own in families])
    pairs = {}
    for own in families:
        for a, b in combinations(own, 2):
            rows = np.isin(labels, [a, b])
            pairs[a, b] = _machine(features[rows], labels[rows] == a)
    return LanguageModel(families, family_weights, pairs)


def _machine(features: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    signs = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    weights = ahead = np.zeros(features.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (features @ ahead))
        gradient = penalty * ahead - 2 * features.T @ (share * signs * slack)
        previous, weights = weights, ahead - 0.4 * gradient
        ahead = weights + step / (step + 3) * (weights - previous)
    return weights


def text_features(texts: pa.Array) -> np.ndarray:
    """Hashed counts of the sequences of one to three bytes of each text's letters, as unit vectors of their roots."""
    data, offsets = utf8_bytes(texts)
    one = _LOWER[data]
    padded = np.concatenate([one, np.full(2, 32, np.uint32)])
    two = one << np.uint32(8) | padded[1:-1]
    three = two << np.uint32(8) | padded[2:]
    row = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(offsets))
    counts = np.zeros(len(texts) * FEATURES)
    for size, codes in enumerate((one, two, three)):
        places = (codes + np.uint32(size + 1)) * np.uint32(2654435761) >> np.uint32(32 - 11)
        counts += np.bincount(row + places, minlength=len(counts))
    roots = np.sqrt(counts.reshape(-1, FEATURES))
    return (roots / np.maximum(1e-9, np.linalg.norm(roots, axis=1, keepdims=True))).astype(np.float32)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            features = [vector.tobytes() for vector in text_features(texts)]
            yield pa.record_batch([batch.column("lang").slice(row, len(texts)), pa.array(features, pa.binary())], ["lang", "features"])


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            languages, scores = model.predict(text_features(texts)) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
            for i in np.flatnonzero(~_has_letter(texts)):
                languages[i], scores[i] = UNDETERMINED, 0.0
            part = batch.slice(row, len(texts))
            columns = [part.column("doc_id"), part.column("held_out"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(columns, ["doc_id", "held_out", "lang_pred", "score"])


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return found

"""Secrets in documents: fixed patterns, and spans tagged by a linear-chain conditional random field."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.labelled import sampled
from syncframe.llm.linear_chain import LinearChain
from syncframe.llm.spans import Span, digest, outside, written
from syncframe.llm.storage import read_table
from syncframe.llm.text_bytes import text_slices, utf8_bytes, word_bounds

KINDS = ("assign", "access", "hex", "tagged")
TRAINING_DOCUMENTS = 300
TRAINING_LINES = 600

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_KEYWORD = re.compile(rb"passw|secret|token|api.?key|private.?key|credential|bearer|authori")

_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER_BYTES = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    Assignments to a secret's name, access key ids and long hexadecimal numbers
    are found by pattern. A conditional random field then tags the words of the
    whole text as begin, inside or outside of a secret, by their shape, their
    neighbours and the kind of file. It adds what no pattern covers, as kind
    ``tagged``. It is trained on lines from about 300 documents with invented
    secrets put in.

    ``spans`` lists all of them as kind:start:end in characters; the digest
    covers those found by pattern. Null counts as empty. Repeated rows, and
    rows without a doc_id, each get a result. Other columns are ignored.
    """
    model = train(_sample_lines(documents))
    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(lambda batches: _found(batches, model), SCHEMA)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of the whole ``documents`` table."""
    return find_secrets(read_table(spark, folder, "documents"))


def pattern_spans(text: str) -> list[Span]:
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def token_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features, starts and ends in bytes of all words, and each text's first word."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = word_bounds(data, offsets, _IN_WORD)
    if not len(starts):
        return np.zeros((0, 20)), starts, ends, first

    def count(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int32)])
        return sums[ends] - sums[starts]

    size = ends - starts
    digits, upper, lower = (count((data >= a) & (data <= b)) for a, b in ((48, 57), (65, 90), (97, 122)))
    hexadecimal = count((data >= 97) & (data <= 102)) + digits
    symbols = count(np.isin(data, list(b"+/_=-")))
    wide = count(data > 127)
    last = np.isin(data[ends - 1], list(b":="))
    links = count((data == 64) | ((data == 58) & (np.append(data[1:], 0) == 47)))
    keyword = np.zeros(len(starts), bool)
    for match in _KEYWORD.finditer(data.tobytes().translate(_LOWER_BYTES)):
        keyword[np.searchsorted(starts, match.start(), "right") - 1] = True

    text_of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    texts_with_keyword = np.zeros(len(texts), bool)
    texts_with_keyword[text_of_word[keyword]] = True
    unusual = np.bincount(text_of_word, digits + symbols, len(texts)) > 0.1 * np.bincount(text_of_word, size, len(texts))

    def neighbour(marked: np.ndarray, distance: int) -> np.ndarray:
        moved = np.roll(marked, distance)
        return moved & (np.roll(text_of_word, distance) == text_of_word)

    letters = upper + lower
    features = [
        np.ones(len(starts), bool),
        (size >= 8) & (size < 16),
        (size >= 16) & (size < 32),
        size >= 32,
        (digits >= 2) & (letters >= 2),
        digits >= 0.2 * size,
        (upper >= 2) & (lower >= 2),
        (hexadecimal == size) & (size >= 8) & (digits < size),
        symbols > 0,
        last,
        keyword,
        letters + 1 >= size,
        neighbour(last, 1),
        neighbour(keyword, 1),
        neighbour(keyword, 2),
        neighbour(keyword, -1),
        unusual[text_of_word],
        texts_with_keyword[text_of_word],
        links > 0,
        wide > 0,
    ]
    return np.stack(features, axis=1).astype(np.float64), starts, ends, first


def train(lines: list[str]) -> LinearChain:
    """Fit the field to ``lines`` with invented secrets and harmless look-alikes put in at known words."""
    draw = random.Random(5)
    mixed = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"

    def code(alphabet: str, low: int, high: int) -> str:
        return "".join(draw.choices(alphabet, k=draw.randint(low, high)))

    texts, marks = [], []
    # Lines with digits may hold secrets that nothing marks.
    lines = [line for line in lines if not re.search("[0-9]", line)] or ["a line of plain words"]
    for i in range(TRAINING_LINES):
        line = lines[i % len(lines)]
        words = line.split()[:20] or ["word"]
        at = draw.randint(0, len(words))
        name = draw.choice(["password", "secret", "token", "api key", "api_key", "private key", "credentials", "bearer"])
        secret = draw.choice([code(mixed, 12, 40), code(mixed + "+/_-", 16, 44), code("0123456789abcdef", 16, 64)])
        put, begin, inside = draw.choice(
            [
                (f"{name} is {secret}", 1, 0),
                (f"{name}: {secret}", 1, 0),
                (f"{name} = {secret} {code(mixed, 12, 30)}", 2, 1),
                (f"authorization: bearer {secret}", 1, 0),
                (code("0123456789", 3, 16), 0, 0),
                (f"https://example.com/{code(mixed, 6, 30)}", 0, 0),
                (f"{code(mixed[24:49], 3, 9)}@example.com", 0, 0),
                (code(mixed[24:49], 8, 24), 0, 0),
                (f"the {name} of the place", 0, 0),
            ]
        )
        put_words = put.split()
        tags = [0] * len(put_words)
        if begin:
            tags[-begin:] = [1, 2][:begin]
        texts.append(" ".join(words[:at] + put_words + words[at:]))
        marks.append([0] * at + tags + [0] * (len(words) - at))
    features, _, _, first = token_features(pa.array(texts))
    lengths = np.diff(first)
    padded = np.zeros((len(texts), lengths.max(), features.shape[1]))
    tags = np.zeros(padded.shape[:2], int)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        padded[i, : b - a], tags[i, : b - a] = features[a:b], marks[i][: b - a]
    model = LinearChain(features.shape[1])
    model.fit(padded, tags, lengths)
    return model


def _sample_lines(documents: DataFrame) -> list[str]:
    texts = documents.where("text is not null").select("doc_id", "text")
    chosen = texts.where(sampled(TRAINING_DOCUMENTS / max(1, texts.count())))
    lines = chosen.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''").select(F.substring("line", 1, 400).alias("line"))
    return sorted(r["line"] for r in lines.orderBy(F.xxhash64("line")).limit(TRAINING_LINES).collect())


def _found(batches: Iterator[pa.RecordBatch], model: LinearChain) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            tagged = _tagged(texts, model)
            columns: list[list] = [[] for _ in names[1:]]
            for i, text in enumerate(texts.to_pylist()):
                base = pattern_spans(text or "")
                added = outside(tagged.get(i, []), base)
                counts = [sum(span[0] == kind for span in base) for kind in KINDS[:3]]
                for column, value in zip(columns, [*counts, digest(base, KINDS), written(base + added, KINDS)]):
                    column.append(value)
            yield pa.record_batch([batch.column("doc_id").slice(row, len(texts)), *map(pa.array, columns)], names)


def _tagged(texts: pa.Array, model: LinearChain) -> dict[int, list[Span]]:
    """The tagged spans of each text that has any, without quotes and marks around them."""
    features, starts, ends, first = token_features(texts)
    at_start = np.zeros(len(starts), bool)
    at_start[first[:-1][np.diff(first) > 0]] = True
    tags = model.decode(features, at_start)
    found: dict[int, list[Span]] = {}
    if not tags.any():
        return found
    data, offsets = utf8_bytes(texts)
    for begin in np.flatnonzero(tags == 1):
        end = begin + 1
        while end < len(tags) and tags[end] == 2:
            end += 1
        text = int(np.searchsorted(first, begin, "right")) - 1
        raw = data[starts[begin] : ends[end - 1]].tobytes()
        left = len(raw) - len(raw.lstrip(b"\"'([{<"))
        raw = raw.strip(b"\"'([{<>}]).,;:!?")
        before = data[offsets[text] : starts[begin] + left]
        place = int(((before & 0xC0) != 0x80).sum())
        if raw:
            found.setdefault(text, []).append(("tagged", place, place + len(raw.decode("utf-8", "replace"))))
    return found

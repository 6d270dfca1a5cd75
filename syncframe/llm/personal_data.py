"""Personal data in documents: fixed patterns, and spans chosen by a semi-Markov conditional random field."""

from __future__ import annotations

import random
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.semi_markov import MAX_TOKENS, SemiMarkov
from syncframe.llm.spans import Span, digest, outside, written
from syncframe.llm.storage import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("field_email", "field_ip", "field_card", "field_phone")
KINDS = PATTERN_KINDS + FIELD_KINDS
TRAINING_LINES = 1_200

# Possessive runs that start where the run of characters does, so that a long run is read once.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_AFRESH = re.compile(rf"(?<!{_LOCAL}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Every entity sought holds a digit or an at sign, so it lies within ``MAX_TOKENS`` - 1 words of one.
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ADDRESS = re.compile(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]+")
_NUMBER = re.compile(r"[+(0][0-9 ()/.-]+[0-9][.,;:]?")
_CONTEXT = re.compile(r"phone|call|tel|mobile|fax|mail|card|visa|address|ip\b|server|host|contact", re.I)
SCHEMA = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    E-mail addresses, IP addresses, card numbers that pass Luhn's test and
    international phone numbers are found by pattern. A semi-Markov conditional
    random field then looks at all words near digits and at signs. It scores
    whole candidate spans of up to six words by what they hold together, and
    chooses boundaries and types jointly. It adds what no pattern covers, such
    as numbers in national form, under kinds that start with ``field_``. It is
    trained on invented lines.

    ``spans`` lists all of them as kind:start:end in characters; the digest
    covers those found by pattern. Null counts as empty. Repeated rows, and
    rows without a doc_id, each get a result. Other columns are ignored.
    """
    model = train()
    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(lambda batches: _found(batches, model), SCHEMA)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the whole ``documents`` table."""
    return find_personal_data(read_table(spark, folder, "documents"))


def pattern_spans(text: str) -> list[Span]:
    if not _TELLING.search(text):
        return []
    found: list[Span] = []
    at = 0
    while "@" in text:
        match = (_EMAIL.match(text, at) if at else None) or _EMAIL_AFRESH.search(text, at)
        if not match:
            break
        found.append(("email", *match.span()))
        at = match.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_octet(part) for part in m.groups())]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]


def _is_octet(text: str) -> bool:
    text = text.lstrip("0") or "0"
    return len(text) < 4 and int(text) <= 255


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c not in " -"]
    if not 14 <= len(digits) <= 19:
        return False
    return (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def span_features(text: str, announced: bool) -> list[float]:
    """What a candidate span holds as a whole, and whether the words before it announce personal data."""
    digits = sum(map(str.isdigit, text))
    letters = sum(map(str.isalpha, text))
    parts = re.split(r"[.\s]+", text.strip(".,;:"))
    return [
        1.0,
        digits == 0,
        1 <= digits <= 6,
        7 <= digits <= 9,
        10 <= digits <= 13,
        14 <= digits <= 19,
        digits > 19,
        letters == 0,
        letters > digits,
        "@" in text,
        "@" in text and "." in text.rpartition("@")[2].strip(".,;:"),
        text[:1] in "+(0" and digits > 6,
        len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 for p in parts),
        14 <= digits <= 19 and _is_card(re.sub(r"[^0-9]", "", text)),
        " " in text,
        text[:1] in ".,;:" or text[-1:] in "-+(",
        announced,
        announced and 7 <= digits <= 13,
        "/" in text or "=" in text or "%" in text,
        bool(_ADDRESS.fullmatch(text)),
        bool(_NUMBER.fullmatch(text)) and 9 <= digits <= 13,
        False,
    ]


# Spans without a digit or an at sign all look like this.
_PLAIN = [1.0] + [0.0] * (len(span_features("", False)) - 2) + [1.0]


def _candidates(text: str, words: list[tuple[int, int]]) -> list[np.ndarray]:
    """The features of the spans that end with each word, shortest first."""
    announced = [bool(_CONTEXT.search(text, max(0, start - 20), start)) for start, _ in words]
    telling = [bool(_TELLING.search(text, *word)) for word in words]
    found = []
    for last, (_, end) in enumerate(words):
        spans, holds = [], False
        for first in range(last, max(-1, last - MAX_TOKENS), -1):
            holds = holds or telling[first]
            spans.append(span_features(text[words[first][0] : end], announced[first]) if holds else _PLAIN)
        found.append(np.array(spans, float))
    return found


def train() -> SemiMarkov:
    """Fit the field to invented lines in which each kind of entity takes several forms."""
    draw = random.Random(6)

    def digits(n: int) -> str:
        return "".join(draw.choices("0123456789", k=n))

    def name() -> str:
        return "".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(3, 9)))

    def card() -> str:
        body = digits(15)
        return next(body + d for d in "0123456789" if _is_card(body + d))

    forms = {
        0: [
            name,
            lambda: f"{name()} {name()}",
            lambda: f"{name()} {name()} {name()}",
            lambda: digits(draw.randint(1, 9)),
            lambda: f"{digits(1)}.{digits(2)}",
            lambda: f"{digits(2)}/{digits(2)}/{digits(4)}",
            lambda: f"{digits(2)} / {digits(3)}",
            lambda: f"{name()}{digits(2)}",
            lambda: f"@{name()}",
            lambda: f"{digits(2)} @ {name()}",
            lambda: digits(24),
        ],
        1: [lambda: f"{name()}@{name()}.org", lambda: f"{name()} @ {name()}.com"],
        2: [lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4))],
        3: [card, lambda: " ".join(re.findall("....", card())), lambda: ".".join(re.findall("....", card()))],
        4: [
            lambda: f"+{digits(2)} {digits(3)} {digits(7)}",
            lambda: f"0{digits(2)} {digits(4)} {digits(4)}",
            lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"0{digits(3)}-{digits(7)}",
            lambda: f"0{digits(2)} / {digits(7)}",
        ],
    }
    announced = {0: ["in", "the year", "about"], 1: ["mail", "contact"], 2: ["server", "host"], 3: ["card", "visa"], 4: ["call", "phone", "tel"]}
    model = SemiMarkov(len(_PLAIN), len(forms))
    sequences, entities = [], []
    for _ in range(TRAINING_LINES):
        parts, marks, tokens = [], [], 0
        for kind in draw.choices(list(forms), weights=[4, 1, 1, 1, 1], k=draw.randint(1, 4)):
            before, part = draw.choice(announced[kind] + [name()]), draw.choice(forms[kind])()
            start, size = tokens + len(before.split()), len(part.split())
            if kind:
                marks.append((start, start + size, kind))
            parts += [before, part]
            tokens = start + size
        text = " ".join(parts)
        sequences.append(_candidates(text, [m.span() for m in _WORD.finditer(text)]))
        entities.append(marks)
    model.fit(sequences, entities)
    return model


def _islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Groups of neighbouring words that hold every span an entity could take."""
    words, after = [], 0
    recent: deque[tuple[int, int]] = deque(maxlen=MAX_TOKENS - 1)
    for match in _WORD.finditer(text):
        word = match.span()
        if _TELLING.search(text, *word):
            words += [*recent, word]
            recent.clear()
            after = MAX_TOKENS - 1
        elif after:
            words.append(word)
            after -= 1
        else:
            if words and len(recent) == recent.maxlen:
                yield words
                words = []
            recent.append(word)
    if words:
        yield words


def field_spans(text: str, model: SemiMarkov) -> list[Span]:
    """The entities that the field finds near digits and at signs."""
    if not _TELLING.search(text):
        return []
    found = []
    for words in _islands(text):
        for first, end, kind in model.decode(_candidates(text, words)):
            start, stop = words[first][0], words[end - 1][1]
            while stop > start and text[stop - 1] in ".,;:!?)\"'":
                stop -= 1
            found.append((FIELD_KINDS[kind - 1], start, stop))
    return found


def _found(batches: Iterator[pa.RecordBatch], model: SemiMarkov) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    for batch in batches:
        columns: list[list] = [[] for _ in names[1:]]
        for value in batch.column("text"):
            text = value.as_py() or ""
            base = pattern_spans(text)
            added = outside(field_spans(text, model), base)
            counts = [sum(span[0] == kind for span in base) for kind in PATTERN_KINDS]
            for column, result in zip(columns, [*counts, digest(base, KINDS), written(base + added, KINDS)]):
                column.append(result)
        types = [pa.int64()] * 4 + [pa.string()] * 2
        yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, types)], names)

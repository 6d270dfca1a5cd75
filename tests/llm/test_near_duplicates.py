"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from syncframe.llm import shingles
from syncframe.llm.near_duplicates import near_duplicates


def shingle_set(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: list[str]) -> list[int]:
    """The smallest row that links reach, for every row."""
    sets, lowest = [shingle_set(text) for text in texts], list(range(len(texts)))
    links = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def test_components_equal_those_of_all_pairs(spark):
    draw = random.Random(31)
    texts = ["", "one", "One", "two words", " "]
    for _ in range(60):
        source = [f"w{draw.randrange(5_000)}" for _ in range(draw.choice([4, 9, 40, 200]))]
        for _ in range(draw.randint(1, 9)):
            copy = [word if draw.random() > 0.02 else f"x{draw.randrange(5_000)}" for word in source]
            texts.append(" ".join(copy[: draw.randint(len(copy) * 3 // 4, len(copy))]))
            source = draw.choice([source, copy])
    draw.shuffle(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row["doc_id"]: row for row in near_duplicates(rows).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == brute_force(texts)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(shingle_set(text)) for text in texts]


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    texts = pa.array([" ".join(f"w{i % 977}" for i in range(5_000)), None, "x" * 3_000, "a few more words"])
    whole = shingles.shingle_hashes(texts)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 100)
    assert all(np.array_equal(one, other) for one, other in zip(whole, shingles.shingle_hashes(texts)))

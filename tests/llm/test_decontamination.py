"""Benchmark leaks against a comparison of every item at every place of every document."""

from __future__ import annotations

import random

from syncframe.llm.decontamination import benchmark_leaks, without_leaks

ITEMS = "item_id long, text string, doc_id int, seed int"
DOCUMENTS = "doc_id long, text string, item_id int, place int, n_words int"


def expected(documents: list, items: list) -> set:
    found = set()
    for doc_id, doc in documents:
        for item_id, item in items:
            best = None
            for first in range(-len(item), len(doc)):
                equal = [0 <= first + k < len(doc) and doc[first + k] == word for k, word in enumerate(item)]
                span = 63
                most = max((sum(equal[i : i + span]) for i in range(max(1, len(item) - span + 1))), default=0)
                if len(item) >= 3 and most >= (1.0 if len(item) < 10 else 0.75) * min(len(item), 20):
                    best = max(best or (-1, 0), (sum(equal), -first))
            if best:
                found.add((doc_id, item_id, -best[1], best[0], len(item)))
    return found


def test_leaks_equal_a_full_comparison(spark):
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, draw.choices(vocabulary, k=n)) for i, n in enumerate([0, 1, 2, 3, 4, 6, 9, 10, 11, 13, 16, 20, 21, 30, 45, 80] * 2)]
    documents = []
    for doc_id in range(300):
        item = draw.choice(items)[1]
        at = draw.randint(0, max(0, len(item) - 12)) if draw.random() < 0.3 else 0
        copied = [draw.choice(vocabulary) if draw.random() < draw.choice([0, 0.1, 0.2, 0.25]) else word for word in item[at:]]
        documents.append((doc_id, [*draw.choices(vocabulary, k=draw.randint(0, 30)), *copied, *draw.choices(vocabulary, k=draw.randint(0, 30))]))
    texts = spark.createDataFrame([(i, " ".join(t).upper() + ".", 1, 2, 3) for i, t in [*documents, documents[0]]] + [(900, None, 1, 2, 3)], DOCUMENTS)
    benchmark = spark.createDataFrame([(i, " ".join(t), 1, 2) for i, t in [*items, items[9]]] + [(900, None, 1, 2)], ITEMS)
    leaks = expected(documents, items)
    assert len(leaks) > 100
    assert {tuple(r) for r in benchmark_leaks(texts, benchmark).collect()} == leaks
    assert without_leaks(texts, benchmark).count() == 302 - len({leak[0] for leak in leaks}) - (0 in {leak[0] for leak in leaks})


def test_a_very_long_text_and_empty_tables(spark):
    item = [f"w{i}" for i in range(12)]
    long = " ".join(["filler words of a text"] * 100_000 + item)
    texts, benchmark = spark.createDataFrame([(1, long, 1, 2, 3)], DOCUMENTS), spark.createDataFrame([(1, " ".join(item), 1, 2)], ITEMS)
    assert [tuple(r) for r in benchmark_leaks(texts, benchmark).collect()] == [(1, 1, 500_000, 12, 12)]
    assert benchmark_leaks(texts.limit(0), benchmark).count() == benchmark_leaks(texts, benchmark.limit(0)).count() == 0

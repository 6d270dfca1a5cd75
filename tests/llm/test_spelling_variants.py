"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from syncframe.llm.edit_pairs import one_edit_pairs
from syncframe.llm.spelling_variants import near_words, spelling_variants, word_occurrences


def near(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(x != y for x, y in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(uses: list[str]) -> dict:
    counts = {word: n for word, n in Counter(uses).items() if len(word) >= 6 and n >= 5}
    partners: dict = {word: [] for word in counts}
    for one, other in combinations(counts, 2):
        if near(one, other):
            partners[one].append(other)
            partners[other].append(one)
    forms = {}
    for word, others in partners.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= 5 * counts[word] else None

    def root(word: str) -> str:
        return word if forms[word] is None else root(forms[word])

    return {w: (forms[w], root(w), n, len(partners[w]), counts.get(forms[w])) for w, n in counts.items()}


def test_pairs_of_an_automaton_are_listed_once():
    draw = random.Random(5)
    for _ in range(200):
        size = draw.randint(0, 5)
        words = sorted({"".join(draw.choices("abé", k=size)) for _ in range(draw.randint(0, 12))})
        longer = sorted({"".join(draw.choices("abé", k=size + 1)) for _ in range(draw.randint(0, 12))})
        found = sorted(tuple(sorted(pair)) for pair in one_edit_pairs(words, longer))
        pairs = [*combinations(words, 2), *((a, b) for a in longer for b in words)]
        assert found == sorted(tuple(sorted(pair)) for pair in pairs if near(*pair))


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters):
    draw = random.Random(6)
    known = ["".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(250)]
    uses = [word for word in known for _ in range(draw.choice([1, 5, 6, 30, 160, 900]))]
    rows = spark.createDataFrame([(word, 1, "x") for word in [*uses, None]], "word string, n int, near string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(rows).collect()}
    assert found == expected(uses)


def test_very_long_words(spark):
    long = "".join(random.Random(7).choices("abcdefgh", k=30_000))
    words = [long, long[:9_000] + long[9_001:], "x" + long[1:], long + "x", long[:-2]]
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(sorted(r, key=words.index) for r in found) == sorted([words[0], words[i]] for i in (1, 2, 3))


def test_words_of_a_text(spark):
    texts = [(1, "ÀB'Cd é÷x1 naïve_Über"), (2, None), (3, ""), (4, "12 34")]
    found = word_occurrences(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert [tuple(r) for r in found] == [(1, "Àb"), (1, "cd"), (1, "é÷x"), (1, "naïve"), (1, "Über")]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0

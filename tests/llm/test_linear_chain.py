"""The tag search that skips sure tokens against a plain Viterbi search."""

from __future__ import annotations

import numpy as np
import pytest

from syncframe.llm.linear_chain import LinearChain


def best_score(scores: np.ndarray, steps: np.ndarray) -> float:
    """The score of the best tags, by a plain search over all tokens."""
    best = scores[0] + [0, 0, -1e4]
    for row in scores[1:]:
        best = (best[:, None] + steps).max(axis=0) + row
    return best.max()


@pytest.mark.parametrize("seed", range(20))
def test_skipping_loses_nothing(seed):
    draw = np.random.default_rng(seed)
    model = LinearChain(4)
    model.weights = draw.normal(size=(4, 3)) * 3 + [[2, 0, 0]] * 4
    model.steps = draw.normal(size=(3, 3))
    lengths = draw.integers(1, 12, 300)
    features = np.abs(draw.normal(size=(lengths.sum(), 4)))
    starts = np.cumsum(lengths) - lengths
    first = np.zeros(len(features), bool)
    first[starts] = True
    tags, scores, steps = model.decode(features, first), features @ model.weights, model._allowed()
    for start, length in zip(starts, lengths):
        own, part = tags[start : start + length], scores[start : start + length]
        reached = part[np.arange(length), own].sum() + steps[own[:-1], own[1:]].sum() + (-1e4 if own[0] == 2 else 0)
        assert reached == pytest.approx(best_score(part, steps))

"""A semi-Markov conditional random field: it scores whole spans of tokens and chooses boundaries and types together."""

from __future__ import annotations

import numpy as np

MAX_TOKENS = 6


class SemiMarkov:
    """Types are numbered from 0, which is a single token outside any entity. Entities have up to ``MAX_TOKENS`` tokens."""

    def __init__(self, features: int, types: int):
        self.weights = np.zeros((features, types))
        self.steps = np.zeros((types, types))

    def _scores(self, spans: list[np.ndarray]) -> list[np.ndarray]:
        """``spans[t]`` has the features of the spans that end with token t, shortest first."""
        scores = [own @ self.weights for own in spans]
        for own in scores:
            own[1:, 0] = -1e4
        return scores

    def decode(self, spans: list[np.ndarray]) -> list[tuple[int, int, int]]:
        """The best segmentation: (first token, end, type) of its entities."""
        scores, types = self._scores(spans), range(self.weights.shape[1])
        best = [np.where(np.arange(len(types)) == 0, 0.0, -1e4)]
        origins = []
        for end, own in enumerate(scores, 1):
            # (tokens, type before, type): all ways to end a span here
            ways = np.stack([best[end - n][:, None] + self.steps + own[n - 1] for n in range(1, len(own) + 1)])
            flat = ways.reshape(-1, len(types))
            origins.append(flat.argmax(axis=0))
            best.append(flat.max(axis=0))
        found, end, kind = [], len(scores), int(best[-1].argmax())
        while end:
            tokens, before = divmod(int(origins[end - 1][kind]), len(types))
            if kind:
                found.append((end - tokens - 1, end, kind))
            end, kind = end - tokens - 1, before
        return found[::-1]

    def fit(self, sequences: list[list[np.ndarray]], entities: list[list[tuple[int, int, int]]], rounds: int = 8, rate: float = 0.1) -> None:
        """Stochastic gradient steps on the likelihood of the given segmentations."""
        order = np.random.default_rng(4)
        for step in range(rounds):
            for i in order.permutation(len(sequences)):
                self._learn(sequences[i], entities[i], rate / (1 + step / 2))

    def _learn(self, spans: list[np.ndarray], entities: list[tuple[int, int, int]], rate: float) -> None:
        scores, types, size = self._scores(spans), self.weights.shape[1], len(spans)
        ahead = np.full((size + 1, types), -1e4)
        ahead[0, 0] = 0
        for end, own in enumerate(scores, 1):
            ways = np.stack([ahead[end - n][:, None] + self.steps + own[n - 1] for n in range(1, len(own) + 1)])
            ahead[end] = np.logaddexp.reduce(ways.reshape(-1, types), axis=0)
        total = np.logaddexp.reduce(ahead[size])
        back = np.full((size + 1, types), -1e4)
        back[size] = 0
        weights, steps = np.zeros_like(self.weights), np.zeros_like(self.steps)
        for start in range(size - 1, -1, -1):
            ways = [
                self.steps + scores[end - 1][end - start - 1] + back[end]
                for end in range(start + 1, min(size, start + MAX_TOKENS) + 1)
            ]
            for end, way in enumerate(ways, start + 1):
                likely = np.exp(np.minimum(ahead[start][:, None] + way - total, 0))
                steps -= likely
                weights -= np.outer(spans[end - 1][end - start - 1], likely.sum(axis=0))
            back[start] = np.logaddexp.reduce(np.concatenate(ways, axis=1), axis=1)
        at, before = 0, 0
        for start, end, kind in [*entities, (size, size, 0)]:
            for token in range(at, start):
                weights[:, 0] += spans[token][0]
                steps[before, 0] += 1
                before = 0
            if end > start:
                weights[:, kind] += spans[end - 1][end - start - 1]
                steps[before, kind] += 1
                before = kind
            at = end
        self.weights += rate * (weights - 1e-3 * self.weights)
        self.steps += rate * (steps - 1e-3 * self.steps)

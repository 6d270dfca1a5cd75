"""A linear-chain conditional random field over numeric token features."""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class LinearChain:
    """Tags 0 (outside), 1 (begin) and 2 (inside). Inside can't follow outside or start a sequence."""

    def __init__(self, features: int):
        self.weights = np.zeros((features, 3))
        self.steps = np.zeros((3, 3))

    def _allowed(self) -> np.ndarray:
        return self.steps + np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])

    def fit(self, features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> None:
        """Maximise the penalised likelihood of ``tags`` (sequence, token) by Adam on the whole set."""
        size, longest = tags.shape
        inside = np.arange(longest) < lengths[:, None]
        given = np.eye(3)[tags] * inside[:, :, None]
        given_steps = np.einsum("sti,stj->ij", given[:, :-1], given[:, 1:])
        moments = [np.zeros_like(self.weights), np.zeros_like(self.steps)] * 2
        for step in range(1, rounds + 1):
            likely, likely_steps = self._expected(features, lengths, inside)
            slopes = [
                np.einsum("stf,sti->fi", features, given - likely) / size - penalty * self.weights,
                (given_steps - likely_steps) / size - penalty * self.steps,
            ]
            for i, (target, slope) in enumerate(zip((self.weights, self.steps), slopes)):
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope**2
                target += 0.1 * moments[i] / (1 - 0.9**step) / (np.sqrt(moments[i + 2] / (1 - 0.99**step)) + 1e-8)

    def _expected(self, features: np.ndarray, lengths: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag and step probabilities by the forward-backward algorithm, over all sequences at once."""
        scores, steps = features @ self.weights, self._allowed()
        scores[:, 0, 2] = -1e4
        longest = scores.shape[1]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(inside[:, t, None], scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + steps, 1), ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            reached = _log_sum(steps + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(inside[:, t + 1, None], reached, 0)
        total = _log_sum(ahead[:, -1], 1)
        likely = np.exp(np.minimum(ahead + back - total[:, None, None], 0)) * inside[:, :, None]
        pairs = ahead[:, :-1, :, None] + steps + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
        return likely, (np.exp(np.minimum(pairs, 0)) * inside[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best tags (Viterbi) of sequences laid on end; ``first`` marks where each starts.

        A token is surely outside when even the kindest neighbours couldn't
        make another tag worth its score. Such tokens part their sequence into
        independent pieces, so only the pieces between them are searched.
        """
        scores = features @ self.weights
        from_before = max(0.0, self.steps[:, 1:].max() - self.steps[:, 0].min())
        to_next = max(0.0, self.steps[1:].max() - self.steps[0, :2].min())
        open_tokens = scores[:, 0] <= scores[:, 1:].max(axis=1) + from_before + to_next + self._lost_after(scores, first)
        tags = np.zeros(len(scores), np.int8)
        places = np.flatnonzero(open_tokens)
        if not len(places):
            return tags
        cuts = np.flatnonzero((np.diff(places) > 1) | first[places[1:]]) + 1
        for piece in np.split(places, cuts):
            tags[piece] = self._best(scores[piece], first[piece[0]], piece[-1] + 1 == len(first) or first[piece[-1] + 1])
        return tags

    def _lost_after(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What the tokens after each one lose at most if it turns to outside, which no inside may follow.

        A next token that was inside turns to begin or, if that loses less, to outside as well, and so on.
        """
        to_begin = scores[:, 2] - scores[:, 1] + max(0.0, (self.steps[2] - self.steps[1]).max())
        to_outside = scores[:, 2] - scores[:, 0] + max(0.0, self.steps[2].max() - self.steps[0, :2].min())
        lost = np.zeros(len(scores))
        own = to_begin
        for _ in range(3):
            lost[:-1] = np.where(first[1:], 0, np.maximum(0, own[1:]))
            own = np.minimum(to_begin, to_outside + lost)
        return lost

    def _best(self, scores: np.ndarray, at_start: bool, at_end: bool) -> list[int]:
        steps = self._allowed().tolist()
        rows = scores.tolist()
        best = [rows[0][j] + ([0, 0, -1e4] if at_start else steps[0])[j] for j in range(3)]
        origins = []
        for row in rows[1:]:
            origin = [max(range(3), key=lambda i: best[i] + steps[i][j]) for j in range(3)]
            best = [best[i] + steps[i][j] + row[j] for j, i in enumerate(origin)]
            origins.append(origin)
        if not at_end:
            best = [best[j] + steps[j][0] for j in range(3)]
        tags = [max(range(3), key=best.__getitem__)]
        for origin in reversed(origins):
            tags.append(origin[tags[-1]])
        return tags[::-1]

"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

STATE = 8
WORD_BUCKETS = 8_192
GRAM_BUCKETS = 32_768
WORD_SIZE = 4
GRAM_SIZE = 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """``values`` added up by row number, as a table of ``size`` rows."""
    order = np.argsort(rows, kind="stable")
    numbers, starts = np.unique(rows[order], return_index=True)
    total = np.zeros((size, values.shape[1]), np.float32)
    total[numbers] = np.add.reduceat(values[order], starts, axis=0)
    return total


class RecurrentScorer:
    """Scores windows of words. A word enters as its own vector beside the mean vector of its character sequences."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)

        def matrix(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        inputs = WORD_SIZE + GRAM_SIZE
        self.weights = {
            "words": matrix(WORD_BUCKETS, WORD_SIZE, scale=0.01),
            "grams": matrix(GRAM_BUCKETS, GRAM_SIZE, scale=0.05),
            "inputs": matrix(inputs, 6 * STATE, scale=inputs**-0.5),
            "input_bias": np.zeros(6 * STATE, np.float32),
            "forward": matrix(STATE, 3 * STATE, scale=STATE**-0.5),
            "backward": matrix(STATE, 3 * STATE, scale=STATE**-0.5),
            "attention": matrix(2 * STATE, scale=0.3),
            "output": matrix(2 * STATE, scale=0.3),
            "output_bias": np.zeros(1, np.float32),
        }

    def word_gates(self, words: np.ndarray, grams: np.ndarray, gram_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gate inputs of different words for both directions, and the word vectors they come from."""
        counts = np.diff(np.append(gram_starts, len(grams)))[:, None]
        own = self.weights["words"][words]
        inside = np.add.reduceat(self.weights["grams"][grams], gram_starts, axis=0) / counts
        vectors = np.concatenate([own, inside.astype(np.float32)], axis=1)
        return vectors @ self.weights["inputs"] + self.weights["input_bias"], vectors

    def _states(self, gates: np.ndarray, windows: np.ndarray, direction: str, trace: list | None) -> np.ndarray:
        """States (step, window, STATE) of one direction over ``windows`` (window, step) of rows of ``gates``."""
        recurrent = self.weights[direction]
        state = np.zeros((len(windows), STATE), np.float32)
        states = np.empty((windows.shape[1], len(windows), STATE), np.float32)
        steps = range(windows.shape[1])
        for t in steps if direction == "forward" else reversed(steps):
            given, kept = gates[windows[:, t]], state @ recurrent
            switches = _sigmoid(given[:, : 2 * STATE] + kept[:, : 2 * STATE])
            update, reset = switches[:, :STATE], switches[:, STATE:]
            new = np.tanh(given[:, 2 * STATE :] + reset * kept[:, 2 * STATE :])
            if trace is not None:
                trace.append((t, state, update, reset, new, kept[:, 2 * STATE :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def _pooled(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        attention = states @ self.weights["attention"]
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        return attention, np.einsum("tb,tbs->bs", attention, states)

    def score(self, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """One number per window, higher for the label 1."""
        half = 3 * STATE
        sides = [
            self._states(np.ascontiguousarray(gates[:, :half]), windows, "forward", None),
            self._states(np.ascontiguousarray(gates[:, half:]), windows, "backward", None),
        ]
        return self._pooled(np.concatenate(sides, axis=2))[1] @ self.weights["output"] + self.weights["output_bias"]

    def gradients(self, words, grams, gram_starts, windows, labels) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over ``windows``, by backpropagation through time."""
        w, half, size = self.weights, 3 * STATE, len(windows)
        gates, vectors = self.word_gates(words, grams, gram_starts)
        traces: dict[str, list] = {"forward": [], "backward": []}
        sides = [
            self._states(gates[:, :half], windows, "forward", traces["forward"]),
            self._states(gates[:, half:], windows, "backward", traces["backward"]),
        ]
        states = np.concatenate(sides, axis=2)
        attention, pooled = self._pooled(states)
        error = ((_sigmoid(pooled @ w["output"] + w["output_bias"]) - labels) / size).astype(np.float32)
        found = {"output": pooled.T @ error, "output_bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["output"]
        d_attention = np.einsum("tbs,bs->tb", states, d_pooled)
        d_attention = attention * (d_attention - (attention * d_attention).sum(axis=0))
        found["attention"] = np.einsum("tb,tbs->s", d_attention, states)
        d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * w["attention"]

        d_sides = []
        for side, (direction, trace) in enumerate(traces.items()):
            own = slice(side * STATE, (side + 1) * STATE)
            found[direction] = np.zeros_like(w[direction])
            carried = np.zeros((size, STATE), np.float32)
            d_given = np.empty((windows.shape[1], size, half), np.float32)
            for t, before, update, reset, new, kept in reversed(trace):
                d_state = d_states[t][:, own] + carried
                d_new = d_state * (1 - update) * (1 - new**2)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * kept * reset * (1 - reset)
                d_kept = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                carried = d_state * update + d_kept @ w[direction].T
                found[direction] += before.T @ d_kept
                d_given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_sides.append(d_given)
        d_gates = _summed(windows.T.ravel(), np.concatenate(d_sides, axis=2).reshape(-1, 2 * half), len(gates))
        found["inputs"], found["input_bias"] = vectors.T @ d_gates, d_gates.sum(axis=0)
        d_vectors = d_gates @ w["inputs"].T
        counts = np.diff(np.append(gram_starts, len(grams)))
        found["words"] = _summed(words, d_vectors[:, :WORD_SIZE], WORD_BUCKETS)
        found["grams"] = _summed(grams, np.repeat(d_vectors[:, WORD_SIZE:] / counts[:, None], counts, axis=0), GRAM_BUCKETS)
        return found


def train(scorer: RecurrentScorer, data, windows: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 256, rate: float = 0.01) -> None:
    """Adam over shuffled batches. ``data`` holds the words, grams and gram_starts that ``windows`` refer to."""
    words, grams, gram_starts = data
    ends = np.append(gram_starts[1:], len(grams))
    random = np.random.default_rng(2)
    first = {k: np.zeros_like(v) for k, v in scorer.weights.items()}
    second = {k: np.zeros_like(v) for k, v in scorer.weights.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            used, local = np.unique(windows[rows], return_inverse=True)
            counts = ends[used] - gram_starts[used]
            own_starts = np.cumsum(counts) - counts
            own_grams = grams[np.repeat(gram_starts[used] - own_starts, counts) + np.arange(counts.sum())]
            found = scorer.gradients(words[used], own_grams, own_starts, local.reshape(len(rows), -1), labels[rows])
            step += 1
            for k, gradient in found.items():
                first[k] += 0.1 * (gradient - first[k])
                second[k] += 0.01 * (gradient**2 - second[k])
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
                # Vectors of single words learn slowly, or a few documents would be told apart by their rare words.
                scorer.weights[k] -= ((0.3 * rate if k in ("words", "grams") else rate) * change).astype(np.float32)

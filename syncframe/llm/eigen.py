"""Eigenvectors of a symmetric matrix: a fast single-precision start, corrected by matrix products in higher precision."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 20
# Two vectors are corrected by their gap only where it is this many times the error, so that the corrections stay small.
CLEAR_GAP = 8
_EPS = np.finfo(np.longdouble).eps


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors as columns, right to double precision.

    The start comes from a float32 solver. Each step by Ogita and Aishima then
    doubles the number of right digits of all vectors at once. Eigenvalues
    nearer to each other than the present error can't be told apart that way: their
    vectors are turned among themselves by solving the small matrix
    of the cluster, less its mean, where the differences are large again.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).max()) if size else 0.0
    if not scale:
        return np.zeros(size), np.eye(size)
    a = np.asarray(matrix, np.longdouble) / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    previous = np.inf
    for _ in range(MAX_STEPS):
        missing = np.eye(size) - vectors.T @ vectors
        seen = vectors.T @ a @ vectors
        # Rounding must be the same on both sides, or small gaps would blow the difference up and skew the vectors.
        seen, missing = (seen + seen.T) / 2, (missing + missing.T) / 2
        values = np.diag(seen) / (1 - np.diag(missing))
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        missing, seen = missing[np.ix_(order, order)], seen[np.ix_(order, order)]
        off = np.abs(seen - np.diag(np.diag(seen))).max(initial=0)
        error = max(off, np.abs(missing).max())
        if error < 8 * size * _EPS or error >= previous:
            break
        previous = error
        unclear = CLEAR_GAP * (np.linalg.norm((seen - np.diag(values)).astype(float)) + np.linalg.norm(missing.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unclear
        step = np.where(apart, (seen + values[None, :] * missing) / np.where(apart, gaps, 1), missing / 2)
        vectors = vectors + vectors @ step
        for start, end in _clusters(values, unclear):
            vectors[:, start:end] = _turned(a, vectors[:, start:end])
            previous = np.inf
    return (values * scale).astype(float), (vectors / np.sqrt((vectors * vectors).sum(axis=0))).astype(float)


def _clusters(values: np.ndarray, unclear: float) -> list[tuple[int, int]]:
    """(start, end) of runs of falling ``values`` with gaps of at most ``unclear``."""
    bounds = np.flatnonzero(np.diff(values) < -unclear) + 1
    edges = [0, *bounds.tolist(), len(values)]
    return [(start, end) for start, end in zip(edges, edges[1:]) if end - start > 1]


def _turned(a: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` of one cluster, turned to eigenvectors within the space they span."""
    own = vectors.T @ (a @ vectors)
    own = own - np.diag(own).mean() * (vectors.T @ vectors)
    largest = np.abs(own).max()
    if not largest:
        return vectors
    return vectors @ np.linalg.eigh(((own + own.T) / (2 * largest)).astype(float))[1][:, ::-1]

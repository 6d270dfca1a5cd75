"""Word shingles of many texts at once, hashed with numpy straight from Arrow's UTF-8 buffers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from syncframe.llm.text_bytes import runs, utf8_bytes, word_bounds

WORDS_PER_SHINGLE = 5

# Words are hashed in blocks of about this many bytes, which bounds the memory that a very long text takes.
BLOCK_BYTES = 4_000_000

_random = np.random.default_rng(20240601)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_PLACES = _random.integers(1, 2**63, WORDS_PER_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so different values stay different)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start (one more than texts)."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = word_bounds(data, offsets, _IN_WORD)
    hashes = np.zeros(len(starts), np.uint64)
    blocks = np.searchsorted(starts, np.arange(0, len(data) + BLOCK_BYTES, BLOCK_BYTES))
    for a, b in zip(blocks[:-1], blocks[1:]):
        if a < b:
            begin = starts[a]
            hashes[a:b] = _hashed(data[begin : ends[b - 1]], starts[a:b] - begin, ends[a:b] - begin)
    return hashes, first


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run of bytes from ``starts`` to ``ends``, wherever it lies."""
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``texts`` in order, repeats included, and where each text's start.

    A text of fewer words than a shingle has its whole word sequence as one; a text without words has none.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    sizes = np.where(counts >= WORDS_PER_SHINGLE, counts - WORDS_PER_SHINGLE + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    first = runs(at[:-1], sizes)
    padded = np.concatenate([words, np.zeros(WORDS_PER_SHINGLE, np.uint64)])
    length = np.repeat(np.minimum(counts, WORDS_PER_SHINGLE), sizes)
    hashes = length.astype(np.uint64)
    for k in range(WORDS_PER_SHINGLE):
        hashes += np.where(length > k, padded[first + k], np.uint64(0)) * _PLACES[k]
    return mixed(hashes), starts


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, starts = shingle_hashes(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]

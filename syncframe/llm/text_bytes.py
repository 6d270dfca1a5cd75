"""Many texts at once as numpy bytes, straight from Arrow's UTF-8 buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part) of a text column in parts of about ``SLICE_BYTES``, at least one text each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    sizes = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(sizes, sizes[row] + SLICE_BYTES, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` on end, and where each text starts (one more than texts). Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, the runs of bytes that ``in_word`` marks, and each text's first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = np.concatenate([[False], in_word[data], [False]])
    borders = offsets[:-1][offsets[:-1] < len(data)]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[borders] = False
    after[borders[borders > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, on end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())

"""Spans found in texts: kinds with start and end in characters, and their written form."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

Span = tuple[str, int, int]


def written(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of all spans by start, then kind in the order of ``kinds``, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    return hashlib.sha256(written(spans, kinds).encode()).hexdigest()


def outside(found: Iterable[Span], taken: Sequence[Span]) -> list[Span]:
    """The spans of ``found`` that overlap none of ``taken``."""
    return [s for s in found if all(s[2] <= a or b <= s[1] for _, a, b in taken)]

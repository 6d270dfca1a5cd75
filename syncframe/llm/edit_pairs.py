"""All pairs of words one edit apart, by composing word automata with a one-edit transducer."""

from __future__ import annotations

from collections.abc import Iterator


class Acceptor:
    """Minimal automata of word lists. They share states, so equal endings are the same state in all of them."""

    def __init__(self):
        self.final: list[bool] = []
        self.moves: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}

    def add(self, words: list[str]) -> int | None:
        """The start state of an automaton for ``words``, which are sorted and differ; None without words."""
        if not words:
            return None
        # The states along the last word are open; one is closed, or found among equals, once no later word can add to it.
        path: list[tuple[bool, list]] = [(False, [])]
        last = ""
        for word in words:
            common = _common(last, word)
            self._close(path, last, common)
            path.extend((False, []) for _ in range(len(word) - common))
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        return self._state(*path[0])

    def _close(self, path: list, last: str, depth: int) -> None:
        while len(path) - 1 > depth:
            state = self._state(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    def _state(self, final: bool, moves: list) -> int:
        key = (final, tuple(moves))
        if key not in self._known:
            self._known[key] = len(self.final)
            self.final.append(final)
            self.moves.append(dict(moves))
        return self._known[key]


def one_edit_pairs(words: list[str], longer: list[str]) -> Iterator[tuple[str, str]]:
    """Each pair of ``words`` that differs in one character, and each of ``longer`` with one of ``words`` that lacks one of its characters.

    Both lists are sorted and without repeats. A path through the composition follows
    both words at once: equal characters, one edit, and equal characters to the
    end. Where a character repeats, only the last of the run counts as the one
    deleted, so each pair has a single path.
    """
    automata = Acceptor()
    short, long = automata.add(words), automata.add(longer)
    if short is None:
        return
    dead: set[tuple[int, int]] = set()
    yield from _followed(automata, short, short, True, dead)
    if long is not None:
        yield from _followed(automata, long, short, False, dead)


def _followed(automata: Acceptor, one: int, other: int, replace: bool, dead: set) -> Iterator[tuple[str, str]]:
    moves = automata.moves
    # Paths are linked backwards, since most are shared and few are accepted.
    pending = [(one, other, None)]
    while pending:
        a, b, path = pending.pop()
        if replace:
            edges = list(moves[a].items())
            for i, (x, to_a) in enumerate(edges):
                for y, to_b in edges[i + 1 :]:
                    for end in _equal_endings(automata, to_a, to_b, dead):
                        start = _text(path)
                        yield start + x + end, start + y + end
        else:
            for x, to_a in moves[a].items():
                for end in _equal_endings(automata, to_a, b, dead):
                    if not end.startswith(x):
                        start = _text(path)
                        yield start + x + end, start + end
        for x, to_a in moves[a].items():
            if x in moves[b]:
                pending.append((to_a, moves[b][x], (path, x)))


def _equal_endings(automata: Acceptor, one: int, other: int, dead: set) -> list[str]:
    """The texts that both states accept."""
    if (one, other) in dead:
        return []
    final, moves = automata.final, automata.moves
    found, pending = [], [(one, other, None)]
    while pending:
        a, b, path = pending.pop()
        if final[a] and final[b]:
            found.append(_text(path))
        small, large = (a, b) if len(moves[a]) <= len(moves[b]) else (b, a)
        for x, to_small in moves[small].items():
            to_large = moves[large].get(x)
            if to_large is not None and (to_small, to_large) not in dead:
                pending.append((to_small, to_large, (path, x)))
    if not found:
        dead.update({(one, other), (other, one)})
    return found


def _common(one: str, other: str) -> int:
    n = 0
    for x, y in zip(one, other):
        if x != y:
            break
        n += 1
    return n


def _text(path: tuple | None) -> str:
    letters = []
    while path is not None:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))

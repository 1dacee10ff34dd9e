"""A minimal acyclic automaton that maps words to numbers.

Words that end alike share states, so the whole lexicon takes a few bytes a
word.  Each arc carries how many words sort before those behind it; the sum
along a word's path is the word's number, under which its output is found.
"""

from __future__ import annotations

import numpy as np

_WINDOW = 2048
Node = tuple[bool, tuple[tuple[int, int], ...]]


def minimal_states(words: list[bytes]) -> list[Node]:
    """States of the minimal automaton of sorted, distinct words; the last is the start.

    A state is whether a word may end there, and its arcs as byte and next state.
    """
    states: dict[Node, int] = {}
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            number = states.setdefault((final, tuple(arcs)), len(states))
            path[-1][1].append((last[len(path) - 1], number))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    return [*states, (path[0][0], tuple(path[0][1]))]


def pack(states: list[Node]) -> dict[str, np.ndarray]:
    """Lay all arcs in one table: the arc of byte ``b`` from state ``s`` is at ``base[s] + b``.

    Rows of states interleave; ``owner`` tells whose arc a cell holds.
    """
    behind = np.zeros(len(states), dtype=np.int64)
    for s, (final, arcs) in enumerate(states):
        behind[s] = final + sum(behind[t] for _, t in arcs)
    room = 8 * _WINDOW + 4 * sum(len(arcs) for _, arcs in states)
    table = {"base": np.zeros(len(states), dtype=np.int32), "final": np.array([f for f, _ in states], dtype=np.int32)}
    table |= {name: np.full(room, fill, dtype=np.int32) for name, fill in (("owner", -1), ("target", 0), ("skip", 0))}
    free = np.ones(room, dtype=bool)

    def place(s: int, at: int) -> None:
        final, arcs = states[s]
        before = int(final)
        table["base"][s] = at
        for b, t in arcs:
            free[at + b] = False
            table["owner"][at + b], table["target"][at + b], table["skip"][at + b] = s, t, before
            before += behind[t]

    start = 0
    for s in sorted((s for s, (_, arcs) in enumerate(states) if len(arcs) > 1), key=lambda s: -len(states[s][1])):
        while True:
            fits = np.logical_and.reduce([free[start + b:start + b + _WINDOW] for b, _ in states[s][1]])
            if fits.any():
                break
            start += _WINDOW // 2
        place(s, start + int(fits.argmax()))
    holes = iter(np.flatnonzero(free[256:]) + 256)  # single arcs fit anywhere
    for s, (_, arcs) in enumerate(states):
        if len(arcs) == 1:
            place(s, int(next(holes)) - arcs[0][0])
    return table


def look_up(table: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of the words at these spans of ``data``; -1 for words not in the lexicon.

    All words advance together, one byte a step; spans must not be empty.
    """
    numbers = np.full(len(starts), -1, dtype=np.int32)
    word = np.arange(len(starts))
    at, end = starts, ends
    state = np.full(len(starts), len(table["base"]) - 1, dtype=np.int32)
    total = np.zeros(len(starts), dtype=np.int32)
    while len(word):
        cell = table["base"][state] + data[at]
        alive = table["owner"][cell] == state
        cell, word, at, end = cell[alive], word[alive], at[alive] + 1, end[alive]
        state, total = table["target"][cell], total[alive] + table["skip"][cell]
        over = at == end
        accepted = over & (table["final"][state] == 1)
        numbers[word[accepted]] = total[accepted]
        more = ~over
        word, at, end, state, total = word[more], at[more], end[more], state[more], total[more]
    return numbers

"""A minimal acyclic transducer that maps byte strings to numbers, kept in flat arrays.

Words that end alike share the states of their endings.  Every transition carries how many
listed words come before those behind it, so the sum along a word's path is its place in the
sorted list.  The arrays hold 32-bit numbers only and can be read from a memory-mapped file.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """The transducer of distinct ``words`` in ascending order.

    ``arcs`` are the transitions as state * 256 + byte, ascending; ``targets`` and ``before`` belong
    to them; ``accepts`` marks the states where a word ends.  The last state is the start.
    """
    states: dict[tuple, int] = {}
    sizes: list[int] = []

    def settle(ends: bool, arcs: list[tuple[int, int]]) -> int:
        """The state with these transitions, which is shared if there is one already."""
        shape = (ends, *arcs)
        if shape not in states:
            states[shape] = len(states)
            sizes.append(ends + sum(sizes[target] for _, target in arcs))
        return states[shape]

    path: list[tuple[bool, list]] = [(False, [])]
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            state = settle(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [(False, []) for _ in word[shared:]]
        if word:
            path[-1] = (True, path[-1][1])
        last = word
    # The start is written as a state of its own, after all others.
    shapes = [*states, (path[0][0], *path[0][1])]
    arcs, targets, before = [], [], []
    for state, (ends, *out) in enumerate(shapes):
        passed = int(ends)
        for letter, target in out:
            arcs.append(state * 256 + letter)
            targets.append(target)
            before.append(passed)
            passed += sizes[target]
    named = {"arcs": arcs, "targets": targets, "before": before, "accepts": [shape[0] for shape in shapes]}
    return {name: np.array(values, np.int32) for name, values in named.items()}


def find_words(lexicon: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The place of each string of ``data`` in the list, or -1; all strings are walked at once, byte by byte."""
    arcs = lexicon["arcs"]
    places = np.full(len(starts), -1, np.int64)
    live = np.flatnonzero(sizes > 0) if len(arcs) else np.empty(0, np.int64)
    state = np.full(len(live), len(lexicon["accepts"]) - 1, np.int64)
    passed = np.zeros(len(live), np.int64)
    step = 0
    while len(live):
        wanted = (state * 256 + data[starts[live] + step]).astype(np.int32)
        arc = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
        known = arcs[arc] == wanted
        live, arc = live[known], arc[known]
        state, passed = lexicon["targets"][arc].astype(np.int64), passed[known] + lexicon["before"][arc]
        step += 1
        ended = sizes[live] == step
        whole = ended & (lexicon["accepts"][state] == 1)
        places[live[whole]] = passed[whole]
        live, state, passed = live[~ended], state[~ended], passed[~ended]
    return places

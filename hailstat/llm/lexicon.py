"""A word lexicon as a minimal acyclic transducer in memory-mapped arrays.

Words share their beginnings and, after minimisation, their endings.  Each
transition carries how many words come before those it leads to, so the sum
along a word's path is its number, which points to its output ids.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


def _states(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """The minimal automaton of sorted, distinct words: (accepts, ((byte, state), ...)) by state; the root is last."""
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}

    def freeze(node: list) -> int:
        state = (node[0], tuple(node[1]))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    path: list[list] = [[False, []]]  # nodes of the last word, still open
    last = b""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        while len(path) > shared + 1:
            done = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], done))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    while len(path) > 1:
        done = freeze(path.pop())
        path[-1][1].append((last[len(path) - 1], done))
    states.append((path[0][0], tuple(path[0][1])))
    return states


class Lexicon:
    """Looks up many words at once; made from the bytes that ``compile_lexicon`` returns."""

    def __init__(self, packed: bytes):
        with tempfile.TemporaryFile() as file:  # has no name, so nothing is left behind
            file.write(packed)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        values = np.frombuffer(self._map, np.int32)
        sizes, at, parts = values[:6], 6, []
        for n in sizes:
            parts.append(values[at : at + n])
            at += int(n)
        self._keys, self._target, self._before, self._accepts, self.first_id, self.ids = parts
        self._root = len(self._accepts) - 1

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those the lexicon lacks."""
        if not len(words) or not len(self._keys):
            return np.full(len(words), -1, np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        length = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(length) - length
        number = np.zeros(len(words), np.int64)
        state = np.full(len(words), self._root, np.int64)
        live = np.arange(len(words))
        step = 0
        while True:
            live = live[length[live] > step]
            if not len(live):
                break
            key = (state[live] << 8) | data[start[live] + step]
            edge = np.minimum(np.searchsorted(self._keys, key.astype(np.int32)), len(self._keys) - 1)
            found = self._keys[edge] == key
            state[live[~found]] = -1
            live, edge = live[found], edge[found]
            number[live] += self._before[edge]
            state[live] = self._target[edge]
            step += 1
        return np.where((state >= 0) & (self._accepts[state] == 1), number, -1)


def compile_lexicon(entries: dict[bytes, np.ndarray]) -> bytes:
    """Pack words with their output ids; at most 2**23 states."""
    words = sorted(w for w in entries if w)
    states = _states(words)
    if len(states) >= 1 << 23:
        raise ValueError(f"{len(states)} states do not fit 32-bit keys; use fewer words")
    reachable: list[int] = []  # words accepted from each state on; targets come first in the list
    keys, target, before = [], [], []
    for number, (accepts, edges) in enumerate(states):
        total = int(accepts)
        for byte, to in edges:
            keys.append(number << 8 | byte)
            target.append(to)
            before.append(total)
            total += reachable[to]
        reachable.append(total)
    ids = [np.asarray(entries[w], np.int32) for w in words]
    first = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    parts = [np.array(keys, np.int32), np.array(target, np.int32), np.array(before, np.int32),
             np.array([a for a, _ in states], np.int32), first, np.concatenate([*ids, np.zeros(0, np.int32)])]
    return np.concatenate([np.array([len(p) for p in parts], np.int32), *parts]).astype(np.int32).tobytes()

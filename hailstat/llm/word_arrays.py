"""Words of many texts at once, as flat NumPy arrays.

A batch of texts arrives from Spark as one Arrow string column, whose bytes
already lie in one buffer.  The helpers here find and hash all words of such
a buffer with a few array operations, so that a task's Python time depends on
the bytes it reads and not on how many texts they are split into.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at once: enough to make array calls cheap, few enough that the
# 8-byte arrays made from them stay below about 100 MB.  A longer text is a block of its own.
BLOCK_BYTES = 1 << 20

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES[ASCII_LOWER]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2^64, kept for the blocks that follow."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


class Block(NamedTuple):
    """Some consecutive texts of a batch: rows first..first+len(offsets)-2, text i being data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of all words of a block, in order, and the index of the text of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def words_of(block: Block) -> Words:
    """Maximal runs of bytes that are no white space; no word spans two texts."""
    n = len(block.data)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty)
    gap = IS_SPACE[block.data]
    begins = np.empty(n + 1, bool)  # a new run may begin here: after white space or at a text's start
    begins[0] = begins[n] = True
    begins[1:n] = gap[:-1]
    begins[block.offsets] = True
    ends = np.empty(n + 1, bool)
    ends[n] = True
    ends[:n] = gap
    ends[block.offsets] = True
    start = np.flatnonzero(begins[:n] & ~gap)
    end = np.flatnonzero(ends[1:] & ~gap) + 1
    return Words(start, end, np.searchsorted(block.offsets, start, "right") - 1)


def hash_ranges(block: Block, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte range, equal for equal bytes (after lower-casing A-Z if asked)."""
    n = len(block.data)
    sums = np.zeros(n + 1, np.uint64)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[block.data]
    codes *= _power_table(_BASE, n)
    np.cumsum(codes, out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, n + 1)[start])


def combine(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each tuple of hashes; the order counts."""
    out = np.full(len(hashes[0]), 0x243F6A8885A308D3, np.uint64)
    for h in hashes:
        out = mix(out ^ h) + np.uint64(0x9E3779B97F4A7C15)
    return mix(out)


def text_sums(block: Block, texts: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Per text, how often its index occurs in ``texts``, or the sum of the weights there."""
    return np.bincount(texts, weights, minlength=block.n_texts)


def code_points_before(block: Block) -> np.ndarray:
    """For every byte position (and the end), how many code points of the block begin before it."""
    out = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=out[1:])
    return out

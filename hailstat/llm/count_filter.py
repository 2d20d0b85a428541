"""Log-frequency Bloom filter: quantised counts of n-grams in a few bits each.

A count c has level 1 + floor(log2 c), and an n-gram is stored once for each
level up to its own.  A reader asks for level 1, 2, .. until one is missing, so
a count is never read too low, and too high only by a false positive.  The
n-gram's hash picks one of 256 segments, so Spark builds the segments apart,
each as large as its own n-grams need.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailstat.llm.word_arrays import mix

SEGMENTS = 256
PROBES = 5
ENTRY_BITS = 10  # for each stored level: about 1 false positive in 100
PACKED = "segment int, grams binary, n binary"


class CountFilter(NamedTuple):
    """All segments one after another: where each begins in ``data``, and how many bits it has."""

    data: np.ndarray
    start: np.ndarray
    bits: np.ndarray


def levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(np.asarray(counts, np.float64))[1].astype(np.int64)


def middle_count(level: np.ndarray) -> np.ndarray:
    """The middle of the counts of a level; 0 for level 0."""
    return np.where(level > 0, 1.5 * 2.0 ** (level - 1) - 0.5, 0.0)


def _bits(hashes: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """Positions to set or test for an n-gram at a level, in a segment of ``size`` bits (below 2**32)."""
    own = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    a, b = own & np.uint64(0xFFFFFFFF), (own >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        at = (a + np.uint64(i) * b) & np.uint64(0xFFFFFFFF)
        yield ((at * np.asarray(size, np.uint64)) >> np.uint64(32)).astype(np.int64)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of the parts once, in order, with the sum of its counts."""
    grams = np.concatenate([g for g, _ in parts])
    order = np.argsort(grams)
    grams, n = grams[order], np.concatenate([n for _, n in parts])[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else order
    return grams[first], np.add.reduceat(n, first) if len(first) else n


def packed(grams: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted n-grams with their counts as a row for each segment."""
    cuts = np.append(np.searchsorted(grams, np.arange(SEGMENTS, dtype=np.uint64) << np.uint64(56)), len(grams))
    own = np.flatnonzero(np.diff(cuts)).tolist()
    return pa.record_batch({
        "segment": pa.array(own, pa.int32()),
        "grams": pa.array([grams[cuts[s] : cuts[s + 1]].tobytes() for s in own], pa.binary()),
        "n": pa.array([n[cuts[s] : cuts[s + 1]].astype(np.int64).tobytes() for s in own], pa.binary())})


def pack_counts(counts: DataFrame) -> DataFrame:
    """A table (gram long, n long) in the form that ``build_filter`` reads."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield packed(*merged([(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())]))

    return counts.select("gram", "n").mapInArrow(pack, PACKED)


def build_filter(counts: DataFrame, segment_bits: int | None = None) -> CountFilter:
    """The filter of all n-grams in a packed table; the counts of an n-gram in several rows are added up.

    It grows with the n-grams: ``ENTRY_BITS`` bits for each level to store.
    With ``segment_bits`` every segment has that size instead, and false
    positives become more frequent the more is stored.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for s, grams, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts.setdefault(s, []).append((np.frombuffer(grams, np.uint64), np.frombuffer(n, np.int64)))
        for s in list(parts):
            hashes, n = merged(parts.pop(s))
            stored = levels(n)
            size = segment_bits or 8 * (int(stored.sum()) * ENTRY_BITS // 8 + 1)
            marks = np.zeros(size, bool)
            for at in range(1, int(stored.max()) + 1):
                for bit in _bits(hashes[stored >= at], at, size):
                    marks[bit] = True
            yield pa.record_batch({"segment": pa.array([s], pa.int32()), "bits": pa.array([np.packbits(marks).tobytes()])})

    made = [b"\0"] * SEGMENTS
    rows = counts.repartition("segment").mapInArrow(fill, "segment int, bits binary").toArrow()
    for s, bits in zip(rows["segment"].to_pylist(), rows["bits"], strict=True):
        made[s] = bits.as_buffer()
    sizes = np.array([len(x) for x in made], np.int64)
    return CountFilter(np.frombuffer(b"".join(made), np.uint8), np.cumsum(sizes) - sizes, 8 * sizes)


def read_levels(filled: CountFilter, hashes: np.ndarray) -> np.ndarray:
    """The level that the filter holds for each n-gram, 0 for none."""
    out = np.zeros(len(hashes), np.int64)
    live, level = np.arange(len(hashes)), 1
    segment = (hashes >> np.uint64(56)).astype(np.int64)
    while len(live):
        held, own = np.ones(len(live), bool), segment[live]
        for bit in _bits(hashes[live], level, filled.bits[own]):
            held &= (filled.data[filled.start[own] + (bit >> 3)] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
        live = live[held]
        out[live] = level
        level += 1
    return out

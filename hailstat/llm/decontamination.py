"""Benchmark decontamination by q-gram filtering and banded alignment.

Benchmark texts are read in overlapping passages of 96 bytes, one every 8
bytes.  A place in a document matches a passage when it differs from it by at
most ``error`` times the passage's length in edits.  By the q-gram lemma such a
place shares at least m - q + 1 - k * q of the passage's q-grams (m its length,
k the edit budget), on diagonals at most k apart.  So shared q-grams are
counted in overlapping bands of diagonals, and only passages that reach the
bound within a band are aligned.

Any copied part of 103 bytes or more holds a whole passage and is surely found,
and so is a shorter benchmark text that is copied whole.

Benchmarks are read in blocks of bounded size, each broadcast for one pass
over the documents, so a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.text_columns import documents, unused_name, with_text_results
from hailstat.llm.word_arrays import ASCII_LOWER, IS_SPACE, Block, blocks, mix

Q = 8  # bytes of a q-gram: they fill one 64-bit number
PASSAGE = 96
STEP = 8  # bytes between the starts of two passages
PAIRS = 1 << 20  # places compared at once
BLOCK_ITEMS_BYTES = 1 << 22  # benchmark text broadcast at once

MATCH = "item int, start long, end long, edits int"

_NORMAL = np.where(IS_SPACE, 32, ASCII_LOWER).astype(np.uint8)


def normalized(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters, every white space a space; byte positions stay."""
    out = _NORMAL[data]
    if len(out) > 1:
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[1:][capital] += 0x20
    return out


def qgrams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number; 7 fewer than there are bytes."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint16) | (data[1:].astype(np.uint16) << np.uint16(8))
    four = two[:-2].astype(np.uint32) | (two[2:].astype(np.uint32) << np.uint32(16))
    return four[:-4].astype(np.uint64) | (four[4:].astype(np.uint64) << np.uint64(32))


class Passages(NamedTuple):
    """Benchmark texts in one array with the place, item and length of each; for its passages their length, edit
    budget and q-gram bound; all q-grams with their places, sorted."""

    data: np.ndarray
    start: np.ndarray
    item: np.ndarray
    size: np.ndarray
    length: np.ndarray
    budget: np.ndarray
    bound: np.ndarray
    gram: np.ndarray
    place: np.ndarray
    table: np.ndarray

    @property
    def reach(self) -> int:
        """Bytes within which all q-grams of a match lie."""
        return int((self.length + self.budget).max())

    def in_table(self, grams: np.ndarray) -> np.ndarray:
        bits = int(len(self.table)).bit_length() - 1
        return self.table[(mix_light(grams) >> np.uint64(64 - bits)).astype(np.int64)]


def mix_light(x: np.ndarray) -> np.ndarray:
    return x * np.uint64(0x9E3779B97F4A7C15)


def make_passages(texts: list[str], error: float) -> Passages:
    """Passages of the given benchmark texts; a text of fewer than 8 bytes has none."""
    rows = [normalized(np.frombuffer(text.strip().encode(), np.uint8)) for text in texts]
    item = np.array([i for i, r in enumerate(rows) if len(r) >= Q], np.int64)
    rows = [rows[i] for i in item]
    size = np.array([len(r) for r in rows], np.int64)
    start = np.cumsum(size) - size
    length = np.minimum(size, PASSAGE)
    budget = np.minimum((error * length).astype(np.int64), np.maximum(0, (length - Q) // (Q + 1)))
    gram, place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if rows:
        gram = np.concatenate([qgrams(r) for r in rows])
        owner = np.repeat(np.arange(len(rows)), size - Q + 1)
        place = np.arange(len(gram)) + owner * (Q - 1)
        keep = _outside_repeats(place, gram, owner, int((length + budget).max()))
        gram, place = gram[keep], place[keep]
    order = np.argsort(gram, kind="stable")
    table = np.zeros(1 << max(16, (16 * len(gram)).bit_length()), bool)
    bits = len(table).bit_length() - 1
    table[(mix_light(gram) >> np.uint64(64 - bits)).astype(np.int64)] = True
    return Passages(np.concatenate([*rows, np.zeros(PASSAGE, np.uint8)]), start, item, size, length, budget,
                    length - Q + 1 - budget * Q, gram[order], place[order], table)


def _outside_repeats(at: np.ndarray, grams: np.ndarray, text: np.ndarray, reach: int) -> np.ndarray:
    """Which places do not lie deep inside a stretch that repeats itself every 1 to 8 bytes, such as a line of dashes.

    Whatever matches deep inside also matches near the stretch's ends.
    """
    keep, depth = np.ones(len(at), bool), 2 * reach
    for period in range(1, Q + 1) if len(at) > 2 * depth else []:
        breaks = np.ones(len(at), np.int64)
        breaks[period:] = ((at[period:] - at[:-period] != period) | (grams[period:] != grams[:-period])
                           | (text[period:] != text[:-period]))
        total = np.concatenate([[0], np.cumsum(breaks)])
        keep[depth:-depth] &= total[2 * depth + 1 :] != total[: -2 * depth - 1]
    return keep


def _dense_hits(data: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Positions and q-grams that may be a passage's, where enough of them lie close together for any match."""
    grams = qgrams(data)
    hit = passages.in_table(grams)
    sums = np.zeros(len(hit) + 1, np.int32)
    np.cumsum(hit, out=sums[1:])
    at = np.flatnonzero(hit)
    span = passages.reach
    enough = int(passages.bound.min())
    # a match's q-grams all lie within `span` positions after its first and before its last
    ahead = sums[np.minimum(at + span, len(hit))] - sums[at]
    opens = at[ahead >= enough]
    cover = np.zeros(len(hit) + 1, np.int32)
    np.add.at(cover, opens, 1)
    np.add.at(cover, np.minimum(opens + span, len(hit)), -1)
    at = at[np.cumsum(cover[:-1])[at] > 0]
    return at, grams[at]


def _aligned(data: np.ndarray, text_end: np.ndarray, text_start: np.ndarray, passages: Passages,
             row: np.ndarray, start: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of its text that begins at low..low+width-1,
    and the end of that part."""
    columns = np.arange(width)
    far = np.int64(1 << 20)
    cost = np.zeros((len(row), width), np.int64)  # before the passage's first byte, any start is free
    length = passages.length[row]
    for i in range(int(length.max())):
        at = low[:, None] + i + columns
        inside = (at >= text_start[:, None]) & (at < text_end[:, None])
        letter = passages.data[passages.start[row] + start + i]
        differs = np.where(inside, data[np.clip(at, 0, len(data) - 1)] != letter[:, None], far)
        from_above = np.concatenate([cost[:, 1:], np.full((len(row), 1), far)], 1) + 1
        step = np.minimum(cost + differs, from_above)
        step = np.minimum.accumulate(step - columns, 1) + columns
        cost = np.where((i < length)[:, None], step, cost)
    column = cost.argmin(1)
    return cost[np.arange(len(row)), column], low + length + column


def _slices(at: np.ndarray, pairs: np.ndarray, reach: int) -> Iterator[slice]:
    """Ranges of places with about ``PAIRS`` pairs each, which overlap so that every match lies whole in one."""
    total, begin = np.cumsum(pairs), 0
    while begin < len(at):
        end = max(int(np.searchsorted(total, total[begin] + PAIRS)),
                  int(np.searchsorted(at, at[begin] + 2 * reach, "right")))
        yield slice(begin, end)
        begin = int(np.searchsorted(at, at[end] - reach)) if end < len(at) else end


def find_matches(block: Block, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, item, first byte, end byte, edits) of every verified match; overlapping passages are not merged."""
    data = normalized(block.data)
    if len(data) < Q or not len(passages.item):
        return
    at, grams = _dense_hits(data, passages)
    text = np.searchsorted(block.offsets, at, "right") - 1
    keep = _outside_repeats(at, grams, text, passages.reach)
    at, grams, text = at[keep], grams[keep], text[keep]
    left = np.searchsorted(passages.gram, grams, "left")
    n = np.searchsorted(passages.gram, grams, "right") - left
    found = n > 0
    at, text, left, n = at[found], text[found], left[found], n[found]
    for part in _slices(at, n, passages.reach):
        candidates = _candidates(at[part], text[part], left[part], n[part], passages)
        if not len(candidates[0]):
            continue
        text_of, row, low, start = candidates
        width = int(3 * passages.budget.max() + 2)
        begin, end = block.offsets[text_of], block.offsets[text_of + 1]
        edits, stop = _aligned(data, end, begin, passages, row, start, low + start, width)
        good = edits <= passages.budget[row]
        stop = np.minimum(stop, end)[good]
        yield (text_of[good], passages.item[row[good]], np.maximum(stop - passages.length[row[good]], begin[good]),
               stop, edits[good])


def _candidates(at: np.ndarray, text: np.ndarray, left: np.ndarray, n: np.ndarray,
                passages: Passages) -> tuple[np.ndarray, ...]:
    """(text, benchmark row, first diagonal, passage start) of the passages that share enough q-grams in a band."""
    entry = np.repeat(left - (np.cumsum(n) - n), n) + np.arange(n.sum())
    place, at, text = passages.place[entry], np.repeat(at, n), np.repeat(text, n)
    row = np.searchsorted(passages.start, place, "right") - 1
    offset = place - passages.start[row]
    band = (at - offset) // (passages.budget[row] + 1)
    keys = np.concatenate([np.stack([text, row, band, offset]), np.stack([text, row, band - 1, offset])], 1)
    keys = keys[:, np.lexsort(keys[::-1])]
    new = np.append(True, (keys[:3, 1:] != keys[:3, :-1]).any(0))
    text, row, band = keys[:3, new]
    group = np.cumsum(new) - 1
    stride = int(passages.size.max()) + PASSAGE + 1
    hits = group * stride + keys[3]
    # a passage with enough q-grams has one of them within its first budget * Q bytes
    steps = np.unique(group * stride + keys[3] // STEP * STEP)
    group, first = np.divmod(steps, stride)
    back = np.arange(int(passages.budget.max()) * Q // STEP + 2) * STEP
    last = (passages.size - passages.length)[row[group]]
    starts = np.clip(first[:, None] - back, 0, last[:, None])
    wanted = np.unique(group[:, None] * stride + starts)
    group, start = np.divmod(wanted, stride)
    row = row[group]
    shared = np.searchsorted(hits, wanted + passages.length[row] - Q + 1) - np.searchsorted(hits, wanted)
    enough = shared >= passages.bound[row]
    group, row, start = group[enough], row[enough], start[enough]
    return text[group], row, band[group] * (passages.budget[row] + 1), start


def _matches_of_texts(texts: pa.Array, passages: Passages) -> pa.Array:
    """Per text, one struct for each benchmark item found: its range in code points and the fewest edits."""
    found: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    for block in blocks(texts):
        by_item: dict[tuple[int, int], list[int]] = {}
        for matches in find_matches(block, passages):
            for text, item, start, end, edits in zip(*(x.tolist() for x in matches), strict=True):
                m = by_item.setdefault((text, item), [start, end, edits])
                m[:] = min(m[0], start), max(m[1], end), min(m[2], edits)
        for (text, item), (start, end, edits) in by_item.items():
            begin = int(block.offsets[text])
            heads = [int(np.count_nonzero((block.data[begin:x] & 0xC0) != 0x80)) for x in (start, end)]
            found[block.first + text].append({"item": item, "start": heads[0], "end": heads[1], "edits": edits})
    return pa.array(found, pa.list_(pa.struct({
        "item": pa.int32(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()})))


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[Any, str]]]:
    """The benchmark's distinct (id, text) rows in lists of bounded size; rows without text are left out."""
    rows, size = [], 0
    wanted = benchmark.where(F.col(text).isNotNull()).select(item_id, text).distinct()
    for row in wanted.toLocalIterator():
        rows.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_ITEMS_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def mark_matches(docs: DataFrame, texts: list[str], name: str, text: str = "text",
                 keep: list[str] | None = None, error: float = 0.06) -> DataFrame:
    """Add a struct column ``name`` whose field ``matches`` lists the given benchmark texts found in each document.

    Every row's whole text is searched; null and empty texts have no match.
    ``item`` is a position in ``texts``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(make_passages(texts, error))
    return with_text_results(docs, text, lambda t: {"matches": _matches_of_texts(t, shared.value)},
                             f"matches array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>", name, keep)


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", error: float = 0.06) -> DataFrame:
    """One row for each document and benchmark item found in it: (doc_id, item_id, start, end, edits).

    ``start`` and ``end`` are code points of the part of the document that
    matches, and ``edits`` the fewest of its passages.  Documents without a match
    give no row; repeated document rows give one each.
    """
    out = None
    for items in benchmark_blocks(benchmark, item_id, item_text):
        name = unused_name(docs, "leaks")
        marked = mark_matches(docs, [t for _, t in items], name, text, [doc_id], error)
        ids = F.array(*[F.lit(i) for i, _ in items])
        rows = marked.select(doc_id, F.explode(F.col(name)["matches"]).alias("m")).select(
            F.col(doc_id).alias("doc_id"), F.get(ids, F.col("m.item")).alias("item_id"), "m.start", "m.end", "m.edits")
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        out = docs.select(F.col(doc_id).alias("doc_id")).where(F.lit(False)).crossJoin(
            benchmark.select(F.col(item_id).alias("item_id")).limit(0)).selectExpr(
            "doc_id", "item_id", "0L AS start", "0L AS end", "0 AS edits")
    return out


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                item_text: str = "text") -> DataFrame:
    """The documents in which no benchmark text is found, with their columns unchanged."""
    columns = docs.columns
    for items in benchmark_blocks(benchmark, item_id, item_text):
        name = unused_name(docs, "leaks")
        marked = mark_matches(docs, [t for _, t in items], name, text)
        docs = marked.where(F.size(F.col(name)["matches"]) == 0).select(*[F.col(f"`{c}`") for c in columns])
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark text or a passage of one, with the place."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))

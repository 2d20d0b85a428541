"""Character n-gram language model with modified Kneser-Ney smoothing.

Characters are taken as they are written, in any script.  Spark counts the
4-grams of all texts and smooths them, order by order.  Scoring looks n-grams
up by 64-bit hash in sorted arrays, which grow with the different n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstat.llm.hash_tables import lookup
from hailstat.llm.text_columns import stored
from hailstat.llm.word_arrays import Block, blocks, mix

ORDER = 4
WIDTH = 4  # bytes of a character in a stored n-gram
SPACE = ord(" ") + 1
COUNTED_AT_ONCE = 1 << 21  # different n-grams that a task holds before it passes them on
ROWS_AT_ONCE = 1 << 16
TEXT_BYTES = 1 << 18  # texts whose n-grams are found at once: a character takes many times its bytes on the way

# Odd factors of an n-gram's last character, the one before it, and so on.
FACTORS = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)


def characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A number above 0 for every character, made of its UTF-8 bytes, and where each text begins among them."""
    begins = np.append((block.data & 0xC0) != 0x80, True)
    begins[block.offsets] = True
    at = np.flatnonzero(begins)
    size, at = np.diff(at), at[:-1]
    code = block.data[at].astype(np.uint32)
    for k in range(1, WIDTH):
        longer = np.flatnonzero(size > k)
        code[longer] = code[longer] << np.uint32(8) | block.data[at[longer] + k]
    return code + np.uint32(1), np.searchsorted(at, block.offsets)


class Grams(NamedTuple):
    """Different n-grams: their hashes, and their characters as rows."""

    keys: np.ndarray
    chars: np.ndarray


def _different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, a place where each occurs, and for every place the number of its key."""
    found = pa.array(keys).dictionary_encode()
    number = found.indices.to_numpy()
    place = np.empty(len(found.dictionary), np.int64)
    place[number] = np.arange(len(keys))
    return found.dictionary.to_numpy(), place, number


def grams_of(block: Block) -> tuple[Grams, np.ndarray, np.ndarray]:
    """The different 4-grams of a block, which of them ends at each character, and where each text begins.

    A text begins after white space.
    """
    code, offsets = characters(block)
    pad = ORDER - 1
    own = np.arange(len(code)) + np.repeat(np.arange(1, block.n_texts + 1) * pad, np.diff(offsets))
    padded = np.full(len(code) + pad * block.n_texts, SPACE, np.uint32)
    padded[own] = code
    keys = padded * FACTORS[0]
    for back in range(1, ORDER):
        keys[back:] += padded[:-back] * FACTORS[back]
    keys, place, number = _different(keys[own])
    return Grams(keys, padded[own[place][:, None] + np.arange(-pad, 1)]), number, offsets


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every 4-gram of the whole texts with its count: (gram, n), four bytes for each character."""

    def merged(parts: list[tuple[Grams, np.ndarray]]) -> tuple[Grams, np.ndarray]:
        keys, place, number = _different(np.concatenate([g.keys for g, _ in parts]))
        n = np.bincount(number, np.concatenate([n for _, n in parts]), len(keys))
        return Grams(keys, np.concatenate([g.chars for g, _ in parts])[place]), n.astype(np.int64)

    def rows(grams: Grams, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(n), ROWS_AT_ONCE):
            chars = pa.py_buffer(grams.chars[at : at + ROWS_AT_ONCE].tobytes())
            size = len(n[at : at + ROWS_AT_ONCE])
            fixed = pa.Array.from_buffers(pa.binary(ORDER * WIDTH), size, [None, chars])
            yield pa.record_batch({"gram": fixed.cast(pa.binary()), "n": n[at : at + ROWS_AT_ONCE]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[Grams, np.ndarray]] = []
        for batch in batches:
            for block in blocks(batch.column(0), TEXT_BYTES):
                grams, number, _ = grams_of(block)
                parts.append((grams, np.bincount(number, minlength=len(grams.keys))))
                if len(parts) > 32:
                    parts = [merged(parts)]
                    if len(parts[0][1]) > COUNTED_AT_ONCE:
                        yield from rows(*parts.pop())
        if parts:
            yield from rows(*merged(parts))

    counted = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "gram binary, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


class NgramModel(NamedTuple):
    """Sorted hashes of all seen n-grams of 1 to 4 characters with their log10 probabilities, sorted hashes
    of the contexts with the log10 weight that they leave to shorter n-grams, and that of an unseen character."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray
    log_unseen: float


def _discounts(counts: DataFrame) -> list[float]:
    """D1, D2 and D3+ of modified Kneser-Ney from the counts of counts (0.5, 1, 1.5 where these give none)."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    if not (n1 and n2 and n3):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.05 * k), 0.95 * k) for k, d in enumerate(raw, 1)]


def _part(first: int, length: int) -> Column:
    """Some characters of an n-gram, counted from 0."""
    return F.substring("gram", WIDTH * first + 1, WIDTH * length)


def _sorted_hashes(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect (gram, value) as hashes in order and log10 of the values."""
    found = rows.toArrow()
    grams = found["gram"].combine_chunks().cast(pa.large_binary())
    ends = np.append(0, np.cumsum(pc.binary_length(grams).to_numpy())) // WIDTH
    chars = np.frombuffer(grams.buffers()[2] or b"", np.uint32, ends[-1])
    back = np.repeat(ends[1:], np.diff(ends)) - 1 - np.arange(len(chars))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * FACTORS[back], dtype=np.uint64)])
    keys = sums[ends[1:]] - sums[ends[:-1]]
    order = np.argsort(keys)
    return keys[order], np.log10(found["value"].to_numpy()[order]).astype(np.float32)


def fit_model(counts: DataFrame) -> NgramModel:
    """Interpolated modified Kneser-Ney model of 4-gram counts (gram, n), which are read several times."""
    tables = [counts]
    for k in range(ORDER - 1, 0, -1):  # of shorter n-grams: how many different characters came before
        shorter = tables[0].groupBy(_part(1, k).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        tables.insert(0, stored(shorter, "grams"))
    unseen = 1 / (tables[0].count() + 1)
    below = None
    grams, contexts = [], []
    for k, table in enumerate(tables, 1):
        d1, d2, d3 = _discounts(table)
        n = F.col("n")
        context = table.groupBy(_part(0, k - 1).alias("context")).agg(F.sum(n).alias("total"), (
            (F.count_if(n == 1) * d1 + F.count_if(n == 2) * d2 + F.count_if(n > 2) * d3) / F.sum(n)).alias("weight"))
        rows = table.withColumns({"context": _part(0, k - 1), "shorter": _part(1, k - 1)}).join(context, "context")
        if below is None:
            rows = rows.withColumn("lower", F.lit(unseen))
        else:
            rows = rows.join(below.select(F.col("gram").alias("shorter"), F.col("value").alias("lower")), "shorter")
        own = (n - F.when(n == 1, d1).when(n == 2, d2).otherwise(d3)) / F.col("total")
        below = stored(rows.select("gram", (own + F.col("weight") * F.col("lower")).alias("value")), "probabilities")
        grams.append(below)
        contexts.append(context.select(F.col("context").alias("gram"), F.col("weight").alias("value")))
    every = [_sorted_hashes(reduce(DataFrame.unionAll, found)) for found in (grams, contexts)]
    return NgramModel(*every[0], *every[1], float(np.log10(unseen)))


def _log_p(model: NgramModel, grams: Grams) -> np.ndarray:
    """log10 P(last character | those before it); an unseen n-gram backs off to shorter ones."""
    out = np.zeros(len(grams.keys))
    left, keys = np.arange(len(out)), grams.keys
    for k in range(ORDER, 0, -1):
        at, known = lookup(model.grams, keys)
        out[left[known]] += model.log_p[at[known]]
        left, keys = left[~known], keys[~known]
        if not len(left):
            return out
        before = np.zeros(len(left), np.uint64)
        for back in range(1, k):
            before += grams.chars[left, ORDER - 1 - back] * FACTORS[back - 1]
        at, known = lookup(model.contexts, before)
        out[left[known]] += model.log_weight[at[known]]
        keys = keys - grams.chars[left, ORDER - k] * FACTORS[k - 1]
    out[left] += model.log_unseen
    return out


def log_likelihoods(block: Block, model: NgramModel) -> np.ndarray:
    """Sum of log10 probabilities of all characters of each text."""
    grams, number, offsets = grams_of(block)
    sums = np.zeros(len(number) + 1)
    np.cumsum(_log_p(model, grams)[number], out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]

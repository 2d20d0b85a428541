"""Fill-in-the-middle training texts: a prefix, a middle and a suffix, with the middle moved to the end.

Cuts are drawn as numbers of characters, but a text is stored as UTF-8 bytes.
A learned rank index turns one into the other: straight segments map the rank
of a character to the byte at which it begins, each within a fixed error, and
the stored residual of the rank makes the prediction exact.  One index serves
all texts of a block, so the cuts of a whole batch are found with a few array
operations, also in very long texts.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.text_columns import documents, with_text_results
from hailstat.llm.word_arrays import Block, blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)

ERROR = 127  # the largest residual of a segment; fits one signed byte
LONGEST = 1 << 16  # ranks that one segment covers at most


class RankIndex(NamedTuple):
    """Segments (first rank, byte there, bytes and ranks to its end) and a residual for each rank."""

    first: np.ndarray
    base: np.ndarray
    rise: np.ndarray
    run: np.ndarray
    residual: np.ndarray

    def find(self, rank: np.ndarray) -> np.ndarray:
        """The exact offset at each rank."""
        s = np.searchsorted(self.first, rank, "right") - 1
        return _predict(rank - self.first[s], self.base[s], self.rise[s], self.run[s]) + self.residual[rank]


def _predict(steps: np.ndarray, base: np.ndarray, rise: np.ndarray, run: np.ndarray) -> np.ndarray:
    return base + steps * rise // run


def fit_rank_index(offsets: np.ndarray, error: int = ERROR, longest: int = LONGEST) -> RankIndex:
    """Cover increasing ``offsets`` with straight segments, each halved until it is off by at most ``error``."""
    n = len(offsets)
    residual = np.zeros(n, np.min_scalar_type(-max(1, error)))
    first = np.arange(0, n, longest, dtype=np.int64)
    last = np.minimum(first + longest, n) - 1
    done: list[np.ndarray] = [np.zeros((4, 0), np.int64)]
    while len(first):
        size = last - first + 1
        begins = np.cumsum(size) - size
        steps = np.arange(size.sum()) - np.repeat(begins, size)
        rank = steps + np.repeat(first, size)
        line = np.stack([first, offsets[first], offsets[last] - offsets[first], np.maximum(last - first, 1)])
        off = offsets[rank] - _predict(steps, *np.repeat(line[1:], size, axis=1))
        fits = np.maximum.reduceat(np.abs(off), begins) <= error
        within = np.repeat(fits, size)
        residual[rank[within]] = off[within]
        done.append(line[:, fits])
        first, last = first[~fits], last[~fits]
        half = (first + last) // 2
        first, last = np.concatenate([first, half + 1]), np.concatenate([half, last])
    segments = np.concatenate(done, axis=1)
    return RankIndex(*segments[:, np.argsort(segments[0])], residual)


class Cuts(NamedTuple):
    """For each text of a block: its characters, those before the middle and before the suffix, and both as bytes."""

    n: np.ndarray
    prefix: np.ndarray
    ahead: np.ndarray
    prefix_end: np.ndarray
    middle_end: np.ndarray


def cut_texts(block: Block, draws: np.ndarray) -> Cuts:
    """Cut each text at two places: its two draws modulo one more than its characters, the smaller first."""
    begins = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    rank = np.searchsorted(begins, block.offsets)
    n = np.diff(rank)
    places = np.sort(draws % (n + 1)[:, None], axis=1)
    at = fit_rank_index(begins).find(places + rank[:-1, None])
    return Cuts(n, places[:, 0], places[:, 1], at[:, 0], at[:, 1])


def restore(output: bytes, form: str) -> bytes:
    """The text that an output of this form was made from."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "psm":
        prefix, suffix = rest[len(PREFIX) :].split(SUFFIX)
    else:
        suffix, prefix = rest[len(SUFFIX) :].split(PREFIX)
    return prefix + middle + suffix


def random_draws(doc_id: str = "doc_id", seed: int = 1) -> Column:
    """Four 32-bit numbers that depend on the seed and a document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", name: str = "fim", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20, digests: bool = False,
                   keep: list[str] | None = None) -> DataFrame:
    """Rearrange ``percent`` per cent of the texts, and ``suffix_first_percent`` of those with the suffix in front.

    Adds a struct column ``name``: ``n`` characters, ``form`` (``psm``:
    ``<P>``prefix``<S>``suffix``<M>``middle; ``spm``: ``<S>``suffix``<P>``prefix``<M>``middle;
    ``plain``: the text as it is), ``prefix_chars``, ``middle_chars`` (null if
    plain) and ``output``.  With ``digests`` come the SHA-256 of the output and
    of the text restored from it instead.  Empty texts, null ones (which count
    as empty) and those that contain a mark stay plain.  Cuts follow from the
    id alone: rows with equal ids are cut at equal draws, null ids as one id.
    """
    def compute(texts: pa.Array, draws: pa.Array) -> dict[str, pa.Array]:
        drawn = draws.flatten().to_numpy().reshape(-1, 4)
        forms, results, restored = [], [], []
        chars = [np.zeros((3, 0), np.int64)]
        for block in blocks(texts):
            own = drawn[block.first : block.first + block.n_texts]
            cuts = cut_texts(block, own[:, :2])
            chars.append(np.stack([cuts.n, cuts.prefix, cuts.ahead - cuts.prefix]))
            raw = block.data.tobytes()
            plain = (own[:, 2] % 100 >= percent) | (cuts.n == 0)
            suffix_first = own[:, 3] % 100 < suffix_first_percent
            places = zip(block.offsets[:-1].tolist(), cuts.prefix_end.tolist(), cuts.middle_end.tolist(),
                         block.offsets[1:].tolist(), plain.tolist(), suffix_first.tolist(), strict=True)
            for start, a, b, end, as_is, spm in places:
                if as_is or any(raw.find(mark, start, end) >= 0 for mark in MARKS):
                    form, output = "plain", raw[start:end]
                elif spm:
                    form, output = "spm", b"".join([SUFFIX, raw[b:end], PREFIX, raw[start:a], MIDDLE, raw[a:b]])
                else:
                    form, output = "psm", b"".join([PREFIX, raw[start:a], SUFFIX, raw[b:end], MIDDLE, raw[a:b]])
                forms.append(form)
                results.append(hashlib.sha256(output).hexdigest() if digests else output)
                if digests:
                    restored.append(hashlib.sha256(restore(output, form)).hexdigest())
        n, prefix, middle = np.concatenate(chars, axis=1)
        is_plain = np.array([f == "plain" for f in forms], bool)
        found = {"n": pa.array(n), "form": pa.array(forms, pa.string()),
                 "prefix_chars": pa.array(prefix, mask=is_plain), "middle_chars": pa.array(middle, mask=is_plain)}
        if digests:
            return found | {"output_sha256": pa.array(results, pa.string()),
                            "restored_sha256": pa.array(restored, pa.string())}
        return found | {"output": pa.array(results, pa.binary()).cast(pa.string())}

    fields = "n long, form string, prefix_chars long, middle_chars long, " + (
        "output_sha256 string, restored_sha256 string" if digests else "output string")
    return with_text_results(docs, text, compute, fields, name, keep, given=random_draws(doc_id, seed))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged text, and of the text restored from it."""
    return fill_in_middle(documents(spark, data_dir), digests=True, keep=["doc_id"]).select("doc_id", "fim.*")

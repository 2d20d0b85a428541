"""Quality classifier by attention-based multiple-instance learning.

A document is a bag of passages of 64 words, and only the document has a
label.  Every passage is described by its mix of characters and by how much it
repeats; a layer encodes it, gated attention weighs the passages of a document
against each other, and the weighted mean of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.labelled import held_out, labelled_sample
from hailstat.llm.text_columns import documents, with_text_results
from hailstat.llm.word_arrays import SPACES, Block, blocks, hash_ranges, mix, words_of

PASSAGE_WORDS = 64

# Kinds of bytes that a passage's mix is made of: each of a-z, and six more.
SYMBOLS = 32
SPACE, DIGIT, CAPITAL, PUNCTUATION, SIGN, OTHER = range(26, 32)
TRAITS = SYMBOLS + 4


def _symbol_table() -> np.ndarray:
    table = np.full(256, OTHER, np.uint32)
    table[:128] = SIGN
    table[97:123] = np.arange(26)
    table[65:91] = CAPITAL
    table[48:58] = DIGIT
    table[list(b".,;:?!'\"()-")] = PUNCTUATION
    table[list(SPACES)] = SPACE
    return table


SYMBOL_OF = _symbol_table()


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Traits of every passage and the index of its text; a text without words is one passage of zeros.

    Traits: the square roots of the symbols' shares, the share of words that
    occurred before in the passage and of those equal to the word before them,
    the passage's length and its mean word length.
    """
    words = words_of(block)
    count = np.bincount(words.text, minlength=block.n_texts)
    n_passages = np.maximum(1, -(-count // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n_passages)])
    word_number = np.arange(len(words.text)) - np.concatenate([[0], np.cumsum(count)])[words.text]
    at = first[words.text] + word_number // PASSAGE_WORDS
    total = int(first[-1])

    traits = np.zeros((total, TRAITS), np.float32)
    if len(at):
        begins = np.flatnonzero(np.diff(at, prepend=-1))
        owner = np.zeros(len(block.data), np.int64)
        owner[words.start[begins]] = np.diff(at[begins], prepend=0)
        owner = np.cumsum(owner)
        symbols = np.bincount(owner * SYMBOLS + SYMBOL_OF[block.data], minlength=total * SYMBOLS)
        symbols = symbols.reshape(total, SYMBOLS)
        traits[:, :SYMBOLS] = np.sqrt(symbols / np.maximum(1, symbols.sum(1, keepdims=True)))
        hashes = hash_ranges(block, words.start, words.end, lower=True)
        n = np.maximum(1, np.bincount(at, minlength=total))
        new = np.unique(mix(hashes ^ mix(at.astype(np.uint64))), return_index=True)[1]
        equal = np.flatnonzero((hashes[1:] == hashes[:-1]) & (at[1:] == at[:-1])) + 1
        traits[:, SYMBOLS] = 1 - np.bincount(at[new], minlength=total) / n
        traits[:, SYMBOLS + 1] = np.bincount(at[equal], minlength=total) / n
        traits[:, SYMBOLS + 2] = n / PASSAGE_WORDS
        traits[:, SYMBOLS + 3] = np.minimum(4, np.bincount(at, words.end - words.start, total) / n / 8)
    return traits, np.repeat(np.arange(block.n_texts), n_passages)


class QualityModel(NamedTuple):
    """Standardisation of the traits, encoder, attention (two gates and a vector) and scorer."""

    mean: np.ndarray
    spread: np.ndarray
    encoder: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1)


def _forward(weights: list[np.ndarray], x: np.ndarray, bag: np.ndarray, n_bags: int) -> dict[str, np.ndarray]:
    """Scores of the bags, with what the gradient needs; x: standardised traits with a column of ones."""
    encoder, tanh_gate, sigmoid_gate, attention, scorer = weights
    code = _with_one(np.tanh(x @ encoder))
    t, s = np.tanh(code @ tanh_gate), _sigmoid(code @ sigmoid_gate)
    e = np.exp(np.clip((t * s) @ attention, -30, 30))
    a = e / np.bincount(bag, e, n_bags)[bag]
    starts = np.searchsorted(bag, np.arange(n_bags))
    pooled = np.add.reduceat(code * a[:, None], starts)
    return {"code": code, "t": t, "s": s, "a": a, "pooled": pooled, "p": _sigmoid(pooled @ scorer)}


def _gradients(weights: list[np.ndarray], x: np.ndarray, bag: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss."""
    _, tanh_gate, sigmoid_gate, attention, scorer = weights
    f = _forward(weights, x, bag, len(y))
    code, t, s, a = f["code"], f["t"], f["s"], f["a"]
    error = (f["p"] - y) / len(y)
    from_pooled = (error[:, None] * scorer)[bag]
    by_weight = (from_pooled * code).sum(1)
    by_logit = a * (by_weight - np.bincount(bag, a * by_weight, len(y))[bag])
    by_t = by_logit[:, None] * attention * s * (1 - t**2)
    by_s = by_logit[:, None] * attention * t * s * (1 - s)
    by_code = from_pooled * a[:, None] + by_t @ tanh_gate.T + by_s @ sigmoid_gate.T
    by_encoder = x.T @ (by_code[:, :-1] * (1 - code[:, :-1] ** 2))
    return [by_encoder, code.T @ by_t, code.T @ by_s, (t * s).T @ by_logit, f["pooled"].T @ error]


def fit_bags(x: np.ndarray, bag: np.ndarray, y: np.ndarray, codes: int = 16, gates: int = 8,
             epochs: int = 30, batch: int = 256, rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Train on passages sorted by bag with Adam; the random start and order are fixed."""
    rng = np.random.default_rng(7)
    mean, spread = x.mean(0), x.std(0) + 1e-2
    x = _with_one((x - mean) / spread)
    shapes = [(x.shape[1], codes), (codes + 1, gates), (codes + 1, gates), (gates,), (codes + 1,)]
    weights = [rng.normal(0, 1 / np.sqrt(s[0]), s) for s in shapes]
    first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    cuts = np.searchsorted(bag, np.arange(len(y) + 1))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for k in range(0, len(y), batch):
            own = np.sort(order[k : k + batch])
            rows = np.concatenate([np.arange(cuts[b], cuts[b + 1]) for b in own])
            local = np.repeat(np.arange(len(own)), cuts[own + 1] - cuts[own])
            step += 1
            for i, g in enumerate(_gradients(weights, x[rows], local, y[own])):
                g = g + decay * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, *weights)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 4, fold: int = 2,
                max_documents: int = 8000) -> QualityModel | None:
    """Fit on at most ``max_documents`` labelled documents that are not held out; None without any."""
    sample = labelled_sample(docs, labels, label, folds, fold, max_documents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                traits, text = passages(block)
                sizes = np.bincount(text, minlength=block.n_texts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes * TRAITS)]).astype(np.int32)),
                    pa.array(traits.ravel()))
                yield pa.record_batch({
                    "traits": lists, "label": batch.column(1).slice(block.first, block.n_texts)})

    known = sample.mapInArrow(encode, "traits array<float>, label int").toArrow()
    if not len(known):
        return None
    lists = known["traits"].combine_chunks()
    x = lists.flatten().to_numpy().reshape(-1, TRAITS).astype(np.float64)
    bag = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()) // TRAITS)
    return fit_bags(x, bag, known["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", name: str = "quality",
                  keep: list[str] | None = None) -> DataFrame:
    """Add a struct column ``name``: ``score``, the probability that a document is good, and ``n_passages``.

    The whole text is scored, row by row, so null or repeated ids are no
    special case.  Null and empty texts are one passage without words.  Without
    a model (nothing was labelled) every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        scores, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
        for block in blocks(texts):
            traits, text_of = passages(block)
            sizes.append(np.bincount(text_of, minlength=block.n_texts))
            if (m := shared.value) is None:
                scores.append(np.full(block.n_texts, 0.5))
            else:
                x = _with_one((traits - m.mean) / m.spread)
                scores.append(_forward(list(m[2:]), x, text_of, block.n_texts)["p"])
        return {"score": pa.array(np.concatenate(scores)), "n_passages": pa.array(np.concatenate(sizes))}

    return with_text_results(docs, text, compute, "score double, n_passages long", name, keep)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels), keep=["doc_id"])
    score = F.col("quality")["score"]
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), score.alias("score"),
                         (score >= 0.7).cast("int").alias("predicted"))

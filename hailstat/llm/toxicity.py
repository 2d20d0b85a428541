"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A document is the set of its character 5-grams (lower-case, white space as
spaces), hashed to 2**18 features.  Spark counts in how many toxic and other
labelled documents each feature occurs; the log ratio of the two smoothed
frequencies scales the feature, and a logistic regression is fitted on the
scaled features that tell the classes apart best.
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
from hailstat.llm.word_arrays import ASCII_LOWER, IS_SPACE, Block, blocks, mix

GRAM = 5
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

_NORMAL = np.where(IS_SPACE, 32, ASCII_LOWER).astype(np.uint64)


class ToxicityModel(NamedTuple):
    """Hashed features, their weights (ratio times coefficient) and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every 5-gram; none spans two texts."""
    n = len(block.data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = _NORMAL[block.data]
    grams = codes[:n].copy()
    for k in range(1, GRAM):
        grams |= codes[k : n + k] << np.uint64(8 * k)
    features = (mix(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    text = np.repeat(np.arange(block.n_texts), np.diff(block.offsets))
    whole = text[:n] == text[GRAM - 1 :]
    return text[:n][whole], features[whole]


def document_counts(sample: DataFrame) -> DataFrame:
    """Per feature, the documents of either label that have it: at most 2**18 rows, and as many from a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for block in blocks(batch.column(0)):
                text, feature = gram_features(block)
                pairs = np.unique(text << FEATURE_BITS | feature)
                toxic = labels[block.first + (pairs >> FEATURE_BITS)] == 1
                for k in (0, 1):
                    found[k] += np.bincount(pairs[toxic == k] & (FEATURES - 1), minlength=FEATURES)
        seen = np.flatnonzero(found.any(0))
        yield pa.record_batch({"feature": seen.astype(np.int32), "clean": found[0][seen], "toxic": found[1][seen]})

    counted = sample.select("text", "label").mapInArrow(count, "feature int, clean long, toxic long")
    return counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def present_features(texts: pa.Array, selected: np.ndarray) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """For each block, the distinct (text, position in ``selected``) pairs, as two arrays."""
    position = np.full(FEATURES, -1, np.int64)
    position[selected] = np.arange(len(selected))
    for block in blocks(texts):
        text, feature = gram_features(block)
        at = position[feature]
        hit = at >= 0
        pairs = np.unique(text[hit] * len(selected) + at[hit])
        yield block, pairs // max(1, len(selected)), pairs % max(1, len(selected))


def _fit_logistic(row: np.ndarray, column: np.ndarray, scale: np.ndarray, y: np.ndarray,
                  penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression on sparse 0/1 rows times ``scale``, by accelerated gradient steps.

    Both labels weigh the same in total, so that a rare one is not drowned out.
    """
    value = scale[column]
    n, k = len(y), len(scale)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (n - y.sum()))
    v, length = np.ones(k + 1), 1.0
    for _ in range(30):  # the largest curvature of the mean log loss, for the step size
        z = np.bincount(row, value * v[column], minlength=n) + v[k]
        z *= share
        v = np.append(np.bincount(column, value * z[row], minlength=k), z.sum())
        length = float(np.linalg.norm(v))
        v /= max(length, 1e-12)
    step = 1 / (0.3 * length + penalty)
    w = previous = np.zeros(k + 1)
    for t in range(steps):
        ahead = w + t / (t + 3) * (w - previous)
        z = np.bincount(row, value * ahead[column], minlength=n) + ahead[k]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * share
        gradient = np.append(np.bincount(column, value * error[row], minlength=k) + penalty * ahead[:k], error.sum())
        w, previous = ahead - step * gradient, w
    return w[:k], float(w[k])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 5, fold: int = 0,
                 max_documents: int = 20000, max_features: int = 2000, min_documents: int = 3,
                 penalty: float = 1e-2) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents that are not held out.

    Without documents of both labels the model scores every text with the
    smoothed share of toxic documents.
    """
    sample = labelled_sample(docs, labels, label, folds, fold, max_documents)
    by_label = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_clean, n_toxic = by_label.get(0, 0), by_label.get(1, 0)
    counts = document_counts(sample).where(F.col("clean") + F.col("toxic") >= min_documents).toPandas()
    p = (counts["toxic"].to_numpy() + 1) / (n_toxic + 2)
    q = (counts["clean"].to_numpy() + 1) / (n_clean + 2)
    ratio = np.log(p / q)
    gain = np.abs(p - q) / np.sqrt((p + q) / 2)  # how far the frequencies lie apart, against their spread
    order = np.lexsort((counts["feature"], -gain))[:max_features]
    selected, ratio = counts["feature"].to_numpy()[order].astype(np.int64), ratio[order]
    if not (n_clean and n_toxic):
        return ToxicityModel(selected[:0], ratio[:0], float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int32)] * len(batch)
            for block, text, at in present_features(batch.column(0), selected):
                cuts = np.searchsorted(text, np.arange(block.n_texts + 1))
                for i in range(block.n_texts):
                    found[block.first + i] = at[cuts[i] : cuts[i + 1]].astype(np.int32)
            yield pa.record_batch({"found": pa.array(found, pa.list_(pa.int32())), "label": batch.column(1)})

    known = sample.mapInArrow(rows, "found array<int>, label int").toArrow()
    lists = known["found"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    column = lists.flatten().to_numpy()
    coefficients, intercept = _fit_logistic(row, column, ratio, known["label"].to_numpy().astype(float), penalty)
    return ToxicityModel(selected, coefficients * ratio, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """Add a struct column ``name`` with the field ``score``, the probability that a text is toxic.

    Every row gets a score from its whole text, whatever its id; null and empty
    texts get that of a text without any feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        selected, weights, intercept = shared.value
        z = np.full(len(texts), intercept)
        for block, at_text, at in present_features(texts, selected):
            z[block.first : block.first + block.n_texts] += np.bincount(at_text, weights[at], block.n_texts)
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))}

    return with_text_results(docs, text, compute, "score double", name, keep)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    score = F.col("toxicity")["score"]
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))

"""Languages of a text as a mixture, found by expectation-maximisation.

Spark counts the character trigrams of every training document by language.
They give each word of a text a likelihood in each language.  A text is taken
for a mixture: every word is of one language, and the proportions are those
that make the whole text likeliest.  Further languages enter the mixture, the
strongest first, as long as they raise the likelihood by more than a penalty
that grows with the logarithm of the number of words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.labelled import held_out
from hailstat.llm.text_columns import documents, with_text_results
from hailstat.llm.word_arrays import BLOCK_BYTES, Block, blocks, mix

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
UNKNOWN = "und"  # the code for an undetermined language

# A task's count tables are passed on when it holds this many languages, so a
# column full of rare values takes no more memory than a clean one.
TABLES = 64

_SYMBOL = np.arange(1 << 16, dtype=np.uint64)  # ASCII letters in lower case, all else in ASCII as a gap
_SYMBOL[:128] = 0
_SYMBOL[97:123] = np.arange(97, 123)
_SYMBOL[65:91] = np.arange(97, 123)


class Trigrams(NamedTuple):
    """Hashed trigrams of a block's words in order, where each word's begin, and the text of each word."""

    feature: np.ndarray
    first: np.ndarray
    text: np.ndarray


def word_trigrams(block: Block) -> Trigrams:
    """Words are runs of letters (in ASCII) and other characters; each has as many trigrams as
    characters, the first and the last with the gap beside the word."""
    characters = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    codes = characters.astype(np.uint64)
    small = characters < len(_SYMBOL)
    codes[small] = _SYMBOL[characters[small]]
    begins = np.flatnonzero((block.data & 0xC0) != 0x80)
    starts = np.searchsorted(begins, block.offsets[:-1])  # character at which each text begins
    inside = codes > 0
    opens = np.ones(len(codes) + 1, bool)  # a word begins at a text's start or after a gap
    opens[1:-1] = ~inside[:-1]
    opens[starts] = True
    letters = np.flatnonzero(inside)
    new = opens[letters]
    last = opens[letters + 1] | ~np.append(inside, False)[letters + 1]
    before = np.where(new, 0, codes[letters - 1])
    after = np.where(last, 0, np.append(codes, np.uint64(0))[letters + 1])
    grams = before << np.uint64(42) | codes[letters] << np.uint64(21) | after
    first = np.flatnonzero(new)
    text = np.searchsorted(starts, letters[first], "right") - 1
    return Trigrams((mix(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), first, text)


class LanguageModel(NamedTuple):
    """Languages in alphabetical order and the log probability of each hashed trigram in each."""

    languages: list[str]
    log_p: np.ndarray


def trigram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each hashed trigram occurs in the texts of each language: (lang, feature, n)."""

    def passed_on(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for language, table in tables.items():
            seen = np.flatnonzero(table)
            yield pa.record_batch({"lang": pa.array([language] * len(seen), pa.string()),
                                   "feature": seen.astype(np.int32), "n": table[seen]})
        tables.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(FEATURES, np.int64))
        for batch in batches:
            found = batch.column(1).dictionary_encode()
            languages, code = found.dictionary.to_pylist(), found.indices.to_numpy()
            for block in blocks(batch.column(0)):
                grams = word_trigrams(block)
                of_word = code[block.first + grams.text]
                of_gram = np.repeat(of_word, np.diff(np.append(grams.first, len(grams.feature))))
                for k in np.unique(of_word).tolist():
                    tables[languages[k]] += np.bincount(grams.feature[of_gram == k], minlength=FEATURES)
                    if len(tables) >= TABLES:
                        yield from passed_on(tables)
        yield from passed_on(tables)

    known = docs.where(F.col(f"`{lang}`").isNotNull() & F.col(f"`{text}`").isNotNull())
    counted = known.select(F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang"))
    return counted.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from all texts with a language.  What reaches the driver is at most 65,536 counts a language."""
    counts = trigram_counts(docs, text, lang).toArrow()
    found = counts["lang"].combine_chunks().dictionary_encode()
    names = found.dictionary.to_pylist()
    order = np.argsort(np.array(names, object)) if names else np.zeros(0, np.int64)
    table = np.full((FEATURES, len(names)), smoothing)
    table[counts["feature"].to_numpy(), np.argsort(order)[found.indices.to_numpy()]] += counts["n"].to_numpy()
    return LanguageModel([names[i] for i in order], np.log(table / table.sum(0)).astype(np.float32))


def fit_mixture(likelihood: np.ndarray, text: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the log of the texts' likelihood
    with them, by expectation-maximisation.  ``text`` is sorted and has no gaps."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    size = np.diff(np.append(first, len(text)))[:, None]
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(steps):
        joint = likelihood * share[text]
        joint /= joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint, first) / size
    total = np.log((likelihood * share[text]).sum(1))
    return share, np.add.reduceat(total, first)


def select_languages(log_likelihood: np.ndarray, text: np.ndarray, n_texts: int,
                     penalty: float = 2.0, steps: int = 12) -> np.ndarray:
    """Proportions of the languages in each text; those that are not in its mixture have none.

    ``log_likelihood`` has a row for each word and a column for each language.
    The languages of a text are ranked by their share when all take part; sets
    of the first 1, 2, ... are compared by their log-likelihood, less
    ``penalty`` times log(words + 1) for each language after the first.
    """
    n_languages = log_likelihood.shape[1]
    chosen = np.zeros((n_texts, n_languages), np.float32)
    if not len(text):
        return chosen
    top = log_likelihood.max(1, keepdims=True)
    # no word is ruled out by its spelling alone: one in e^20 is as strange as it gets
    likelihood = np.exp(np.maximum(log_likelihood - top, -20)).astype(np.float32)
    present, text = np.unique(text, return_inverse=True)
    words = np.bincount(text)
    share, _ = fit_mixture(likelihood, text, np.ones((len(present), n_languages), np.float32), steps)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.full(len(present), -np.inf)
    open_texts = np.arange(len(present))
    for k in range(1, n_languages + 1):
        taken = np.isin(text, open_texts) if len(open_texts) < len(present) else slice(None)
        of_word = np.searchsorted(open_texts, text[taken])
        share, fit = fit_mixture(likelihood[taken], of_word, (rank[open_texts] < k).astype(np.float32), 1 if k == 1 else steps)
        score = fit - penalty * (k - 1) * np.log(words[open_texts] + 1)
        better = score > best[open_texts]
        open_texts = open_texts[better]
        best[open_texts] = score[better]
        chosen[present[open_texts]] = share[better]
        if not len(open_texts):
            break
    return chosen


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language",
                       keep: list[str] | None = None) -> DataFrame:
    """Add a struct column ``name``: ``lang`` with the largest share, its ``share``, and ``mix``, the shares of
    all languages of the text.

    Null and empty texts, and those without a letter, are undetermined
    (``und``, share 0, empty mix), as is every text if nothing was learned.  Of
    equal shares the first language by name counts.  A text whose letters were
    never seen has equal likelihoods and so the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col(f"`{text}`").cast("string").rlike(r"\p{L}"), F.lit(False))

    def compute(texts: pa.Array, letters: pa.Array) -> dict[str, pa.Array]:
        languages, log_p = shared.value
        share = np.zeros((len(texts), len(languages)), np.float32)
        if languages:
            for block in blocks(texts, BLOCK_BYTES // max(1, len(languages) // 4)):
                grams = word_trigrams(block)
                if len(grams.first):
                    likelihood = np.add.reduceat(log_p[grams.feature], grams.first)
                    share[block.first : block.first + block.n_texts] = select_languages(likelihood, grams.text, block.n_texts)
            share[~letters.to_numpy(zero_copy_only=False)] = 0
        row, column = np.nonzero(share > 0)
        order = np.lexsort((column, -share[row, column], row))
        row, column = row[order], column[order]
        cuts = np.searchsorted(row, np.arange(len(texts) + 1))
        names = np.array([*languages, UNKNOWN], object)
        first = np.append(column, 0)[cuts[:-1]] if len(row) else np.zeros(len(texts), np.int64)
        first = np.where(np.diff(cuts) > 0, first, len(languages))
        parts = pa.StructArray.from_arrays([pa.array(names[column], pa.string()),
                                            pa.array(share[row, column].astype(float))], ["lang", "share"])
        top = share.max(1).astype(float) if languages else np.zeros(len(texts))
        return {"lang": pa.array(names[first], pa.string()), "share": pa.array(np.minimum(top, 1.0)),
                "mix": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts)}

    return with_text_results(docs, text, compute, "lang string, share double, mix array<struct<lang: string, share: double>>",
                             name, keep, given=has_letter)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language, its share and the whole mix, learned from two thirds of the documents."""
    docs = documents(spark, data_dir)
    out = held_out("doc_id", 3, 1)
    found = identify_languages(docs, fit_languages(docs.where(~out)), keep=["doc_id"])
    return found.select("doc_id", out.alias("held_out"), F.col("language")["lang"].alias("lang_pred"),
                        F.col("language")["share"].alias("score"), F.col("language")["mix"].alias("mix"))

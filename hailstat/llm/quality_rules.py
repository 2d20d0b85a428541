"""Quality rules: fixed limits on repetition and length, then a perplexity band per language.

The language model counts character 4-grams over all documents
(``hailstat.llm.perplexity``).  A document is rejected when its perplexity lies
outside its language's band: garbled text is above it, machine-made repetition
below.  Short texts are first drawn towards their language's median; the band
is the median plus and minus ``width`` interquartile ranges of what results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.perplexity import TEXT_BYTES, NgramModel, count_grams, fit_model, log_likelihoods
from hailstat.llm.text_columns import documents, stored, unused_name, with_small_results
from hailstat.llm.word_arrays import Block, blocks, combine, hash_ranges, mix, text_sums, words_of

WINDOW = 8  # words in a window that counts as repeated

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "log_p double, n_bytes long")

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(block: Block, marks: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[block.offsets[1:]] - sums[block.offsets[:-1]]


def _own_key(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mix(hashes ^ mix(text.astype(np.uint64)))


def repeated_lines(block: Block, word_start: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.union1d(block.offsets[:-1], breaks + 1)
    start = start[start < len(block.data)]
    end = np.append(start[1:], len(block.data))
    end = end - ((end > start) & (block.data[end - 1] == 10))  # the line feed is no part of its line
    filled = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(block.offsets, start, "right") - 1
    first = np.unique(_own_key(text, hash_ranges(block, start, end)), return_index=True)[1]
    return text_sums(block, text) - text_sums(block, text[first])


def repeated_window_words(block: Block, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per text, words that lie in a window of 8 words found more than once in the text."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(block.n_texts, np.int64)
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    keys = _own_key(text[whole], combine([hashes[whole + k] for k in range(WINDOW)]))
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    again = whole[order[same[1:] | same[:-1]]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    return text_sums(block, text[np.cumsum(cover[:-1]) > 0])


def measure(texts: pa.Array, model: NgramModel) -> dict[str, pa.Array]:
    """The counts and the log-likelihood that the rules need, for each text."""
    parts = []
    for block in blocks(texts, TEXT_BYTES):
        words = words_of(block)
        inside = np.zeros(len(block.data) + 1, np.int8)
        inside[words.start] = 1
        inside[words.end] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        parts.append((
            text_sums(block, words.text),
            _per_text(block, inside & ((block.data & 0xC0) != 0x80)),
            _per_text(block, _SYMBOLS[block.data]),
            repeated_lines(block, words.start),
            repeated_window_words(block, words.text, hash_ranges(block, words.start, words.end)),
            log_likelihoods(block, model),
            np.diff(block.offsets),
        ))
    names = [f.split()[0] for f in MEASURES.split(", ")]
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0, np.int64)]] * len(names)
    kinds = [pa.float64() if n == "log_p" else pa.int64() for n in names]
    return {n: pa.array(np.concatenate(c), kind) for n, kind, c in zip(names, kinds, columns, strict=True)}


def apply_rules(docs: DataFrame, text: str = "text", lang: str = "lang", keep: list[str] | None = None,
                name: str = "rules", min_words: int = 20, max_repeat_percent: int = 30,
                width: float = 3.0, prior_bytes: int = 400, prior_documents: int = 100) -> DataFrame:
    """Add a struct column ``name`` with each document's measures and verdict.

    Fields: the counts, ``log_perplexity`` (log10 per byte), ``base_failed``
    (too few words, or too many in repeated windows) and ``kept``.  A short
    text says little about its perplexity, so it counts as if ``prior_bytes``
    more bytes had the language's median.  A language with few documents says
    little about its band, so the band of all documents counts as
    ``prior_documents`` more of them; rows without a language take that band.

    A null text counts as empty, and an empty text fails.  Repeated rows and
    null ids are judged row by row.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(fit_model(stored(count_grams(docs, text), "grams")))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return measure(texts, model.value)

    keep = docs.columns if keep is None else keep
    language = unused_name(docs, "language")
    tagged = docs.withColumn(language, F.col(f"`{lang}`").cast("string"))
    found = unused_name(tagged, "measures")
    measured = stored(with_small_results(tagged, text, compute, MEASURES, found, [*keep, language]), "measures")

    m = F.col(found)

    def with_quantiles(rows: DataFrame, value: Column, shares: list[float], own: str) -> DataFrame:
        """Add the quantiles of ``value`` in each row's language, drawn to those of all rows if it has few."""
        quantiles = F.percentile_approx(F.when(m["n_bytes"] > 0, value), shares, 10000)
        every = rows.agg(quantiles.alias("q")).first()["q"] or [0.0] * len(shares)
        common = F.array(*[F.lit(float(x)) for x in every])
        bands = rows.where(F.col(language).isNotNull()).groupBy(language).agg(
            F.count_if(m["n_bytes"] > 0).alias("_n"), quantiles.alias("_q"))
        blended = F.zip_with("_q", common, lambda a, b: (
            a * F.col("_n") + b * prior_documents) / (F.col("_n") + prior_documents))
        bands = stored(bands.select(language, blended.alias(own)), "bands")
        return rows.join(bands, language, "left").withColumn(own, F.coalesce(own, common))

    typical, own = unused_name(measured, "typical"), unused_name(measured, "q")
    measured = with_quantiles(measured, -m["log_p"] / m["n_bytes"], [0.5], typical)
    steadied = (-m["log_p"] + F.col(typical)[0] * prior_bytes) / (m["n_bytes"] + prior_bytes)
    measured = with_quantiles(measured, steadied, [0.25, 0.5, 0.75], own)
    q = F.col(own)
    spread = F.greatest(q[2] - q[0], F.lit(0.005))
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    verdict = F.struct(
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        steadied.alias("log_perplexity"),
        failed.alias("base_failed"),
        (~failed & (F.abs(steadied - q[1]) <= width * spread)).alias("kept"),
    )
    return measured.select(*[F.col(f"`{c}`") for c in keep], verdict.alias(name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition measures and whether the rules keep it."""
    judged = apply_rules(documents(spark, data_dir), keep=["doc_id"])
    return judged.select(
        "doc_id", *[F.col("rules")[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "log_perplexity")])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    name = unused_name(docs, "rules")
    return apply_rules(docs, name=name).where(F.col(name)["kept"]).drop(name)

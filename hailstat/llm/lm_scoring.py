"""Language-model scores of whole texts from counts in a log-frequency Bloom filter.

Spark counts all words of the training texts and all pairs of adjacent words.
The quantised counts go into a filter (``hailstat.llm.count_filter``) that
grows with them and that every worker gets.  A word's probability mixes its
share after the word before it with its share of all words.  Exact add-one
scores of the same words come along: frequent words are looked up in a
broadcast table of at most 2**20, all others in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.count_filter import PACKED, build_filter, merged, middle_count, pack_counts, packed, read_levels
from hailstat.llm.hash_tables import least_count, lookup, sorted_table
from hailstat.llm.labelled import held_out
from hailstat.llm.text_columns import documents, stored, unused_name, with_text_results
from hailstat.llm.word_arrays import Block, blocks, combine, hash_ranges, words_of

TABLE_WORDS = 1 << 20
COUNTED_AT_ONCE = 1 << 22  # different n-grams that a task holds before it passes them on
END, BEGIN = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179)  # stand for a text's end and begin

PARTS = ("n_tokens long, n_known long, log_counts double, score double, "
         "rare array<struct<gram:long,times:int>>")


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every token in order: the lower-cased words of each text, then its end."""
    words = words_of(block)
    hashes = hash_ranges(block, words.start, words.end, lower=True)
    text = np.concatenate([words.text, np.arange(block.n_texts)])
    order = np.argsort(text, kind="stable")
    return text[order], np.concatenate([hashes, np.full(block.n_texts, END)])[order]


def pairs_of(text: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token, the token before it (or the begin) and the hash of both."""
    before = np.concatenate([[BEGIN], tokens[:-1]]) if len(tokens) else tokens
    before[np.flatnonzero(np.diff(text, prepend=-1))] = BEGIN
    return before, combine([before, tokens])


def _added_up(batches: Iterator[pa.RecordBatch], pick) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes that ``pick`` takes from the blocks, with their counts; one may come again in a later part."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for block in blocks(batch.column(0)):
            parts.append(np.unique(pick(block), return_counts=True))
            if len(parts) > 8:
                parts = [merged(parts)]
                if len(parts[0][0]) > COUNTED_AT_ONCE:
                    yield parts.pop()
    if parts:
        yield merged(parts)


def count_words(texts: DataFrame) -> DataFrame:
    """Counts (gram, n) of all tokens, added up within tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _added_up(batches, lambda block: tokens_of(block)[1]):
            for k in range(0, len(grams), 1 << 16):
                yield pa.record_batch({"gram": grams[k : k + (1 << 16)].view(np.int64), "n": n[k : k + (1 << 16)]})

    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame) -> DataFrame:
    """Counts of all pairs of adjacent tokens, packed for the filter, which adds up those of different tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _added_up(batches, lambda block: pairs_of(*tokens_of(block))[1]):
            yield packed(grams, n)

    return texts.mapInArrow(count, PACKED)


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None,
                name: str = "lm", pair_share: float = 0.4) -> DataFrame:
    """Add a struct column ``name`` with each text's scores under a model of the ``training`` texts.

    Fields: ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 add-one probability,
    exact) and ``score`` (log10 probability of the mixed model).  Null and
    empty texts are just an end.  Rows are scored one by one, whatever their
    ids.  Without training texts every token counts as unseen.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(f"`{text}`").cast("string"))
    words = stored(count_words(texts), "words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    mass = totals["n"] + totals["v"] + 1
    table_least = least_count(words, TABLE_WORDS)
    table = sorted_table(words, table_least)
    filled = build_filter(pack_counts(words).unionByName(count_pairs(texts)))
    shared = spark.sparkContext.broadcast((table, filled))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        (grams, counts), filled = shared.value
        log_counts = np.log10(counts + 1.0)
        n_tokens, n_known, sums, scores, rare, rare_times, rare_sizes = ([] for _ in range(7))
        for block in blocks(texts):
            text, tokens = tokens_of(block)
            kinds, where = np.unique(tokens, return_inverse=True)
            at, known = lookup(grams, kinds)
            in_table = known[where]
            n_tokens.append(np.bincount(text, minlength=block.n_texts))
            n_known.append(np.bincount(text[in_table], minlength=block.n_texts))
            own = np.where(known, log_counts[at], 0.0) if len(grams) else np.zeros(len(kinds))
            sums.append(np.bincount(text, own[where], block.n_texts))

            counts_read = middle_count(read_levels(filled, kinds))
            p = ((counts_read + 1) / mass)[where]
            before, pairs = pairs_of(text, tokens)
            alone = np.append(0.0, counts_read[where[:-1]])
            alone[before == BEGIN] = counts_read[np.searchsorted(kinds, END)]  # as many texts begin as end
            pair_kinds, pair_where = np.unique(pairs, return_inverse=True)
            together = middle_count(read_levels(filled, pair_kinds))[pair_where]
            together = np.minimum(together, np.minimum(alone, counts_read[where]))  # more is a false positive
            mixed = np.where(alone > 0, (1 - pair_share) * p + pair_share * together / np.maximum(1, alone), p)
            scores.append(np.bincount(text, np.log10(np.minimum(1, mixed)), block.n_texts))

            other = np.flatnonzero(~in_table)
            order = other[np.lexsort((tokens[other], text[other]))]
            new = np.flatnonzero(np.append(True, (np.diff(text[order]) != 0) | (tokens[order][1:] != tokens[order][:-1]))
                                 ) if len(order) else order
            rare.append(tokens[order[new]])
            rare_times.append(np.diff(np.append(new, len(order))))
            rare_sizes.append(np.bincount(text[order[new]], minlength=block.n_texts))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        offsets = np.concatenate([[0], np.cumsum(join(rare_sizes, np.int64))]).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [pa.array(join(rare, np.uint64).view(np.int64)), pa.array(join(rare_times, np.int32))], ["gram", "times"])
        return {"n_tokens": pa.array(join(n_tokens, np.int64)), "n_known": pa.array(join(n_known, np.int64)),
                "log_counts": pa.array(join(sums, np.float64)), "score": pa.array(join(scores, np.float64)),
                "rare": pa.ListArray.from_arrays(pa.array(offsets), entries)}

    keep = docs.columns if keep is None else keep
    parts, row = unused_name(docs, "parts"), unused_name(docs, "row")
    scored = with_text_results(docs, text, compute, PARTS, parts, keep)
    scored = stored(scored.withColumn(row, F.monotonically_increasing_id()), "scores")

    # words beyond the table: their counts come by a join on the word, one row for each word of a text
    rare = scored.select(row, F.explode(F.col(parts)["rare"]).alias("r")).select(row, "r.gram", "r.times")
    seen = rare.join(words.where(F.col("n") < table_least), "gram").groupBy(row).agg(
        F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs"))
    s = F.col(parts)
    result = F.struct(
        s["n_tokens"].alias("n_tokens"),
        (s["n_known"] + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (s["log_counts"] + F.coalesce("_logs", F.lit(0.0)) - s["n_tokens"] * F.lit(float(np.log10(mass)))
         ).alias("base_score"),
        s["score"].alias("score"),
    )
    return scored.join(seen, row, "left").select(*[F.col(f"`{c}`") for c in keep], result.alias(name))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of the documents."""
    docs = documents(spark, data_dir)
    kept_out = held_out("doc_id", 7, 2)
    scored = score_texts(docs, docs.where(~kept_out), keep=["doc_id"])
    return scored.select("doc_id", kept_out.alias("held_out"), "lm.*")

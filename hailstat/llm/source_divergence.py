"""Which sources of a language use its words unlike the others, and by which terms.

A CountVectorizer turns every document into an exact sparse vector of term
counts.  Terms carry their language, so one pass finds the vocabulary of each
language, and a term is kept for the number of that language's documents that
have it.  The vectors are added up for each source.  Two sources are compared
by the squared differences of their smoothed term shares, relative to the
second one's share.

Shares are whole billionths and every sum is one of whole numbers, so results
do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstat.llm.text_columns import documents, stored
from hailstat.session import scratch_path

# Between terms: all of ASCII but letters.  Everything beyond ASCII belongs to a term.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SCALE = 1_000_000_000
ALL_TERMS = (1 << 31) - 1  # the largest vocabulary size that a CountVectorizer takes

MERGE_AT = 1 << 22  # entries of vectors that a task holds before it adds them up
ROWS_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def smoothed_share(count: Column, total: Column, size: Column) -> Column:
    """1 + floor(10^9 (count + 1) / (total + size)), exact for counts beyond 10^9 too."""
    wide = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + size).cast("decimal(19,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def add_vectors(vectors: DataFrame) -> DataFrame:
    """The sum of sparse vectors by (lang, source), as rows of index and n.

    ``vectors`` has the columns lang, source, index and n, the last two arrays.
    A task adds up its own documents first.
    """
    def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(place, np.concatenate(counts), len(key))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        keys, counts, waiting = [np.zeros(0, np.int64)], [np.zeros(0)], 0
        for batch in batches:
            lang, source, index, n = batch.columns
            group = [groups.setdefault(g, len(groups)) for g in zip(lang.to_pylist(), source.to_pylist(), strict=True)]
            keys.append(np.repeat(np.array(group, np.int64), np.diff(index.offsets.to_numpy())) << 32 | index.flatten().to_numpy())
            counts.append(n.flatten().to_numpy())
            waiting += len(counts[-1])
            if waiting > MERGE_AT + len(keys[0]):
                (key, count), waiting = merged(keys, counts), 0
                keys, counts = [key], [count]
        key, count = merged(keys, counts)
        names = list(groups)
        for at in range(0, len(key), ROWS_AT_ONCE):
            part = key[at : at + ROWS_AT_ONCE]
            group = [names[g] for g in (part >> 32).tolist()]
            yield pa.record_batch({"lang": pa.array([g[0] for g in group], pa.string()),
                                   "source": pa.array([g[1] for g in group], pa.string()),
                                   "index": (part & 0xFFFFFFFF).astype(np.int32),
                                   "n": count[at : at + ROWS_AT_ONCE].astype(np.int64)})

    added = vectors.select("lang", "source", "index", "n").mapInArrow(add, "lang string, source string, index int, n long")
    return added.groupBy("lang", "source", "index").agg(F.sum("n").alias("n"))


def count_terms(docs: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts by (lang, source, index) and the kept terms as (index, lang, term).

    ``docs`` has the columns text, lang and source, without nulls.
    """
    words = F.array_remove(F.split(F.translate("text", UPPER, LOWER), GAPS), "")
    terms = docs.select("lang", "source", F.transform(words, lambda w: F.concat("lang", F.lit("\0"), w)).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_documents), vocabSize=ALL_TERMS)
    model = vectorizer.fit(terms)
    path = scratch_path(docs.sparkSession, "vocabulary")
    model.save(path)  # Spark reads the terms back from there, without a copy in Python
    kept = docs.sparkSession.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("index", "term"))
    vocabulary = kept.select("index", F.substring("term", F.lit(1), F.length("term") - F.locate("\0", F.reverse("term"))).alias("lang"),
                             F.substring_index("term", "\0", -1).alias("term"))
    vector = F.unwrap_udt("vector")
    vectors = model.transform(terms).select("lang", "source", vector["indices"].alias("index"), vector["values"].alias("n"))
    return add_vectors(vectors), vocabulary


def shared_term_sums(terms: DataFrame) -> DataFrame:
    """For each two sources, what their common terms add to the sum made of single terms: (a, b, more).

    ``terms`` has one array ``uses`` for each term, of (id, p, p0): the sources
    that use it, their share of it and their share of an unused term.  A task
    adds up its terms before it passes anything on.
    """
    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "more")})
        for batch in batches:
            lists = batch.column(0)
            ids, p, p0 = (c.to_numpy() for c in lists.flatten().flatten())
            size = np.diff(lists.offsets.to_numpy())
            partners = np.repeat(size, size)  # for each use, how many uses its term has, and the first of them
            first = np.repeat(np.cumsum(size) - size, size)
            before = np.concatenate([[0], np.cumsum(partners)])
            at = 0
            while at < len(ids):
                end = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE, "right")) - 1)
                a = np.repeat(np.arange(at, end), partners[at:end])
                b = np.arange(len(a)) - (before[a] - before[at]) + first[a]
                more = f(p[a], p[b]) - f(p[a], p0[b]) - f(p0[a], p[b]) + f(p0[a], p0[b])
                found = pa.concat_tables([sums, pa.table({"a": ids[a], "b": ids[b], "more": more})])
                found = found.group_by(["a", "b"], use_threads=False).aggregate([("more", "sum")])
                sums = found.select(["a", "b", "more_sum"]).rename_columns(["a", "b", "more"])
                at = end
        yield from sums.to_batches()

    found = terms.select("uses").mapInArrow(add, "a long, b long, more long")
    return found.where("a <> b").groupBy("a", "b").agg(F.sum("more").alias("more"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language: (lang, source, part, item, value, rank).

    Part ``pair`` has a row for every other source of the language, with the
    divergence from it over all kept terms.  Part ``term`` has the ``top_terms``
    terms that the source uses more than its language does.  A term is kept if
    at least ``min_documents`` documents of the language have it.  Null texts,
    languages and sources count as empty strings; a source without a kept term
    has pairs only, and without any kept term in the language these are 0.
    Repeated rows count as often as they occur.  Equal values are ranked by item.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts, vocabulary = count_terms(docs, min_documents)
    counts = stored(counts, "term-counts")
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "used", "size"]).withColumn("id", F.monotonically_increasing_id()), "sources")
    unused = F.when(F.col("size") > 0, smoothed_share(F.lit(0), F.col("total"), F.col("size"))).otherwise(1)
    groups = groups.withColumn("p0", unused)

    uses = counts.join(groups, ["lang", "source"]).withColumn("p", smoothed_share(F.col("n"), F.col("total"), F.col("size")))
    terms = stored(uses.groupBy("lang", "size", "index").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("id", "p", "p0")).alias("uses")), "terms")

    pairs = _compare_pairs(groups, uses, shared_term_sums(terms))
    lang_totals = terms.groupBy("lang").agg(F.sum("n").alias("total"))
    share = smoothed_share(F.col("n"), F.col("total"), F.col("size"))
    typical = terms.join(lang_totals, "lang").select("index", share.alias("q"), F.explode("uses").alias("use"))
    p = F.col("use")["p"]
    above = typical.where(p > F.col("q")).select("index", F.col("use")["id"].alias("id"), divergence(p, F.col("q")).alias("value"))
    named = above.join(vocabulary.select("index", F.col("term").alias("item")), "index")
    found = pairs.select("id", F.lit("pair").alias("part"), "item", "value").unionAll(
        named.select("id", F.lit("term").alias("part"), "item", "value"))
    order = Window.partitionBy("id", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    ranked = ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    return ranked.join(groups.select("id", "lang", "source"), "id").select("lang", "source", "part", "item", "value", "rank")


def _compare_pairs(groups: DataFrame, uses: DataFrame, shared: DataFrame) -> DataFrame:
    """The divergence of each source from every other of its language: (id, item, value).

    Terms that only one of two sources uses need no pairing: they are counted
    by their share, of which a source has few different ones.
    """
    shares = uses.groupBy("id", "p").agg(F.count(F.lit(1)).alias("n")).groupBy("id").agg(
        F.collect_list(F.struct("p", "n")).alias("shares"))
    described = groups.join(shares, "id", "left")
    a = described.select(*[F.col(c).alias(f"a_{c}") for c in ("id", "lang", "size", "used", "p0", "shares")])
    b = described.select(*[F.col(c).alias(f"b_{c}") for c in ("id", "lang", "source", "used", "p0", "shares")])

    def total(of: str, each) -> Column:
        added = F.aggregate(of, F.lit(0).cast("long"), lambda sum_, s: sum_ + s["n"] * each(s["p"]))
        return F.coalesce(added, F.lit(0))

    both = a.join(b, (F.col("a_lang") == F.col("b_lang")) & (F.col("a_id") != F.col("b_id")))
    single = (
        total("a_shares", lambda p: divergence(p, F.col("b_p0")))
        + total("b_shares", lambda p: divergence(F.col("a_p0"), p))
        + (F.col("a_size") - F.col("a_used") - F.col("b_used")) * divergence(F.col("a_p0"), F.col("b_p0"))
    )
    both = both.select("a_id", "b_id", F.col("b_source").alias("item"), single.alias("single"))
    met = both.join(shared, (F.col("a_id") == F.col("a")) & (F.col("b_id") == F.col("b")), "left")
    return met.select(F.col("a_id").alias("id"), "item", (F.col("single") + F.coalesce("more", F.lit(0))).alias("value"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the documents table against the others of its language, and its most telling terms."""
    return audit_sources(documents(spark, data_dir))

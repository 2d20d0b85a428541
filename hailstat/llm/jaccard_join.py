"""Exact Jaccard join of texts on word n-grams, by token-combination prefixes.

A text is the set of its n-grams.  In one order for all texts, rare n-grams
first, two sets that are similar enough must meet early: each set is indexed
by a prefix of single rare n-grams, and where these do not suffice, the prefix
is extended and pairs of frequent n-grams are indexed instead.  (With n_c
n-grams of a frequent class in the prefix, only n_c - 1 differences can keep
all its pairs from being shared; the prefix ends when the classes together
exceed the differences that the threshold allows.)

Equal sets are one class from the start.  Among the sets that share an index
entry, each is first compared with the entry's most typical one, and where
this leaves sets of an entry in different components, with a few others of
them.  That settles the many small entries whose sets met by chance.  In the
rest, sets are joined by the differences from the typical set that they have in
common.  So a large group of near copies costs a few comparisons a member, and
no link between different components is missed.

Before a set is fetched for a comparison, a sketch of it decides whether that is
worth while: its n-grams counted in 256 buckets.  Two sets differ by at least as
many n-grams as their bucket counts do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstat.llm.components import connected_components
from hailstat.llm.count_filter import build_filter, pack_counts, read_levels
from hailstat.llm.hash_tables import least_count, lookup, sorted_table
from hailstat.llm.text_columns import documents, stored, unused_name, with_small_results, with_text_results
from hailstat.llm.word_arrays import Block, blocks, combine, hash_ranges, mix, words_of

TABLE_GRAMS = 1 << 21
COUNT_AT_ONCE = 1 << 22
SET_BYTES = 1 << 18  # texts whose sets are made at once: a word takes many times its bytes on the way
FILTER_BITS = 1 << 19  # of each segment; a false positive costs time only

BUCKETS = 256  # of a set's sketch
FURTHER_ROUNDS = 3  # each compares an entry's open sets with two of them

INDEX = "n long, key long, sketch array<tinyint>, singles array<struct<entry:long,place:int>>, pairs array<struct<entry:long,place:int>>"


def gram_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct word n-grams of each text, by text and hash.  A text of
    fewer words is one n-gram; without words it has none."""
    words = words_of(block)
    hashes = hash_ranges(block, words.start, words.end, lower=True)
    count = np.bincount(words.text, minlength=block.n_texts)
    left = np.cumsum(count)[words.text] - np.arange(len(hashes))  # words from here to the text's end
    first = np.append(True, words.text[1:] != words.text[:-1]) if len(hashes) else np.zeros(0, bool)
    starts = np.flatnonzero((left >= size) | first)
    parts = [np.where(left[starts] > k, hashes[np.minimum(starts + k, len(hashes) - 1)], np.uint64(k))
             for k in range(size)] if len(starts) else [np.zeros(0, np.uint64)]
    return _sorted_by_text(words.text[starts], combine(parts), distinct=True)


def _sorted_by_text(text: np.ndarray, value: np.ndarray, distinct: bool = False) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(value, kind="stable")
    order = order[np.argsort(text[order].astype(np.uint16 if len(text) and text[-1] < 1 << 16 else np.int64),
                             kind="stable")]
    text, value = text[order], value[order]
    if distinct and len(text):
        new = np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))
        text, value = text[new], value[new]
    return text, value


def set_keys(text: np.ndarray, grams: np.ndarray, n_texts: int) -> np.ndarray:
    """One hash for each text's set."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams), out=sums[1:])
    cuts = np.searchsorted(text, np.arange(n_texts + 1))
    return mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.diff(cuts).astype(np.uint64))


def sketches(text: np.ndarray, grams: np.ndarray, n_texts: int) -> np.ndarray:
    """How many of each text's n-grams fall in each bucket, 127 at most: one row a text."""
    bucket = (mix(grams) >> np.uint64(64 - (BUCKETS.bit_length() - 1))).astype(np.int64)
    counts = np.bincount(text * BUCKETS + bucket, minlength=n_texts * BUCKETS)
    return np.minimum(counts, 127).astype(np.int8).reshape(n_texts, BUCKETS)


def _ceil(percent: int, n: np.ndarray) -> np.ndarray:
    return -(-percent * n // 100)


def index_entries(text: np.ndarray, grams: np.ndarray, n_texts: int, percent: int,
                  table: np.ndarray, rank: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """(text, entry, place) of the single n-grams and of the pairs that index each set.

    ``place`` is how many of the set's n-grams the other set must lack if this
    entry is the first they share.  ``table`` has the frequent n-grams, ``rank``
    their places in order of frequency.
    """
    size = np.bincount(text, minlength=n_texts)
    allowed = size - _ceil(percent, size)
    alone = (allowed == 0) & (100 * size // percent == size)  # similar only to an equal set
    at, frequent = lookup(table, grams)
    key = grams >> np.uint64(1)
    key[frequent] = np.uint64(1 << 63) | rank[at[frequent]].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    grams, frequent = grams[order], frequent[order]
    place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
    n_rare = np.bincount(text[~frequent], minlength=n_texts)
    own = ~frequent & (place <= allowed[text]) & ~alone[text]
    singles = text[own], grams[own], place[own]

    more = frequent & ((n_rare <= allowed) & ~alone)[text]
    text, grams = text[more], grams[more]
    needed = allowed + 1 - n_rare
    # classes depend on the size, so a set is indexed for every power of two that a similar set may have
    low = np.frexp(np.maximum(1, _ceil(percent, size)).astype(float))[1]
    high = np.frexp(np.maximum(1, 100 * size // percent).astype(float))[1]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for level, wanted in ((low, np.ones(n_texts, bool)), (high, high > low)):
        chosen = wanted[text]
        t, g = text[chosen], grams[chosen]
        classes = np.maximum(1, (1 << level.astype(np.int64)) * (100 - percent) // 200)[t].astype(np.uint64)
        salt = mix(level.astype(np.uint64))[t]
        group = mix(g ^ salt) % classes
        by_class = np.argsort(group, kind="stable")
        by_class = by_class[np.argsort(t[by_class], kind="stable")]
        same = np.append(False, (t[by_class][1:] == t[by_class][:-1]) & (group[by_class][1:] == group[by_class][:-1])
                         ) if len(t) else np.zeros(0, bool)
        counts = np.zeros(len(t), np.int64)
        counts[by_class[same]] = 1  # all but the first of a class
        before = np.cumsum(counts) - counts
        starts = np.searchsorted(t, np.arange(n_texts))
        before -= np.append(before, 0)[np.minimum(starts, len(t))][t]
        taken = by_class[(before < needed[t])[by_class]]
        distance = 1
        while distance < len(taken):
            a, b = taken[:-distance], taken[distance:]
            both = (t[a] == t[b]) & (group[a] == group[b])
            if not both.any():
                break
            a, b = a[both], b[both]
            found.append((t[a], combine([g[a], g[b], salt[a]])))
            distance += 1
    pair_text = np.concatenate([t for t, _ in found])
    return singles, (pair_text, np.concatenate([e for _, e in found]), n_rare[pair_text])


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than once, and how often.  Sorts ``values`` in place, to take little memory."""
    values.sort()
    same = values[1:] == values[:-1]
    first = np.flatnonzero(same & ~np.append(False, same[:-1])) if len(same) else np.zeros(0, np.int64)
    last = np.flatnonzero(same & ~np.append(same[1:], False)) if len(same) else first
    return values[first], last - first + 2


def frequent_grams(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Counts (gram, n) of n-grams that several texts of a task share.

    An n-gram that a task sees once, or once in every four million, is not
    counted there.  The counts only decide the order, never the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, used = np.empty(COUNT_AT_ONCE, np.uint64), 0  # takes memory only as far as it is filled

        def shared(grams: np.ndarray) -> pa.RecordBatch:
            grams, n = repeated(grams)
            return pa.record_batch({"gram": grams.view(np.int64), "n": n})

        for batch in batches:
            for block in blocks(batch.column(0), SET_BYTES):
                grams = gram_sets(block, size)[1]
                if used + len(grams) > len(held):
                    yield shared(held[:used])
                    used = 0
                if len(grams) > len(held):
                    yield shared(grams)
                else:
                    held[used : used + len(grams)] = grams
                    used += len(grams)
        yield shared(held[:used])

    counted = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def _lists(text: np.ndarray, entry: np.ndarray, place: np.ndarray, n_texts: int) -> pa.Array:
    order = np.argsort(text, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_texts))]).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(entry[order].view(np.int64)), pa.array(place[order].astype(np.int32))],
                                      ["entry", "place"])
    return pa.ListArray.from_arrays(pa.array(offsets), rows)


def _indexed(docs: DataFrame, text: str, keep: list[str], name: str, size: int, percent: int) -> DataFrame:
    """Each row's set size, set key and index entries.

    Below 75 per cent, similar sets may differ so much in size that their
    classes of frequent n-grams would not agree.
    """
    if not 75 <= percent <= 100:
        raise ValueError(f"the similarity must lie between 75 and 100 per cent, not at {percent}")
    counts = stored(frequent_grams(docs, text, size), "grams")
    table, n = sorted_table(counts, max(2, least_count(counts, TABLE_GRAMS)))
    rank = np.empty(len(table), np.int64)
    rank[np.lexsort((table, n))] = np.arange(len(table))
    shared = docs.sparkSession.sparkContext.broadcast((table, rank))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        parts: dict[str, list[pa.Array]] = {"n": [], "key": [], "sketch": [], "singles": [], "pairs": []}
        for block in blocks(texts, SET_BYTES):
            of, grams = gram_sets(block, size)
            n = np.bincount(of, minlength=block.n_texts)
            keys = set_keys(of, grams, block.n_texts)
            first = np.zeros(block.n_texts, bool)  # equal sets of a block are indexed once
            first[np.unique(keys, return_index=True)[1]] = True
            singles, pairs = index_entries(of, grams, block.n_texts, percent, *shared.value)
            parts["n"].append(pa.array(n.astype(np.int64)))
            parts["key"].append(pa.array(keys.view(np.int64), mask=n == 0))
            cuts = pa.array(np.arange(block.n_texts + 1, dtype=np.int32) * BUCKETS)
            parts["sketch"].append(pa.ListArray.from_arrays(cuts, pa.array(sketches(of, grams, block.n_texts).ravel())))
            for column, found in (("singles", singles), ("pairs", pairs)):
                own = first[found[0]]
                parts[column].append(_lists(*(x[own] for x in found), block.n_texts))
        entry = pa.list_(pa.struct({"entry": pa.int64(), "place": pa.int32()}))
        kinds = {"n": pa.int64(), "key": pa.int64(), "sketch": pa.list_(pa.int8()), "singles": entry, "pairs": entry}
        return {c: pa.concat_arrays([*parts[c], pa.array([], kind)]) for c, kind in kinds.items()}

    return with_text_results(docs, text, compute, INDEX, name, keep)


def _may_match(n_a: Column, place_a: Column, n_b: Column, place_b: Column, percent: int) -> Column:
    """Whether two sets that first meet at these places can still overlap enough."""
    overlap = F.ceil((n_a + n_b) * percent / (100 + percent) - 1e-9)
    return (place_a <= n_a - overlap) & (place_b <= n_b - overlap)


def _sets(keys: DataFrame, docs: DataFrame, text: str, size: int) -> DataFrame:
    """(key, grams) of the sets whose key is in the column ``gram`` of ``keys``, and of a few others."""
    wanted = keys.distinct().withColumn("n", F.lit(1).cast("long"))
    chosen = docs.sparkSession.sparkContext.broadcast(build_filter(pack_counts(wanted), FILTER_BITS))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch.column(0), SET_BYTES):
                of, grams = gram_sets(block, size)
                keys = set_keys(of, grams, block.n_texts)
                cuts = np.searchsorted(of, np.arange(block.n_texts + 1))
                own = [i for i in np.flatnonzero((read_levels(chosen.value, keys) > 0) & (np.diff(cuts) > 0)).tolist()
                       if not (int(keys[i]) in seen or seen.add(int(keys[i])))]
                yield pa.record_batch({
                    "key": keys[own].view(np.int64),
                    "grams": pa.array([grams[cuts[i] : cuts[i + 1]].view(np.int64) for i in own],
                                      pa.list_(pa.int64()))})

    sets = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(fetch, "key long, grams array<long>")
    return sets.groupBy("key").agg(F.first("grams").alias("grams"))


def _similar(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def _with_sets(pairs: DataFrame, docs: DataFrame, text: str, size: int) -> DataFrame:
    """The pairs (a, b) of set keys with their sets, ``grams_a`` and ``grams_b``."""
    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("gram")), docs, text, size)
    return pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")  # one shuffle, read twice


def _most_differences(n_a: Column, n_b: Column, percent: int) -> Column:
    """How many n-grams at most are in one only of two similar sets of these sizes."""
    return n_a + n_b - 2 * F.ceil((n_a + n_b) * percent / (100 + percent) - 1e-9)


def _likely(pairs: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) without those whose sketches differ too much for similar sets."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    known = indexed.select("key", "n", "sketch").join(wanted, "key", "left_semi").groupBy("key").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    both = pairs.join(known.toDF("a", "n_a", "sketch_a"), "a").join(known.toDF("b", "n_b", "sketch_b"), "b")
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.abs(x.cast("int") - y)),
                        F.lit(0), lambda total, x: total + x)
    return both.where(apart <= _most_differences(F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _verified(pairs: DataFrame, indexed: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Of the candidate pairs (a, b) of set keys, those whose sets are similar enough."""
    pairs = stored(_likely(pairs, indexed, percent), "likely")
    return _with_sets(pairs, docs, text, size).where(_similar(
        F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a"), F.size("grams_b"), percent)
    ).select("a", "b")


def _by_differences(pairs: DataFrame, docs: DataFrame, text: str, size: int,
                    percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) of the sets ``a`` with their typical set ``b``, and pairs of the sets ``a`` that share
    one and may be similar; ``own`` is a's component.

    Each set is described by its differences from the typical set.  A set that
    is not similar to the typical one is similar to another only if the two
    have some of these differences in common, so prefixes of the differences
    are joined: what a set adds first, as that is rarer than what it lacks.
    Copies with edits of their own never meet, however many there are.
    """
    sets = _with_sets(pairs, docs, text, size)
    n, added = F.col("n"), F.col("added")
    most = F.floor(n * (100 - percent) / percent + 1e-9).cast("int")  # differences between it and any similar set
    differences = sets.select(
        F.col("b").alias("hub"), F.col("a").alias("key"), "own", F.size("grams_a").alias("n"),
        F.size("grams_b").alias("n_hub"), F.array_except("grams_a", "grams_b").alias("more"),
        F.array_except("grams_b", "grams_a").alias("less")).select(
        "hub", "key", "own", "n", "n_hub", F.size("more").alias("added"),
        (F.size("more") + F.size("less")).alias("size"),
        F.slice(F.concat("more", "less"), F.lit(1), most + 1).alias("prefix"))
    differences = stored(differences, "differences")
    to_hub = differences.where(_similar(n - added, n, F.col("n_hub"), percent)).select(
        F.col("key").alias("a"), F.col("hub").alias("b"))
    prefixes = differences.select("hub", "key", "own", "n", "size", F.posexplode("prefix").alias("place", "part"))
    one, two = (prefixes.select("hub", "part", *[F.col(c).alias(f"{c}_{side}") for c in (
        "key", "own", "n", "size", "place")]) for side in "ab")
    allowed = _most_differences(F.col("n_a"), F.col("n_b"), percent)
    shared = F.col("size_a") + F.col("size_b") - allowed  # twice the differences that they must share
    met = one.join(two, ["hub", "part"]).where(
        (F.col("key_a") < F.col("key_b")) & (F.col("own_a") != F.col("own_b"))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (2 * (F.col("size_a") - F.col("place_a")) >= shared) & (2 * (F.col("size_b") - F.col("place_b")) >= shared))
    return to_hub, met.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))


def _open_entries(sets: DataFrame) -> DataFrame:
    """The rows of entries in which sets of different components may still be similar, by their sizes, with
    the entry's ``first`` and ``last`` set."""
    one = F.struct("key", "own", "n")
    entries = sets.groupBy("entry", "level").agg(
        F.min("own").alias("_a"), F.max("own").alias("_b"), F.min("n").alias("_n"), F.max("most").alias("_most"),
        F.min(one).alias("first"), F.max(one).alias("last"))
    return stored(sets.join(entries.where("_a <> _b"), ["entry", "level"]).where(
        "n <= _most AND most >= _n").drop("_a", "_b", "_n", "_most"), "others")


def similar_sets(indexed: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """(node, label): components of the set keys that have a similar other set."""
    def entries(column: str) -> DataFrame:
        return indexed.select("key", "n", F.explode(column).alias("e")).select("e.entry", "key", "n", "e.place")

    typical = F.min(F.struct("place", "key", "n"))
    by_entry = Window.partitionBy("entry")
    # a rare n-gram's entry is small: its count lies below the table's least, but for one a task
    singles = entries("singles").select(
        "*", typical.over(by_entry).alias("hub"), F.min("key").over(by_entry).alias("_a"),
        F.max("key").over(by_entry).alias("_b"), (F.count("key").over(by_entry) > 2).alias("crowded")
    ).where("_a <> _b").drop("_a", "_b")
    # a frequent pair's may hold any share of the rows: partial minima, then a join that can be split
    pairs = entries("pairs")
    hubs = pairs.groupBy("entry").agg(typical.alias("hub"), F.min("key").alias("_a"), F.max("key").alias("_b"),
                                       (F.count("key") > 2).alias("crowded"))
    pairs = pairs.join(hubs.where("_a <> _b").select("entry", "hub", "crowded"), "entry")
    members = stored(singles.unionByName(pairs), "members")

    hub = F.col("hub")
    first = members.where((F.col("key") != hub["key"]) & _may_match(
        F.col("n"), F.col("place"), hub["n"], hub["place"], percent))
    links = stored(_verified(first.select(F.col("key").alias("a"), hub["key"].alias("b")), indexed, docs, text, size,
                             percent), "links")
    labels = connected_components(links)

    own = labels.toDF("key", "own")
    others = members.where(F.col("crowded") & (F.col("key") != hub["key"])).withColumn("hub_key", hub["key"]).join(
        own, "key", "left").withColumn("own", F.coalesce("own", "key"))
    # similar sets have sizes in one of the overlapping ranges, and neither is larger than the other's place allows
    others = others.withColumn("most", F.floor(
        (F.col("n") - F.col("place")) * (100 + percent) / percent + 1e-6) - F.col("n"))
    level = F.floor(F.log("n") / math.log(100 / min(percent, 99)) + 1e-9)
    others = others.select(
        "entry", F.explode(F.array(level, level + 1)).alias("level"), "key", "hub_key", "own", "n", "most")
    met = []
    for _ in range(FURTHER_ROUNDS):
        others = _open_entries(others)
        other = F.col("other")
        met.append(others.select("key", "own", "n", F.explode(F.array("first", "last")).alias("other")).where(
            (F.col("own") != other["own"])
            & (100 * F.least("n", other["n"]) >= percent * F.greatest("n", other["n"]))
        ).select(F.col("key").alias("a"), other["key"].alias("b")))
        others = others.where("key <> first.key AND key <> last.key").drop("first", "last")
    left = stored(_open_entries(others).select(
        F.col("key").alias("a"), F.col("hub_key").alias("b"), "own").distinct(), "left")
    to_hub, by_differences = _by_differences(left, docs, text, size, percent)
    late = _verified(reduce(DataFrame.unionByName, met, by_differences), indexed, docs, text, size, percent)
    return connected_components(links.unionByName(to_hub).unionByName(late))


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3,
                   percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row.

    Texts link when their sets of ``size``-word n-grams (A-Z lower-cased) have a
    Jaccard similarity of ``percent`` per cent or more; ``component_id`` is the
    smallest id that links lead to.  Null, empty and blank texts have no n-grams
    and link with nothing.  Repeated rows are copies of each other; a null id
    never becomes a component's id unless all its ids are null.
    """
    indexed = stored(_indexed(docs, text, [doc_id], "index", size, percent).select(doc_id, "index.*"), "index")
    labels = similar_sets(indexed, docs, text, size, percent)
    placed = indexed.select(F.col(doc_id).alias("doc_id"), "n", "key").join(labels.toDF("key", "label"), "key", "left")
    placed = placed.select("doc_id", "n", F.coalesce("label", "key").alias("label"))
    smallest = placed.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """The rows without near copies: of each component, the one with the smallest id, columns unchanged.

    Rows without a word in their text have no copies and stay.  Rows with equal
    id and equal n-grams are one row.
    """
    name = unused_name(docs, "found")
    indexed = stored(_indexed(docs, text, [doc_id], name, size, percent).select(
        F.col(doc_id).alias("id"), F.col(name)["key"].alias("key"), *[F.col(name)[c].alias(c) for c in (
            "n", "sketch", "singles", "pairs")]), "index")
    labels = similar_sets(indexed, docs, text, size, percent)
    # only sets that are in a component, or that several rows have, can lose a row
    shared = indexed.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id")).alias("first"))
    shared = shared.join(labels.toDF("key", "label"), "key", "left").where("rows > 1 OR label IS NOT NULL")
    kept = shared.groupBy(F.coalesce("label", "key").alias("label")).agg(
        F.min(F.struct("first", "key")).alias("best")).select("best.key", "best.first.id")
    shared = stored(shared.select("key").join(kept.withColumn("stays", F.lit(True)), "key", "left"), "copies")

    crowded = docs.sparkSession.sparkContext.broadcast(build_filter(pack_counts(
        shared.select(F.col("key").alias("gram"), F.lit(1).cast("long").alias("n"))), FILTER_BITS))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        keys, maybe = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for block in blocks(texts, SET_BYTES):
            of, grams = gram_sets(block, size)
            own = set_keys(of, grams, block.n_texts)
            keys.append(own.view(np.int64))
            maybe.append((read_levels(crowded.value, own) > 0) & (np.bincount(of, minlength=block.n_texts) > 0))
        return {"key": pa.array(np.concatenate(keys)), "maybe": pa.array(np.concatenate(maybe))}

    # rows that surely have no copy pass by; only the others are shuffled with their texts
    keyed = with_small_results(docs, text, compute, "key long, maybe boolean", name)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    few = keyed.where(F.col(name)["maybe"])
    judged = few.join(shared.toDF("_key", "_id", "_stays"), F.col(name)["key"] == F.col("_key"), "left")
    single = judged.where(F.col("_key").isNull()).select(*columns)
    chosen = judged.where(F.col("_stays") & F.col(f"`{doc_id}`").eqNullSafe(F.col("_id")))
    first = chosen.groupBy("_key").agg(F.first(F.struct(*columns)).alias("row")).select("row.*")
    return keyed.where(~F.col(name)["maybe"]).select(*columns).unionByName(single).unionByName(first)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of texts that it is nearly equal to."""
    return link_documents(documents(spark, data_dir))

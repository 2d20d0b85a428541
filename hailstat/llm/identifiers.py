"""Personal identifiers: fixed formats first, then bootstrapped contextual extraction.

E-mail addresses, IP addresses, card and phone numbers in their usual formats
are the seeds.  The word before an identifier is its lexical pattern.  Spark
scores the graph of patterns and identifiers in rounds: a pattern is as good as
the identifiers it introduces, an unknown identifier as good as its best
pattern.  Good patterns then mark identifiers that no format describes, such as
a phone number without its country code.

Everything is DataFrame expressions.  Offsets are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.text_columns import documents, stored, unused_name

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the checks of the character before keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What an unseen identifier may look like: digits with separators, or a name at a host without a dot.
UNSEEN = (r"(?:(?<![A-Za-z0-9+._@/-])[0-9(](?:[\x20().-]{0,2}[0-9]){6,18}(?![A-Za-z0-9@])"
          r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?![.A-Za-z0-9-]))")

# A text that lacks these has no match, which is cheaper to see than to search.
HINTS = {EMAIL: "@", IP: r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", CARD: r"[0-9](?:[\x20-]?[0-9]){11}", PHONE: r"\+[0-9]",
         UNSEEN: r"[0-9(](?:[\x20().-]{0,2}[0-9]){6}|@"}

_BLOCK = 256


def running_sums(sizes: Column) -> Column:
    """Sums up to each element.  Blocks of 256 keep the copying of growing arrays small."""
    def sums(values: Column) -> Column:
        start = F.array().cast("array<long>")
        return F.aggregate(values, start, lambda done, x: F.concat(
            done, F.array(x + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("long")))))

    count = F.ceil(F.size(sizes) / _BLOCK).cast("int")
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    parts = F.transform(numbers, lambda b: sums(F.slice(sizes, b * _BLOCK + 1, _BLOCK)))
    ends = sums(F.transform(parts, lambda p: F.element_at(p, -1)))
    return F.flatten(F.zip_with(parts, ends, lambda p, end: F.transform(
        p, lambda x: x + end - F.element_at(p, -1))))


def running_greatest(values: Column) -> Column:
    """The greatest number up to each element, in blocks as ``running_sums``."""
    def greatest(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array().cast("array<long>"), lambda done, x: F.concat(
            done, F.array(F.greatest(x, F.try_element_at(done, F.lit(-1))))))

    count = F.ceil(F.size(values) / _BLOCK).cast("int")
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    parts = F.transform(numbers, lambda b: greatest(F.slice(values, b * _BLOCK + 1, _BLOCK)))
    ends = greatest(F.transform(parts, lambda p: F.element_at(p, -1)))
    before = F.slice(F.concat(F.array(F.lit(0).cast("long")), ends), F.lit(1), count)
    return F.flatten(F.zip_with(parts, before, lambda p, b: F.transform(p, lambda x: F.greatest(x, b))))


_LAST_WORD = r"(?s)^.*(?<!\S)(\S++)\s*+$"  # searched from the end, so that long texts take one pass


def _scan(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: array of (size, value, before), ``size`` counting from the last
    match's end and ``before`` being the word ahead."""
    found = F.when(text.contains("@") if pattern == EMAIL else text.rlike(HINTS[pattern]), text).otherwise("")
    whole = rf"\G(?s:.*?)({pattern})"  # each begins where the last one ended, so the sizes add up to the places
    return F.zip_with(
        F.regexp_extract_all(found, F.lit(whole), F.lit(0)), F.regexp_extract_all(found, F.lit(whole), F.lit(1)),
        lambda part, value: F.struct(
            F.length(part).cast("long").alias("size"), value.alias("value"), F.lower(F.regexp_extract(
                F.substring(part, F.lit(1), F.length(part) - F.length(value)), _LAST_WORD, 1)).alias("before")))


def _placed(scanned: Column, ends: Column) -> Column:
    return F.zip_with(scanned, ends, lambda s, end: F.struct(
        (end - F.length(s["value"])).alias("start"), end.alias("end"), s["value"].alias("value"),
        s["before"].alias("before")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _seeds(placed: Column, kind: int) -> Column:
    return F.transform(F.filter(placed, lambda m: _valid(KINDS[kind], m["value"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value"),
        m["before"].alias("before")))


def mark(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add a struct column ``name``: ``seeds`` in the fixed formats by start, and ``others`` that might be identifiers.

    The column is made in steps, each reading the last one's results several
    times: in a single expression Spark would search the text as often.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    patterns = (EMAIL, IP, CARD, PHONE, UNSEEN)
    places = range(len(patterns))
    step = F.col(name)
    out = docs.withColumn(name, F.struct(*[_scan(value, p).alias(f"m{k}") for k, p in enumerate(patterns)]))
    out = out.withColumn(name, F.struct(
        *[step[f"m{k}"].alias(f"m{k}") for k in places],
        *[F.transform(step[f"m{k}"], lambda m: m["size"]).alias(f"s{k}") for k in places]))
    out = out.withColumn(name, F.struct(*[
        _placed(step[f"m{k}"], running_sums(step[f"s{k}"])).alias(f"m{k}") for k in places]))
    out = out.withColumn(name, F.struct(
        F.array_sort(F.concat(*[_seeds(step[f"m{k}"], k) for k in range(len(KINDS))])).alias("seeds"),
        step[f"m{len(KINDS)}"].alias("others")))
    return out.withColumn(name, F.struct(step["seeds"].alias("seeds"), F.filter(step["others"], lambda o: ~F.exists(
        step["seeds"], lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))).alias("others")))


def learn_patterns(marked: DataFrame, name: str, rounds: int = 3, least_score: float = 0.8,
                   least_seeds: int = 5) -> DataFrame:
    """(before, kind, score): words that introduce identifiers, with the kind they introduce most.

    A pattern's score is the mean score of the different identifiers after it,
    with one more that scores nothing.  It holds once ``least_seeds`` of them
    are sure, that is, of its kind with ``least_score`` or more.  An identifier
    in a fixed format scores 1; any other takes the score and kind of the best
    pattern that held in the round before, and so can make a further word a pattern.
    """
    edges = [marked.select(F.explode(F.col(name)[part]).alias("m")).select(
        "m.before", F.xxhash64("m.value").alias("value"),
        (F.col("m.kind") if part == "seeds" else F.lit(None).cast("int")).alias("seed")) for part in ("seeds", "others")]
    graph = stored(edges[0].unionByName(edges[1]).where("before <> ''").groupBy("before", "value").agg(
        F.max("seed").alias("seed")), "patterns")

    def patterns(known: DataFrame) -> DataFrame:
        by_kind = graph.join(known, "value").groupBy("before", "kind").agg(
            F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"),
            F.count_if(F.col("score") >= least_score).alias("sure"))
        return by_kind.groupBy("before").agg(
            (F.sum("total") / (F.sum("n") + 1)).alias("score"),
            F.max(F.when(F.col("kind").isNotNull(), F.struct("sure", "kind"))).alias("most"),
        ).where(F.col("most.sure") >= least_seeds).select("before", "most.kind", "score")

    seeds = graph.groupBy("value").agg(F.max("seed").alias("kind"))
    known = seeds.withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for _ in range(rounds):
        best = graph.join(patterns(known), "before", "left").groupBy("value").agg(
            F.max("seed").alias("seed"), F.max(F.when(F.col("kind").isNotNull(), F.struct("score", "kind"))).alias("best"))
        known = stored(best.select("value", F.coalesce("seed", "best.kind").alias("kind"), F.when(
            F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.score", F.lit(0.0))).alias("score")), "scores")
    return patterns(known).where(F.col("score") >= least_score)


def _numbered(marked: DataFrame, row: str) -> DataFrame:
    """The marked rows, stored with a number each in the column ``row``."""
    return stored(marked.withColumn(row, F.monotonically_increasing_id()), "marked")


def add_identifiers(marked: DataFrame, name: str, patterns: DataFrame, row: str) -> DataFrame:
    """Replace ``name`` by (seeds, spans): ``spans`` adds the others that a pattern introduces.  Both are
    arrays of (start, kind, end) by start, ``kind`` being a position in ``KINDS``.  ``row`` numbers the rows."""
    others = marked.select(F.col(row).alias("row"), F.explode(F.col(name)["others"]).alias("o")).select(
        "row", "o.before", "o.start", "o.end").where("before <> ''")
    # stored, so that Spark knows how small it is before it would shuffle the documents
    introduced = stored(others.join(patterns, "before").groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("more")), "introduced")
    more = unused_name(marked, "more")
    seeds = F.transform(F.col(name)["seeds"], lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    spans = F.when(F.col(more).isNull(), seeds).otherwise(F.array_sort(F.concat(seeds, F.col(more))))
    return marked.join(introduced.toDF(row, more), row, "left").withColumn(
        name, F.struct(seeds.alias("seeds"), spans.alias("spans"))).drop(row, more)


def span_text(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, found): the identifiers of each row's whole text, as ``add_identifiers`` gives them.

    Null and empty texts have none.  Rows are told apart by numbers of their
    own, so null and repeated ids are no special case.
    """
    marked = _numbered(mark(docs, text, unused_name(docs, "found")).select(
        F.col(doc_id).alias("doc_id"), F.col(unused_name(docs, "found")).alias("found")), "row")
    return add_identifiers(marked, "found", learn_patterns(marked, "found"), "row")


def mask_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every identifier in ``text`` replaced by its kind, such as ``[email]``.

    Where identifiers overlap, they are replaced together, by the first's kind.
    """
    name = unused_name(docs, "found")
    row = unused_name(docs, "row")
    marked = _numbered(mark(docs, text, name), row)
    found = add_identifiers(marked, name, learn_patterns(marked, name), row)
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.col(name)["spans"]
    # how far the spans before each one reach; nothing is left to keep where that is beyond its start
    reach = F.concat(F.array(F.lit(0).cast("long")), running_greatest(F.transform(spans, lambda s: s["end"])))
    pieces = F.zip_with(spans, F.slice(reach, F.lit(1), F.size(spans)), lambda s, done: F.when(
        s["start"] >= done, F.concat(
            F.substring(F.col(text), (done + 1).cast("int"), (s["start"] - done).cast("int")),
            F.lit("["), F.get(names, s["kind"]), F.lit("]"))).otherwise(""))
    tail = F.substring(F.col(text), (F.element_at(reach, -1) + 1).cast("int"), F.length(text))
    masked = F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), tail)).otherwise(F.col(text))
    return found.withColumn(text, masked).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of identifiers by kind, and where they are."""
    found = find_identifiers(documents(spark, data_dir))
    seeds = F.col("found")["seeds"]
    kinds = F.transform(seeds, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(seeds), 256).alias("base_sha256"),
                        span_text(F.col("found")["spans"]).alias("spans"))

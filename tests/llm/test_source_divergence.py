"""The source audit against a plain version in whole numbers, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hailstat.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, vector string"


def plain_version(rows, min_documents, top):
    in_documents, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        groups[lang].add(source)
        in_documents[lang].update(set(words))
        uses[lang, source].update(words)
    out = []
    for lang, sources in groups.items():
        kept = sorted((w for w, n in in_documents[lang].items() if n >= min_documents), key=str.encode)

        def shares(counts, kept=kept):
            total = sum(counts[w] for w in kept)
            return [1 + 10**9 * (counts[w] + 1) // (total + len(kept)) for w in kept]

        q_all = shares(sum((uses[lang, s] for s in sources), Counter()))
        p_of = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum((p - q) ** 2 // q for p, q in zip(p_of[s], p_of[o], strict=True)), o) for o in sources if o != s]
            terms = [((p - q) ** 2 // q, w) for w, p, q in zip(kept, p_of[s], q_all, strict=True) if uses[lang, s][w] and p > q]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["Sea", "sea", "ÉTÉ", "été", "a1b", "don't", "😀x", "stone", "the", "THE", "of", *(f"w{c}" for c in "abcdefghij")]
    made = []
    for i in range(300):
        source = rng.choice(["hot", "hot", "hot", "b", "c", None, ""])
        text = " ".join(rng.choices(words, [1 + (hash_ * 7 + len(source or "")) % 5 for hash_ in range(len(words))], k=rng.randrange(30)))
        made.append((i, text, rng.choice(["en", "en", "fr", None]), source))
    return [*made, made[0], made[0], (300, None, "en", "silent"), (301, "12 34", "xx", "alone"), (302, "rare words", "xx", "other"),
            (303, "sea " * 20_000, "en", "long"), (304, "the", "en\0fr", "odd")]


def test_equals_plain_version(spark, rows, tmp_path):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in sd.audit_sources(docs, top_terms=5).collect())
    assert got == plain_version(rows, 3, 5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sd.source_audit(spark, str(tmp_path))
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"),
                            ("value", "bigint"), ("rank", "int")]
    assert sorted(tuple(r) for r in found.collect()) == plain_version(rows, 3, 200)


def test_small_blocks_of_pairs(spark, rows, monkeypatch):
    terms = spark.createDataFrame([([(1, 5, 2), (2, 9, 3), (3, 4, 4)],), ([(2, 8, 3), (1, 7, 2)],)],
                                  "uses array<struct<id: long, p: long, p0: long>>").coalesce(1)
    whole = sorted(tuple(r) for r in sd.shared_term_sums(terms).collect())
    monkeypatch.setattr(sd, "PAIRS_AT_ONCE", 2)
    assert sorted(tuple(r) for r in sd.shared_term_sums(terms).collect()) == whole
    assert len(whole) == 6


def test_no_rows_and_no_kept_terms(spark):
    assert sd.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    few = spark.createDataFrame([(1, "one two", "en", "a", "", ""), (2, "one", "en", "b", "", "")], SCHEMA)
    assert sorted(tuple(r) for r in sd.audit_sources(few).collect()) == [
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]

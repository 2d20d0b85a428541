"""Languages found in made-up texts: held-out accuracy, mixtures, and a plain version of the mixture fit."""

import math
import random
import zlib

import numpy as np
import pytest

from hailstat.llm import language_mix as lm

SYLLABLES = {
    "en": ["the", "ing", "wh", "and", "sh", "ou", "ly"],
    "fr": ["eau", "é", "que", "oi", "les", "ç", "ment"],
    "ru": ["ст", "ов", "при", "на", "ать", "ы", "ко"],
    "zh": ["的", "是", "不", "我", "有", "大", "人"],
}
SCHEMA = "doc_id long, text string, lang string, language string, _text string"


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(i, prose(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(1, 60)), lang) for i in range(400)]
    return made + [(400, None, "en"), (401, "", "fr"), (402, "12 - 34!", "en"), (403, "العربية", None),
                   (404, prose(rng, "en", 30_000), "en"), made[0], (405, "123 ½ ∑", "fr")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)


def test_languages_of_held_out_documents(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = lm.document_languages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score", "mix"]
    got = found.collect()
    assert len(got) == len(rows)
    truth = {i: lang for i, _, lang in rows}
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1
        if r.doc_id in (400, 401, 402, 405):
            assert (r.lang_pred, r.score, r.mix) == ("und", 0, [])
        else:
            assert r.lang_pred in SYLLABLES and r.score == pytest.approx(r.mix[0].share)
            assert sum(m.share for m in r.mix) == pytest.approx(1, abs=1e-5)
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(held) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_mixed_texts_have_both_languages(spark, docs):
    rng = random.Random(5)
    mixed = spark.createDataFrame([(1, prose(rng, "en", 60) + " " + prose(rng, "fr", 30)), (2, prose(rng, "ru", 5))],
                                  "doc_id long, text string")
    found = {r.doc_id: r.language for r in lm.identify_languages(mixed, lm.fit_languages(docs)).collect()}
    assert [m.lang for m in found[1].mix] == ["en", "fr"]
    assert found[1].share == pytest.approx(2 / 3, abs=0.05)
    assert [m.lang for m in found[2].mix] == ["ru"]


def test_nothing_learned_and_empty_table(spark, docs):
    nothing = lm.fit_languages(docs.where("lang is null"))
    assert {r.language.lang for r in lm.identify_languages(docs.drop("language"), nothing).collect()} == {"und"}
    none = docs.drop("language").limit(0)
    assert lm.identify_languages(none, lm.fit_languages(docs)).collect() == []


def test_selection_equals_plain_version():
    rng = np.random.default_rng(2)
    n_texts, languages, penalty, steps = 30, 3, 2.0, 12
    text = np.sort(rng.integers(0, n_texts, 400))
    log_p = np.log(rng.dirichlet([0.3] * languages, 400))
    got = lm.select_languages(log_p, text, n_texts, penalty, steps)
    for t in range(n_texts):
        p = np.exp(np.maximum(log_p - log_p.max(1, keepdims=True), -20))[text == t]
        if not len(p):
            assert not got[t].any()
            continue

        def em(allowed, steps, p=p):
            share = [a / sum(allowed) for a in allowed]
            for _ in range(steps):
                joint = [[x * s for x, s in zip(row, share, strict=True)] for row in p]
                share = [sum(j[k] / sum(j) for j in joint) / len(p) for k in range(languages)]
            return share, sum(math.log(sum(x * s for x, s in zip(row, share, strict=True))) for row in p)

        first = em([1] * languages, steps)[0]
        order = sorted(range(languages), key=lambda k, first=first: -first[k])
        best, chosen = -math.inf, None
        for k in range(1, languages + 1):
            share, fit = em([i in order[:k] for i in range(languages)], steps)
            if fit - penalty * (k - 1) * math.log(len(p) + 1) <= best:
                break
            best, chosen = fit - penalty * (k - 1) * math.log(len(p) + 1), share
        assert got[t] == pytest.approx(chosen, abs=1e-4)

"""Fill-in-the-middle texts against a plain version of the same rule, on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from hailstat.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, fim string, _text string, _given string"


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = ["".join(rng.choice("ab é😀\n<P") for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "x", "a<S>b", "<P", "é" * 100_000 + "a" * 100_000 + "😀" * 70_000, texts[4]]
    made = [(i, t) for i, t in enumerate(texts)]
    return [*made, made[9], (None, "no id at all"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], SCHEMA).repartition(3)


def test_equals_plain_version(docs, rows):
    found = fim.fill_in_middle(docs, name="made")
    assert found.columns == [*docs.columns, "made"]
    got = sorted((repr((r.doc_id, r.text)), *r.made) for r in found.collect())
    assert got == sorted((repr(r), *plain_version(*r)) for r in rows)
    assert {g[2] for g in got} == {"plain", "psm", "spm"}


def test_every_output_restores_its_text(docs):
    for r in fim.fill_in_middle(docs, name="made").collect():
        assert fim.restore(r.made.output.encode(), r.made.form).decode() == (r.text or "")


def test_digests_of_a_stored_table(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = fim.fill_in_middle_digests(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    want = sorted(repr((i, *(p := plain_version(i, t))[:4], sha(p[4]), sha(t))) for i, t in rows)
    assert sorted(repr(tuple(r)) for r in found.collect()) == want


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("error", [0, 3, 127])
def test_rank_index_is_exact_and_error_bounded(error):
    rng = np.random.default_rng(error)
    offsets = np.cumsum(np.concatenate([rng.integers(1, 5, 3000), np.ones(3000, int), np.full(3000, 4)]))
    index = fim.fit_rank_index(offsets, error, longest=4096)
    assert (index.find(np.arange(len(offsets))) == offsets).all()
    assert np.abs(index.residual.astype(int)).max() <= error
    assert len(index.first) < len(offsets)

import random
import resource
import time

import pyarrow as pa

from hailstat.llm.decontamination import _matches_of_texts, make_passages

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def test_every_quote_of_103_bytes_is_found_wherever_it_begins():
    items = [prose(150) for _ in range(20)]
    passages = make_passages(items, 0.06)
    texts, wanted = [], []
    for i in range(400):
        item = rng.randrange(len(items))
        begin = rng.randrange(len(items[item]) - 103)
        texts.append(prose(40) + " " + items[item][begin : begin + 103] + " " + prose(40))
        wanted.append(item)
    found = _matches_of_texts(pa.array(texts + [prose(200) for _ in range(100)]), passages).to_pylist()
    assert [[m["item"] for m in f] for f in found] == [[w] for w in wanted] + [[]] * 100


def test_quotes_with_edits_are_found():
    items = [prose(60) for _ in range(10)]
    passages = make_passages(items, 0.06)
    texts = []
    for item in items:
        quote = list(item[50:250])
        for place in (20, 70, 110, 160):
            quote[place] = rng.choice(["", "#", "##"])
        texts.append(prose(30) + "".join(quote) + prose(30))
    assert [[m["item"] for m in f] for f in _matches_of_texts(pa.array(texts), passages).to_pylist()] == [
        [i] for i in range(10)]


def test_long_repeats_need_little_memory_and_time():
    items = [prose(30) + "-" * 96 + prose(30), "=-" * 3000, prose(40)]
    passages = make_passages(items, 0.06)
    before, began = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.monotonic()
    texts = ["-" * 1_000_000, "-" * 300, "-=" * 500_000 + items[2], "-" * 90, None, ""]
    found = _matches_of_texts(pa.array(texts), passages).to_pylist()
    assert [sorted(m["item"] for m in f) for f in found] == [[0], [0], [1, 2], [], [], []]
    assert found[0][0]["start"] == 0 and found[0][0]["end"] > 999_990
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1_000_000  # kilobytes
    assert time.monotonic() - began < 60

"""Encoding and decoding with a public word-level BPE vocabulary.

Frequent words of the corpus are encoded once and compiled into a transducer
(``hailstat.llm.lexicon``) that every task maps into memory.  A word that it
lacks is merged pair by pair, exactly as the vocabulary's merge list says, and
many such words are merged together in arrays.  The lexicon changes only the
speed: ids never depend on it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.lexicon import Lexicon, compile_lexicon
from hailstat.llm.text_columns import documents, with_text_results
from hailstat.llm.word_arrays import blocks

VOCABULARY = "word_bpe_49k.json"


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merger:
    """A vocabulary file of the ``tokenizers`` library (byte-level BPE with a word-end suffix)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        byte_of = _byte_characters()
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.inner[byte] = vocabulary[character]
            self.last[byte] = vocabulary[character + suffix]
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] << 20 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank, self._merged = keys[order], order, pairs[order, 2]
        tokens = {i: t.encode() for t, i in (vocabulary | self.special).items()}
        self.spelling = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's begin (one more at the end)."""
        count = np.zeros(len(words), np.int64)
        if not words:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        length = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol = self.inner[data]
        ends = np.cumsum(length) - 1
        symbol[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), length)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self._rank)
        while len(symbol):
            key = symbol[:-1] << 20 | symbol[1:]
            at = np.minimum(np.searchsorted(self._keys, key), none - 1)
            fits = (self._keys[at] == key) & (word[1:] == word[:-1])
            rank = np.append(np.where(fits, self._rank[at], none), none)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(word))))
            finished = best == none
            if finished.any():
                done.append((word[finished], symbol[finished]))
            chosen = np.flatnonzero((rank == best) & ~finished)
            # of overlapping equal pairs (aaa) the first counts, then every second one
            run = np.flatnonzero(np.diff(chosen, prepend=-2) > 1)
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
            chosen = chosen[place % 2 == 0]
            symbol[chosen] = self._merged[at[chosen]]
            keep = ~finished
            keep[chosen + 1] = False
            symbol, word = symbol[keep], word[keep]
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        np.add.at(count, word, 1)
        return np.concatenate([s for _, s in done])[order], np.concatenate([[0], np.cumsum(count)])

    def split(self, text: str) -> list[str]:
        """A text's words after normalisation, in order; special tokens stay as they are written."""
        if "<|" in text and len(parts := self.special_pattern.split(text)) > 1:
            return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self.split(p))]
        text = unicodedata.normalize("NFC", text)
        # letter by letter, as the library does: a capital sigma at a word's end is no exception
        lower = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        return self.pattern.findall(lower)


class Codec:
    """Encodes and decodes string columns with a merger and a lexicon."""

    def __init__(self, merger: Merger, lexicon: bytes):
        self.merger, self.lexicon = merger, Lexicon(lexicon)
        spelled = [t + b" " for t in merger.spelling]
        sizes = np.array([len(t) for t in spelled], np.int64)
        self._token_size, self._token_start = sizes, np.cumsum(sizes) - sizes
        self._token_data = np.frombuffer(b"".join(spelled), np.uint8)

    def _words_to_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and the first of each."""
        special = self.merger.special
        spelled = [w.encode() for w in words]
        number = self.lexicon.find(spelled)
        number = np.array([-1 if w in special else n for w, n in zip(words, number.tolist(), strict=True)], np.int64) \
            if any(s in words for s in special) else number
        known = number >= 0
        unseen = np.flatnonzero(~known)
        merged, first = self.merger.merge([spelled[i] for i in unseen.tolist()])
        pool = np.concatenate([self.lexicon.ids, merged])
        start, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[known] = self.lexicon.first_id[number[known]]
        size[known] = self.lexicon.first_id[number[known] + 1] - start[known]
        start[unseen] = first[:-1] + len(self.lexicon.ids)
        size[unseen] = np.diff(first)
        ids = pool[_ranges(start, size)]
        begins = np.cumsum(size) - size
        for i in (i for i, w in enumerate(words) if w in special):
            ids[begins[i]] = special[words[i]]
            size[i] = 1
        return ids, np.stack([begins, size])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list; null texts count as empty."""
        flat, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for block in blocks(texts):
            raw = block.data.tobytes()
            cuts = block.offsets.tolist()
            index: dict[str, int] = {}
            of_text = [[index.setdefault(w, len(index)) for w in self.merger.split(raw[a:b].decode())]
                       for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            word = np.array([i for t in of_text for i in t], np.int64)
            ids, (begins, size) = self._words_to_ids(list(index))
            flat.append(ids[_ranges(begins[word], size[word])].astype(np.int32))
            total = np.concatenate([[0], np.cumsum(size[word])])
            sizes.append(np.diff(total[np.concatenate([[0], np.cumsum([len(t) for t in of_text], dtype=np.int64)])]))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return pa.LargeListArray.from_arrays(pa.array(offsets.astype(np.int64)), pa.array(np.concatenate(flat)))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, as the library decodes a vocabulary that names no
        decoder: the tokens as they are spelled in it, one space between.  Null lists give null."""
        out = []
        for ids in lists:
            if ids.values is None:
                out.append(None)
                continue
            i = ids.values.to_numpy(zero_copy_only=False).astype(np.int64)
            data = self._token_data[_ranges(self._token_start[i], self._token_size[i])]
            out.append(data[:-1].tobytes().decode())
        return pa.array(out, pa.large_string())


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, .. (size[0] of them), start[1], .."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def frequent_words(docs: DataFrame, definition: str, text: str = "text", size: int = 1 << 16) -> list[str]:
    """The most frequent words of the corpus.  Each task passes on its own ``size`` most
    frequent ones, so the shuffle has a fixed bound for a task, and holds at most four
    times as many.  Which words these are only matters for speed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, found = Merger(definition), Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(merger.split(value.as_py() or ""))
                if len(found) > 4 * size:
                    found = Counter(dict(found.most_common(2 * size)))
        top = found.most_common(size)
        yield pa.record_batch({"word": [w for w, _ in top], "n": pa.array([n for _, n in top], pa.int64())})

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in top.select("word").toLocalIterator()]


def corpus_lexicon(docs: DataFrame, definition: str, text: str = "text", size: int = 1 << 16) -> bytes:
    """The compiled lexicon of the corpus's most frequent words."""
    merger = Merger(definition)
    words = [w for w in frequent_words(docs, definition, text, size) if w not in merger.special]
    spelled = [w.encode() for w in words]
    ids, first = merger.merge(spelled)
    return compile_lexicon({w: ids[a:b] for w, a, b in zip(spelled, first[:-1], first[1:], strict=True)})


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


_codecs: dict[str, Codec] = {}  # the one in use, kept by a Python worker from task to task


def _shared_codec(key: str, shared: Broadcast) -> Codec:
    if key not in _codecs:
        _codecs.clear()
        definition, lexicon = shared.value
        _codecs[key] = Codec(Merger(definition), lexicon)
    return _codecs[key]


def _codec_maker(docs: DataFrame, definition: str, text: str) -> Callable[[], Codec]:
    """A function that makes the codec once in each Python worker."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, corpus_lexicon(docs, definition, text)))
    key = uuid.uuid4().hex
    return lambda: _shared_codec(key, shared)


def add_token_ids(docs: DataFrame, definition: str, text: str = "text", name: str = "tokens",
                  keep: list[str] | None = None) -> DataFrame:
    """Add a struct column ``name``: ``ids``, the ids of the whole text, and ``decoded``, the text they give.

    Null and empty texts have no ids.  Rows are encoded one by one, so null and
    repeated document ids are no special case.
    """
    codec = _codec_maker(docs, definition, text)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec().encode(texts)
        return {"ids": ids.cast(pa.list_(pa.int32())), "decoded": codec().decode(ids).cast(pa.string())}

    return with_text_results(docs, text, compute, "ids array<int>, decoded string", name, keep)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    docs, definition = documents(spark, data_dir), read_vocabulary()
    codec = _codec_maker(docs, definition, "text")
    decimal = np.array([str(i).encode() for i in range(len(Merger(definition).spelling))], object)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec().encode(texts)
        values, cuts = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
        joined = (b" ".join(decimal[values[a:b]].tolist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        return {
            "n_tokens": pa.array(np.diff(cuts), pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in joined], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(x.as_py().encode()).hexdigest()
                                        for x in codec().decode(ids)], pa.string()),
        }

    found = with_text_results(docs, "text", compute, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                              "digests", ["doc_id"])
    return found.select("doc_id", "digests.*")

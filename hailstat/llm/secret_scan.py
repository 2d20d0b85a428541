"""Secret scan: known key formats, and literals assigned to names that say they hold a secret.

Besides three fixed formats, a text is read as source or configuration: a
lexer finds ``name = literal`` pairs (also ``name: literal``, ``"name": ...``
and ``name => ...``), literals reach further names through plain copies such as
``password = DEFAULT_KEY``, and each literal is scored by the most sensitive
name it reaches and by how random it looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.text_columns import documents, with_text_results

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# name, separator, then a quoted or bare literal; a quoted one ends on its line.  Repeats never give
# back what they took, so the search takes time in proportion to the text without limits on their length.
PAIR = re.compile(
    r"""(?<![A-Za-z0-9_.-])["']?([A-Za-z_][A-Za-z0-9_.-]*+)["']?[\x20\t]*+(?::=|=>|=(?!=)|:)[\x20\t]*+"""
    r"""(?:"([^"\n]++)"|'([^'\n]++)'|([A-Za-z0-9+/_.=$@!%^&*~-]++))""")
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*\Z")

# How surely a part of a name says that its value is secret.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.6, "bearer": 0.8, "access": 0.4, "signing": 0.5,
    "encryption": 0.5, "client": 0.2, "key": 0.4, "salt": 0.5, "api": 0.4,
}
KINDS = ("assign", "access", "hex", "literal")

FIELDS = ("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
          "secrets array<struct<kind:string,start:long,end:long,name:string>>")


class Secret(NamedTuple):
    start: int
    kind: int
    end: int
    name: str | None = None


def name_score(name: str) -> float:
    """Sum of the scores of a name's parts (split at signs and capitals), at most 1."""
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    return min(1.0, sum(NAME_SCORES.get(p.lower(), 0.0) for p in parts))


def randomness(literal: str) -> float:
    """Bits a character of the literal, by its own character counts, over 4, at most 1; 0 with white space."""
    if any(c.isspace() for c in literal):
        return 0.0
    n = len(literal)
    return min(1.0, -sum(k / n * math.log2(k / n) for k in Counter(literal).values()) / 4)


def base_secrets(text: str) -> list[Secret]:
    """Matches of the fixed formats: assigned values of 6 characters or more, access keys of 20, hex of 24."""
    found = []
    lower = text.lower()
    if "pass" in lower or "secret" in lower or "token" in lower or "api" in lower:
        found += [Secret(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [Secret(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Secret(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def assigned_literals(text: str, least: float = 0.7) -> list[Secret]:
    """Literals of 6 characters or more whose name, or a name they are copied to, is sensitive enough.

    The score is the name's score times one plus the literal's randomness,
    halved.  Copies are followed to any depth; a cycle of names ends.
    """
    if "=" not in text and ":" not in text:
        return []
    literals: list[tuple[str, int, int]] = []
    copied_to: dict[str, set[str]] = {}
    for m in PAIR.finditer(text):
        name, group = m[1], m.lastindex
        literals.append((name, m.start(group), m.end(group)))
        if group == 4 and IDENTIFIER.match(m[4]) and m[4] != name:
            copied_to.setdefault(m[4], set()).add(name)
    names = {name for name, _, _ in literals}
    best = {name: (name_score(name), name) for name in names}
    waiting = [name for name in names if best[name][0] > 0]
    source_of: dict[str, set[str]] = {}
    for source, targets in copied_to.items():
        for target in targets:
            source_of.setdefault(target, set()).add(source)
    while waiting:  # a source is as sensitive as the most sensitive name it is copied to
        target = waiting.pop()
        for source in source_of.get(target, ()):
            if source in best and best[target][0] > best[source][0]:
                best[source] = best[target]
                waiting.append(source)
    found = []
    for name, start, end in literals:
        literal = text[start:end]
        if end - start >= 6 and literal not in names:
            score, by = best[name]
            if score * (1 + randomness(literal)) / 2 >= least:
                found.append(Secret(start, 3, end, by))
    return found


def span_text(spans: list[Secret]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan(text: str | None) -> dict:
    """All secrets of a text in code points, by start; a literal inside a fixed format's match is not repeated."""
    text = text or ""
    base = base_secrets(text)
    taken = [(s.start, s.end) for s in base]
    taken.sort()
    more, i, reach = [], 0, -1
    for s in assigned_literals(text):
        while i < len(taken) and taken[i][0] < s.end:
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= s.start:
            more.append(s)
    every = sorted([*base, *more], key=lambda s: (s.start, s.kind))
    kinds = Counter(s.kind for s in base)
    return {
        "n_assign": kinds[0], "n_access": kinds[1], "n_hex": kinds[2],
        "base_sha256": hashlib.sha256(span_text(base).encode()).hexdigest(),
        "spans": span_text(every),
        "secrets": [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "name": s.name} for s in every],
    }


def find_secrets(docs: DataFrame, text: str = "text", name: str = "found", keep: list[str] | None = None) -> DataFrame:
    """Add a struct column ``name`` with the counts and places of secrets in each whole text.

    Null and empty texts have none.  Rows are scanned one by one, so null and
    repeated ids are no special case.
    """
    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        rows = [scan(t) for t in texts.to_pylist()]
        kinds = {"n_assign": pa.int64(), "n_access": pa.int64(), "n_hex": pa.int64(), "base_sha256": pa.string(),
                 "spans": pa.string(), "secrets": pa.list_(pa.struct({
                     "kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "name": pa.string()}))}
        return {c: pa.array([r[c] for r in rows], kind) for c, kind in kinds.items()}

    return with_text_results(docs, text, compute, FIELDS, name, keep)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of secrets by format, and where they are."""
    found = find_secrets(documents(spark, data_dir), keep=["doc_id"])
    return found.select("doc_id", *[F.col("found")[c].alias(c) for c in (
        "n_assign", "n_access", "n_hex", "base_sha256", "spans")])

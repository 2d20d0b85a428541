"""Generalized linear models with a chosen variance and link function.

Iteratively reweighted least squares: every step is one pass over the rows, in
which each task adds up the weighted cross-products of the design with NumPy.
A factor is one column of level numbers, never a set of dummy columns, so the
work per row depends on the number of terms and not on that of levels.  The
driver solves a system with one row for each coefficient.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.stats.design import Factor, Term, complete_cases, discover_levels, factor_name, required_columns
from hailstat.stats.distributions import Z_975, norm_two_sided_p
from hailstat.stats.linalg import pinv_with_rank


class Link(NamedTuple):
    """Between mean and linear predictor: ``to_eta(mean)``, its inverse ``to_mean(eta)`` and the inverse's slope."""

    name: str
    to_eta: Callable
    to_mean: Callable
    slope: Callable


class Family(NamedTuple):
    """The variance as a function of the mean; ``scaled`` if a dispersion is estimated as well."""

    name: str
    variance: Callable
    scaled: bool


def _expit(eta):
    return 1 / (1 + np.exp(-eta))


IDENTITY = Link("identity", lambda m: m, lambda e: e, np.ones_like)
LOG = Link("log", np.log, np.exp, np.exp)
INVERSE = Link("inverse", lambda m: 1 / m, lambda e: 1 / e, lambda e: -1 / e**2)
LOGIT = Link("logit", lambda m: np.log(m / (1 - m)), _expit, lambda e: _expit(e) * _expit(-e))
LINKS = {link.name: link for link in (IDENTITY, LOG, INVERSE, LOGIT)}

GAUSSIAN = Family("gaussian", np.ones_like, True)
POISSON = Family("poisson", lambda m: m, False)
GAMMA = Family("gamma", lambda m: m**2, True)
BINOMIAL = Family("binomial", lambda m: m * (1 - m), False)


class NoEstimateError(ArithmeticError):
    """The data have no finite or no unique estimate."""


class Coding(NamedTuple):
    """The columns of a design: numeric ones (the intercept is a 1), then those of each factor's levels."""

    numeric: list[str]
    factors: list[tuple[str, list, int]]  # column, levels (the first is the baseline), place of the second level

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(len(levels) - 1 for _, levels, _ in self.factors)

    @property
    def names(self) -> list[str]:
        return self.numeric + [factor_name(c, v) for c, levels, _ in self.factors for v in levels[1:]]


class Rows(NamedTuple):
    """The design of some rows: values of the numeric columns, and where each factor's 1 is (-1: baseline)."""

    values: np.ndarray
    places: list[np.ndarray]

    def times(self, beta: np.ndarray) -> np.ndarray:
        total = self.values @ beta[: self.values.shape[1]]
        padded = np.append(beta, 0.0)
        for at in self.places:
            total = total + padded[at]
        return total

    def sums(self, weight: np.ndarray, size: int) -> np.ndarray:
        """X' times ``weight``."""
        out = np.zeros(size + 1)
        out[: self.values.shape[1]] = self.values.T @ weight
        for at in self.places:
            out += np.bincount(at % (size + 1), weight, size + 1)
        return out[:size]

    def cross_products(self, weight: np.ndarray, size: int) -> np.ndarray:
        """X' diag(weight) X."""
        m = self.values.shape[1]
        out = np.zeros((size + 1, size + 1))  # the last row and column take what belongs to baselines
        out[:m, :m] = (self.values * weight[:, None]).T @ self.values
        for at in self.places:
            for j in range(m):
                out[j] += np.bincount(at % (size + 1), weight * self.values[:, j], size + 1)
            for other in self.places:
                pair = at % (size + 1) * (size + 1) + other % (size + 1)
                out += np.bincount(pair, weight, (size + 1) ** 2).reshape(size + 1, size + 1)
        out[m:, :m] = out[:m, m:].T
        return out[:size, :size]


def _read(batch: pa.RecordBatch, coding: Coding, first: int) -> Rows:
    """The design from the columns of ``batch`` after the ``first`` ones."""
    m = len(coding.numeric)
    columns = batch.columns[first:]
    values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns[:m]]) if m else np.zeros((len(batch), 0))
    places = []
    for column, (_, levels, at) in zip(columns[m:], coding.factors, strict=True):
        code = pc.index_in(column, value_set=pa.array(levels, column.type)).to_numpy(zero_copy_only=False)
        places.append(np.where(code > 0, code + at - 1, -1).astype(np.int64))
    return Rows(values, places)


def _columns(terms, intercept: bool) -> list[Column]:
    numeric = [F.lit(1.0).alias("_v")] if intercept else []
    numeric += [(F.col(t) if isinstance(t, str) else t.expr).cast("double").alias("_v") for t in terms if not isinstance(t, Factor)]
    return numeric + [F.col(t.column).alias("_f") for t in terms if isinstance(t, Factor)]


def _numbered(columns: list[Column]) -> list[Column]:
    return [c.alias(f"_{i}") for i, c in enumerate(columns)]


def _added_up(data: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of a vector that each task computes from its rows; only entries other than 0 travel."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += compute(batch)
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": at, "v": total[at]})

    found = data.mapInArrow(add, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros(size)
    out[found["at"].to_numpy()] = found["v"].to_numpy()
    return out


class GeneralizedFit(NamedTuple):
    """Coefficients, their covariance and what they were fitted with."""

    coding: Coding
    terms: list
    intercept: bool
    family: str
    link: str
    beta: np.ndarray
    cov: np.ndarray
    information: np.ndarray
    rank: int
    n_obs: int
    scale: float
    notes: dict = {}  # what else a later session needs, as text and numbers

    def index(self, name: str) -> int:
        """The place of a coefficient; raises :class:`NoEstimateError` if the data do not determine it."""
        i = self.coding.names.index(name)
        seen = pinv_with_rank(self.information)[0] @ self.information
        if abs(seen[i, i] - 1) > 1e-6:
            raise NoEstimateError(f"the data do not determine the effect of {name}")
        return i

    def rows(self, names: list[str] | None = None) -> list[dict]:
        """Coefficient, error, z, p and 95% interval of each term."""
        out = []
        for name in names or self.coding.names:
            i = self.index(name)
            b, se = float(self.beta[i]), float(np.sqrt(max(self.cov[i, i], 0.0)))
            z = b / se if se > 0 else float("nan")
            out.append({"term": name, "coef": b, "se": se, "z": z, "p_value": norm_two_sided_p(z),
                        "ci_low": b - Z_975 * se, "ci_high": b + Z_975 * se})
        return out

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with the mean ``expected`` and its interval ``ci_low``, ``ci_high``.

        The three are null where a term is null or a level was not seen in the fit.
        """
        coding, beta, cov, to_mean = self.coding, self.beta, self.cov, LINKS[self.link].to_mean
        made_columns = ["expected", "ci_low", "ci_high"]
        columns = [*df.columns, *made_columns]
        keep = len(df.columns)
        padded = np.zeros((coding.size + 1, coding.size + 1))
        padded[:-1, :-1] = cov

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _read(batch, coding, keep)
                known = np.all([pc.is_valid(c).to_numpy(zero_copy_only=False) for c in batch.columns[keep:]], axis=0)
                for column, (_, levels, _) in zip(batch.columns[keep + len(coding.numeric) :], coding.factors, strict=True):
                    known &= pc.is_in(column, value_set=pa.array(levels, column.type)).to_numpy(zero_copy_only=False)
                entries = [(np.full(len(batch), j), rows.values[:, j]) for j in range(len(coding.numeric))]
                entries += [(at, np.ones(len(batch))) for at in rows.places]
                variance = sum(x * y * padded[a, b] for a, x in entries for b, y in entries)
                eta, width = rows.times(beta), Z_975 * np.sqrt(np.maximum(variance, 0))
                made = [pa.array(to_mean(e), mask=~known) for e in (eta, eta - width, eta + width)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:keep], *made], columns)

        given = df.select("*", *_numbered(_columns(self.terms, self.intercept)))
        return given.mapInArrow(score, df.select("*", *[F.lit(None).cast("double").alias(c) for c in made_columns]).schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as one row.  Terms must be columns, not expressions."""
        terms = [{"factor": t.column} if isinstance(t, Factor) else t for t in self.terms]
        factors = [{"column": c, "levels": levels, "at": at} for c, levels, at in self.coding.factors]
        text = json.dumps({"numeric": self.coding.numeric, "factors": factors, "terms": terms, "intercept": self.intercept,
                           "family": self.family, "link": self.link, "rank": self.rank, "n_obs": self.n_obs, "scale": self.scale, "notes": self.notes})
        numbers = [x.ravel().tolist() for x in (self.beta, self.cov, self.information)]
        spark.createDataFrame([(text, *numbers)], "model string, beta array<double>, cov array<double>, information array<double>") \
            .coalesce(1).write.parquet(path)


def load_fit(spark: SparkSession, path: str) -> GeneralizedFit:
    """A model that :meth:`GeneralizedFit.save` stored; levels keep their types (numbers, text, true or false)."""
    row = spark.read.parquet(path).first()
    m = json.loads(row["model"])
    coding = Coding(m["numeric"], [(f["column"], f["levels"], f["at"]) for f in m["factors"]])
    k = coding.size
    terms = [Factor(t["factor"]) if isinstance(t, dict) else t for t in m["terms"]]
    return GeneralizedFit(coding, terms, m["intercept"], m["family"], m["link"], np.array(row["beta"]),
                          np.array(row["cov"]).reshape(k, k), np.array(row["information"]).reshape(k, k),
                          m["rank"], m["n_obs"], m["scale"], m["notes"])


def fit_generalized(df: DataFrame, y: str, terms: list[str | Term | Factor], family: Family, link: Link, intercept: bool = True,
                    cluster: str | None = None, max_steps: int = 60, tol: float = 1e-10) -> GeneralizedFit:
    """Fit the mean of ``y`` on ``terms`` over the rows where all are present; eager, one job a step.

    The covariance is the inverse information, times the dispersion for scaled
    families; with ``cluster`` it is summed by clusters, with the factor
    G/(G-1) * (n-1)/(n-rank).  Raises :class:`NoEstimateError` if the steps do
    not settle.
    """
    computed = {f"_term{i}": t.expr for i, t in enumerate(terms) if isinstance(t, Term)}
    rows = complete_cases(df.withColumns(computed), [y, *required_columns(terms), *computed, *([cluster] if cluster else [])])
    levels = [discover_levels(rows, t.column) for t in terms if isinstance(t, Factor)]
    for i, t in enumerate(t for t in terms if isinstance(t, Factor)):
        if t.baseline is not None:
            levels[i] = [t.baseline, *[v for v in levels[i] if v != t.baseline]]
    numeric = (["Intercept"] if intercept else []) + [t if isinstance(t, str) else t.name for t in terms if not isinstance(t, Factor)]
    starts = np.cumsum([len(numeric), *[len(v) - 1 for v in levels]]).tolist()
    coding = Coding(numeric, [(t.column, v, at) for t, v, at in
                              zip([t for t in terms if isinstance(t, Factor)], levels, starts, strict=False)])
    k = coding.size
    group = F.col(cluster).cast("string") if cluster else F.lit("")
    data = rows.select(*_numbered([F.col(y).cast("double"), group, *_columns(terms, intercept)])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mean, n = data.agg(F.avg("_0"), F.count("_0")).first()
        if not n:
            raise NoEstimateError("no complete rows to fit")
        beta = None
        for _ in range(max_steps):
            def step(batch: pa.RecordBatch, beta=beta) -> np.ndarray:
                x, target = _read(batch, coding, 2), batch.column(0).to_numpy()
                eta = link.to_eta((target + mean) / 2) if beta is None else x.times(beta)
                mu, slope = link.to_mean(eta), link.slope(eta)
                variance = family.variance(mu)
                weight = slope**2 / variance
                working = eta + (target - mu) / slope
                return np.concatenate([x.cross_products(weight, k).ravel(), x.sums(weight * working, k),
                                       [((target - mu) ** 2 / variance).sum()]])

            with np.errstate(all="ignore"):
                found = _added_up(data, step, k * k + k + 1)
            information, right, pearson = found[: k * k].reshape(k, k), found[k * k : -1], found[-1]
            if not np.isfinite(found).all():
                raise NoEstimateError("the estimate runs off to infinity")
            inverse, rank = pinv_with_rank(information)
            new = inverse @ right
            if beta is not None and np.max(np.abs(new - beta) / (1 + np.abs(beta))) < tol:
                break
            beta = new
        else:
            raise NoEstimateError(f"no finite estimate after {max_steps} steps")
        scale = float(pearson / (n - rank)) if family.scaled and n > rank else 1.0
        cov = _clustered(data, coding, beta, inverse, family, link, n, rank) if cluster else scale * inverse
        return GeneralizedFit(coding, terms, intercept, family.name, link.name, beta, cov, information, rank, n, scale)
    finally:
        data.unpersist()


def _clustered(data: DataFrame, coding: Coding, beta: np.ndarray, inverse: np.ndarray, family: Family, link: Link,
               n: int, rank: int) -> np.ndarray:
    """Covariance from the sums of the scores of each cluster."""
    k = coding.size

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _read(batch, coding, 2)
            eta = x.times(beta)
            mu = link.to_mean(eta)
            score = (batch.column(0).to_numpy() - mu) * link.slope(eta) / family.variance(mu)
            found = batch.column(1).dictionary_encode()
            code = found.indices.to_numpy().astype(np.int64)
            entries = [(np.full(len(batch), j), score * x.values[:, j]) for j in range(len(coding.numeric))]
            entries += [(at, score) for at in x.places]
            key = np.concatenate([code * (k + 1) + at % (k + 1) for at, _ in entries])
            pair, place = np.unique(key, return_inverse=True)
            total = np.bincount(place, np.concatenate([v for _, v in entries]))
            real = pair % (k + 1) < k
            yield pa.record_batch({"cluster": found.dictionary.take(pa.array(pair[real] // (k + 1))),
                                   "at": pair[real] % (k + 1), "v": total[real]})

    def outer(batch: pa.RecordBatch) -> np.ndarray:
        lists = batch.column(0)
        at, v = (c.to_numpy() for c in lists.flatten().flatten())
        u = np.zeros((len(batch), k))
        u[np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy())), at] = v
        return np.append((u.T @ u).ravel(), len(batch))

    sums = data.mapInArrow(scores, "cluster string, at long, v double").groupBy("cluster", "at").agg(F.sum("v").alias("v"))
    found = _added_up(sums.groupBy("cluster").agg(F.collect_list(F.struct("at", "v")).alias("u")).select("u"), outer, k * k + 1)
    clusters = found[-1]
    if clusters < 2:
        raise NoEstimateError("clustered errors need two clusters")
    return clusters / (clusters - 1) * (n - 1) / (n - rank) * (inverse @ found[:-1].reshape(k, k) @ inverse)

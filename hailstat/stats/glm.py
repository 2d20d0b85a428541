"""Binary-outcome models fitted by Newton's method, one Spark aggregate per step.

Each step sums the score x·w and the information x·x'·v over the rows
(k + k(k+1)/2 sums combined map-side); the driver solves the k-by-k Newton
system.  The projected design is persisted for the iterations and released
afterwards.  Logit uses the canonical link (observed = expected information,
so it is also the binomial GLM); probit uses the observed information, or
the expected one for the GLM form.  Φ is evaluated on the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.functions.normal import normal_cdf, normal_hazard, normal_log_cdf
from hailstat.stats.design import Design, build_design, check_known_levels, complete_cases, required_columns
from hailstat.stats.distributions import norm_two_sided_p
from hailstat.stats.linalg import pinv_with_rank
from hailstat.stats.ols import _x, linear_predictor, project


class SeparationError(RuntimeError):
    """No finite maximum-likelihood estimate exists (separation) or Newton failed to converge."""


def _outer_sums(k: int, weight: Column | None = None, prefix: str = "g") -> list[Column]:
    out = []
    for i in range(k):
        for j in range(i, k):
            p = F.col(_x(i)) * F.col(_x(j))
            if weight is not None:
                p = p * weight
            out.append(F.sum(p).alias(f"{prefix}_{i}_{j}"))
    return out


def _unpack_sym(row, k: int, prefix: str) -> np.ndarray:
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = row[f"{prefix}_{i}_{j}"] or 0.0
    return m


@dataclass
class BinaryFit:
    names: list[str]
    beta: np.ndarray
    cov: np.ndarray
    loglik: float
    n_obs: int
    iterations: int
    link: str
    design: Design

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov), 0.0))

    @property
    def deviance(self) -> float:
        return -2.0 * self.loglik

    def rows(self) -> list[dict]:
        out = []
        for i, n in enumerate(self.names):
            b, s = float(self.beta[i]), float(self.se[i])
            z = b / s if s > 0 else float("nan")
            out.append({"term": n, "coef": b, "se": s, "z": z, "p": norm_two_sided_p(z),
                        "odds_ratio": math.exp(b) if b < 700 else float("inf")})
        return out

    def probability(self, df: DataFrame, name: str = "p") -> DataFrame:
        """Score rows with the stored coding; fails on a factor level unseen at fit time.

        A row whose factor is NULL gets a NULL probability.
        """
        check_known_levels(df, self.design)
        proj = df.withColumns({_x(i): e for i, e in enumerate(self.design.exprs)})
        eta = linear_predictor(self.beta, len(self.names))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)) if self.link == "logit" else normal_cdf(eta)
        for factor in self.design.levels:
            p = F.when(F.col(factor).isNotNull(), p)
        return proj.withColumn(name, p).drop(*[_x(i) for i in range(len(self.names))])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Coefficients and the factor coding as a small table, for storing next to the data."""
        levels = {c: [str(v) for v in lv] for c, lv in self.design.levels.items()}
        rows = [(r["term"], r["coef"], r["se"], self.link, str(levels)) for r in self.rows()]
        return spark.createDataFrame(rows, "term string, coef double, se double, link string, levels string")


def _softplus(eta: Column) -> Column:
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def _step_terms(link: str, information: str, eta: Column) -> tuple[Column, Column, Column]:
    y = F.col("_y")
    if link == "logit":
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        return y - p, p * (F.lit(1.0) - p), y * eta - _softplus(eta)
    if link == "probit":
        q = F.lit(2.0) * y - F.lit(1.0)
        lam = q * normal_hazard(q * eta)
        if information == "observed":
            weight = lam * (lam + eta)
        else:
            weight = normal_hazard(eta) * normal_hazard(-eta)
        return lam, weight, normal_log_cdf(q * eta)
    raise ValueError(f"unknown link {link!r}")


def binary_model(df: DataFrame, y: str | Column, terms, link: str = "logit", information: str = "observed",
                 intercept: bool = True, levels: dict | None = None, max_iter: int = 100,
                 tol: float = 1e-10) -> BinaryFit:
    """Maximum-likelihood binary regression of a 0/1 outcome; eager (one job per Newton step)."""
    ycol = F.col(y) if isinstance(y, str) else y
    rows = complete_cases(df.withColumn("_yv", ycol), ["_yv"] + required_columns(terms))
    rows = rows.where(F.col("_yv").isin(0, 1))
    design = build_design(rows, terms, intercept, levels)
    k = len(design.names)
    data = project(rows, "_yv", design).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        beta = np.zeros(k)
        for it in range(1, max_iter + 1):
            eta = linear_predictor(beta, k)
            score_w, info_w, ll = _step_terms(link, information, eta)
            g = data.agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(ll).alias("ll"),
                *[F.sum(F.col(_x(i)) * score_w).alias(f"s_{i}") for i in range(k)],
                *_outer_sums(k, info_w, "h"),
            ).first()
            if not g["n"]:
                raise ValueError("no complete rows to fit")
            if g["ll"] is not None and g["ll"] > -1e-9 * g["n"]:
                raise SeparationError("the likelihood approaches its supremum: the outcome is separated")
            grad = np.array([g[f"s_{i}"] or 0.0 for i in range(k)])
            info = _unpack_sym(g, k, "h")
            inv, rank = pinv_with_rank(info)
            if rank < k:
                raise SeparationError("information matrix is singular (collinear terms or separation)")
            step = inv @ grad
            if not np.all(np.isfinite(step)):
                raise SeparationError("Newton step is not finite")
            if np.max(np.abs(step) / (1.0 + np.abs(beta))) < tol or it == max_iter:
                if it == max_iter:
                    raise SeparationError(f"no convergence in {max_iter} Newton steps")
                return BinaryFit(design.names, beta, inv, float(g["ll"]), int(g["n"]), it, link, design)
            beta = beta + step
        raise SeparationError(f"no convergence in {max_iter} Newton steps")
    finally:
        data.unpersist()


def coefficient_table(spark: SparkSession, fit: BinaryFit, p_name: str = "p",
                      with_odds: bool = True) -> DataFrame:
    cols = ["term", "coef", "se", "z", "p"] + (["odds_ratio"] if with_odds else [])
    schema = "term string, coef double, se double, z double, p double" + (", odds_ratio double" if with_odds else "")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in fit.rows()], schema)
    return df.withColumnRenamed("p", p_name)

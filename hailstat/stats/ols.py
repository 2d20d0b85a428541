"""Least squares on Spark by a tall-skinny QR decomposition.

Each task reduces its rows (1, x, y) to one small triangular matrix with the
same cross products, a few tasks merge these, and the driver merges what they
leave.  The triangle holds everything a classical fit needs: coefficients,
residual and total sums of squares.  X'X, whose condition number is the square
of X's, is never formed, so nearly collinear columns keep their digits.

Robust covariances take a second pass that sums leverage-weighted squares; a
clustered one first sums the scores x·e per cluster (one shuffle of k numbers
per cluster and partition).  Only k-by-k summaries reach the driver, so its
memory does not grow with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.stats.design import Design, build_design, complete_cases
from hailstat.stats.distributions import Z_975, norm_two_sided_p, t_ppf, t_two_sided_p
from hailstat.stats.linalg import merge_triangles, pinv_with_rank, solve_triangle, triangle

ROBUST = {
    "HC0": lambda lev: np.ones_like(lev),
    "HC1": lambda lev: np.ones_like(lev),
    "HC2": lambda lev: 1.0 / (1.0 - lev),
    "HC3": lambda lev: 1.0 / (1.0 - lev) ** 2,
}

MERGE_TASKS = 8  # tasks that merge the summaries of all others before the driver does


def _x(i: int) -> str:
    return f"_x{i}"


def reduce_rows(data: DataFrame, columns: list[str], summary: Callable[[np.ndarray], np.ndarray],
                merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """One small array for all rows: ``summary`` of each batch's matrix, merged in tasks, then across them.

    ``columns`` are doubles without nulls.  Gives None if there are no rows.
    """
    def folded(states: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for state in states:
            total = state if total is None else merge(total, state)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["state"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return folded(summary(np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]))
                      for b in batches if b.num_rows)

    def of_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return folded(state.values.to_numpy() for b in batches for state in b.column(0))

    tasks = data.select(*columns).mapInArrow(of_rows, "state array<double>")
    rows = tasks.repartition(MERGE_TASKS).mapInArrow(of_states, "state array<double>").collect()
    return reduce(merge, [np.array(r["state"]) for r in rows]) if rows else None


def linear_predictor(beta, k: int) -> Column:
    """x'β over the projected design columns, with β as literals."""
    acc = None
    for i in range(k):
        if beta[i] == 0.0:
            continue
        term = F.col(_x(i)) * F.lit(float(beta[i]))
        acc = term if acc is None else acc + term
    return acc if acc is not None else F.lit(0.0)


def quadratic_form(mat: np.ndarray, k: int) -> Column:
    """x'Mx for symmetric M as a sum of k(k+1)/2 literal-weighted products."""
    acc = None
    for i in range(k):
        for j in range(i, k):
            w = mat[i, j] * (1.0 if i == j else 2.0)
            if w == 0.0:
                continue
            term = F.col(_x(i)) * F.col(_x(j)) * F.lit(float(w))
            acc = term if acc is None else acc + term
    return acc if acc is not None else F.lit(0.0)


@dataclass
class LinearFit:
    """A fitted least-squares model: coefficients, covariance and fit summaries."""

    names: list[str]
    beta: np.ndarray
    cov: np.ndarray
    bread: np.ndarray
    rank: int
    n_obs: int
    rss: float
    tss: float
    tss_uncentered: float
    has_intercept: bool
    cov_type: str
    s2: float
    n_clusters: int | None = None
    design: Design | None = None
    absorbed: str | None = None

    @property
    def df_resid(self) -> int:
        return self.n_obs - self.rank

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov), 0.0))

    @property
    def r_squared(self) -> float:
        tss = self.tss if self.has_intercept else self.tss_uncentered
        return 1.0 - self.rss / tss if tss > 0 else float("nan")

    def coef(self, name: str) -> float:
        return float(self.beta[self.names.index(name)])

    def stderr(self, name: str) -> float:
        return float(self.se[self.names.index(name)])

    def inference_rows(self, dist: str | None = None) -> list[dict]:
        """Per term: coef, se, statistic, two-sided p and 95% interval."""
        dist = dist or ("t" if self.cov_type == "classical" else "normal")
        rows = []
        crit = t_ppf(0.975, self.df_resid) if dist == "t" else Z_975
        for i, name in enumerate(self.names):
            b, s = float(self.beta[i]), float(self.se[i])
            stat = b / s if s > 0 else float("nan")
            p = t_two_sided_p(stat, self.df_resid) if dist == "t" else norm_two_sided_p(stat)
            rows.append({"term": name, "coef": b, "se": s, "stat": stat, "p": p,
                         "ci_low": b - crit * s, "ci_high": b + crit * s})
        return rows

    def wald_f(self, exclude_intercept: bool = True) -> tuple[float, int]:
        """F statistic of all (non-intercept) coefficients being zero, using this covariance."""
        idx = [i for i, n in enumerate(self.names) if not (exclude_intercept and n == "Intercept")]
        b = self.beta[idx]
        v = self.cov[np.ix_(idx, idx)]
        vinv, r = pinv_with_rank(v)
        return float(b @ vinv @ b) / r, r

    def predictions(self, df: DataFrame, fitted: str = "fitted") -> DataFrame:
        """``df`` plus the fitted value x'β (the design is re-projected with the stored coding).

        Fails on a factor level unseen at fit time, which has no coefficient; a NULL factor gives NULL.
        """
        from hailstat.stats.design import check_known_levels

        if self.absorbed:
            raise ValueError(f"the effects of {self.absorbed!r} were absorbed, so rows cannot be predicted")
        check_known_levels(df, self.design)
        exprs = self.design.exprs
        proj = df.withColumns({_x(i): e for i, e in enumerate(exprs)})
        value = linear_predictor(self.beta, len(exprs))
        for factor in self.design.levels:
            value = F.when(F.col(factor).isNotNull(), value)
        out = proj.withColumn(fitted, value)
        return out.drop(*[_x(i) for i in range(len(exprs))])

    def prediction_intervals(self, df: DataFrame, q: float = 0.975) -> DataFrame:
        """``df`` plus the mean, its error, and the confidence and prediction intervals of each row.

        Needs the classical covariance.  Unseen and NULL levels are treated as in :meth:`predictions`.
        """
        k = len(self.design.exprs)
        columns = {_x(i): e for i, e in enumerate(self.design.exprs)}
        rows = self.predictions(df, "mean").withColumns(columns)
        spread = F.when(F.col("mean").isNotNull(), F.greatest(quadratic_form(self.cov, k), F.lit(0.0)))
        rows = rows.withColumn("_spread", spread)
        width = F.lit(t_ppf(q, self.df_resid))
        mean_se, obs_se = F.sqrt("_spread"), F.sqrt(F.col("_spread") + F.lit(float(self.s2)))
        return rows.select(
            *df.columns, "mean", mean_se.alias("mean_se"),
            (F.col("mean") - width * mean_se).alias("mean_ci_lower"),
            (F.col("mean") + width * mean_se).alias("mean_ci_upper"),
            (F.col("mean") - width * obs_se).alias("obs_ci_lower"),
            (F.col("mean") + width * obs_se).alias("obs_ci_upper"))


def project(df: DataFrame, y: str | Column, design: Design, keep: list[str] = ()) -> DataFrame:
    ycol = F.col(y) if isinstance(y, str) else y
    return df.select(*keep, ycol.cast("double").alias("_y"),
                     *[e.alias(_x(i)) for i, e in enumerate(design.exprs)])


def ols(df: DataFrame, y: str, terms, intercept: bool = True, cov: str = "classical",
        cluster: str | None = None, cluster_dof: str = "columns", levels: dict | None = None,
        persist: bool = True, absorb: str | None = None) -> LinearFit:
    """Fit ``y ~ terms`` by least squares on complete cases; eager (one to three jobs).

    ``cov`` is ``classical``, ``HC0``-``HC3`` or ``cluster`` (with ``cluster``
    naming the cluster column).  For clusters the small-sample factor is
    G/(G−1)·(n−1)/(n−k), with k the column count (``cluster_dof="columns"``)
    or the rank (``"rank"``).  Normal inference for robust covariances,
    Student t for the classical one.

    ``absorb`` names a column with any number of levels, whose effects are
    removed instead of estimated: the other coefficients and their errors are
    those of a fit with one dummy column per level.  There is no intercept
    then, and R² is the share explained within the levels.
    """
    from hailstat.stats.design import required_columns

    extra = list(dict.fromkeys(c for c in (cluster, absorb) if c))
    rows = complete_cases(df, [y] + required_columns(terms) + extra)
    design = build_design(rows, terms, intercept and not absorb, levels)
    data = project(rows, y, design, extra)
    data = complete_cases(data, data.columns)
    if absorb:
        data = within_levels(data, absorb, len(design.names))
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_projected(data, design, cov, cluster, cluster_dof, absorb)
    finally:
        if persist:
            data.unpersist()


def within_levels(data: DataFrame, column: str, k: int) -> DataFrame:
    """Projected rows as differences from the means of their level, with ``_share`` = 1 / rows of the level."""
    values = ["_y", *[_x(i) for i in range(k)]]
    means = data.groupBy(F.col(column).alias("_level")).agg(
        (F.lit(1.0) / F.count(F.lit(1))).alias("_share"), *[F.avg(v).alias(f"_mean{v}") for v in values])
    return data.join(means, F.col(column) == F.col("_level")).select(
        *[c for c in data.columns if c not in values], "_share",
        *[(F.col(v) - F.col(f"_mean{v}")).alias(v) for v in values])


def fit_projected(data: DataFrame, design: Design, cov: str = "classical", cluster: str | None = None,
                  cluster_dof: str = "columns", absorb: str | None = None) -> LinearFit:
    """Fit rows that :func:`project` made, which must have no nulls; see :func:`ols`."""
    ctype = cov if cov in ("classical", "cluster") else cov.upper()
    if ctype not in ("classical", "cluster", *ROBUST):
        raise ValueError(f"unknown covariance {cov!r}")
    if ctype == "cluster" and cluster is None:
        raise ValueError("cov='cluster' needs a cluster column")
    k = len(design.names)
    xs = [_x(i) for i in range(k)]
    share = F.col("_share") if absorb else F.lit(0.0)
    total = reduce_rows(data.withColumns({"_one": F.lit(1.0), "_share": share}), ["_share", "_one", *xs, "_y"],
                        lambda rows: np.concatenate([[len(rows), rows[:, 0].sum()], triangle(rows[:, 1:]).ravel()]),
                        lambda a, b: np.concatenate([a[:2] + b[:2], merge_triangles(a[2:], b[2:], k + 2)]))
    if total is None:
        raise ValueError("no complete rows to fit")
    n, n_levels = int(total[0]), round(total[1])
    corner = total[2:].reshape(k + 2, k + 2)
    beta, root, rss = solve_triangle(corner[:, 1:-1], corner[:, -1])
    bread = root @ root.T
    rank = root.shape[1] + n_levels
    tss = float(corner[1:, -1] @ corner[1:, -1])  # without the part along the column of ones
    df_resid = n - rank
    s2 = rss / df_resid if df_resid > 0 else float("nan")
    n_clusters = None
    if ctype == "classical":
        vcov = s2 * bread
    elif ctype in ROBUST:
        weight = ROBUST[ctype]

        def meat(rows: np.ndarray) -> np.ndarray:
            z = rows[:, 2:] @ root
            leverage = (z * z).sum(1) + rows[:, 0]
            with np.errstate(divide="ignore", invalid="ignore"):
                e2 = (rows[:, 1] - rows[:, 2:] @ beta) ** 2 * weight(leverage)
            return np.concatenate([[leverage.max()], ((z * e2[:, None]).T @ z).ravel()])

        sums = reduce_rows(data.withColumn("_share", share), ["_share", "_y", *xs], meat,
                           lambda a, b: np.concatenate([[max(a[0], b[0])], a[1:] + b[1:]]))
        if ctype in ("HC2", "HC3") and sums[0] >= 1.0 - 1e-12:
            raise ValueError("a row has leverage 1; HC2/HC3 are undefined")
        vcov = root @ sums[1:].reshape(root.shape[1], -1) @ root.T
        if ctype == "HC1":
            vcov = vcov * n / df_resid
    else:
        residual = data.withColumn("_e", F.col("_y") - linear_predictor(beta, k))
        scores = residual.groupBy(cluster).agg(*[F.sum(F.col(x) * F.col("_e")).alias(x) for x in xs])

        def outer(rows: np.ndarray) -> np.ndarray:
            z = rows @ root
            return np.concatenate([[len(rows)], (z.T @ z).ravel()])

        sums = reduce_rows(scores, xs, outer, np.add)
        n_clusters = int(sums[0])
        kk = k + n_levels if cluster_dof == "columns" else rank
        corr = (n_clusters / (n_clusters - 1.0)) * ((n - 1.0) / (n - kk)) if n_clusters > 1 else float("nan")
        vcov = corr * (root @ sums[1:].reshape(root.shape[1], -1) @ root.T)
    return LinearFit(design.names, beta, vcov, bread, rank, n, rss, tss, float(corner[:, -1] @ corner[:, -1]),
                     "Intercept" in design.names, ctype, s2, n_clusters, design, absorb)


def coefficient_frame(spark: SparkSession, fit: LinearFit, stat_name: str, p_name: str,
                      dist: str | None = None, with_ci: bool = True) -> DataFrame:
    """One row per term: term, coef, se, statistic, p (and the 95% interval)."""
    rows = fit.inference_rows(dist)
    cols = ["term", "coef", "se", "stat", "p"] + (["ci_low", "ci_high"] if with_ci else [])
    schema = "term string, coef double, se double, stat double, p double" + (
        ", ci_low double, ci_high double" if with_ci else "")
    df = spark.createDataFrame([tuple(_f(r[c]) for c in cols) for r in rows], schema)
    return df.withColumnsRenamed({"stat": stat_name, "p": p_name})


def _f(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v

"""Two-way fixed effects absorbed by conjugate gradients on the cell table.

For factors A and B, eliminating A's effects leaves the system
(N_B - C' N_A^-1 C) g = S_B - C' N_A^-1 S_A for those of B, where C holds the
row counts of the populated (a, b) cells and S the sums of a variable.  By
Frisch-Waugh-Lovell, least squares of residualized y on residualized x gives
the slopes of the model with both sets of dummies.

The cells are partitioned by A once and stay where they are: a step sends them
the vector over B (small when B is a set of periods or places, so Spark
broadcasts it) and shuffles only what they add up to for each level of B.
Choose as A the factor with more levels.

Effects of A compare only within a linked set: levels joined by a chain of
shared B levels.  The rank of the dummy block is levels(A) + levels(B) - linked
sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstat.session import written_table


def drop_singletons(df: DataFrame, a: str, b: str) -> DataFrame:
    """Repeatedly drop rows whose A level or B level occurs on a single row."""
    cur = written_table(df, "rows")
    n = cur.count()
    while True:
        ca = cur.groupBy(a).agg(F.count(F.lit(1)).alias("_na")).where(F.col("_na") > 1).select(a)
        cb = cur.groupBy(b).agg(F.count(F.lit(1)).alias("_nb")).where(F.col("_nb") > 1).select(b)
        cur = written_table(cur.join(ca, a, "left_semi").join(cb, b, "left_semi"), "rows")
        before, n = n, cur.count()
        if n == before:
            return cur


@dataclass
class Absorbed:
    rows: DataFrame          # input rows plus residualized value columns "<v>_r"
    effects_a: DataFrame     # each level of A with its part "<v>_effect" of every value
    effects_b: DataFrame     # likewise for B; the two are fixed up to a constant for each linked set
    linked: DataFrame | None  # each level of A with the smallest level of its linked set, if asked for
    n_a: int
    n_b: int
    components: int | None   # linked sets, if asked for
    sweeps: int


def linked_sets(cells: DataFrame, a: str, b: str) -> DataFrame:
    """Each level of A with the smallest level of its linked set, as (a, "linked").

    Every round passes the smallest known level on to all that share a B level,
    then looks up what that level itself has found, so that long chains close
    in a few rounds.
    """
    found = written_table(cells.select(a).distinct().withColumn("linked", F.col(a)), "linked")
    while True:
        by_b = cells.join(found, a).groupBy(b).agg(F.min("linked").alias("_met"))
        near = cells.join(by_b, b).groupBy(a).agg(F.min("_met").alias("_near"))
        ahead = found.select(F.col(a).alias("_near"), F.col("linked").alias("_ahead"))
        known = written_table(found.join(near, a).join(ahead, "_near"), "linked")
        if known.where(F.col("_ahead") < F.col("linked")).isEmpty() and known.where(F.col("_near") < F.col("linked")).isEmpty():
            return found
        found = known.select(a, F.least("_near", "_ahead").alias("linked"))


def absorb_two_way(df: DataFrame, values: list[str], a: str, b: str, tol: float = 1e-11,
                   max_steps: int = 2000, count_components: bool = True) -> Absorbed:
    """Residualize ``values`` on A and B dummies (with an intercept absorbed); eager.

    All values are solved together, each with its own step lengths, until
    every residual of the system is below ``tol`` times its start.  Raises
    ``ArithmeticError`` if that takes more than ``max_steps`` steps.  Rows with
    a null level are left out.
    """
    spark = df.sparkSession
    cells = written_table(df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_s_{v}") for v in values]), "cells")
    cells = cells.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), a).sortWithinPartitions(a)
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        alp, gam, steps = _solve(cells, values, a, b, tol, max_steps)
        linked = linked_sets(cells, a, b) if count_components else None
    finally:
        cells.unpersist()
    rows = df.join(alp, a).join(gam.withColumnsRenamed({f"{v}_effect": f"_g_{v}" for v in values}), b)
    rows = rows.withColumns(
        {f"{v}_r": F.col(v) - F.col(f"{v}_effect") - F.col(f"_g_{v}") for v in values}
    ).drop(*[f"{v}_effect" for v in values], *[f"_g_{v}" for v in values])
    return Absorbed(rows, alp, gam, linked, alp.count(), gam.count(),
                    None if linked is None else linked.where(F.col(a) == F.col("linked")).count(), steps)


def _solve(cells: DataFrame, values: list[str], a: str, b: str, tol: float,
           max_steps: int) -> tuple[DataFrame, DataFrame, int]:
    """Effects of A and of B, and the steps taken; ``cells`` is partitioned by A."""

    def to_a(vector: DataFrame, column: str) -> DataFrame:
        """N_A^-1 C times a vector over B."""
        return cells.join(vector, b).groupBy(a).agg(
            *[(F.sum(F.col("_n") * F.col(f"{column}_{v}")) / F.sum("_n")).alias(f"_m_{v}") for v in values])

    def to_b(vector: DataFrame) -> DataFrame:
        """C' times a vector over A."""
        return cells.join(vector, a).groupBy(b).agg(
            *[F.sum(F.col("_n") * F.col(f"_m_{v}")).alias(f"_q_{v}") for v in values])

    def sums(table: DataFrame, **products) -> dict[str, dict[str, float]]:
        """Sums over the levels of B by name and value, all in one pass."""
        row = table.agg(*[F.sum(f(v)).alias(f"{k}_{v}") for k, f in products.items() for v in values]).first()
        return {k: {v: row[f"{k}_{v}"] or 0.0 for v in values} for k in products}

    def r(v): return F.col(f"_r_{v}")
    def p(v): return F.col(f"_p_{v}")
    def q(v): return F.col(f"_q_{v}")
    n = F.col("_nb")

    tot_a = cells.groupBy(a).agg(*[(F.sum(f"_s_{v}") / F.sum("_n")).alias(f"_m_{v}") for v in values])
    tot_b = cells.groupBy(b).agg(F.sum("_n").alias("_nb"), *[F.sum(f"_s_{v}").alias(f"_sb_{v}") for v in values])
    start = written_table(tot_b.join(to_b(tot_a), b), "effects")
    # solution g, residual r and direction p of each value; r / n is the preconditioned residual
    state = start.select(b, "_nb", *[F.lit(0.0).alias(f"_g_{v}") for v in values],
                         *[(F.col(f"_sb_{v}") - q(v)).alias(f"_r_{v}") for v in values],
                         *[((F.col(f"_sb_{v}") - q(v)) / n).alias(f"_p_{v}") for v in values])
    size = sums(state, size=lambda v: r(v) * r(v) / n)["size"]
    # a value that its A means explain starts with nothing but rounding errors
    scale = cells.agg(*[F.sum(F.col(f"_s_{v}") * F.col(f"_s_{v}") / F.col("_n")).alias(v) for v in values]).first()
    goal = {v: max(tol**2 * size[v], 1e-28 * (scale[v] or 0.0)) for v in values}
    steps = 0
    while any(size[v] > goal[v] for v in values):
        steps += 1
        if steps > max_steps:
            raise ArithmeticError(f"the effects of {a} and {b} did not converge in {max_steps} steps")
        product = state.join(to_b(to_a(state.select(b, *[f"_p_{v}" for v in values]), "_p")), b)
        product = written_table(product.withColumns({f"_q_{v}": n * p(v) - q(v) for v in values}), "effects")
        found = sums(product, size=lambda v: r(v) * r(v) / n, curve=lambda v: p(v) * q(v),
                     turn=lambda v: r(v) * q(v) / n, bend=lambda v: q(v) * q(v) / n)
        size, curve = found["size"], found["curve"]
        length = {v: size[v] / curve[v] if size[v] > goal[v] and curve[v] > 0 else 0.0 for v in values}
        # the next residual's size follows from the same sums, which saves a pass
        ahead = {v: size[v] - 2 * length[v] * found["turn"][v] + length[v] ** 2 * found["bend"][v] for v in values}
        keep = {v: max(ahead[v], 0.0) / size[v] if size[v] else 0.0 for v in values}
        state = product.select(
            b, "_nb", *[(F.col(f"_g_{v}") + length[v] * p(v)).alias(f"_g_{v}") for v in values],
            *[(r(v) - length[v] * q(v)).alias(f"_r_{v}") for v in values],
            *[((r(v) - length[v] * q(v)) / n + keep[v] * p(v)).alias(f"_p_{v}") for v in values])
        size = ahead
        if all(size[v] <= goal[v] for v in values):  # the short cut loses digits: look at the residual itself
            size = sums(state, size=lambda v: r(v) * r(v) / n)["size"]
    gam = written_table(state.select(b, *[f"_g_{v}" for v in values]), "effects")
    own = tot_a.withColumnsRenamed({f"_m_{v}": f"_mean_{v}" for v in values})
    alp = written_table(own.join(to_a(gam, "_g"), a).select(
        a, *[(F.col(f"_mean_{v}") - F.col(f"_m_{v}")).alias(f"{v}_effect") for v in values]), "effects")
    return alp, gam.withColumnsRenamed({f"_g_{v}": f"{v}_effect" for v in values}), steps


@dataclass
class ClusteredSlope:
    coef: float
    se: float                # without a small-sample factor
    n_obs: int
    n_clusters: int


def clustered_slope(rows: DataFrame, y: str, x: str, cluster: str) -> ClusteredSlope:
    """Slope of residualized ``y`` on residualized ``x`` ("<name>_r") with clustered error."""
    xr, yr = F.col(f"{x}_r"), F.col(f"{y}_r")
    # per cluster, sum of x e = sum of x y - slope * sum of x x: one pass over the rows
    sums = written_table(rows.groupBy(cluster).agg(
        F.sum(xr * yr).alias("xy"), F.sum(xr * xr).alias("xx"), F.count(F.lit(1)).alias("n")), "clusters")
    total = sums.agg(F.sum("xy").alias("xy"), F.sum("xx").alias("xx"), F.sum("n").alias("n"),
                     F.count(F.lit(1)).alias("g")).first()
    coef = total["xy"] / total["xx"]
    u = F.col("xy") - F.lit(coef) * F.col("xx")
    return ClusteredSlope(coef, math.sqrt(sums.agg(F.sum(u * u)).first()[0]) / total["xx"], total["n"], total["g"])


def slope(rows: DataFrame, y: str, x: str) -> float:
    """Slope of residualized ``y`` on residualized ``x``; 0 if the effects leave nothing of ``x``."""
    s = rows.agg(F.sum(F.col(f"{x}_r") * F.col(f"{y}_r")).alias("xy"), F.sum(F.col(f"{x}_r") ** 2).alias("xx"),
                 F.sum(F.col(x) ** 2).alias("scale")).first()
    return s["xy"] / s["xx"] if (s["xx"] or 0.0) > 1e-20 * (s["scale"] or 0.0) else 0.0


def level_effects(fit: Absorbed, y: str, x: str) -> DataFrame:
    """The effect of each level of A in the model y ~ x + A + B, as (level, "effect").

    Only differences between levels of one linked set have a meaning.
    """
    effect = F.col(f"{y}_effect") - F.lit(slope(fit.rows, y, x)) * F.col(f"{x}_effect")
    return fit.effects_a.withColumn("effect", effect).drop(f"{y}_effect", f"{x}_effect")

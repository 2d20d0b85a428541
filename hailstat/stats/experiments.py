"""Two-arm experiment statistics from per-arm moments (one aggregate over the rows).

For a 0/1 treatment the least-squares slope is the difference of arm means
and its HC3 error has the closed form √(s1²/(n1−1) + s0²/(n0−1)), so the
unadjusted effect and the Welch test both need only count, mean and sample
variance per arm.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstat.stats.distributions import Z_975, norm_two_sided_p, t_two_sided_p


@dataclass
class ArmMoments:
    n1: int
    n0: int
    m1: float
    m0: float
    v1: float
    v0: float


def arm_moments(df: DataFrame, outcome: str, arm: str) -> ArmMoments:
    """Count, mean and sample variance of ``outcome`` in arms 1 and 0 (eager, one job)."""
    rows = {
        r[arm]: r
        for r in df.where(F.col(arm).isin(0, 1) & F.col(outcome).isNotNull())
        .groupBy(arm)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(outcome).alias("m"), F.var_samp(outcome).alias("v"))
        .collect()
    }
    if 0 not in rows or 1 not in rows:
        raise ValueError("both arms need at least one row")
    a, b = rows[1], rows[0]
    variance = lambda r: float("nan") if r["v"] is None else r["v"]  # one row has none; equal rows have 0
    return ArmMoments(a["n"], b["n"], a["m"], b["m"], variance(a), variance(b))


def _ratio(effect: float, error: float) -> float:
    """effect / error; without any error the effect is certain, and 0 / 0 says nothing."""
    if error == 0:
        return math.copysign(math.inf, effect) if effect else float("nan")
    return effect / error


def ate_hc3(m: ArmMoments) -> dict:
    """Difference in means with its HC3 error, normal p-value and 95% interval."""
    ate = m.m1 - m.m0
    se = math.sqrt(m.v1 / (m.n1 - 1) + m.v0 / (m.n0 - 1)) if min(m.n1, m.n0) > 1 else float("nan")
    z = _ratio(ate, se)
    return {"ate": ate, "se": se, "ci_low": ate - Z_975 * se, "ci_high": ate + Z_975 * se,
            "p_value": norm_two_sided_p(z)}


def welch(m: ArmMoments) -> dict:
    """Welch's unequal-variance t-test (treated minus control)."""
    a1, a0 = m.v1 / m.n1, m.v0 / m.n0
    t = _ratio(m.m1 - m.m0, math.sqrt(a1 + a0))
    if a1 + a0 == 0 or math.isnan(a1 + a0):  # the degrees of freedom of a mixture of nothing: the pooled ones
        df = float(m.n1 + m.n0 - 2)
    else:
        df = (a1 + a0) ** 2 / (a1 * a1 / (m.n1 - 1) + a0 * a0 / (m.n0 - 1))
    return {"t_stat": t, "df": df, "p_value": t_two_sided_p(t, df)}

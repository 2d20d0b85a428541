"""Reference distributions applied to a handful of driver-side numbers.

Normal tails come from ``math.erfc``; Student t and F tails from the
regularized incomplete beta function, evaluated by its continued fraction
(modified Lentz method).
"""

from __future__ import annotations

import itertools
import math

# Two-sided 95% normal critical value.
Z_975 = 1.959963984540054


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_two_sided_p(z: float) -> float:
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in itertools.count():
        if i > 10**7:
            raise ArithmeticError(f"the incomplete beta function does not converge at a={a}, b={b}, x={x}")
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2.0 * m - 1.0) * (a + 2.0 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2.0 * m) * (a + 2.0 * m + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (tiny if abs(d) < tiny else d)
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-16:
            break
    return f - 1.0


def _log_gamma_step(a: float, b: float) -> float:
    """log Γ(a + b) − log Γ(a); for large a from Stirling's series, whose terms cancel before they are rounded."""
    if a < 100.0:
        return math.lgamma(a + b) - math.lgamma(a)
    c = a + b
    series = (1 / c - 1 / a) / 12 - (1 / c**3 - 1 / a**3) / 360 + (1 / c**5 - 1 / a**5) / 1260
    return (a - 0.5) * math.log1p(b / a) + b * math.log(c) - b + series


def betainc(a: float, b: float, x: float, rest: float | None = None) -> float:
    """Regularized incomplete beta I_x(a, b); give ``rest``, which is 1 - x, where x is too close to 1 to tell."""
    rest = 1.0 - x if rest is None else rest
    if x <= 0.0:
        return 0.0
    if rest <= 0.0:
        return 1.0
    log_front = a * (math.log(x) if x < 0.5 else math.log1p(-rest)) + b * math.log(rest) + _log_gamma_step(max(a, b), min(a, b)) - math.lgamma(min(a, b))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, rest) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df is None or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    if df > 1e7:  # the normal tail at the matching point, whose error is of the order 1 / df**2
        return norm_two_sided_p(t * (1.0 - 0.25 / df) / math.sqrt(1.0 + t * t / (2.0 * df)))
    return betainc(df / 2.0, 0.5, df / (df + t * t), t * t / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided_p(t, df)
    return 1.0 - tail if t >= 0 else tail


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student's t by bisection on the CDF (q in (0, 1))."""
    if not 0.0 < q < 1.0:
        raise ValueError("q must lie in (0, 1)")
    if q == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-14 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F >= f) of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f), d1 * f / (d2 + d1 * f))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail P(X >= x) of the chi-square distribution with ``df`` whole degrees of freedom."""
    half = x / 2.0
    if half <= 0.0:
        return 1.0
    a, tail = (1.0, math.exp(-half)) if df % 2 == 0 else (0.5, math.erfc(math.sqrt(half)))
    while a < df / 2.0:  # one more pair of degrees of freedom adds one term
        tail += math.exp(a * math.log(half) - half - math.lgamma(a + 1.0))
        a += 1.0
    return min(1.0, tail)

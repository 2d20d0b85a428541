"""The standard normal CDF and density as Spark Column expressions.

Spark SQL has no ``erf``, and a Python UDF per row would leave codegen, so Φ
is written with Hart's double-precision rational approximation (as published
by West, 2005): a ratio of degree-6 and degree-7 polynomials for |x| < 7.07
and Laplace's continued fraction for the Mills ratio beyond.  It returns the lower tail directly, so
Φ(−8) keeps full relative precision instead of cancelling in 1 − Φ(8).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator coefficients of Hart's approximation, highest power first.
_HART_NUM = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
# Denominator coefficients of Hart's approximation, highest power first.
_HART_DEN = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_SQRT_2PI = math.sqrt(2.0 * math.pi)
# Depth of the tail continued fraction; 20 terms keep 1e-14 relative accuracy beyond 7.07.
_TAIL_TERMS = 20
_FAR = 7.07106781186547


def _horner(coefs, x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def _tail_fraction(a: Column) -> Column:
    """φ(a) / Φ(−a) for a of 7 or more, by Laplace's continued fraction."""
    frac = a
    for k in range(_TAIL_TERMS, 0, -1):
        frac = a + F.lit(float(k)) / frac
    return frac


def normal_lower_tail_abs(x: Column) -> Column:
    """Φ(−|x|), the lower tail at −|x|."""
    a = F.abs(x)
    e = F.exp(-(a * a) / F.lit(2.0))
    near = e * _horner(_HART_NUM, a) / _horner(_HART_DEN, a)
    far = e / _tail_fraction(a) / F.lit(_SQRT_2PI)
    return F.when(a < F.lit(_FAR), near).otherwise(far)


def normal_cdf(x: Column) -> Column:
    """Φ(x)."""
    tail = normal_lower_tail_abs(x)
    return F.when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def normal_pdf(x: Column) -> Column:
    """φ(x)."""
    return F.exp(-(x * x) / F.lit(2.0)) / F.lit(_SQRT_2PI)


def normal_hazard(x: Column) -> Column:
    """φ(x) / Φ(x).  Far below zero, where both vanish, it is the continued fraction itself."""
    return F.when(x < F.lit(-_FAR), _tail_fraction(F.abs(x))).otherwise(normal_pdf(x) / normal_cdf(x))


def normal_log_cdf(x: Column) -> Column:
    """log Φ(x), finite however far below zero x lies."""
    far = -(x * x) / F.lit(2.0) - F.log(_tail_fraction(F.abs(x))) - F.lit(math.log(_SQRT_2PI))
    return F.when(x < F.lit(-_FAR), far).otherwise(F.log(normal_cdf(x)))

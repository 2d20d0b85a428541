"""Null-safe scalar helpers that keep expressions inside whole-stage codegen.

Spark and pandas disagree on NaN, on nulls in predicates and on rounding;
these helpers pin the behaviour the library documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# The five service cities, in their canonical spelling.
STANDARD_CITIES = ("Austin", "Boston", "Chicago", "San Francisco", "Seattle")
# Abbreviations the app lets riders type, mapped to canonical names.
CITY_ALIASES = {"SF": "San Francisco"}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so reducers skip it, as missing values should be."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`nan_to_null` to every floating column (or the given ones)."""
    targets = columns or [
        f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({c: nan_to_null(c) for c in targets})


def standard_city(c: str | Column) -> Column:
    """Canonical city name, or NULL when the value matches no service city.

    The value is trimmed and compared case-insensitively; aliases such as
    ``SF`` map to their canonical name.
    """
    key = F.upper(F.trim(col_of(c)))
    expr = None
    pairs = [(name.upper(), name) for name in STANDARD_CITIES] + list(CITY_ALIASES.items())
    for token, name in pairs:
        cond = key == F.lit(token.upper())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, unscale: 0.125 gives 0.12 at two places."""
    scale = float(10**places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL (not an error or infinity) for a zero or null denominator."""
    return F.try_divide(col_of(num), col_of(den))


def indicator(cond: Column) -> Column:
    """A predicate as 0/1; a null test counts as false."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def not_in(c: str | Column, values: list) -> Column:
    """Non-membership in which a null value counts as not in the list (so the row is kept)."""
    return ~F.coalesce(col_of(c).isin(values), F.lit(False))


def clamp_lower(c: str | Column, low: float) -> Column:
    """Floor at ``low``, leaving NULL as NULL (``greatest`` would replace it)."""
    x = col_of(c)
    return F.when(x < F.lit(low), F.lit(low)).otherwise(x)


def case_when(branches: list[tuple[Column, Column | object]], default) -> Column:
    """Many-way label: the first matching condition wins, else ``default``."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, v) if expr is None else expr.when(c, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d)


def cents(c: str | Column) -> Column:
    """A two-place money amount as exact integer cents."""
    return F.round(col_of(c) * F.lit(100)).cast("long")


def ratio_round_half_even(num: Column, den: Column) -> Column:
    """round(num / den) with ties to even, exact for integer ``num`` and positive ``den``.

    Used to round means and shares on their exact rational value, so the
    result does not depend on the order in which partial sums were added.
    """
    q = F.floor(num / den).cast("long")
    r = num - q * den
    bump = F.when(r * 2 > den, 1).when((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(den > 0, q + bump)


def ratio_round_half_up(num: Column, den: Column) -> Column:
    """round(num / den) with ties away from zero, exact for integer ``num`` and positive ``den``."""
    mag = F.floor((F.abs(num) * 2 + den) / (den * 2)).cast("long")
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))

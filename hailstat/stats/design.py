"""Structured model terms expanded into double columns of a design matrix.

A term is a column name, a named ``Column`` (``Term(expr, name)``), a
categorical ``factor(c, baseline=None)`` or an ``interact(numeric, factor)``.
Names follow the usual conventions: ``Intercept``, the column name,
``C(x)[T.level]`` and ``a:C(x)[T.level]``.  Factor levels are discovered
with one bounded ``distinct`` job per factor (eager) and stored, so scoring
new rows reuses the fitted coding and rejects unseen levels.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    expr: Column
    name: str

    def __hash__(self):
        return hash(self.name)


@dataclass(frozen=True)
class Factor:
    column: str
    baseline: object = None


@dataclass(frozen=True)
class Interaction:
    numeric: str
    factor: Factor


def factor(column: str, baseline=None) -> Factor:
    return Factor(column, baseline)


def interact(numeric: str, fac: Factor | str) -> Interaction:
    return Interaction(numeric, fac if isinstance(fac, Factor) else Factor(fac))


class UnseenLevelError(ValueError):
    """A factor level absent at fit time appeared in rows to score."""


@dataclass
class Design:
    """Expanded design: output names, their expressions and the stored factor coding."""

    names: list[str]
    exprs: list[Column]
    levels: dict[str, list] = field(default_factory=dict)
    baselines: dict[str, object] = field(default_factory=dict)
    source_columns: list[str] = field(default_factory=list)


def _level_literal(v):
    return F.lit(v)


def factor_name(column: str, level) -> str:
    return f"C({column})[T.{level}]"


def discover_levels(df: DataFrame, column: str, max_levels: int = 1000) -> list:
    """Sorted distinct non-null values of ``column`` (code-point order for strings); eager.

    Raises if there are more than ``max_levels``; such a factor is for the
    ``absorb`` argument of the least-squares fit, not for dummy columns.
    """
    vals = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct()
            .limit(max_levels + 1).collect()]
    if len(vals) > max_levels:
        raise ValueError(f"factor {column!r} has more than {max_levels} levels; fit it with absorb={column!r}")
    return sorted(vals)


def required_columns(terms) -> list[str]:
    out = []
    for t in terms:
        if isinstance(t, str):
            out.append(t)
        elif isinstance(t, Factor):
            out.append(t.column)
        elif isinstance(t, Interaction):
            out += [t.numeric, t.factor.column]
    return out


def build_design(df: DataFrame, terms, intercept: bool = True, levels: dict | None = None,
                 max_levels: int = 1000) -> Design:
    """Expand ``terms`` over ``df`` (whose rows should already be complete cases)."""
    known = dict(levels or {})
    names: list[str] = []
    exprs: list[Column] = []
    baselines: dict[str, object] = {}
    if intercept:
        names.append("Intercept")
        exprs.append(F.lit(1.0))

    def coding(fac: Factor):
        if fac.column not in known:
            known[fac.column] = discover_levels(df, fac.column, max_levels)
        lv = known[fac.column]
        base = fac.baseline if fac.baseline is not None else (lv[0] if lv else None)
        if fac.baseline is not None and fac.baseline not in lv:
            raise ValueError(f"baseline {fac.baseline!r} is not a level of {fac.column!r}")
        baselines[fac.column] = base
        return [v for v in lv if v != base]

    for t in terms:
        if isinstance(t, str):
            names.append(t)
            exprs.append(F.col(t).cast("double"))
        elif isinstance(t, Term):
            names.append(t.name)
            exprs.append(t.expr.cast("double"))
        elif isinstance(t, Factor):
            for v in coding(t):
                names.append(factor_name(t.column, v))
                exprs.append(F.when(F.col(t.column) == _level_literal(v), 1.0).otherwise(0.0))
        elif isinstance(t, Interaction):
            for v in coding(t.factor):
                names.append(f"{t.numeric}:{factor_name(t.factor.column, v)}")
                exprs.append(
                    F.when(F.col(t.factor.column) == _level_literal(v), F.col(t.numeric).cast("double"))
                    .otherwise(0.0)
                )
        else:
            raise TypeError(f"unsupported term {t!r}")
    return Design(names, exprs, known, baselines, required_columns(terms))


def check_known_levels(df: DataFrame, design: Design) -> None:
    """Raise :class:`UnseenLevelError` if ``df`` holds a factor level unseen at fit time (eager)."""
    for col, lv in design.levels.items():
        unseen = df.where(F.col(col).isNotNull() & ~F.col(col).isin(lv)).select(col).limit(5).collect()
        if unseen:
            raise UnseenLevelError(f"level(s) {[r[0] for r in unseen]} of {col!r} were not seen when fitting")


def complete_cases(df: DataFrame, columns: list[str]) -> DataFrame:
    if not columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))

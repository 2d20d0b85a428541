"""Exact quantiles of groups of any size, by selection instead of sorting.

A sketch of each group brackets every wanted rank between two observed values.
One pass counts the rows below and at the ends of the bracket and keeps the
rows strictly inside, about one in a hundred.  This repeats on what was kept
until every bracket holds few rows, which one task can sort.  No task ever
holds a large group, and many equal values cannot stall it, since they become
the end of a bracket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstat.session import written_table

CELLS = 512  # parts into which a sketch divides a group
ACCURACY = 8 * CELLS  # a sketch errs by at most an eighth of a part
FEW = 10_000  # rows of one bracket that a task sorts


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    few: int = FEW) -> DataFrame:
    """Exact linearly interpolated quantiles per group (position q·(n−1)), one column for each of ``probs``.

    Null values are left out; a null key is a group of its own.  Eager: a few
    jobs that each read ``df``, so store it first if it is costly to compute.
    Small intermediate tables go below the shared checkpoint folder.
    """
    groups = [f"_k{i}" for i in range(max(1, len(keys)))]
    sources = [F.col(k) for k in keys] or [F.lit(0)]
    rows = df.where(F.col(value).isNotNull()).select(
        *[c.alias(g) for c, g in zip(sources, groups, strict=True)], F.col(value).cast("double").alias("_v"))
    places = F.posexplode(F.array(*[F.lit(float(q)) for q in probs.values()])).alias("_t", "_q")
    at = F.col("_q") * (F.col("_n") - 1)
    targets = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).select("*", places).select(
        *groups, "_t", "_n", F.floor(at).alias("_low"), F.ceil(at).alias("_high"), (at - F.floor(at)).alias("_part"),
        F.lit(None).cast("double").alias("_low_value"), F.lit(None).cast("double").alias("_high_value"))
    found = _values_at_ranks(rows, written_table(targets, "quantile-ranks"), groups, few)
    between = F.col("_low_value") * (1 - F.col("_part")) + F.col("_high_value") * F.col("_part")
    result = found.groupBy(*groups).agg(*[
        F.max(F.when(F.col("_t") == i, between)).alias(name) for i, name in enumerate(probs)])
    return result.select(*[F.col(g).alias(k) for g, k in zip(groups, keys, strict=False)], *probs)


def _joined(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on columns that are equal or both null and appear once in the result."""
    right = right.withColumnsRenamed({c: f"{c}_right" for c in on})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_right")) for c in on])
    return left.join(right, same, how).drop(*[f"{c}_right" for c in on])


def _inside() -> Column:
    above = F.col("_from").isNull() | (F.col("_v") > F.col("_from"))
    return above & (F.col("_to").isNull() | (F.col("_v") < F.col("_to")))


def _values_at_ranks(rows: DataFrame, targets: DataFrame, groups: list[str], few: int) -> DataFrame:
    """``targets`` with the values at their ranks ``_low`` and ``_high`` among the ``_n`` rows of their group."""
    on, each, margin = groups, [*groups, "_t"], 1
    while (targets.agg(F.max("_n")).first()[0] or 0) > few:
        brackets = _brackets(rows, targets, on, few, margin)
        counted = _joined(rows, brackets, on).groupBy(*each).agg(
            F.count_if(F.col("_v") < F.col("_from")).alias("_below"),
            F.count_if(F.col("_v") == F.col("_from")).alias("_at_from"),
            F.count_if(_inside()).alias("_within"),
            F.count_if((F.col("_v") == F.col("_to")) & ~F.col("_to").eqNullSafe(F.col("_from"))).alias("_at_to"))
        counted = written_table(_joined(brackets, counted, each, "left").fillna(
            0, ["_below", "_at_from", "_within", "_at_to"]), "quantile-counts")
        start = F.col("_below") + F.col("_at_from")
        end = start + F.col("_within")
        if counted.where((F.col("_low") < F.col("_below")) | (F.col("_high") >= end + F.col("_at_to"))).take(1):
            margin *= 2  # a rank lies outside its bracket, so take a wider one
            continue
        narrowed = {}
        for rank in ("_low", "_high"):
            r = F.col(rank)
            narrowed[f"{rank}_value"] = F.when(r < start, F.col("_from")).when(r >= end, F.col("_to")).otherwise(
                F.col(f"{rank}_value"))
            narrowed[rank] = F.when((r >= start) & (r < end), r - start)
        is_open = F.col("_low").isNotNull() | F.col("_high").isNotNull()
        state = counted.withColumns(narrowed).withColumn("_n", F.when(is_open, F.col("_within")).otherwise(0))
        rows = written_table(_joined(rows, state.where(is_open), on).where(_inside()).select(*each, "_v"),
                             "quantile-rows")
        targets, on, margin = written_table(state.select(*targets.columns), "quantile-ranks"), each, 1
    values = rows.groupBy(*on).agg(F.sort_array(F.collect_list("_v")).alias("_sorted"))
    return _joined(targets, values, on, "left").withColumns({
        f"{rank}_value": F.coalesce(f"{rank}_value", F.get("_sorted", F.col(rank).cast("int")))
        for rank in ("_low", "_high")})


def _brackets(rows: DataFrame, targets: DataFrame, on: list[str], few: int, margin: int) -> DataFrame:
    """``targets`` with values ``_from`` and ``_to`` around their ranks; null where a side or a small group is open."""
    sketch = rows.groupBy(*on).agg(
        F.percentile_approx("_v", [i / CELLS for i in range(CELLS + 1)], ACCURACY).alias("_sketch"))
    size = F.greatest(F.col("_n"), F.lit(1))
    first = F.floor(F.coalesce("_low", "_high") * CELLS / size) - margin
    last = F.ceil((F.coalesce("_high", "_low") + 1) * CELLS / size) + margin
    ends = [F.when(F.col("_n") > few, F.get("_sketch", cell.cast("int"))) for cell in (first, last)]
    return written_table(_joined(targets, sketch, on, "left").select(
        *targets.columns, ends[0].alias("_from"), ends[1].alias("_to")), "quantile-brackets")

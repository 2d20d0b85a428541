"""Grouped summaries that stay correct and skew-safe at scale.

Every reducer here is partial-aggregatable (map-side combine before the
shuffle), so a group holding a third of all rows costs no more than a small
one.  Exact quantiles are selected, see :mod:`hailstat.operators.selection`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstat.functions.cleaning import col_of
from hailstat.operators.selection import exact_quantiles
from hailstat.session import written_table


def group_share(df: DataFrame, keys: list[str], flag: Column, n_name: str, k_name: str,
                share_name: str) -> DataFrame:
    """Count, flagged count and flagged share per group (unflagged and null count in the denominator)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(n_name), F.count_if(F.coalesce(flag, F.lit(False))).alias(k_name))
        .withColumn(share_name, F.col(k_name) / F.col(n_name))
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     rank_error: float = 0.01) -> DataFrame:
    """Quantiles from Spark's mergeable sketch, each an observed value within the rank error.

    ``percentile_approx`` guarantees a rank error of at most n/accuracy; the
    accuracy is set ten times tighter than asked.
    """
    names = list(probs)
    accuracy = int(max(100, 10 / rank_error))
    q = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def box_stats(df: DataFrame, keys: list[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers at ``whisker``·IQR and the outlier count per group.

    Pass one computes the quartiles per group (one row per group); pass two
    joins them back (the per-group table is tiny next to the rows, so AQE
    broadcasts it) and reduces whiskers and outliers with conditional min,
    max and count.
    """
    vals = written_table(df.where(F.col(value).isNotNull()).select(*keys, value), "box-values")
    quart = exact_quantiles(vals, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "_lo": F.col("q1") - F.lit(whisker) * F.col("iqr"),
            "_hi": F.col("q3") + F.lit(whisker) * F.col("iqr"),
        }
    )
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    fences = (
        vals.join(quart.select(*keys, "_lo", "_hi"), keys, "inner")
        .groupBy(*keys)
        .agg(
            F.min(F.when(inside, v)).alias("lower_whisker"),
            F.max(F.when(inside, v)).alias("upper_whisker"),
            F.count_if(~inside).alias("n_outliers"),
        )
    )
    return quart.drop("_lo", "_hi").join(fences, keys, "inner").select(
        *keys, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"
    )


def trimmed_mean(df: DataFrame, keys: list[str], value: str, proportion: float = 0.1) -> DataFrame:
    """Exact trimmed mean per group: drop floor(p·n) lowest and highest values, average the rest.

    The rows are first reduced to (group, value, count) with a map-side
    combine, so the ranking window runs over distinct values only; each
    distinct value then contributes the part of its run of copies that falls
    inside the kept middle ranks.  Returns ``trimmed_mean`` and ``n_kept``.
    """
    vals = df.where(F.col(value).isNotNull())
    counts = vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {
            "_before": F.coalesce(F.sum("_c").over(w_run), F.lit(0)),
            "_n": F.sum("_c").over(w_all),
        }
    ).withColumn("_cut", F.floor(F.col("_n") * F.lit(proportion)).cast("long"))
    lo = F.col("_cut")
    hi = F.col("_n") - F.col("_cut")
    start = F.greatest(F.col("_before"), lo)
    end = F.least(F.col("_before") + F.col("_c"), hi)
    kept = F.greatest(end - start, F.lit(0))
    return ranked.groupBy(*keys).agg(
        (F.sum(kept * F.col(value)) / F.sum(kept)).alias("trimmed_mean"),
        F.sum(kept).cast("long").alias("n_kept"),
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each column, one row per column.

    A single aggregate over the rows; the wide result is unpivoted into rows.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def missing_counts(df: DataFrame, nan_columns: set[str] | None = None) -> DataFrame:
    """Rows, missing rows and missing share of every column (NaN counts as missing)."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    nan_cols = nan_columns if nan_columns is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")
    }
    for c in df.columns:
        miss = F.col(c).isNull()
        if c in nan_cols:
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col("__n").alias("n_rows"),
                 F.col(f"`{c}`").alias("n_missing"))
        for c in df.columns
    ]
    return (
        wide.select(F.explode(F.array(*rows)).alias("r"))
        .select("r.*")
        .withColumn("share_missing", F.try_divide(F.col("n_missing"), F.col("n_rows")))
    )


def value_counts(df: DataFrame, columns: list[str], n_name: str = "n") -> DataFrame:
    """Frequency of each distinct complete combination, with a 1-based rank by count.

    Ties in count are broken by the columns ascending.  The rank is a
    distributed global numbering of the counted table, so no single task
    holds every combination.
    """
    from hailstat.operators.ranking import global_row_index

    counted = df.dropna(subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias(n_name))
    keyed = counted.withColumn("_neg_n", F.negative(F.col(n_name)))
    ranked = global_row_index(keyed, ["_neg_n", *columns], "_idx")
    return ranked.select(*columns, n_name, (F.col("_idx") + 1).cast("int").alias("rank"))

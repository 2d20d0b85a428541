"""Calendar resampling that includes empty bins.

Rows are aggregated per bin with a map-side combine; a calendar of every bin
between the first and last one is generated by ``explode(sequence(...))`` on
a one-row range table (its size is the number of bins, not rows) and
left-joined to the aggregate, so empty bins appear with count 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resample(df: DataFrame, bin_key: Column, bin_name: str, aggs: list[Column],
             step: str, zero_fill: list[str] = ()) -> DataFrame:
    """Aggregate rows per calendar bin and add every missing bin between the extremes.

    ``step`` is a Spark interval literal such as ``'1 DAY'``, ``'7 DAY'`` or
    ``'1 MONTH'``; for month-end labels pass ``'1 MONTH'`` and month-end keys.
    Columns in ``zero_fill`` are 0 on empty bins; others stay NULL.
    """
    per_bin = df.withColumn(bin_name, bin_key).where(F.col(bin_name).isNotNull()) \
        .groupBy(bin_name).agg(*aggs)
    bounds = per_bin.agg(F.min(bin_name).alias("lo"), F.max(bin_name).alias("hi"))
    if step == "1 MONTH":
        seq = F.transform(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH")),
            lambda d: F.last_day(d),
        )
    else:
        seq = F.sequence(F.col("lo"), F.col("hi"), F.expr(f"INTERVAL {step}"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(seq).alias(bin_name))
    out = calendar.join(per_bin, bin_name, "left")
    if zero_fill:
        out = out.fillna(0, subset=list(zero_fill))
    return out

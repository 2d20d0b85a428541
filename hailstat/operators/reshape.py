"""Long-to-wide and wide-to-long reshaping with a fixed set of output columns.

``pivot`` is always given its values, so Spark skips the extra job that
would discover them and the schema does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_count(df: DataFrame, rows: list[str], column: Column, values: list, names: list[str],
                fill_zero: bool) -> DataFrame:
    """Row-by-column table of counts; empty cells are 0 (``fill_zero``) or NULL."""
    keyed = df.withColumn("_pc", column)
    wide = keyed.groupBy(*rows).pivot("_pc", values).agg(F.count(F.lit(1)))
    renamed = wide.withColumnsRenamed({str(v): n for v, n in zip(values, names)})
    if fill_zero:
        renamed = renamed.fillna(0, subset=names)
    return renamed.select(*rows, *[F.col(f"`{n}`").cast("long").alias(n) for n in names])


def pivot_agg(df: DataFrame, rows: list[str], column: Column, values: list, names: list[str],
              agg: Column) -> DataFrame:
    """Two-way table of an aggregate; a cell without rows stays NULL."""
    keyed = df.withColumn("_pc", column)
    wide = keyed.groupBy(*rows).pivot("_pc", values).agg(agg)
    renamed = wide.withColumnsRenamed({str(v): n for v, n in zip(values, names)})
    return renamed.select(*rows, *[F.col(f"`{n}`").alias(n) for n in names])


def melt(df: DataFrame, ids: list[str], values: list[str], var_name: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide to long: one row per (id, value column); missing cells are kept as NULL."""
    return df.unpivot(ids, values, var_name, value_name)


def check_unique_cells(df: DataFrame, keys: list[str]) -> None:
    """Raise if any pivot cell would receive more than one row (eager: one aggregate)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise ValueError(f"pivot cells {keys} are not unique, e.g. {dup.first()}")

"""Ranking, top-N and ordered picks without single-task windows.

* Per-group top-N uses ``row_number``/``dense_rank`` with a ``<= n`` filter,
  which Spark turns into a partial ``WindowGroupLimit`` before the shuffle:
  each task forwards only its local top rows, so a hot group is cheap.
* "First row per group" and "most frequent partner" are aggregates (min or
  max of a struct), which combine map-side and are immune to skew.
* Positions within a group (and a global 0..n−1 numbering) range-partition
  on the order key, count each partition's runs and add offsets, so no
  single task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, ranked 1..n by ``order`` (which must end in a unique key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_values_with_ties(df: DataFrame, keys: list[str], order: Column, n: int,
                         rank_name: str = "rank") -> DataFrame:
    """Rows holding one of the ``n`` best distinct values of their group (dense rank <= n)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) <= n)


def dense_rank_in_group(df: DataFrame, keys: list[str], value: str, descending: bool = True,
                        rank_name: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value`` within its group for every row; NULL values get a NULL rank.

    The window runs over distinct (group, value) pairs, which a map-side
    combine shrinks to the value domain of each group, and the rank is joined
    back on (group, value).
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranks = vals.withColumn(rank_name, F.dense_rank().over(Window.partitionBy(*keys).orderBy(order)))
    return df.join(ranks, [*keys, value], "left")


def first_row_per_group(df: DataFrame, keys: list[str], order: list[str],
                        descending: bool = False) -> DataFrame:
    """The whole row with the smallest (or largest) ``order`` tuple per group.

    ``order`` must end in a unique column so the pick is deterministic.  The
    pick is a ``min``/``max`` of a struct led by the order columns: a partial
    aggregate, so a group holding a third of the rows stays cheap.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_r"))
    return out.select(*keys, *[F.col("_r")[c].alias(c) for c in order + rest]).select(*df.columns)


def most_frequent_partner(df: DataFrame, entity: str, partner: str, n_name: str = "n") -> DataFrame:
    """Per entity, the partner seen most often and how often; the smaller partner wins ties.

    Pairs are counted with a map-side combine, then the best pair per entity
    is a ``max`` over (count, −partner) -- also an aggregate, not a window.
    """
    pairs = (
        df.where(F.col(entity).isNotNull() & F.col(partner).isNotNull())
        .groupBy(entity, partner)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = pairs.groupBy(entity).agg(
        F.max(F.struct(F.col("_n"), F.negative(F.col(partner)).alias("_neg"))).alias("_b")
    )
    return best.select(
        entity, F.negative(F.col("_b._neg")).alias(partner), F.col("_b._n").alias(n_name)
    )


def ranked_position(df: DataFrame, keys: list[str], order: list[str], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """1-based position of every row within its group under ``order``, distributed.

    ``order`` must end in a unique column and ``keys`` must not be NULL.  Rows
    are range-partitioned on (keys, order) and sorted inside each partition,
    then checkpointed to the shared checkpoint folder so every later job sees
    identical partitions.  Each partition holds contiguous runs of groups; a
    small table of (partition, group) runs -- at most partitions + groups
    rows -- gives each run its offset, and a join adds it back.  No task ever
    holds a whole group, so a group with a third of all rows is no problem.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    ordered = (
        df.repartitionByRange(n_parts, *[F.col(c) for c in cols])
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = _reliable_checkpoint(spark, ordered)
    runs = ordered.groupBy("_pid", *keys).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = ordered.join(runs.select("_pid", *keys, "_first", "_off"), ["_pid", *keys], "inner")
    pos = F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return out.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_first", "_off")


def global_row_index(df: DataFrame, order: list[str], index_name: str = "row_index",
                     num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n−1 by ``order`` (which must end in a unique key), distributed."""
    out = ranked_position(df, [], order, "_pos", num_partitions)
    return out.withColumn(index_name, F.col("_pos") - 1).drop("_pos")


def with_previous(df: DataFrame, order: list[str], value: str, name: str = "previous",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the ``value`` of the row before each row under ``order``; the very first row has null.

    ``order`` must end in a unique column.  Rows are range-partitioned and
    sorted once and looked at in place: only the last value of each partition
    travels, to the first row of the next one that has rows.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _reliable_checkpoint(spark, df.repartitionByRange(n_parts, *[F.col(c) for c in order])
                                   .sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()))
    schema = StructType([*ordered.schema.fields, StructField("_before", ordered.schema[value].dataType),
                         StructField("_leads", BooleanType())])

    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column(value)
            head = pa.nulls(1, column.type) if last is None else last
            leads = pa.array([last is None] + [False] * (batch.num_rows - 1))
            before = pa.concat_arrays([head, column.slice(0, batch.num_rows - 1)])
            last = column.slice(batch.num_rows - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, before, leads], [*batch.schema.names, "_before", "_leads"])

    edges = ordered.groupBy("_part").agg(F.max_by(value, F.struct(*order)).alias("_edge"))
    edges = edges.select(F.lead("_part").over(Window.orderBy("_part")).alias("_part"), "_edge")  # a row a partition
    found = F.when(F.col("_leads"), F.col("_edge")).otherwise(F.col("_before"))
    return ordered.mapInArrow(shifted, schema).join(F.broadcast(edges), "_part", "left").select(
        *df.columns, found.alias(name))


def _reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    from hailstat.session import checkpoint_dir

    spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)

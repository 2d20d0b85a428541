"""Session helpers: a recommended builder and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def recommended_builder(master: str = "local[*]", shuffle_partitions: int = 8):
    """A SparkSession builder with the settings the library is tested under.

    AQE is on so joins pick broadcast or sort-merge from runtime sizes and
    skewed partitions are split; the UI is off.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, or raise if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/hailstat-{label}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, and Spark then knows the table's size,
    so that it broadcasts small ones by itself.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

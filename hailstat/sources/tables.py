"""Loading the ride-hailing tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDE_HAILING_TABLES = (
    "rides",
    "riders",
    "drivers",
    "zones",
    "zone_programs",
    "ab_test",
    "ride_requests",
    "city_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))

"""Inputs shared by the analyses: current rides, distinct experiment rows, standardized cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.functions.cleaning import standard_city
from hailstat.operators.dedup import current_rides
from hailstat.sources.tables import read_table


def load_current_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every ride (NaN durations as NULL)."""
    return current_rides(read_table(spark, data_dir, "rides"))


def with_standard_city(df: DataFrame, name: str = "city") -> DataFrame:
    """Replace ``city`` by its canonical spelling and drop rows that match no service city."""
    return df.withColumn(name, standard_city("city")).where(F.col(name).isNotNull())


def load_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment rows with exact repeats counted once."""
    return read_table(spark, data_dir, "ab_test").distinct()


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride requests with exact repeats counted once."""
    return read_table(spark, data_dir, "ride_requests").distinct()


# DuckDB form of the current-rides reduction, shared by the reference SQL of the analyses.
# NaN is tested through its text form: DuckDB folds isnan() away on Parquet scans.
CURRENT_RIDES_SQL = """
cur AS (
  SELECT ride_id, rider_id, driver_id, city, pickup_zone, pickup_at, distance_mi, surge_mult,
         rider_rating, CASE WHEN lower(duration_min::VARCHAR) = 'nan' THEN NULL ELSE duration_min END AS duration_min,
         fare_usd, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at DESC) AS rn_ FROM rides)
  WHERE rn_ = 1
)"""

# DuckDB form of the city standardization (trim, case-insensitive match, SF alias).
STANDARD_CITY_SQL = """CASE upper(trim(city))
    WHEN 'AUSTIN' THEN 'Austin' WHEN 'BOSTON' THEN 'Boston' WHEN 'CHICAGO' THEN 'Chicago'
    WHEN 'SAN FRANCISCO' THEN 'San Francisco' WHEN 'SEATTLE' THEN 'Seattle'
    WHEN 'SF' THEN 'San Francisco' END"""

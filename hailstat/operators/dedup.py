"""Reducing a raw feed to one current version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstat.functions.cleaning import nan_to_null

RIDE_COLUMNS = (
    "ride_id",
    "rider_id",
    "driver_id",
    "city",
    "pickup_zone",
    "pickup_at",
    "distance_mi",
    "surge_mult",
    "rider_rating",
    "duration_min",
    "fare_usd",
    "ingested_at",
)


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version``.

    Rows equal in key and version must be identical (exact re-deliveries), so
    which copy survives does not matter.  One shuffle on the key; Spark ranks
    each key's versions after the exchange.  Keys are not expected to be hot
    (a ride has a handful of versions), so a window is the cheap plan here.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def current_rides(rides: DataFrame) -> DataFrame:
    """Current rides: the latest version of every ride_id, NaN durations as NULL."""
    cur = latest_per_key(rides, "ride_id", "ingested_at")
    return cur.withColumn("duration_min", nan_to_null("duration_min"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats count once (one shuffle on all columns, with map-side dedup)."""
    return df.distinct()

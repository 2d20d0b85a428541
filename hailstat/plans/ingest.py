"""Ingest and data quality: per-city CSV folders, feed validation, current-rides upsert, CSV export."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from hailstat.functions.cleaning import nan_to_null, standard_city
from hailstat.operators.dedup import RIDE_COLUMNS
from hailstat.plans.live_tables import upsert_current_rides
from hailstat.session import scratch_path
from hailstat.sources.csv_io import (
    check_headers,
    file_stem,
    parse_csv_lines,
    read_csv_with_na,
    scan_csv_lines,
    write_csv_with_na,
)
from hailstat.sources.tables import read_table, table_path

# Columns of a per-city ride export, typed; the city comes from the file name.
CITY_FILE_SCHEMA = StructType([
    StructField("ride_id", LongType()),
    StructField("rider_id", LongType()),
    StructField("driver_id", LongType()),
    StructField("pickup_at", TimestampNTZType()),
    StructField("distance_mi", DoubleType()),
    StructField("surge_mult", DoubleType()),
    StructField("rider_rating", DoubleType()),
    StructField("duration_min", DoubleType()),
    StructField("fare_usd", DoubleType()),
])
# Star ratings the app allows.
VALID_RATINGS = (3.0, 4.0, 5.0)


def parse_city_folder(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Every non-blank data line of the folder's CSV files, typed, with city and bad_reason.

    One scan reads all files; each file's header aligns its fields by name and
    must have every column.  With ``strict``, a NULL ride_id ('key') and a
    rating other than 3, 4 or 5 ('rating') also make a line bad.
    """
    lines = scan_csv_lines(spark, folder)
    check_headers(lines, CITY_FILE_SCHEMA)
    checks = [("rating", F.col("rider_rating").isNotNull() & ~F.col("rider_rating").isin(*VALID_RATINGS))] \
        if strict else []
    parsed = parse_csv_lines(lines, CITY_FILE_SCHEMA, "ride_id" if strict else None, checks)
    city = F.replace(file_stem(F.col("source_path")), F.lit("_"), F.lit(" "))
    return parsed.withColumn("city", city)


def ingest_city_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read a folder of per-city ride CSVs into one typed table; bad lines are quarantined.

    Writes ``rides`` (good lines) and ``quarantine`` (source_path, line_no,
    bad_reason) below ``out_dir`` and returns the good lines.
    """
    parsed = parse_city_folder(spark, folder, strict=True)
    parsed.where(F.col("bad_reason").isNull()).select(
        "source_path", "line_no", "ride_id", "rider_id", "driver_id", "city", "pickup_at", "distance_mi",
        "surge_mult", "rider_rating", "duration_min", "fare_usd").write.parquet(f"{out_dir}/rides")
    parsed.where(F.col("bad_reason").isNotNull()).select("source_path", "line_no", "bad_reason") \
        .write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/rides")


def city_folder_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per (city, pickup date) from a per-city CSV folder; days without rides are absent."""
    parsed = parse_city_folder(spark, folder, strict=False)
    good = parsed.where(F.col("bad_reason").isNull() & F.col("pickup_at").isNotNull())
    return good.groupBy("city", F.to_date("pickup_at").alias("date")).agg(F.count(F.lit(1)).alias("n_rides"))


def city_file_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV file below ``folder`` read whole: relative path, text, line count, character count."""
    root = folder.rstrip("/")
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
             .select(F.col("_metadata.file_path").alias("_fp"), F.col("value").alias("text")))
    prefix = re.escape(root.split("://")[-1]) + "/"
    rel = F.url_decode(F.replace(F.regexp_replace("_fp", "^.*?" + prefix, ""), F.lit("+"), F.lit("%2B")))
    return files.select(
        rel.alias("path"), "text",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))).cast("long").alias("n_lines"),
        F.char_length("text").cast("long").alias("n_chars"),
    )


def validate_rides(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Every raw ride row with city_std and the first failed rule (bad_reason), or NULL if clean.

    Rules in order: city, distance, surge, rating, pickup (outside 2025),
    zone (unknown zone id), ingest (ingested before pickup).  The zone table
    has a fixed size and is broadcast.
    """
    known = F.broadcast(zones.select(F.col("zone_id").alias("_zone")).distinct().withColumn("_known", F.lit(True)))
    r = rides.withColumn("duration_min", nan_to_null("duration_min")).withColumn("city_std", standard_city("city"))
    r = r.join(known, r["pickup_zone"] == known["_zone"], "left")
    d, s, rt = F.col("distance_mi"), F.col("surge_mult"), F.col("rider_rating")
    pk, ing = F.col("pickup_at"), F.col("ingested_at")
    y0 = F.to_timestamp_ntz(F.lit("2025-01-01 00:00:00"))
    y1 = F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00"))
    reason = (
        F.when(F.col("city_std").isNull(), "city")
        .when(d.isNull() | F.isnan(d) | (d < 0.3), "distance")
        .when(s.isNull() | F.isnan(s) | (s < 1), "surge")
        .when(rt.isNotNull() & ~rt.isin(*VALID_RATINGS), "rating")
        .when(pk.isNull() | (pk < y0) | (pk >= y1), "pickup")
        .when(F.col("pickup_zone").isNotNull() & F.col("_known").isNull(), "zone")
        .when(ing < pk, "ingest")
    )
    return r.select(*RIDE_COLUMNS, "city_std", reason.alias("bad_reason"))


def rides_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rides into stored clean and quarantined rows; returns both, read back.

    Every row has its standardized city and first failed value rule.  The
    tables and the counts per rule lie in a fresh folder below the checkpoint folder.
    """
    out_dir = scratch_path(spark, "rides-validation")
    run_rides_validation(spark, data_dir, out_dir)
    clean = spark.read.parquet(f"{out_dir}/validated").withColumn("bad_reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{out_dir}/quarantine"))


RIDES_VALIDATE_SQL = """
WITH r AS (SELECT ride_id, rider_id, driver_id, city, pickup_zone, pickup_at, distance_mi, surge_mult, rider_rating,
                  CASE WHEN lower(duration_min::VARCHAR) = 'nan' THEN NULL ELSE duration_min END AS duration_min,
                  fare_usd, ingested_at,
                  CASE upper(trim(city)) WHEN 'AUSTIN' THEN 'Austin' WHEN 'BOSTON' THEN 'Boston'
                    WHEN 'CHICAGO' THEN 'Chicago' WHEN 'SAN FRANCISCO' THEN 'San Francisco'
                    WHEN 'SEATTLE' THEN 'Seattle' WHEN 'SF' THEN 'San Francisco' END AS city_std,
                  pickup_zone IN (SELECT zone_id FROM zones) AS known
           FROM rides)
SELECT ride_id, rider_id, driver_id, city, pickup_zone, pickup_at, distance_mi, surge_mult, rider_rating,
       duration_min, fare_usd, ingested_at, city_std,
       CASE WHEN city_std IS NULL THEN 'city'
            WHEN distance_mi IS NULL OR distance_mi < 0.3 THEN 'distance'
            WHEN surge_mult IS NULL OR surge_mult < 1 THEN 'surge'
            WHEN rider_rating IS NOT NULL AND rider_rating NOT IN (3, 4, 5) THEN 'rating'
            WHEN pickup_at IS NULL OR pickup_at < TIMESTAMP '2025-01-01' OR pickup_at >= TIMESTAMP '2026-01-01'
              THEN 'pickup'
            WHEN pickup_zone IS NOT NULL AND NOT known THEN 'zone'
            WHEN ingested_at < pickup_at THEN 'ingest' END AS bad_reason
FROM r
"""


def run_rides_validation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write clean rows to ``validated``, bad rows to ``quarantine`` and row counts per reason to
    ``reason_counts``, which is returned."""
    checked = validate_rides(read_table(spark, data_dir, "rides"), read_table(spark, data_dir, "zones"))
    checked.where(F.col("bad_reason").isNull()).drop("bad_reason") \
        .write.mode("errorifexists").parquet(f"{out_dir}/validated")
    checked.where(F.col("bad_reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    spark.read.parquet(f"{out_dir}/quarantine").groupBy("bad_reason").agg(F.count(F.lit(1)).alias("n_rows")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/reason_counts")
    return spark.read.parquet(f"{out_dir}/reason_counts")


def rides_current_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the whole raw feed into a current-rides table and return the final table."""
    return upsert_current_rides(spark, table_path(data_dir, "rides"), target or scratch_path(spark, "current-rides"))


RIDES_CURRENT_UPSERT_SQL = """
SELECT ride_id, rider_id, driver_id, city, pickup_zone, pickup_at, distance_mi, surge_mult, rider_rating,
       CASE WHEN lower(duration_min::VARCHAR) = 'nan' THEN NULL ELSE duration_min END AS duration_min,
       fare_usd, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at DESC) AS k FROM rides) WHERE k = 1
"""


def export_rides_csv(spark: SparkSession, rides: DataFrame, target: str) -> DataFrame:
    """Write rides as CSV (header, NA for missing), read them back, and check the row count."""
    write_csv_with_na(rides, target)
    back = read_csv_with_na(spark, target, rides.schema)
    n_in, n_out = rides.count(), back.count()
    if n_in != n_out:
        raise RuntimeError(f"CSV round trip lost rows: wrote {n_in}, read {n_out}")
    return back


def rides_csv_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The rides table written as CSV and read back (NaN durations come back as NULL)."""
    rides = read_table(spark, data_dir, "rides")
    return export_rides_csv(spark, rides, target or scratch_path(spark, "rides-csv"))


RIDES_CSV_EXPORT_SQL = """
SELECT ride_id, rider_id, driver_id, city, pickup_zone, pickup_at, distance_mi, surge_mult, rider_rating,
       CASE WHEN lower(duration_min::VARCHAR) = 'nan' THEN NULL ELSE duration_min END AS duration_min,
       fare_usd, ingested_at
FROM rides
"""

"""Reconciliations over time: which ride a request became, and when each month's fares were booked."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hailstat.plans.common import CURRENT_RIDES_SQL, load_current_rides, load_requests
from hailstat.session import scratch_path, written_table
from hailstat.sources.tables import read_table

log = logging.getLogger(__name__)


def request_ride_match(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted request with its ride, where the two belong to each other alone.

    ``status`` is 'none' for a request without a ride and 'breach' where a
    request has several rides or its ride several requests.  Those links are
    written to ``quarantine`` in ``out_dir`` (by default a fresh folder below
    the shared checkpoint folder), and their number is counted by the job that
    stores the links and logged.
    """
    requests = load_requests(spark, data_dir).where("accepted = 1")
    rides = load_current_rides(spark, data_dir)
    links = read_table(spark, data_dir, "dispatches").select("request_id", "ride_id").distinct().join(
        requests.select("request_id"), "request_id", "left_semi").join(rides.select("ride_id"), "ride_id", "left_semi")
    rides_of = links.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rides"))
    requests_of = links.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n_requests"))
    counted = links.join(rides_of, "request_id").join(requests_of, "ride_id").withColumn(
        "breach", (F.col("n_rides") > 1) | (F.col("n_requests") > 1))
    found = Observation("links")
    links = written_table(counted.observe(found, F.count_if("breach").alias("n")), "request-links")
    log.log(logging.WARNING if found.get["n"] else logging.INFO,
            "%d links of requests and rides are not one to one", found.get["n"])
    links.where("breach").write.parquet(f"{out_dir or scratch_path(spark, 'request-match')}/quarantine")

    status = links.groupBy("request_id").agg(
        F.max("breach").alias("breach"), F.min(F.when(~F.col("breach"), F.col("ride_id"))).alias("ride_id"))
    ride = rides.select("ride_id", "pickup_at", F.col("fare_usd"), F.col("distance_mi").alias("ride_miles"),
                        F.col("pickup_zone").alias("ride_zone"), F.col("rider_id").alias("ride_rider"))
    matched = F.col("breach") == F.lit(False)

    def same(a: str, b: str):
        return F.when(matched, F.coalesce((F.col(a) == F.col(b)).cast("int"), F.lit(0)))

    return requests.join(status, "request_id", "left").join(ride, "ride_id", "left").select(
        "request_id",
        F.when(F.col("breach").isNull(), "none").when(F.col("breach"), "breach").otherwise("matched").alias("status"),
        "ride_id",
        (F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("pickup_at")) / 6e7).alias("wait_min"),
        (F.col("ride_miles") - F.col("distance_mi")).alias("extra_miles"),
        same("pickup_zone", "ride_zone").alias("same_zone"), same("rider_id", "ride_rider").alias("same_rider"),
        "fare_usd")


REQUEST_RIDE_MATCH_SQL = f"""
WITH {CURRENT_RIDES_SQL},
q AS (SELECT DISTINCT * FROM ride_requests WHERE accepted = 1),
l AS (SELECT DISTINCT request_id, ride_id FROM dispatches
      WHERE request_id IN (SELECT request_id FROM q) AND ride_id IN (SELECT ride_id FROM cur)),
c AS (SELECT *, count(*) OVER (PARTITION BY request_id) > 1 OR count(*) OVER (PARTITION BY ride_id) > 1 AS bad FROM l),
s AS (SELECT request_id, bool_or(bad) AS bad, min(ride_id) AS ride_id FROM c GROUP BY request_id)
SELECT q.request_id, CASE WHEN s.bad IS NULL THEN 'none' WHEN s.bad THEN 'breach' ELSE 'matched' END AS status,
       cur.ride_id, date_diff('microsecond', requested_at, pickup_at) / 6e7 AS wait_min,
       cur.distance_mi - q.distance_mi AS extra_miles,
       CASE WHEN NOT s.bad THEN coalesce((cur.pickup_zone = q.pickup_zone)::INTEGER, 0) END AS same_zone,
       CASE WHEN NOT s.bad THEN coalesce((cur.rider_id = q.rider_id)::INTEGER, 0) END AS same_rider, cur.fare_usd
FROM q LEFT JOIN s USING (request_id) LEFT JOIN cur ON cur.ride_id = s.ride_id AND NOT s.bad
"""


def fare_booking_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares by the month of the ride and the month in which they were booked.

    A ride's first version books its fare.  Each later version books its own
    and takes the one before back, from the month that this one stood in.  So
    the last ``balance`` of a month is what its rides' latest versions add up to.
    """
    versions = read_table(spark, data_dir, "rides").select(
        "ride_id", "ingested_at", "pickup_at", "fare_usd").dropDuplicates(["ride_id", "ingested_at"])
    before = Window.partitionBy("ride_id").orderBy("ingested_at")
    month = F.trunc("pickup_at", "month")
    versions = versions.select(
        month.alias("ride_month"), F.trunc("ingested_at", "month").alias("booked_month"), "fare_usd",
        F.lag(month).over(before).alias("old_month"), F.lag("fare_usd").over(before).alias("old_fare"))
    first = F.col("old_month").isNull()
    zero = F.lit(0.0)
    booked = F.struct(
        F.col("ride_month"), first.cast("int").alias("new"), F.when(first, F.col("fare_usd")).otherwise(zero).alias("fare"),
        (~first).cast("int").alias("replaced"), F.when(first, zero).otherwise(F.col("fare_usd")).alias("change"))
    taken_back = F.struct(
        F.col("old_month").alias("ride_month"), F.lit(0).alias("new"), zero.alias("fare"), F.lit(0).alias("replaced"),
        (-F.col("old_fare")).alias("change"))
    entries = versions.select("booked_month", F.explode(F.array(booked, taken_back)).alias("e")).select(
        "booked_month", "e.*").where("ride_month IS NOT NULL")
    months = entries.groupBy("ride_month", "booked_month").agg(
        F.sum("new").alias("n_new"), F.sum("fare").alias("new_fares"),
        F.sum("replaced").alias("n_corrections"), F.sum("change").alias("corrections"))
    so_far = Window.partitionBy("ride_month").orderBy("booked_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", F.sum(F.col("new_fares") + F.col("corrections")).over(so_far)).select(
        "ride_month", "booked_month", "n_new", F.round("new_fares", 2).alias("new_fares"), "n_corrections",
        F.round("corrections", 2).alias("corrections"), F.round("balance", 2).alias("balance"))


FARE_BOOKING_LEDGER_SQL = """
WITH v AS (SELECT ride_id, ingested_at, any_value(date_trunc('month', pickup_at)::DATE) AS m,
                  date_trunc('month', ingested_at)::DATE AS booked_month, any_value(fare_usd) AS fare
           FROM rides GROUP BY ride_id, ingested_at),
p AS (SELECT *, lag(m) OVER w AS old_m, lag(fare) OVER w AS old_fare FROM v
      WINDOW w AS (PARTITION BY ride_id ORDER BY ingested_at)),
e AS (SELECT m AS ride_month, booked_month, (old_m IS NULL)::INTEGER AS is_new, fare FROM p
      UNION ALL SELECT old_m, booked_month, NULL, -old_fare FROM p WHERE old_m IS NOT NULL),
g AS (SELECT ride_month, booked_month, count(*) FILTER (is_new = 1) AS n_new,
             coalesce(sum(fare) FILTER (is_new = 1), 0) AS new_fares, count(*) FILTER (is_new = 0) AS n_corrections,
             coalesce(sum(fare) FILTER (is_new IS NULL OR is_new = 0), 0) AS corrections FROM e GROUP BY ALL)
SELECT ride_month, booked_month, n_new, round(new_fares, 2) AS new_fares, n_corrections,
       round(corrections, 2) AS corrections,
       round(sum(new_fares + corrections) OVER (PARTITION BY ride_month ORDER BY booked_month), 2) AS balance FROM g
"""

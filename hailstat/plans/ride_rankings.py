"""Rankings and ordered picks over current rides: top-N, dense ranks, positions, first rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstat.functions.cleaning import cents, safe_divide
from hailstat.operators.joins import aggregate_back
from hailstat.operators.ranking import (
    dense_rank_in_group,
    first_row_per_group,
    global_row_index,
    most_frequent_partner,
    ranked_position,
    top_n_per_group,
    top_values_with_ties,
)
from hailstat.plans.common import CURRENT_RIDES_SQL, load_current_rides


def fare_per_mile(fare: str = "fare_usd", distance: str = "distance_mi"):
    """Fare over distance; NULL when the distance is missing or not positive."""
    d = F.col(distance)
    return F.when(d > 0, safe_divide(F.col(fare), d))


def top_unit_price(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` current rides with the highest fare per mile in each city (ties to smaller ride_id)."""
    rides = load_current_rides(spark, data_dir).withColumn("fare_per_mile", fare_per_mile())
    rides = rides.where(F.col("city").isNotNull() & F.col("fare_per_mile").isNotNull())
    top = top_n_per_group(rides, ["city"], [F.col("fare_per_mile").desc(), F.col("ride_id").asc()], n)
    return top.select("city", F.col("rank").cast("int"), "ride_id", "fare_usd", "distance_mi", "fare_per_mile")


TOP_UNIT_PRICE_SQL = f"""
WITH {CURRENT_RIDES_SQL},
f AS (SELECT *, CASE WHEN distance_mi > 0 THEN fare_usd / distance_mi END AS fare_per_mile FROM cur),
r AS (SELECT city, row_number() OVER (PARTITION BY city ORDER BY fare_per_mile DESC, ride_id)::INTEGER AS rank,
             ride_id, fare_usd, distance_mi, fare_per_mile
      FROM f WHERE city IS NOT NULL AND fare_per_mile IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
"""


def top_fares_with_ties(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every current ride holding one of its city's ``n`` highest distinct fares."""
    rides = load_current_rides(spark, data_dir).where(F.col("city").isNotNull() & F.col("fare_usd").isNotNull())
    top = top_values_with_ties(rides, ["city"], F.col("fare_usd").desc(), n, "fare_rank")
    return top.select("ride_id", "city", "fare_usd", F.col("fare_rank").cast("int"))


TOP_FARES_WITH_TIES_SQL = f"""
WITH {CURRENT_RIDES_SQL},
r AS (SELECT ride_id, city, fare_usd,
             dense_rank() OVER (PARTITION BY city ORDER BY fare_usd DESC)::INTEGER AS fare_rank
      FROM cur WHERE city IS NOT NULL AND fare_usd IS NOT NULL)
SELECT * FROM r WHERE fare_rank <= 3
"""


def driver_fare_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each current ride's fare within its driver, highest first."""
    rides = load_current_rides(spark, data_dir).select("ride_id", "driver_id", "fare_usd")
    ranked = dense_rank_in_group(rides, ["driver_id"], "fare_usd", True, "fare_dense_rank")
    return ranked.select("ride_id", "driver_id", "fare_usd", F.col("fare_dense_rank").cast("int"))


DRIVER_FARE_DENSE_RANK_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT ride_id, driver_id, fare_usd,
       CASE WHEN fare_usd IS NOT NULL THEN
         dense_rank() OVER (PARTITION BY driver_id, fare_usd IS NULL ORDER BY fare_usd DESC) END::INTEGER
         AS fare_dense_rank
FROM cur
"""


def top_k_rides(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-fare current rides overall, ties to the smaller ride_id."""
    rides = load_current_rides(spark, data_dir)
    order = [F.col("fare_usd").desc_nulls_last(), F.col("ride_id").asc()]
    top = rides.select("ride_id", "city", "fare_usd").orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ride_id", "city", "fare_usd")


TOP_K_RIDES_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT * FROM (SELECT row_number() OVER (ORDER BY fare_usd DESC NULLS LAST, ride_id)::INTEGER AS rank,
                      ride_id, city, fare_usd FROM cur) WHERE rank <= 10
"""


def rides_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ride numbered 0..n−1 by (pickup_at, ride_id)."""
    rides = load_current_rides(spark, data_dir).select("ride_id", "pickup_at")
    return global_row_index(rides, ["pickup_at", "ride_id"], "row_index").select("ride_id", "pickup_at", "row_index")


RIDES_ROW_NUMBER_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT ride_id, pickup_at, (row_number() OVER (ORDER BY pickup_at, ride_id) - 1)::BIGINT AS row_index FROM cur
"""


def top3_fares_per_driver(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each driver's ``n`` highest-fare current rides (ties to the smaller ride_id)."""
    rides = load_current_rides(spark, data_dir).select("driver_id", "ride_id", "fare_usd")
    top = top_n_per_group(rides, ["driver_id"], [F.col("fare_usd").desc_nulls_last(), F.col("ride_id").asc()], n)
    return top.select("driver_id", F.col("rank").cast("int"), "ride_id", "fare_usd")


TOP3_FARES_PER_DRIVER_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT * FROM (SELECT driver_id,
                      row_number() OVER (PARTITION BY driver_id ORDER BY fare_usd DESC NULLS LAST, ride_id)::INTEGER
                        AS rank, ride_id, fare_usd FROM cur) WHERE rank <= 3
"""


def first_ride_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's earliest current ride as a whole row (ties to the smaller ride_id)."""
    rides = load_current_rides(spark, data_dir).where(F.col("rider_id").isNotNull())
    return first_row_per_group(rides, ["rider_id"], ["pickup_at", "ride_id"])


FIRST_RIDE_PER_RIDER_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT ride_id, rider_id, driver_id, city, pickup_zone, pickup_at, distance_mi, surge_mult, rider_rating,
       duration_min, fare_usd, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY pickup_at, ride_id) AS k FROM cur
      WHERE rider_id IS NOT NULL) WHERE k = 1
"""


def top_driver_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rider, the driver they rode with most often (ties to the smaller driver_id)."""
    rides = load_current_rides(spark, data_dir)
    return most_frequent_partner(rides, "rider_id", "driver_id", "n_rides")


TOP_DRIVER_PER_RIDER_SQL = f"""
WITH {CURRENT_RIDES_SQL},
p AS (SELECT rider_id, driver_id, count(*)::BIGINT AS n_rides FROM cur
      WHERE rider_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1, 2)
SELECT rider_id, driver_id, n_rides FROM (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY n_rides DESC, driver_id) AS k FROM p) WHERE k = 1
"""


def driver_city_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's percentile by mean fare among the drivers of their first ride's city.

    home_city is the city of the driver's earliest current ride (an aggregate
    pick).  Within a city, drivers with rides there are ordered by their mean
    fare there, then driver_id; percentile = position / drivers in the city.
    Positions come from the distributed ranking, so a city holding most
    drivers is not ranked in one task.
    """
    rides = load_current_rides(spark, data_dir).where(F.col("city").isNotNull())
    home = rides.groupBy("driver_id").agg(
        F.min(F.struct("pickup_at", "ride_id", "city")).alias("_f")
    ).select("driver_id", F.col("_f.city").alias("home_city"))
    # Means are ordered on their exact value (integer cents over a count), so
    # equal means tie regardless of the order partial sums were added in.
    means = rides.groupBy("city", "driver_id").agg(
        (F.sum(cents("fare_usd")) / F.count("fare_usd")).alias("_mean_cents")
    ).withColumn("mean_fare", F.col("_mean_cents") / F.lit(100.0))
    sizes = means.groupBy("city").agg(F.count(F.lit(1)).alias("_size"))
    pos = ranked_position(means, ["city"], ["_mean_cents", "driver_id"], "_pos")
    ranked = pos.join(sizes, "city").withColumn("percentile", F.col("_pos") / F.col("_size"))
    out = home.join(
        ranked.withColumnRenamed("city", "home_city"), ["driver_id", "home_city"], "inner"
    )
    return out.select("driver_id", "home_city", "mean_fare", "percentile")


DRIVER_CITY_PERCENTILE_SQL = f"""
WITH {CURRENT_RIDES_SQL},
r AS (SELECT * FROM cur WHERE city IS NOT NULL),
h AS (SELECT driver_id, city AS home_city FROM (
        SELECT driver_id, city, row_number() OVER (PARTITION BY driver_id ORDER BY pickup_at, ride_id) AS k FROM r)
      WHERE k = 1),
m AS (SELECT city, driver_id, sum(round(fare_usd * 100)::BIGINT) / count(fare_usd) AS mc FROM r GROUP BY 1, 2),
p AS (SELECT city, driver_id, mc / 100.0 AS mean_fare,
             row_number() OVER (PARTITION BY city ORDER BY mc, driver_id) / count(*) OVER (PARTITION BY city)
               AS percentile FROM m)
SELECT h.driver_id, h.home_city, p.mean_fare, p.percentile
FROM h JOIN p ON p.city = h.home_city AND p.driver_id = h.driver_id
"""


def city_fare_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current ride with its city's mean fare and its own deviation from it.

    The city mean is an aggregate joined back (few, large groups), not a window.
    """
    rides = load_current_rides(spark, data_dir).select("ride_id", "city", "fare_usd")
    out = aggregate_back(rides, ["city"], [F.avg("fare_usd").alias("city_avg_fare")])
    return out.select(
        "ride_id", "city", "fare_usd", "city_avg_fare",
        (F.col("fare_usd") - F.col("city_avg_fare")).alias("fare_above_city_avg"),
    )


CITY_FARE_DEVIATION_SQL = f"""
WITH {CURRENT_RIDES_SQL},
m AS (SELECT city, avg(fare_usd) AS city_avg_fare FROM cur WHERE city IS NOT NULL GROUP BY city)
SELECT ride_id, cur.city, fare_usd, m.city_avg_fare, fare_usd - m.city_avg_fare AS fare_above_city_avg
FROM cur LEFT JOIN m ON cur.city = m.city
"""


def rides_spot_check_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 20250101) -> DataFrame:
    """A reproducible ~1% sample of current rides per city for hand checking.

    Each ride is kept independently when a hash of (seed, ride_id) falls
    below ``fraction``, so a re-run with the same seed returns the same rows
    regardless of partitioning; sampling is the feature here.
    """
    rides = load_current_rides(spark, data_dir).where(F.col("city").isNotNull())
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("ride_id")), F.lit(1 << 40)).cast("double")
         / F.lit(float(1 << 40)))
    return rides.where(u < F.lit(fraction)).select("ride_id", "city", "fare_usd", "distance_mi")

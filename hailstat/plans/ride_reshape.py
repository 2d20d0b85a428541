"""Reshaping, resampling, containers and value fixes over current rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.functions.calendar import WEEKDAY_NAMES, month_end, month_start, week_end_sunday
from hailstat.functions.cleaning import clamp_lower, indicator, safe_divide
from hailstat.operators.reshape import melt, pivot_agg, pivot_count
from hailstat.operators.timeseries import resample
from hailstat.plans.common import CURRENT_RIDES_SQL, load_current_rides
from hailstat.sources.tables import read_table

# Numeric measures of a ride, in table order.
RIDE_MEASURES = ("distance_mi", "surge_mult", "rider_rating", "duration_min", "fare_usd")
# The fare_cap program starts on this month.
FARE_CAP_START = "2025-07-01"


def city_weekday_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table of current rides, city by pickup weekday (Monday..Sunday, 0 when none)."""
    rides = load_current_rides(spark, data_dir).where(F.col("city").isNotNull())
    return pivot_count(rides, ["city"], F.weekday("pickup_at"), list(range(7)), list(WEEKDAY_NAMES), True)


CITY_WEEKDAY_CROSSTAB_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, {", ".join(f"count(*) FILTER (WHERE isodow(pickup_at) = {i + 1})::BIGINT AS {n}" for i, n in enumerate(WEEKDAY_NAMES))}
FROM cur WHERE city IS NOT NULL GROUP BY city
"""


def city_rating_mean_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare, city by rider rating (columns rating_3, rating_4, rating_5; NULL when empty)."""
    rides = load_current_rides(spark, data_dir).where(
        F.col("city").isNotNull() & F.col("rider_rating").isNotNull()
    )
    label = F.concat(F.lit("rating_"), F.col("rider_rating").cast("int").cast("string"))
    label = F.when(F.col("rider_rating").isin(3.0, 4.0, 5.0), label)
    names = ["rating_3", "rating_4", "rating_5"]
    return pivot_agg(rides, ["city"], label, names, names, F.avg("fare_usd"))


CITY_RATING_MEAN_CROSSTAB_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, avg(fare_usd) FILTER (WHERE rider_rating = 3) AS rating_3,
       avg(fare_usd) FILTER (WHERE rider_rating = 4) AS rating_4,
       avg(fare_usd) FILTER (WHERE rider_rating = 5) AS rating_5
FROM cur WHERE city IS NOT NULL AND rider_rating IS NOT NULL GROUP BY city
"""


def ride_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (current ride, measure); missing cells are kept as NULL."""
    rides = load_current_rides(spark, data_dir).select("ride_id", *RIDE_MEASURES)
    return melt(rides, ["ride_id"], list(RIDE_MEASURES), "variable", "value")


RIDE_MEASURES_LONG_SQL = f"""
WITH {CURRENT_RIDES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT ride_id, '{c}' AS variable, {c}::DOUBLE AS value FROM cur" for c in RIDE_MEASURES
)


def daily_fare_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare total and ride count for every calendar day from the first to the last pickup day."""
    rides = load_current_rides(spark, data_dir)
    out = resample(
        rides, F.to_date("pickup_at"), "day",
        [F.sum("fare_usd").alias("fare_sum"), F.count(F.lit(1)).alias("n_rides")],
        "1 DAY", zero_fill=["fare_sum", "n_rides"],
    )
    return out.select("day", F.col("fare_sum").cast("double"), F.col("n_rides").cast("long"))


DAILY_FARE_RESAMPLE_SQL = f"""
WITH {CURRENT_RIDES_SQL},
g AS (SELECT pickup_at::DATE AS day, sum(fare_usd) AS fare_sum, count(*) AS n FROM cur GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM g)
SELECT cal.day, coalesce(g.fare_sum, 0.0) AS fare_sum, coalesce(g.n, 0)::BIGINT AS n_rides
FROM cal LEFT JOIN g USING (day)
"""


def weekly_fare_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and ride count per Monday-to-Sunday week labelled by its Sunday, empty weeks included."""
    rides = load_current_rides(spark, data_dir)
    out = resample(
        rides, week_end_sunday("pickup_at"), "week_end",
        [F.avg("fare_usd").alias("mean_fare"), F.count(F.lit(1)).alias("n_rides")],
        "7 DAY", zero_fill=["n_rides"],
    )
    return out.select("week_end", "mean_fare", F.col("n_rides").cast("long"))


WEEKLY_FARE_RESAMPLE_SQL = f"""
WITH {CURRENT_RIDES_SQL},
g AS (SELECT (pickup_at::DATE + (7 - isodow(pickup_at))::INTEGER) AS week_end, avg(fare_usd) AS mean_fare,
             count(*) AS n FROM cur GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM g)
SELECT cal.week_end, g.mean_fare, coalesce(g.n, 0)::BIGINT AS n_rides FROM cal LEFT JOIN g USING (week_end)
"""


def month_end_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rides per calendar month labelled by the month's last day, empty months included."""
    rides = load_current_rides(spark, data_dir)
    out = resample(rides, month_end("pickup_at"), "month_end", [F.count(F.lit(1)).alias("n_rides")],
                   "1 MONTH", zero_fill=["n_rides"])
    return out.select("month_end", F.col("n_rides").cast("long"))


MONTH_END_RIDE_COUNTS_SQL = f"""
WITH {CURRENT_RIDES_SQL},
g AS (SELECT last_day(pickup_at::DATE) AS month_end, count(*) AS n FROM cur GROUP BY 1),
cal AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(month_end)),
                                               date_trunc('month', max(month_end)), INTERVAL 1 MONTH)))::DATE
               AS month_end FROM g)
SELECT cal.month_end, coalesce(g.n, 0)::BIGINT AS n_rides FROM cal LEFT JOIN g USING (month_end)
"""


def rider_trip_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider: sorted distinct pickup hours, first, last, positions 1-2, length and even hours.

    The per-rider set holds at most 24 values, so even the corporate account
    aggregates in bounded memory (``collect_set`` combines map-side).
    """
    rides = load_current_rides(spark, data_dir).where(F.col("rider_id").isNotNull())
    per = rides.groupBy("rider_id").agg(F.array_sort(F.collect_set(F.hour("pickup_at"))).alias("hours"))
    h = F.col("hours")
    return per.select(
        "rider_id",
        "hours",
        F.get(h, 0).alias("first_hour"),
        F.get(h, F.size(h) - 1).alias("last_hour"),
        F.slice(h, 2, 2).alias("middle"),
        F.size(h).alias("n_hours"),
        F.filter(h, lambda x: F.pmod(x, F.lit(2)) == 0).alias("even_hours"),
    )


RIDER_TRIP_ARRAYS_SQL = f"""
WITH {CURRENT_RIDES_SQL},
p AS (SELECT rider_id, list_sort(list_distinct(list(hour(pickup_at)::INTEGER))) AS hours FROM cur
      WHERE rider_id IS NOT NULL GROUP BY rider_id)
SELECT rider_id, hours, hours[1] AS first_hour, hours[len(hours)] AS last_hour, hours[2:3] AS middle,
       len(hours)::INTEGER AS n_hours, list_filter(hours, lambda x: x % 2 = 0) AS even_hours FROM p
"""


def zone_map_invert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, zone name → id and its inverse, the entry count and the airport zone (or −1).

    Building the map fails on a zone name repeated within a city (Spark's
    duplicate map key check), which is the required behaviour.
    """
    zones = read_table(spark, data_dir, "zones")
    name = F.col("zone_name")
    is_airport = F.substring(name, 4, 5) == F.lit("-001 ")
    per = zones.groupBy("city").agg(
        F.map_from_entries(F.collect_list(F.struct(name, F.col("zone_id")))).alias("zone_by_name"),
        F.max(F.when(is_airport, F.col("zone_id"))).alias("_airport"),
    )
    m = F.col("zone_by_name")
    return per.select(
        "city",
        "zone_by_name",
        F.map_from_arrays(F.map_values(m), F.map_keys(m)).alias("name_by_zone"),
        F.size(m).alias("n_zones"),
        F.coalesce(F.col("_airport"), F.lit(-1).cast("long")).alias("airport_zone"),
    )


ZONE_MAP_INVERT_SQL = """
SELECT city, map_from_entries(list(struct_pack(k := zone_name, v := zone_id))) AS zone_by_name,
       map_from_entries(list(struct_pack(k := zone_id, v := zone_name))) AS name_by_zone,
       count(*)::INTEGER AS n_zones,
       coalesce(max(zone_id) FILTER (WHERE substr(zone_name, 4, 5) = '-001 '), -1)::BIGINT AS airport_zone
FROM zones GROUP BY city
"""


def ride_trip_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each current ride's trip measures into one record and read them back out."""
    rides = load_current_rides(spark, data_dir)
    packed = rides.select("ride_id", F.struct("distance_mi", "duration_min", "fare_usd").alias("trip"))
    return packed.select("ride_id", "trip", "trip.distance_mi", "trip.duration_min", "trip.fare_usd")


RIDE_TRIP_STRUCT_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT ride_id, struct_pack(distance_mi := distance_mi, duration_min := duration_min, fare_usd := fare_usd) AS trip,
       distance_mi, duration_min, fare_usd FROM cur
"""


def ride_fix_values(spark: SparkSession, data_dir: str, premium_above: float = 30.0) -> DataFrame:
    """Cleaned durations (NaN → NULL, negatives → 0), speed in mph and a premium/standard tier."""
    rides = load_current_rides(spark, data_dir)
    dur = clamp_lower(F.col("duration_min"), 0.0)
    return rides.select(
        "ride_id",
        dur.alias("duration_clean"),
        safe_divide(F.col("distance_mi"), dur / F.lit(60.0)).alias("speed_mph"),
        F.when(F.coalesce(F.col("fare_usd") > premium_above, F.lit(False)), "premium")
        .otherwise("standard").alias("price_tier"),
    )


RIDE_FIX_VALUES_SQL = f"""
WITH {CURRENT_RIDES_SQL},
c AS (SELECT ride_id, CASE WHEN duration_min < 0 THEN 0.0 ELSE duration_min END AS d, distance_mi, fare_usd FROM cur)
SELECT ride_id, d AS duration_clean, distance_mi / nullif(d / 60.0, 0) AS speed_mph,
       CASE WHEN fare_usd > 30 THEN 'premium' ELSE 'standard' END AS price_tier FROM c
"""


def zone_month_panel_frame(rides: DataFrame, zones: DataFrame, programs: DataFrame) -> DataFrame:
    """Zone-by-month panel from current rides: counts, mean fare, zone attributes and DiD flags."""
    fare_cap_zones = F.broadcast(
        programs.where(F.col("program") == "fare_cap").select(F.col("zone_id")).distinct()
        .withColumn("fare_cap", F.lit(1))
    )
    z = F.broadcast(zones.select("zone_id", "city", "pct_minority"))
    cells = (
        rides.join(z.select(F.col("zone_id").alias("pickup_zone")), "pickup_zone", "left_semi")
        .groupBy(F.col("pickup_zone").alias("zone_id"), month_start("pickup_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rides"), F.avg("fare_usd").alias("mean_fare"))
    )
    out = cells.join(z, "zone_id", "inner").join(fare_cap_zones, "zone_id", "left")
    post = indicator(F.col("month") >= F.lit(FARE_CAP_START).cast("date"))
    return out.select(
        "zone_id", "month", "n_rides", "mean_fare", "city", "pct_minority",
        F.coalesce("fare_cap", F.lit(0)).alias("fare_cap"),
        post.alias("post"),
    ).withColumn("did", F.col("fare_cap") * F.col("post"))


def zone_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-by-month panel of rides and fares with fare_cap, post and did flags."""
    return zone_month_panel_frame(
        load_current_rides(spark, data_dir),
        read_table(spark, data_dir, "zones"),
        read_table(spark, data_dir, "zone_programs"),
    )


ZONE_MONTH_PANEL_SQL = f"""
WITH {CURRENT_RIDES_SQL},
fc AS (SELECT DISTINCT zone_id FROM zone_programs WHERE program = 'fare_cap'),
c AS (SELECT pickup_zone AS zone_id, date_trunc('month', pickup_at)::DATE AS month, count(*)::BIGINT AS n_rides,
             avg(fare_usd) AS mean_fare FROM cur WHERE pickup_zone IN (SELECT zone_id FROM zones) GROUP BY 1, 2)
SELECT c.zone_id, c.month, c.n_rides, c.mean_fare, z.city, z.pct_minority,
       (CASE WHEN fc.zone_id IS NULL THEN 0 ELSE 1 END)::INTEGER AS fare_cap,
       (CASE WHEN c.month >= DATE '2025-07-01' THEN 1 ELSE 0 END)::INTEGER AS post,
       ((CASE WHEN fc.zone_id IS NULL THEN 0 ELSE 1 END) * (CASE WHEN c.month >= DATE '2025-07-01' THEN 1 ELSE 0 END))::INTEGER AS did
FROM c JOIN zones z ON c.zone_id = z.zone_id LEFT JOIN fc ON c.zone_id = fc.zone_id
"""

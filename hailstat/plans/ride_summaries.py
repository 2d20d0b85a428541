"""Grouped summaries of current rides: shares, means, quantiles, pivots, profiles.

All aggregates combine map-side before their single shuffle on the group
key, so a city holding most rides costs no more than a small one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstat.functions.calendar import weekday_name, weekday_number
from hailstat.functions.cleaning import case_when, cents, ratio_round_half_even, ratio_round_half_up
from hailstat.operators.grouping import (
    approx_quantiles,
    box_stats,
    describe_columns,
    exact_quantiles,
    group_share,
    missing_counts,
    trimmed_mean,
    value_counts,
)
from hailstat.operators.reshape import pivot_count
from hailstat.plans.common import CURRENT_RIDES_SQL, load_current_rides
from hailstat.session import written_table
from hailstat.sources.tables import RIDE_HAILING_TABLES, read_table

# Hours of the morning and evening commute peaks.
PEAK_HOURS = (7, 8, 17, 18)
# Numeric ride measures summarized by the profile analyses.
RIDE_MEASURES = ("distance_mi", "surge_mult", "rider_rating", "duration_min", "fare_usd")


def _rides_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current_rides(spark, data_dir).where(F.col("city").isNotNull())


def weekday_morning_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per city (as stored) of rides picked up Monday-Friday, 7:00-8:59, rounded half-even to cents."""
    rides = _rides_with_city(spark, data_dir)
    ts = F.col("pickup_at")
    kept = rides.where((weekday_number(ts) < 5) & F.hour(ts).isin(7, 8))
    # Fares are two-place amounts: sum exact cents and round the exact mean.
    per = kept.groupBy("city").agg(F.sum(cents("fare_usd")).alias("_c"), F.count("fare_usd").alias("_n"))
    return per.select("city", (ratio_round_half_even(F.col("_c"), F.col("_n")) / F.lit(100.0)).alias("mean_fare"))


WEEKDAY_MORNING_MEAN_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, (s // n + CASE WHEN 2 * (s - (s // n) * n) > n THEN 1
                            WHEN 2 * (s - (s // n) * n) = n AND (s // n) % 2 = 1 THEN 1 ELSE 0 END) / 100.0
       AS mean_fare
FROM (SELECT city, sum(round(fare_usd * 100)::BIGINT) AS s, count(fare_usd) AS n FROM cur
WHERE city IS NOT NULL AND isodow(pickup_at) <= 5 AND hour(pickup_at) IN (7, 8)
GROUP BY city)
"""


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's rides picked up in the commute peaks, rounded half-even to 3 places."""
    rides = _rides_with_city(spark, data_dir)
    out = group_share(rides, ["city"], F.hour("pickup_at").isin(*PEAK_HOURS), "n_rides", "n_peak", "_s")
    share = ratio_round_half_even(F.col("n_peak") * 1000, F.col("n_rides")) / F.lit(1000.0)
    return out.select("city", "n_rides", "n_peak", share.alias("peak_share"))


PEAK_SHARE_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, n::BIGINT AS n_rides, (p // 1000)::BIGINT AS n_peak,
       (p // n + CASE WHEN 2 * (p - (p // n) * n) > n THEN 1
                      WHEN 2 * (p - (p // n) * n) = n AND (p // n) % 2 = 1 THEN 1 ELSE 0 END) / 1000.0 AS peak_share
FROM (SELECT city, count(*) AS n, 1000 * count(*) FILTER (WHERE hour(pickup_at) IN (7, 8, 17, 18)) AS p
      FROM cur WHERE city IS NOT NULL GROUP BY city)
"""


def five_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's current rides rated five stars; unrated rides stay in the denominator."""
    rides = _rides_with_city(spark, data_dir)
    return group_share(rides, ["city"], F.col("rider_rating") == 5, "n_rides", "n_5star", "pct_5star")


FIVE_STAR_SHARE_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, count(*)::BIGINT AS n_rides,
       count(*) FILTER (WHERE rider_rating = 5)::BIGINT AS n_5star,
       count(*) FILTER (WHERE rider_rating = 5) / count(*) AS pct_5star
FROM cur WHERE city IS NOT NULL GROUP BY city
"""


def recent_top_cities(spark: SparkSession, data_dir: str, since: str = "2025-12-02 00:00:00",
                      k: int = 3) -> DataFrame:
    """The ``k`` cities with the most rides picked up at or after ``since`` (no upper bound)."""
    rides = _rides_with_city(spark, data_dir)
    recent = rides.where(F.col("pickup_at") >= F.to_timestamp_ntz(F.lit(since)))
    counts = recent.groupBy("city").agg(F.count(F.lit(1)).alias("n_rides"))
    order = [F.col("n_rides").desc(), F.col("city").asc()]
    top = counts.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "city", "n_rides")


RECENT_TOP_CITIES_SQL = f"""
WITH {CURRENT_RIDES_SQL},
c AS (SELECT city, count(*)::BIGINT AS n_rides FROM cur
      WHERE city IS NOT NULL AND pickup_at >= TIMESTAMP '2025-12-02 00:00:00' GROUP BY city)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n_rides DESC, city)::INTEGER AS rank, city, n_rides FROM c)
WHERE rank <= 3
"""


def hourly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-by-hour table of ride counts: columns "0" to "23", NULL where a city has no ride."""
    rides = _rides_with_city(spark, data_dir)
    hours = list(range(24))
    return pivot_count(rides, ["city"], F.hour("pickup_at"), hours, [str(h) for h in hours], False)


HOURLY_PIVOT_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, {", ".join(f'nullif(count(*) FILTER (WHERE hour(pickup_at) = {h}), 0)::BIGINT AS "{h}"' for h in range(24))}
FROM cur WHERE city IS NOT NULL GROUP BY city
"""


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, mean fare and mean log fare (over positive fares) by city and weekday name."""
    rides = _rides_with_city(spark, data_dir)
    fare = F.col("fare_usd")
    return rides.groupBy("city", weekday_name("pickup_at").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.avg(fare).alias("avg_fare"),
        F.avg(F.when(fare > 0, F.ln(fare))).alias("avg_log"),
    )


WEEKDAY_SUMMARY_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, dayname(pickup_at) AS weekday, count(*)::BIGINT AS n_rides, avg(fare_usd) AS avg_fare,
       avg(CASE WHEN fare_usd > 0 THEN ln(fare_usd) END) AS avg_log
FROM cur WHERE city IS NOT NULL GROUP BY 1, 2
"""


def fare_tier(fare: str = "fare_usd"):
    """cheap (< 10), medium (< 25), premium (>= 25), other (NULL fare); first match wins."""
    f = F.col(fare)
    return case_when([(f < 10, "cheap"), (f < 25, "medium"), (f >= 25, "premium")], "other")


def fare_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean fare per city and fare tier."""
    rides = _rides_with_city(spark, data_dir)
    return rides.groupBy("city", fare_tier().alias("tier")).agg(
        F.count(F.lit(1)).alias("n_rides"), F.avg("fare_usd").alias("mean_fare")
    )


FARE_TIER_COUNTS_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, CASE WHEN fare_usd < 10 THEN 'cheap' WHEN fare_usd < 25 THEN 'medium'
                  WHEN fare_usd >= 25 THEN 'premium' ELSE 'other' END AS tier,
       count(*)::BIGINT AS n_rides, avg(fare_usd) AS mean_fare
FROM cur WHERE city IS NOT NULL GROUP BY 1, 2
"""


def city_fare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line per city: '<city>: <n> rides, mean fare $<m>, <p> five-star'.

    The mean is rounded half-up to cents and the share to a tenth of a
    percent on their exact values: fares are summed as integer cents so the
    rounding is done in integer arithmetic.
    """
    rides = _rides_with_city(spark, data_dir)
    per = rides.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("fare_usd")).alias("cents"),
        F.count_if(F.col("rider_rating") == 5).alias("n5"),
        F.count("fare_usd").alias("n_fare"),
    )
    mean_cents = ratio_round_half_up(F.col("cents"), F.col("n_fare"))
    tenths = ratio_round_half_up(F.col("n5") * 1000, F.col("n"))
    label = F.format_string(
        "%s: %s rides, mean fare $%s, %s five-star",
        F.col("city"),
        F.format_number(F.col("n"), 0),
        F.format_string("%.2f", mean_cents / F.lit(100.0)),
        F.concat(F.format_string("%.1f", tenths / F.lit(10.0)), F.lit("%")),
    )
    return per.select("city", label.alias("label"))


CITY_FARE_LABELS_SQL = f"""
WITH {CURRENT_RIDES_SQL},
p AS (SELECT city, count(*) AS n, sum(round(fare_usd * 100)::BIGINT) AS cents, count(fare_usd) AS nf,
             count(*) FILTER (WHERE rider_rating = 5) AS n5
      FROM cur WHERE city IS NOT NULL GROUP BY city)
SELECT city, city || ': ' || format('{{:,}}', n) || ' rides, mean fare $'
       || printf('%.2f', floor((2 * cents + nf) / (2 * nf)) / 100.0) || ', '
       || printf('%.1f', floor((2000 * n5 + n) / (2 * n)) / 10.0) || '% five-star' AS label
FROM p
"""


def city_trimmed_mean_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the 10% trimmed mean of fare (floor(0.1·n) dropped at each end)."""
    rides = _rides_with_city(spark, data_dir)
    return trimmed_mean(rides, ["city"], "fare_usd", 0.1)


CITY_TRIMMED_MEAN_FARE_SQL = f"""
WITH {CURRENT_RIDES_SQL},
r AS (SELECT city, fare_usd, row_number() OVER (PARTITION BY city ORDER BY fare_usd) AS pos,
             count(*) OVER (PARTITION BY city) AS n
      FROM cur WHERE city IS NOT NULL AND fare_usd IS NOT NULL)
SELECT city, avg(fare_usd) AS trimmed_mean, count(*)::BIGINT AS n_kept FROM r
WHERE pos > floor(0.1 * n) AND pos <= n - floor(0.1 * n) GROUP BY city
"""

_DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def city_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated 10th, 50th and 90th fare percentiles per city."""
    fares = written_table(_rides_with_city(spark, data_dir).select("city", "fare_usd"), "city-fares")
    return exact_quantiles(fares, ["city"], "fare_usd", _DECILES)


CITY_FARE_QUANTILES_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT city, quantile_cont(fare_usd, 0.1) AS p10, quantile_cont(fare_usd, 0.5) AS p50,
       quantile_cont(fare_usd, 0.9) AS p90
FROM cur WHERE city IS NOT NULL GROUP BY city
"""


def approx_city_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare deciles per city from a mergeable sketch, rank error below 1% of n."""
    return approx_quantiles(_rides_with_city(spark, data_dir), ["city"], "fare_usd", _DECILES, 0.01)


def fare_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of fare per city: quartiles, 1.5 IQR whiskers and outlier count."""
    return box_stats(_rides_with_city(spark, data_dir), ["city"], "fare_usd", 1.5)


BOX_STATS_SQL_TEMPLATE = """
q AS (SELECT {key}, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median,
             quantile_cont({v}, 0.75) AS q3 FROM src GROUP BY {key})
SELECT q.{key}, q1, median, q3, q3 - q1 AS iqr,
       min({v}) FILTER (WHERE {v} >= q1 - 1.5 * (q3 - q1) AND {v} <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max({v}) FILTER (WHERE {v} >= q1 - 1.5 * (q3 - q1) AND {v} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE {v} < q1 - 1.5 * (q3 - q1) OR {v} > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM src JOIN q USING ({key}) GROUP BY q.{key}, q1, median, q3
"""

FARE_BOX_STATS_SQL = f"""
WITH {CURRENT_RIDES_SQL},
src AS (SELECT city, fare_usd FROM cur WHERE city IS NOT NULL AND fare_usd IS NOT NULL),
{BOX_STATS_SQL_TEMPLATE.format(key="city", v="fare_usd")}
"""


def rides_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each (city, rider_rating) pair over raw ride rows, ranked most frequent first."""
    raw = read_table(spark, data_dir, "rides").select("city", "rider_rating")
    return value_counts(raw, ["city", "rider_rating"], "n")


RIDES_VALUE_COUNTS_SQL = """
SELECT city, rider_rating, count(*)::BIGINT AS n,
       row_number() OVER (ORDER BY count(*) DESC, city, rider_rating)::INTEGER AS rank
FROM rides WHERE city IS NOT NULL AND rider_rating IS NOT NULL GROUP BY city, rider_rating
"""


def rides_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric ride measure (current rides)."""
    return describe_columns(load_current_rides(spark, data_dir), list(RIDE_MEASURES))


RIDES_DESCRIBE_SQL = f"""
WITH {CURRENT_RIDES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM cur"
    for c in RIDE_MEASURES
)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) values per column of the raw rides table."""
    return missing_counts(read_table(spark, data_dir, "rides"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and columns of each ride-hailing table (counts come from Parquet metadata)."""
    parts = []
    for name in RIDE_HAILING_TABLES:
        t = read_table(spark, data_dir, name)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(t.columns)).cast("int").alias("n_columns")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def model_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current rides the fare model keeps and drops for missing values."""
    rides = load_current_rides(spark, data_dir)
    complete = reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() for c in ("fare_usd", "distance_mi", "duration_min", "city")],
    )
    out = rides.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(complete).alias("n_complete"))
    out = out.withColumn("n_dropped", F.col("n_rows") - F.col("n_complete"))
    return out.withColumn("share_dropped", F.try_divide(F.col("n_dropped"), F.col("n_rows")))


MODEL_COMPLETE_CASES_SQL = f"""
WITH {CURRENT_RIDES_SQL}
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE fare_usd IS NOT NULL AND distance_mi IS NOT NULL AND duration_min IS NOT NULL
                         AND city IS NOT NULL)::BIGINT AS n_complete,
       (count(*) - count(*) FILTER (WHERE fare_usd IS NOT NULL AND distance_mi IS NOT NULL
                         AND duration_min IS NOT NULL AND city IS NOT NULL))::BIGINT AS n_dropped,
       (count(*) - count(*) FILTER (WHERE fare_usd IS NOT NULL AND distance_mi IS NOT NULL
                         AND duration_min IS NOT NULL AND city IS NOT NULL)) / count(*) AS share_dropped
FROM cur
"""


def select_like(df: DataFrame, substring: str) -> DataFrame:
    """Keep the columns whose name contains ``substring`` (case-sensitive), in table order."""
    return df.select(*[c for c in df.columns if substring in c])


def select_like_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ride rows restricted to the columns whose name contains 'id'."""
    return select_like(read_table(spark, data_dir, "rides"), "id")


SELECT_LIKE_COLUMNS_SQL = "SELECT ride_id, rider_id, driver_id, rider_rating FROM rides"

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{" OR lower(" + c + "::VARCHAR) = 'nan'" if c in RIDE_MEASURES else ''})::BIGINT AS n_missing, "
    f"count(*) FILTER (WHERE {c} IS NULL{" OR lower(" + c + "::VARCHAR) = 'nan'" if c in RIDE_MEASURES else ''}) / count(*) AS share_missing "
    "FROM rides"
    for c in ("ride_id", "rider_id", "driver_id", "city", "pickup_zone", "pickup_at", "distance_mi",
              "surge_mult", "rider_rating", "duration_min", "fare_usd", "ingested_at")
)

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns FROM {t}"
    for t in RIDE_HAILING_TABLES
)

"""Fare regressions on current rides: OLS with classical, HC3 and clustered errors, fit
statistics, residuals and diagnostics, interactions, fixed effects and prediction intervals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.operators.ranking import ranked_position, with_previous
from hailstat.plans.common import CURRENT_RIDES_SQL, STANDARD_CITY_SQL, load_current_rides, with_standard_city
from hailstat.session import written_table
from hailstat.sources.tables import read_table
from hailstat.stats.absorb import absorb_two_way, clustered_slope, drop_singletons, level_effects
from hailstat.stats.design import complete_cases, factor, interact
from hailstat.stats.distributions import Z_975, f_sf
from hailstat.stats.ols import coefficient_frame, linear_predictor, ols, project

# The fare model: fare on distance, duration and city.
FARE_TERMS = ["distance_mi", "duration_min", factor("city")]


def fare_model_rows(spark: SparkSession, data_dir: str, needed=("fare_usd", "distance_mi", "duration_min")) -> DataFrame:
    """Current rides with a standard city and the model columns present."""
    rides = with_standard_city(load_current_rides(spark, data_dir))
    return complete_cases(rides, list(needed))


def fare_ols_hc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare ~ 1 + distance + duration + C(city) with HC3 errors, normal inference, n_obs and R²."""
    fit = ols(fare_model_rows(spark, data_dir), "fare_usd", FARE_TERMS, cov="HC3")
    out = coefficient_frame(spark, fit, "t", "p", dist="normal")
    return out.withColumns({"n_obs": F.lit(fit.n_obs).cast("long"), "r_squared": F.lit(fit.r_squared)})


def fare_ols_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model with classical errors and Student-t inference on n − rank degrees of freedom."""
    fit = ols(fare_model_rows(spark, data_dir), "fare_usd", FARE_TERMS, cov="classical")
    return coefficient_frame(spark, fit, "t", "p_value", dist="t")


def fare_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, R², adjusted R², and the F test of all slopes (classical covariance)."""
    fit = ols(fare_model_rows(spark, data_dir), "fare_usd", FARE_TERMS, cov="classical")
    r2 = fit.r_squared
    n, r = fit.n_obs, fit.rank
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - r)
    f_stat, df_model = fit.wald_f()
    row = (n, r2, adj, f_stat, int(df_model), int(n - r), f_sf(f_stat, df_model, n - r))
    return spark.createDataFrame(
        [row],
        "n_obs bigint, r_squared double, adj_r_squared double, f_stat double, df_model int, "
        "df_resid bigint, f_p_value double",
    )


def _fitted_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    rows = fare_model_rows(spark, data_dir)
    fit = ols(rows, "fare_usd", FARE_TERMS, cov="classical")
    design = fit.design
    proj = project(rows, "fare_usd", design, keep=["ride_id", "pickup_at"])
    fitted = linear_predictor(fit.beta, len(design.names))
    out = proj.select("ride_id", "pickup_at", fitted.alias("fitted"), (F.col("_y") - fitted).alias("residual"))
    return out, fit.n_obs


def fare_fitted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted fare x'β and residual for every ride used in the fare model."""
    out, _ = _fitted_frame(spark, data_dir)
    return out.select("ride_id", "fitted", "residual")


def fare_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durbin-Watson (residuals in pickup order), skewness, excess kurtosis and Jarque-Bera.

    Each residual is compared with the one before it, found in place among
    sorted rows, so the lag needs no single-task window and no join of all rows.
    """
    res, _ = _fitted_frame(spark, data_dir)
    step = F.col("residual") - F.col("previous")
    mom = with_previous(res.select("ride_id", "pickup_at", "residual"), ["pickup_at", "ride_id"], "residual").agg(
        F.coalesce(F.sum(step * step), F.lit(0.0)).alias("steps"),
        F.sum(F.col("residual") * F.col("residual")).alias("ss"),
        F.skewness("residual").alias("s"),
        F.kurtosis("residual").alias("k"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    s, k = float(mom["s"]), float(mom["k"])
    jb = mom["n"] / 6.0 * (s * s + k * k / 4.0)
    return spark.createDataFrame(
        [(mom["steps"] / mom["ss"], s, k, jb, math.exp(-jb / 2.0), int(mom["n"]))],
        "durbin_watson double, skewness double, kurtosis double, jarque_bera double, jb_p_value double, "
        "n_obs bigint",
    )


def fare_ols_cluster_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model with errors clustered by driver (normal inference)."""
    fit = ols(fare_model_rows(spark, data_dir), "fare_usd", FARE_TERMS, cov="cluster", cluster="driver_id")
    out = coefficient_frame(spark, fit, "z", "p_value", dist="normal", with_ci=False)
    return out.withColumn("n_clusters", F.lit(fit.n_clusters).cast("long"))


def fare_ols_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare ~ distance * C(city): a distance slope per city, classical errors."""
    rows = fare_model_rows(spark, data_dir, ("fare_usd", "distance_mi"))
    fit = ols(rows, "fare_usd", ["distance_mi", factor("city"), interact("distance_mi", "city")])
    return coefficient_frame(spark, fit, "t", "p", dist="t", with_ci=False).select("term", "coef", "se")


def fare_ols_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare ~ 0 + distance + duration as given columns; R² against the uncentered total."""
    rides = complete_cases(load_current_rides(spark, data_dir), ["fare_usd", "distance_mi", "duration_min"])
    fit = ols(rides, "fare_usd", ["distance_mi", "duration_min"], intercept=False)
    out = coefficient_frame(spark, fit, "t", "p", dist="t", with_ci=False).select("term", "coef", "se")
    return out.withColumn("r_squared", F.lit(fit.r_squared))


FARE_OLS_MATRIX_SQL = f"""
WITH {CURRENT_RIDES_SQL},
d AS (SELECT fare_usd AS y, distance_mi AS a, duration_min AS b FROM cur
      WHERE fare_usd IS NOT NULL AND distance_mi IS NOT NULL AND duration_min IS NOT NULL),
s AS (SELECT sum(a * a) AS aa, sum(a * b) AS ab, sum(b * b) AS bb, sum(a * y) AS ay, sum(b * y) AS by_,
             sum(y * y) AS yy, count(*) AS n FROM d),
c AS (SELECT *, aa * bb - ab * ab AS det, (bb * ay - ab * by_) / (aa * bb - ab * ab) AS ba,
             (aa * by_ - ab * ay) / (aa * bb - ab * ab) AS bbeta FROM s),
r AS (SELECT c.*, (SELECT sum((y - ba * a - bbeta * b) * (y - ba * a - bbeta * b)) FROM d) AS rss FROM c)
SELECT 'distance_mi' AS term, ba AS coef, sqrt(rss / (n - 2) * bb / det) AS se, 1 - rss / yy AS r_squared FROM r
UNION ALL
SELECT 'duration_min', bbeta, sqrt(rss / (n - 2) * aa / det), 1 - rss / yy FROM r
"""


def fare_predict_intervals(spark: SparkSession, data_dir: str, grid=(3.0, 5.0, 10.0)) -> DataFrame:
    """Predicted fare with 95% confidence and prediction intervals at the grid distances."""
    rides = complete_cases(load_current_rides(spark, data_dir), ["fare_usd", "distance_mi"])
    fit = ols(rides, "fare_usd", ["distance_mi"])
    return fit.prediction_intervals(spark.createDataFrame([(float(x),) for x in grid], "distance_mi double"))


def per_city_fare_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare ~ 1 + distance fitted separately per standard city, in one grouped aggregate.

    Spark's covariance and variance aggregates merge partial moments stably,
    so the slope and R² need no second pass; slope and R² are NULL when the
    city's distances are all equal.
    """
    rows = fare_model_rows(spark, data_dir, ("fare_usd", "distance_mi"))
    x, y = F.col("distance_mi"), F.col("fare_usd")
    per = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        (F.max(x) > F.min(x)).alias("varies"),
    )
    slope = F.when(F.col("varies"), F.col("cxy") / F.col("vx"))
    r2 = F.when(F.col("varies") & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    intercept = F.when(F.col("varies"), F.col("my") - slope * F.col("mx")).otherwise(F.col("my"))
    return per.select("city", intercept.alias("intercept"), slope.alias("slope"), "n_obs", r2.alias("r_squared"))


PER_CITY_FARE_OLS_SQL = f"""
WITH {CURRENT_RIDES_SQL},
d AS (SELECT {STANDARD_CITY_SQL} AS c, fare_usd, distance_mi FROM cur
      WHERE fare_usd IS NOT NULL AND distance_mi IS NOT NULL)
SELECT c AS city, regr_intercept(fare_usd, distance_mi) AS intercept, regr_slope(fare_usd, distance_mi) AS slope,
       count(*)::BIGINT AS n_obs, regr_r2(fare_usd, distance_mi) AS r_squared
FROM d WHERE c IS NOT NULL GROUP BY c
"""


def fare_fixed_effects_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare ~ 1 + distance + C(driver) + C(city): the distance slope with classical error.

    Thousands of driver dummies are never materialized: driver and city
    effects are absorbed on the (driver, city) cell table and the slope
    follows by Frisch-Waugh-Lovell.  The residual degrees of freedom use the
    rank of the dummy block, drivers + cities − connected components.
    """
    rows = fare_model_rows(spark, data_dir, ("fare_usd", "distance_mi")).select("driver_id", "city", "fare_usd",
                                                                                 "distance_mi")
    ab = absorb_two_way(rows, ["fare_usd", "distance_mi"], "driver_id", "city")
    s = ab.rows.agg(
        F.sum(F.col("distance_mi_r") * F.col("fare_usd_r")).alias("xy"),
        F.sum(F.col("distance_mi_r") * F.col("distance_mi_r")).alias("xx"),
        F.sum(F.col("fare_usd_r") * F.col("fare_usd_r")).alias("yy"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    beta = s["xy"] / s["xx"]
    rss = s["yy"] - beta * s["xy"]
    rank = 1 + ab.n_a + ab.n_b - ab.components
    s2 = rss / (s["n"] - rank)
    return spark.createDataFrame([(beta, math.sqrt(s2 / s["xx"]), int(s["n"]), ab.n_a)],
                                 "coef double, se double, n_obs bigint, n_drivers bigint")


def fare_fixed_effects_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare ~ 1 + distance + C(driver) + C(city): the distance slope with errors clustered by driver."""
    rows = fare_model_rows(spark, data_dir, ("fare_usd", "distance_mi")).select(
        "driver_id", "city", "fare_usd", "distance_mi")
    ab = absorb_two_way(rows, ["fare_usd", "distance_mi"], "driver_id", "city")
    slope = clustered_slope(ab.rows, "fare_usd", "distance_mi", "driver_id")
    rank = 1 + ab.n_a + ab.n_b - ab.components
    g, n = slope.n_clusters, slope.n_obs
    se = slope.se * math.sqrt(g / (g - 1.0) * (n - 1.0) / (n - rank))
    return spark.createDataFrame(
        [(slope.coef, se, slope.coef / se, slope.coef - Z_975 * se, slope.coef + Z_975 * se, n, g)],
        "coef double, se double, z double, ci_low double, ci_high double, n_obs bigint, n_clusters bigint")


def _panel(rows: DataFrame, period: str) -> tuple[float, float]:
    """Distance slope and driver-clustered error with driver and ``period`` effects absorbed.

    Rows whose driver or period occurs once are absorbed exactly by their own
    dummy, so they are dropped (repeatedly) first; their drivers still count
    as clusters.
    """
    core = drop_singletons(rows, "driver_id", period)
    ab = absorb_two_way(core, ["fare_usd", "distance_mi"], "driver_id", period, count_components=False)
    slope = clustered_slope(ab.rows, "fare_usd", "distance_mi", "driver_id")
    g = rows.select("driver_id").distinct().count()
    return slope.coef, slope.se * math.sqrt(g / (g - 1.0))


def fare_panel_absorbed(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare on distance with driver and exact pickup-time effects absorbed, clustered by driver."""
    rows = complete_cases(load_current_rides(spark, data_dir), ["fare_usd", "distance_mi"]).select(
        "driver_id", "pickup_at", "fare_usd", "distance_mi")
    coef, se = _panel(rows, "pickup_at")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("driver_id").alias("d"),
                      F.count_distinct("pickup_at").alias("t")).first()
    return spark.createDataFrame([(coef, se, counts["n"], counts["d"], counts["t"])],
                                 "coef double, se double, n_obs bigint, n_drivers bigint, n_times bigint")


def panel_absorbed_period(spark: SparkSession, data_dir: str, period: str = "hour") -> DataFrame:
    """fare on distance with driver and calendar-period effects absorbed, clustered by driver.

    ``period`` is a unit of ``date_trunc``.  Whole hours hold many rides each,
    where exact pickup times hold hardly any.
    """
    rows = complete_cases(load_current_rides(spark, data_dir), ["fare_usd", "distance_mi"]).select(
        "driver_id", F.date_trunc(period, "pickup_at").alias("period"), "fare_usd", "distance_mi")
    coef, se = _panel(rows, "period")
    periods = rows.groupBy("period").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("periods"), F.count_if(F.col("n") == 1).alias("single")).first()
    drivers = rows.select("driver_id").distinct().count()
    return spark.createDataFrame(
        [(coef, se, coef - Z_975 * se, coef + Z_975 * se, periods["n"], drivers, periods["periods"], periods["single"])],
        "coef double, se double, ci_low double, ci_high double, n_obs bigint, n_drivers bigint, n_periods bigint, "
        "n_single_periods bigint")


def rank_driver_premiums(rides: DataFrame, homes: DataFrame) -> DataFrame:
    """Every driver's effect on fares against the average of their home city, and their rank there.

    ``rides`` has driver_id, pickup_at, fare_usd and distance_mi; ``homes`` has
    driver_id and home_city.  The model is fare ~ distance + driver + calendar
    hour.  Driver effects compare only between drivers that a chain of shared
    hours links, so premiums are given in the linked set with most rides (ties:
    the smallest driver_id); other drivers, and those without a home city, have
    none.  A city's average weighs drivers by their rides.
    """
    rows = rides.select("driver_id", F.date_trunc("hour", "pickup_at").alias("hour"), "fare_usd", "distance_mi")
    fit = absorb_two_way(rows.dropna(), ["fare_usd", "distance_mi"], "driver_id", "hour")
    counts = rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n_rides"))
    homes = homes.where(F.col("home_city").isNotNull()).dropDuplicates(["driver_id"])
    drivers = written_table(counts.join(level_effects(fit, "fare_usd", "distance_mi"), "driver_id", "left")
                            .join(fit.linked, "driver_id", "left").join(homes, "driver_id", "left"), "drivers")
    main = (drivers.where(F.col("linked").isNotNull()).groupBy("linked").agg(F.sum("n_rides").alias("n"))
            .orderBy(F.desc("n"), "linked").first())
    compared = F.col("home_city").isNotNull() & F.col("linked").eqNullSafe(F.lit(main["linked"] if main else None).cast("long"))
    inside = drivers.where(compared & F.col("linked").isNotNull())
    typical = inside.groupBy("home_city").agg(
        (F.sum(F.col("effect") * F.col("n_rides")) / F.sum("n_rides")).alias("typical"))
    premiums = inside.join(typical, "home_city").select(
        "home_city", (F.col("typical") - F.col("effect")).alias("below"), "driver_id")
    ranked = ranked_position(premiums, ["home_city"], ["below", "driver_id"], "city_rank")
    return drivers.join(ranked.select("driver_id", F.negative("below").alias("premium"), "city_rank"), "driver_id", "left").select(
        "driver_id", "home_city", "n_rides", "premium", "city_rank")


def driver_fixed_effect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's fare premium, with distance and calendar hour held fixed, ranked within the home city."""
    homes = read_table(spark, data_dir, "drivers").select("driver_id", F.col("city").alias("home_city"))
    return rank_driver_premiums(load_current_rides(spark, data_dir), homes)

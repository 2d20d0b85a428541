"""Models of counts, fares and acceptance with a fitting distribution: program effects on ride
numbers, fare elasticities, acceptance by zone demographics and a forecast of demand."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.plans.common import load_current_rides, load_requests, with_standard_city
from hailstat.session import scratch_path
from hailstat.sources.tables import read_table
from hailstat.stats.design import Factor, Term
from hailstat.stats.families import (
    BINOMIAL,
    GAMMA,
    LOG,
    LOGIT,
    POISSON,
    GeneralizedFit,
    NoEstimateError,
    fit_generalized,
    load_fit,
)


def fare_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage response of fares to distance and surge: a gamma regression with log link.

    Fares spread more the higher they are, which a gamma variance allows for;
    a coefficient of a logarithm is an elasticity.
    """
    rides = with_standard_city(load_current_rides(spark, data_dir)).where("fare_usd > 0 AND distance_mi > 0 AND surge_mult > 0")
    terms = [Term(F.log("distance_mi"), "log_distance"), Term(F.log("surge_mult"), "log_surge"), Factor("city")]
    fit = fit_generalized(rides, "fare_usd", terms, GAMMA, LOG)
    rows = [(*r.values(), fit.scale, fit.n_obs) for r in fit.rows()]
    return spark.createDataFrame(rows, "term string, coef double, se double, z double, p_value double, ci_low double, "
                                       "ci_high double, scale double, n_obs long")


def zone_month_counts(rides: DataFrame, zones: DataFrame, programs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rides of every zone with rides in every month with rides, and the programs' names.

    Column ``active_i`` is 1 where the i-th program runs in the zone since the month's first day or before.
    """
    month = F.trunc(F.col("pickup_at").cast("date"), "month")
    counts = rides.join(zones.select("zone_id"), F.col("pickup_zone") == F.col("zone_id")).groupBy(
        "zone_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = [r["month"] for r in counts.select("month").distinct().orderBy("month").collect()]  # of the calendar
    names = [r["program"] for r in programs.select("program").distinct().orderBy("program").collect()]
    if not months:
        raise NoEstimateError("no rides in any zone")
    grid = counts.select("zone_id").distinct().select("zone_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    since = programs.groupBy("zone_id").agg(*[
        F.min(F.when(F.col("program") == name, F.col("starts_on"))).alias(f"_since_{i}") for i, name in enumerate(names)]) \
        if names else programs.select("zone_id").distinct()
    panel = grid.join(counts, ["zone_id", "month"], "left").join(since, "zone_id", "left")
    active = [F.coalesce((F.col(f"_since_{i}") <= F.col("month")).cast("int"), F.lit(0)).alias(f"active_{i}") for i in range(len(names))]
    return panel.select("zone_id", "month", F.coalesce("n", F.lit(0)).alias("n"), *active), names


def program_effects(panel: DataFrame, names: list[str]) -> list[tuple]:
    """Each program's effect on the rides of a zone, with zone and month effects and errors clustered by zone."""
    terms = [*[f"active_{i}" for i in range(len(names))], Factor("zone_id"), Factor("month")]
    fit = fit_generalized(panel, "n", terms, POISSON, LOG, cluster="zone_id")
    found = fit.rows([f"active_{i}" for i in range(len(names))])

    def percent(x: float) -> float:
        return 100 * math.expm1(x)

    return [(name, r["coef"], r["se"], r["z"], r["p_value"], percent(r["coef"]), percent(r["ci_low"]), percent(r["ci_high"]))
            for name, r in zip(names, found, strict=True)]


def zone_program_ride_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many per cent each zone program changes the number of rides."""
    panel, names = zone_month_counts(load_current_rides(spark, data_dir), read_table(spark, data_dir, "zones"),
                                     read_table(spark, data_dir, "zone_programs"))
    return spark.createDataFrame(program_effects(panel, names) if names else [],
                                 "program string, coef double, se double, z double, p_value double, pct_effect double, "
                                 "pct_low double, pct_high double")


def zone_accept_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether requests from zones with a higher minority share are accepted less often.

    The raw gap compares zones above and below one half; the model holds trip,
    city and hour of day fixed, with errors clustered by zone.  The effect of
    ten percentage points is the average change of the acceptance probability.
    """
    zones = read_table(spark, data_dir, "zones").select("zone_id", "pct_minority")
    rows = load_requests(spark, data_dir).join(zones, F.col("pickup_zone") == F.col("zone_id")).withColumn("hour", F.hour("requested_at"))
    high = F.col("pct_minority") >= 0.5
    raw = rows.agg((F.avg(F.when(high, F.col("accepted"))) - F.avg(F.when(~high, F.col("accepted")))).alias("gap"),
                   F.count_distinct("zone_id").alias("zones")).first()
    terms = ["pct_minority", "distance_mi", "surge_mult", Factor("city"), Factor("hour")]
    fit = fit_generalized(rows, "accepted", terms, BINOMIAL, LOGIT, cluster="zone_id")
    r = fit.rows(["pct_minority"])[0]
    p = F.col("expected")
    steepness = fit.predict(rows.select("pct_minority", "distance_mi", "surge_mult", "city", "hour")).agg(F.avg(p * (1 - p))).first()[0]
    return spark.createDataFrame(
        [(raw["gap"], *list(r.values())[1:], 0.1 * r["coef"] * steepness, fit.n_obs, raw["zones"])],
        "raw_gap double, coef double, se double, z double, p_value double, ci_low double, ci_high double, "
        "effect_per_10pts double, n_obs long, n_zones long")


def _clock(hour: str, first_day: dt.date) -> dict:
    """Hour of the week (0 to 167) and days since the first day of the data."""
    return {"week_hour": (F.dayofweek(hour) - 1) * 24 + F.hour(hour),
            "day": F.datediff(F.col(hour).cast("date"), F.lit(first_day)).cast("double")}


def _hours(first: dt.date, days: int):
    """An array of all clock hours of ``days`` days."""
    start = dt.datetime.combine(first, dt.time())
    return F.explode(F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(start + dt.timedelta(days=days, hours=-1)).cast("timestamp_ntz"),
                                F.expr("INTERVAL 1 HOUR"))).alias("hour")


def fit_demand(rides: DataFrame, zones: DataFrame) -> GeneralizedFit:
    """Hourly rides of a zone by zone, hour of the week and a trend.

    Every zone and hour counts, also those without a ride.  Zones and hours of
    the week that never have any are left out.
    """
    rides = rides.join(zones.select("zone_id"), F.col("pickup_zone") == F.col("zone_id"))
    span = rides.agg(F.to_date(F.min("pickup_at")).alias("first"), F.to_date(F.max("pickup_at")).alias("last")).first()
    if span["first"] is None:
        raise NoEstimateError("no rides in any zone")
    counts = rides.groupBy("zone_id", F.date_trunc("hour", "pickup_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    used = [r[0] for r in counts.select(_clock("hour", span["first"])["week_hour"]).distinct().collect()]  # at most 168
    grid = counts.select("zone_id").distinct().select("zone_id", _hours(span["first"], (span["last"] - span["first"]).days + 1))
    rows = grid.join(counts, ["zone_id", "hour"], "left").na.fill(0, ["n"]).withColumns(_clock("hour", span["first"]))
    fit = fit_generalized(rows.where(F.col("week_hour").isin(used)), "n", ["day", Factor("zone_id"), Factor("week_hour")], POISSON, LOG)
    if fit.rank < fit.coding.size:
        raise NoEstimateError("the rides do not determine the demand of every zone and hour")
    return fit._replace(notes={"first_day": str(span["first"]), "last_day": str(span["last"])})


def forecast_demand(model: GeneralizedFit, zones: DataFrame, days: int = 7) -> DataFrame:
    """Expected rides of every zone and hour of the days after the data end, from the model alone.

    Zones and hours of the week without past rides get 0.
    """
    first, last = (dt.date.fromisoformat(model.notes[k]) for k in ("first_day", "last_day"))
    ahead = zones.select("zone_id", _hours(last + dt.timedelta(days=1), days)).withColumns(_clock("hour", first))
    return model.predict(ahead).na.fill(0.0, ["expected", "ci_low", "ci_high"]).drop("week_hour", "day")


def zone_demand_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Rides expected in every zone and hour of the coming week; the model is stored and loaded again."""
    zones = read_table(spark, data_dir, "zones")
    model_dir = model_dir or scratch_path(spark, "demand-model")
    fit_demand(load_current_rides(spark, data_dir), zones).save(spark, model_dir)
    return forecast_demand(load_fit(spark, model_dir), zones)

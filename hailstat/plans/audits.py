"""Fare disparity audit by zone minority share, and the fare_cap difference-in-differences."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.functions.calendar import month_start
from hailstat.operators.selection import exact_quantiles
from hailstat.plans.common import CURRENT_RIDES_SQL, load_current_rides
from hailstat.plans.ride_reshape import FARE_CAP_START
from hailstat.session import scratch_path, written_table
from hailstat.sources.tables import read_table
from hailstat.stats.absorb import absorb_two_way
from hailstat.stats.design import factor
from hailstat.stats.distributions import Z_975, chi2_sf, norm_two_sided_p
from hailstat.stats.linalg import pinv_with_rank
from hailstat.stats.ols import ols

# Zones at or above this minority share count as high-minority.
HIGH_MINORITY_SHARE = 0.5


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rides in a known zone with a positive distance, with fare per mile and zone shares."""
    rides = load_current_rides(spark, data_dir)
    zones = F.broadcast(read_table(spark, data_dir, "zones").select(
        F.col("zone_id").alias("pickup_zone"), "pct_minority"))
    rows = rides.join(zones, "pickup_zone", "inner").where(F.col("distance_mi") > 0)
    return rows.withColumns({
        "fare_per_mile": F.col("fare_usd") / F.col("distance_mi"),
        "high_min": F.when(F.col("pct_minority") >= HIGH_MINORITY_SHARE, 1).otherwise(0),
        "hour": F.hour("pickup_at"),
    })


def zone_disparity_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, std and count of fare per mile for high-minority zones against the others."""
    return _fare_per_mile_summary(audit_rows(spark, data_dir))


def _fare_per_mile_summary(rows: DataFrame) -> DataFrame:
    rows = written_table(rows.where(F.col("fare_per_mile").isNotNull()).select("high_min", "fare_per_mile"),
                         "fare-per-mile")
    v = F.col("fare_per_mile")
    median = exact_quantiles(rows, ["high_min"], "fare_per_mile", {"median": 0.5})
    others = rows.groupBy("high_min").agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.count(v).alias("count"))
    return others.join(median, "high_min").select("high_min", "mean", "median", "std", "count")


ZONE_DISPARITY_RAW_SQL = f"""
WITH {CURRENT_RIDES_SQL},
r AS (SELECT fare_usd / distance_mi AS fpm, CASE WHEN z.pct_minority >= 0.5 THEN 1 ELSE 0 END AS high_min
      FROM cur JOIN zones z ON cur.pickup_zone = z.zone_id WHERE distance_mi > 0 AND fare_usd IS NOT NULL)
SELECT high_min::INTEGER AS high_min, avg(fpm) AS mean, quantile_cont(fpm, 0.5) AS median,
       stddev_samp(fpm) AS std, count(fpm)::BIGINT AS count
FROM r GROUP BY high_min
"""


def _adjusted_fit(spark: SparkSession, data_dir: str):
    rows = audit_rows(spark, data_dir).where(F.col("duration_min").isNotNull())
    return ols(rows, "fare_per_mile", ["pct_minority", "distance_mi", "duration_min", factor("hour")], cov="HC3")


def _adjusted_row(fit) -> tuple:
    b, s = fit.coef("pct_minority"), fit.stderr("pct_minority")
    z = b / s
    return b, s, z, norm_two_sided_p(z), b - Z_975 * s, b + Z_975 * s, 0.1 * b, fit.n_obs


def zone_disparity_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """HC3 regression of fare per mile on zone minority share plus trip controls and hour effects."""
    row = _adjusted_row(_adjusted_fit(spark, data_dir))
    return spark.createDataFrame(
        [row],
        "coef double, se double, z double, p_value double, ci_low double, ci_high double, "
        "effect_per_10pts double, n_obs bigint",
    )


def zone_disparity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end audit: writes the raw summary and the adjusted coefficient row, returns both numbers.

    Outputs go to ``out_dir`` (by default a fresh folder below the shared
    checkpoint folder) as ``raw`` and ``adjusted``.
    """
    target = out_dir or scratch_path(spark, "disparity-audit")
    raw = zone_disparity_raw_complete(spark, data_dir)
    raw.write.mode("errorifexists").parquet(f"{target}/raw")
    adjusted = zone_disparity_adjusted(spark, data_dir)
    adjusted.coalesce(1).write.mode("errorifexists").parquet(f"{target}/adjusted")
    means = {r["high_min"]: r["mean"] for r in spark.read.parquet(f"{target}/raw").collect()}
    a = spark.read.parquet(f"{target}/adjusted").first()
    gap = means.get(1, float("nan")) - means.get(0, float("nan"))
    return spark.createDataFrame(
        [(gap, a["coef"], a["se"], a["p_value"], a["effect_per_10pts"], a["n_obs"])],
        "raw_gap double, coef double, se double, p_value double, effect_per_10pts double, n_obs bigint",
    )


def zone_disparity_raw_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw summary over the audit's model rows (duration present), as the audit reports it."""
    return _fare_per_mile_summary(audit_rows(spark, data_dir).where(F.col("duration_min").isNotNull()))


def zone_did_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """DiD of the fare_cap program on fares with zone and month effects, errors clustered by zone.

    Zone and month effects are absorbed on the (zone, month) cell table; the
    did slope and its zone-clustered error follow by Frisch-Waugh-Lovell.
    treated and post are aliased by the effects and need no column.
    """
    rides = load_current_rides(spark, data_dir)
    zones = F.broadcast(read_table(spark, data_dir, "zones").select(F.col("zone_id").alias("pickup_zone")))
    capped = F.broadcast(read_table(spark, data_dir, "zone_programs").where(F.col("program") == "fare_cap")
                         .select(F.col("zone_id").alias("pickup_zone")).distinct().withColumn("treated", F.lit(1)))
    rows = (rides.join(zones, "pickup_zone", "left_semi").join(capped, "pickup_zone", "left")
            .where(F.col("fare_usd").isNotNull())
            .select(F.col("pickup_zone").alias("zone"), F.trunc(F.to_date("pickup_at"), "month").alias("month"),
                    "fare_usd",
                    (F.coalesce("treated", F.lit(0)) *
                     F.when(F.col("pickup_at") >= F.to_timestamp_ntz(F.lit(FARE_CAP_START)), 1).otherwise(0))
                    .cast("double").alias("did")))
    ab = absorb_two_way(rows, ["fare_usd", "did"], "zone", "month")
    r = ab.rows
    s = r.agg(F.sum(F.col("did_r") * F.col("fare_usd_r")).alias("xy"),
              F.sum(F.col("did_r") * F.col("did_r")).alias("xx"), F.count(F.lit(1)).alias("n")).first()
    beta = s["xy"] / s["xx"]
    e = F.col("fare_usd_r") - F.lit(beta) * F.col("did_r")
    u = r.groupBy("zone").agg(F.sum(F.col("did_r") * e).alias("u")).agg(
        F.sum(F.col("u") * F.col("u")).alias("uu"), F.count(F.lit(1)).alias("G")).first()
    n, g = int(s["n"]), int(u["G"])
    rank = 1 + ab.n_a + ab.n_b - ab.components
    c = g / (g - 1.0) * (n - 1.0) / (n - rank)
    se = math.sqrt(c * u["uu"]) / s["xx"]
    z = beta / se
    return spark.createDataFrame([(beta, se, z, norm_two_sided_p(z), n, g)],
                                 "did_coef double, se double, z double, p_value double, n_obs bigint, n_clusters bigint")


def zone_month_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, sum of fares and fare_cap membership per pickup zone and month of current rides."""
    zones = F.broadcast(read_table(spark, data_dir, "zones").select(F.col("zone_id").alias("zone")).distinct())
    capped = F.broadcast(read_table(spark, data_dir, "zone_programs").where("program = 'fare_cap'").select(
        F.col("zone_id").alias("zone")).distinct().withColumn("treated", F.lit(True)))
    rides = load_current_rides(spark, data_dir).where("fare_usd IS NOT NULL AND pickup_at IS NOT NULL")
    cells = rides.groupBy(F.col("pickup_zone").alias("zone"), month_start("pickup_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_usd").alias("fares"))
    return cells.join(zones, "zone", "left_semi").join(capped, "zone", "left").select(
        "zone", "month", "n", "fares", F.coalesce("treated", F.lit(False)).alias("treated"))


def fare_cap_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of the fare_cap program in each month against the last one before it began.

    fare ~ C(zone) + C(month) + treated x month, errors clustered by zone, and
    a joint test that the months before the start show no effect.  Every
    regressor is constant within a zone and month, so their counts and fare
    sums determine the whole fit: at most one row per zone and month, however
    many rides there are.
    """
    cells = sorted(zone_month_fares(spark, data_dir).collect(), key=lambda r: (r["month"], r["zone"]))
    start = date.fromisoformat(FARE_CAP_START[:10])
    months = sorted({r["month"] for r in cells})
    zones = {z: i for i, z in enumerate(sorted({r["zone"] for r in cells}))}
    base = max((m for m in months if m < start), default=None)
    if base is None:
        raise ValueError("no rides before the program began")
    effects = [m for m in months if m != base]
    k = len(effects)
    x = np.zeros((len(cells), k + len(months) + len(zones)))
    for i, r in enumerate(cells):
        if r["treated"] and r["month"] != base:
            x[i, effects.index(r["month"])] = 1.0
        x[i, k + months.index(r["month"])] = 1.0
        x[i, k + len(months) + zones[r["zone"]]] = 1.0
    count, fares = (np.array([r[c] for r in cells], float) for c in ("n", "fares"))
    bread, rank = pinv_with_rank(x.T @ (count[:, None] * x))
    beta = bread @ (x.T @ fares)
    scores = np.zeros((len(zones), x.shape[1]))
    np.add.at(scores, [zones[r["zone"]] for r in cells], x * (fares - count * (x @ beta))[:, None])
    n, g = count.sum(), len(zones)
    cov = g / (g - 1.0) * (n - 1.0) / (n - rank) * bread @ (scores.T @ scores) @ bread
    before = [i for i, m in enumerate(effects) if m < base]
    chi2 = p = None
    if before:
        chi2 = float(beta[before] @ np.linalg.solve(cov[np.ix_(before, before)], beta[before]))
        p = chi2_sf(chi2, len(before))
    rows = [(base, 0.0, None, None, None, chi2, p)]
    for i, month in enumerate(effects):
        b, se = float(beta[i]), math.sqrt(cov[i, i])
        rows.append((month, b, se, b - Z_975 * se, b + Z_975 * se, chi2, p))
    return spark.createDataFrame(sorted(rows, key=lambda r: r[0]),
                                 "month date, coef double, se double, ci_low double, ci_high double, "
                                 "pretrend_chi2 double, pretrend_p double")

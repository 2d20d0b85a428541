"""Binary-outcome models: request acceptance (logit, probit, GLM, scoring) and long trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.plans.common import load_current_rides, load_requests, with_standard_city
from hailstat.session import scratch_path
from hailstat.stats.design import factor
from hailstat.stats.glm import binary_model, coefficient_table

# Requests before this instant train the acceptance model; later ones are scored.
SCORING_CUTOFF = "2025-10-01 00:00:00"


def _requests_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_requests(spark, data_dir).where(F.col("city").isNotNull())


def request_accept_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """accepted ~ 1 + distance + C(city) by logistic regression, with odds ratios."""
    fit = binary_model(_requests_with_city(spark, data_dir), "accepted", ["distance_mi", factor("city")], "logit")
    return coefficient_table(spark, fit, "p_value", with_odds=True)


def request_accept_probit(spark: SparkSession, data_dir: str) -> DataFrame:
    """accepted ~ 1 + distance by probit; errors from the observed information."""
    fit = binary_model(load_requests(spark, data_dir), "accepted", ["distance_mi"], "probit", "observed")
    return coefficient_table(spark, fit, "p_value", with_odds=False)


def request_accept_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial GLM (logit link) of acceptance on distance, with deviance and n_obs."""
    fit = binary_model(load_requests(spark, data_dir), "accepted", ["distance_mi"], "logit", "expected")
    out = coefficient_table(spark, fit, "p_value", with_odds=False)
    return out.withColumns({"deviance": F.lit(fit.deviance), "n_obs": F.lit(fit.n_obs).cast("long")})


def accept_probability_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on requests before the cutoff; score every later request with P(accepted).

    The fitted coefficients and city levels are stored as a small table under
    ``model_dir`` (by default a fresh folder below the shared checkpoint
    folder).  Scoring fails on a city level unseen in training; the
    probability is NULL when distance, surge or eta is missing.
    """
    reqs = load_requests(spark, data_dir)
    cutoff = F.to_timestamp_ntz(F.lit(SCORING_CUTOFF))
    train = reqs.where((F.col("requested_at") < cutoff) & F.col("city").isNotNull())
    fit = binary_model(train, "accepted", ["distance_mi", "surge_mult", "eta_min", factor("city")], "logit")
    target = model_dir or scratch_path(spark, "accept-model")
    fit.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(target)
    scored = fit.probability(reqs.where(F.col("requested_at") >= cutoff), "p_accept")
    return scored.select("request_id", "p_accept")


def long_trip_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(distance > 5 miles) ~ duration + surge + C(city) by logistic regression, with odds ratios."""
    rides = with_standard_city(load_current_rides(spark, data_dir)).where(F.col("distance_mi").isNotNull())
    y = F.when(F.col("distance_mi") > 5, 1).otherwise(0)
    fit = binary_model(rides, y, ["duration_min", "surge_mult", factor("city")], "logit")
    return coefficient_table(spark, fit, "p", with_odds=True)

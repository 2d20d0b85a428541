"""Riders and their requests: the request funnel, rider retention, a logit of a rider
attribute, fare quotes for requests, and a holdout check of the acceptance model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.functions.calendar import month_start
from hailstat.functions.cleaning import standard_city
from hailstat.operators.ranking import global_row_index
from hailstat.plans.binary_models import SCORING_CUTOFF
from hailstat.plans.common import CURRENT_RIDES_SQL, load_current_rides, load_requests, with_standard_city
from hailstat.sources.tables import read_table
from hailstat.stats.design import factor
from hailstat.stats.glm import binary_model, coefficient_table
from hailstat.stats.ols import ols

# Rider tenure is counted up to this day.
TENURE_UNTIL = "2025-12-31"


def ride_requests_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests made, accepted and completed per city and hour of the request.

    A request is completed if it was accepted and one of its dispatches led to
    a ride.  Several dispatches or ride versions do not count it again.
    """
    requests = read_table(spark, data_dir, "ride_requests").select(
        "request_id", "city", "requested_at", "accepted").distinct()
    ridden = read_table(spark, data_dir, "dispatches").join(
        read_table(spark, data_dir, "rides").select("ride_id"), "ride_id", "left_semi")
    completed = ridden.select("request_id").distinct().withColumn("completed", F.lit(1))
    accepted = F.col("accepted") == 1
    counts = requests.join(completed, "request_id", "left").groupBy(
        "city", F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(accepted & F.col("completed").isNotNull()).alias("n_completed"))
    return counts.withColumns({
        "accept_rate": F.col("n_accepted") / F.col("n_requests"),
        "completion_rate": F.try_divide("n_completed", "n_accepted")})


RIDE_REQUESTS_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT request_id, city, requested_at, accepted FROM ride_requests),
done AS (SELECT DISTINCT request_id FROM dispatches WHERE ride_id IN (SELECT ride_id FROM rides)),
c AS (SELECT city, date_trunc('hour', requested_at) AS hour, count(*) AS n_requests,
             count(*) FILTER (accepted = 1) AS n_accepted,
             count(*) FILTER (accepted = 1 AND request_id IN (SELECT request_id FROM done)) AS n_completed
      FROM r GROUP BY ALL)
SELECT *, n_accepted / n_requests AS accept_rate,
       CASE WHEN n_accepted > 0 THEN n_completed / n_accepted END AS completion_rate FROM c
"""


def rider_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-ride month's riders who ride again in every later month.

    A rider shrinks to the set of months with a ride before anything is
    joined, so busy accounts cost no more than others.
    """
    months = load_current_rides(spark, data_dir).groupBy("rider_id").agg(
        F.collect_set(month_start("pickup_at")).alias("months"))
    riders = months.where("rider_id IS NOT NULL").select(F.array_min("months").alias("cohort_month"), "months")

    def since(month):
        return F.months_between(month, "cohort_month").cast("int")

    active = riders.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", since("month").alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    last = months.agg(F.max(F.array_max("months")).alias("last"))
    spine = riders.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).join(
        F.broadcast(last), F.col("cohort_month") <= F.col("last")).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), since("last"))).alias("months_since"))
    n_active = F.coalesce("n_active", F.lit(0))
    return spine.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", n_active.alias("n_active"),
        (n_active / F.col("cohort_size")).alias("retention"))


RIDER_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_RIDES_SQL},
m AS (SELECT DISTINCT rider_id, date_trunc('month', pickup_at)::DATE AS month FROM cur WHERE rider_id IS NOT NULL),
f AS (SELECT rider_id, min(month) AS cohort_month FROM m GROUP BY 1),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS k, count(*) AS n
      FROM m JOIN f USING (rider_id) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size,
             unnest(range(0, 1 + date_diff('month', cohort_month, (SELECT max(pickup_at) FROM cur)::DATE))) AS k
      FROM f GROUP BY 1)
SELECT s.cohort_month, s.k::INT AS months_since, cohort_size, coalesce(n, 0) AS n_active,
       coalesce(n, 0) / cohort_size AS retention
FROM s LEFT JOIN a ON a.cohort_month = s.cohort_month AND a.k = s.k
"""


def rider_minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rider with a city: minority status, tenure in days, log of one plus the rides."""
    rides = load_current_rides(spark, data_dir).groupBy("rider_id").agg(F.count(F.lit(1)).alias("n"))
    riders = read_table(spark, data_dir, "riders").where("city IS NOT NULL")
    return riders.join(rides, "rider_id", "left").select(
        "is_minority", "city",
        F.date_diff(F.lit(TENURE_UNTIL).cast("date"), "signup_date").cast("double").alias("tenure_days"),
        F.log1p(F.coalesce("n", F.lit(0))).alias("log_rides"))


def rider_minority_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_minority ~ 1 + tenure + log rides + C(city) by logistic regression, with odds ratios.

    A practice model of who rides, not an audit of fairness.
    """
    fit = binary_model(rider_minority_rows(spark, data_dir), "is_minority",
                       ["tenure_days", "log_rides", factor("city")], "logit")
    return coefficient_table(spark, fit, "p_value").withColumn("n_obs", F.lit(fit.n_obs).cast("long"))


def request_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected fare of every request, with 95% confidence and prediction intervals.

    The model, fare ~ distance * surge + C(city), is fitted on completed rides.
    Requests without a standard city get nulls; one from a city without rides
    has no coefficient and fails.
    """
    product = F.col("distance_mi") * F.col("surge_mult")
    rides = with_standard_city(load_current_rides(spark, data_dir)).withColumn("distance_surge", product)
    fit = ols(rides, "fare_usd", ["distance_mi", "surge_mult", "distance_surge", factor("city")])
    requests = read_table(spark, data_dir, "ride_requests").select(
        "request_id", standard_city("city").alias("city"), "distance_mi", "surge_mult").distinct()
    return fit.prediction_intervals(requests.withColumn("distance_surge", product)).drop(
        "city", "distance_mi", "surge_mult", "distance_surge")


def accept_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration by tenths, AUC and log loss of the acceptance model on later requests.

    The model learns from requests before the cutoff.  AUC comes from the mean
    ranks of equal probabilities, so ties count half.
    """
    requests = load_requests(spark, data_dir).where("eta_min IS NOT NULL AND city IS NOT NULL")
    early = F.col("requested_at") < F.to_timestamp_ntz(F.lit(SCORING_CUTOFF))
    fit = binary_model(requests.where(early), "accepted",
                       ["distance_mi", "surge_mult", "eta_min", factor("city")], "logit")
    scored = fit.probability(requests.where(~early), "p").select("request_id", "accepted", "p")
    placed = global_row_index(scored, ["p", "request_id"], "i")
    taken = F.col("accepted") == 1
    total = placed.agg(F.count(F.lit(1)).alias("n"), F.count_if(taken).alias("n_taken"),
                       F.avg(F.when(taken, -F.log("p")).otherwise(-F.log1p(-F.col("p")))).alias("loss")).first()
    n, n_taken = total["n"], total["n_taken"]
    ranks = placed.groupBy("p").agg(F.min("i").alias("first"), F.count(F.lit(1)).alias("same"),
                                    F.count_if(taken).alias("taken"))
    above = ranks.agg(F.sum(F.col("taken") * (F.col("first") + (F.col("same") - 1) / 2))).first()[0]
    pairs = n_taken * (n - n_taken)
    auc = (above - n_taken * (n_taken - 1) / 2) / pairs if pairs else None
    return placed.groupBy((F.floor(F.col("i") * 10 / F.lit(n)) + 1).cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.avg("p").alias("mean_p"), F.avg("accepted").alias("accept_rate")
    ).withColumns({"auc": F.lit(auc).cast("double"), "log_loss": F.lit(total["loss"]).cast("double")})

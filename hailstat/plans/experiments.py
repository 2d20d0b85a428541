"""The dispatch A/B test: balance, box-plot numbers, effects with HC3 errors, Welch check, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.operators.grouping import box_stats
from hailstat.plans.common import load_ab_test
from hailstat.session import scratch_path
from hailstat.stats.design import factor
from hailstat.stats.experiments import arm_moments, ate_hc3, welch
from hailstat.stats.ols import ols

_AB_ROWS_SQL = "(SELECT DISTINCT * FROM ab_test) t"


def experiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct experiment rows with a spend and a 0/1 treatment."""
    return load_ab_test(spark, data_dir).where(F.col("spend_usd").isNotNull() & F.col("treatment").isin(0, 1))


def ab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, users with spend, and mean and std of spend by arm."""
    rows = load_ab_test(spark, data_dir).where(F.col("treatment").isNotNull())
    return rows.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count("spend_usd").alias("n_spend"),
        F.avg("spend_usd").alias("mean_spend"),
        F.stddev_samp("spend_usd").alias("std_spend"),
    )


AB_BALANCE_SQL = f"""
SELECT treatment, count(*)::BIGINT AS n_users, count(spend_usd)::BIGINT AS n_spend, avg(spend_usd) AS mean_spend,
       stddev_samp(spend_usd) AS std_spend
FROM {_AB_ROWS_SQL} WHERE treatment IS NOT NULL GROUP BY treatment
"""


def spend_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of spend by arm: quartiles, 1.5 IQR whiskers and outlier count."""
    rows = load_ab_test(spark, data_dir).where(F.col("treatment").isNotNull())
    return box_stats(rows, ["treatment"], "spend_usd", 1.5)


SPEND_BOX_STATS_SQL = f"""
WITH src AS (SELECT treatment, spend_usd FROM {_AB_ROWS_SQL}
             WHERE treatment IS NOT NULL AND spend_usd IS NOT NULL),
q AS (SELECT treatment, quantile_cont(spend_usd, 0.25) AS q1, quantile_cont(spend_usd, 0.5) AS median,
             quantile_cont(spend_usd, 0.75) AS q3 FROM src GROUP BY treatment)
SELECT q.treatment, q1, median, q3, q3 - q1 AS iqr,
       min(spend_usd) FILTER (WHERE spend_usd >= q1 - 1.5 * (q3 - q1) AND spend_usd <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(spend_usd) FILTER (WHERE spend_usd >= q1 - 1.5 * (q3 - q1) AND spend_usd <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE spend_usd < q1 - 1.5 * (q3 - q1) OR spend_usd > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM src JOIN q USING (treatment) GROUP BY q.treatment, q1, median, q3
"""


def ab_ate_hc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average treatment effect on spend with its HC3 error, 95% interval and normal p-value."""
    m = arm_moments(experiment_rows(spark, data_dir), "spend_usd", "treatment")
    r = ate_hc3(m)
    return spark.createDataFrame(
        [(r["ate"], r["se"], r["ci_low"], r["ci_high"], r["p_value"], m.n1, m.n0)],
        "ate double, se double, ci_low double, ci_high double, p_value double, n_treated bigint, n_control bigint",
    )


def ab_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's two-sided t-test of spend, treated minus control."""
    r = welch(arm_moments(experiment_rows(spark, data_dir), "spend_usd", "treatment"))
    return spark.createDataFrame([(r["t_stat"], r["df"], r["p_value"])], "t_stat double, df double, p_value double")


def _adjusted(rows: DataFrame) -> tuple[float, float, float]:
    adj = ols(rows, "spend_usd", ["treatment", factor("city")], cov="HC3")
    naive = ate_hc3(arm_moments(rows, "spend_usd", "treatment"))
    return adj.coef("treatment"), adj.stderr("treatment"), naive["se"]


def ab_ate_city_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment effect adjusted for city (HC3), and the error reduction against the unadjusted fit."""
    from hailstat.stats.distributions import Z_975, norm_two_sided_p

    rows = experiment_rows(spark, data_dir).where(F.col("city").isNotNull())
    ate, se, se_naive = _adjusted(rows)
    return spark.createDataFrame(
        [(ate, se, ate - Z_975 * se, ate + Z_975 * se, norm_two_sided_p(ate / se), se_naive, 1.0 - se / se_naive)],
        "ate double, se double, ci_low double, ci_high double, p_value double, se_naive double, se_reduction double",
    )


def ab_test_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end readout: writes the balance table, box-plot numbers and the one-row effect table.

    Outputs go to ``out_dir`` (by default a fresh folder below the shared
    checkpoint folder) as ``balance``, ``box_stats`` and ``effects``; the
    effect table is returned.
    """
    target = out_dir or scratch_path(spark, "ab-report")
    ab_balance(spark, data_dir).write.mode("errorifexists").parquet(f"{target}/balance")
    spend_box_stats(spark, data_dir).write.mode("errorifexists").parquet(f"{target}/box_stats")
    rows = experiment_rows(spark, data_dir).where(F.col("city").isNotNull())
    m = arm_moments(rows, "spend_usd", "treatment")
    eff = ate_hc3(m)
    w = welch(m)
    ate_adj, se_adj, _ = _adjusted(rows)
    row = (m.n1, m.n0, m.m1, m.m0, eff["ate"], eff["se"], eff["ci_low"], eff["ci_high"], eff["p_value"],
           ate_adj, se_adj, 1.0 - se_adj / eff["se"], w["t_stat"], w["p_value"])
    effects = spark.createDataFrame(
        [row],
        "n_treated bigint, n_control bigint, mean_treated double, mean_control double, ate double, se double, "
        "ci_low double, ci_high double, p_value double, ate_adjusted double, se_adjusted double, "
        "se_reduction double, welch_t double, welch_p double",
    )
    effects.coalesce(1).write.mode("errorifexists").parquet(f"{target}/effects")
    return spark.read.parquet(f"{target}/effects")

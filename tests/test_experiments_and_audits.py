"""Experiment readouts, audits and acceptance models against SQL and dense NumPy on the small tables."""

import datetime as dt

import numpy as np
import pytest
from conftest import data_dir
from oracle import assert_matches_sql

from hailstat.plans import audits, binary_models, experiments, fare_models
from hailstat.plans.common import load_current_rides, load_requests, with_standard_city

SMALL = data_dir("sf0.001")


def dummies(values):
    levels = sorted(set(values))
    return np.array([[float(v == level) for level in levels[1:]] for v in values]).reshape(len(values), -1)


def least_squares(x, y):
    """(coefficients, residuals, inverse of X'X)"""
    inverse = np.linalg.pinv(x.T @ x)
    beta = inverse @ x.T @ y
    return beta, y - x @ beta, inverse


def hc3_error(x, y, i):
    _, e, inverse = least_squares(x, y)
    leverage = np.einsum("ij,jk,ik->i", x, inverse, x)
    return np.sqrt((inverse @ (x.T * (e / (1 - leverage)) ** 2) @ x @ inverse)[i, i])


@pytest.mark.parametrize(("plan", "sql"), [
    (experiments.ab_balance, experiments.AB_BALANCE_SQL),
    (experiments.spend_box_stats, experiments.SPEND_BOX_STATS_SQL),
    (audits.zone_disparity_raw, audits.ZONE_DISPARITY_RAW_SQL),
])
def test_summaries_equal_sql(spark, plan, sql):
    assert_matches_sql(plan(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


def test_city_adjusted_effect_and_report(spark, tmp_path):
    rows = [r for r in experiments.experiment_rows(spark, SMALL).collect() if r.city is not None]
    y, treated = np.array([r.spend_usd for r in rows]), np.array([float(r.treatment) for r in rows])
    plain = np.column_stack([np.ones(len(y)), treated])
    x = np.column_stack([plain, dummies([r.city for r in rows])])
    ate, se, naive = least_squares(x, y)[0][1], hc3_error(x, y, 1), hc3_error(plain, y, 1)
    got = experiments.ab_ate_city_adjusted(spark, SMALL).first()
    assert (got.ate, got.se, got.se_naive) == (pytest.approx(ate), pytest.approx(se), pytest.approx(naive))
    assert got.se_reduction == pytest.approx(1 - se / naive)
    report = experiments.ab_test_report(spark, SMALL, f"{tmp_path}/report").first()
    assert (report.n_treated, report.n_control) == (treated.sum(), (1 - treated).sum())
    assert (report.ate, report.se) == (pytest.approx(y[treated == 1].mean() - y[treated == 0].mean()), pytest.approx(naive))
    assert (report.ate_adjusted, report.se_adjusted) == (pytest.approx(ate), pytest.approx(se))
    assert spark.read.parquet(f"{tmp_path}/report/balance").count() == 2


def test_disparity_adjusted_and_audit(spark):
    share = {r.zone_id: r.pct_minority for r in spark.read.parquet(f"{SMALL}/zones.parquet").collect()}
    rows = [r for r in load_current_rides(spark, SMALL).collect() if r.pickup_zone in share and r.duration_min is not None]
    y, pct = np.array([r.fare_usd / r.distance_mi for r in rows]), np.array([share[r.pickup_zone] for r in rows])
    x = np.column_stack([np.ones(len(y)), pct, [r.distance_mi for r in rows], [r.duration_min for r in rows],
                         dummies([r.pickup_at.hour for r in rows])])
    coef, se = least_squares(x, y)[0][1], hc3_error(x, y, 1)
    got = audits.zone_disparity_adjusted(spark, SMALL).first()
    assert (got.coef, got.se, got.n_obs) == (pytest.approx(coef, rel=1e-6), pytest.approx(se, rel=1e-6), len(y))
    audit = audits.zone_disparity_audit(spark, SMALL).first()
    assert audit.raw_gap == pytest.approx(y[pct >= 0.5].mean() - y[pct < 0.5].mean())
    assert (audit.coef, audit.effect_per_10pts) == (pytest.approx(coef, rel=1e-6), pytest.approx(0.1 * coef, rel=1e-6))


def test_difference_in_differences(spark):
    zones = {r.zone_id for r in spark.read.parquet(f"{SMALL}/zones.parquet").collect()}
    capped = {r.zone_id for r in spark.read.parquet(f"{SMALL}/zone_programs.parquet").collect() if r.program == "fare_cap"}
    rows = [r for r in load_current_rides(spark, SMALL).collect() if r.pickup_zone in zones]
    did = [float(r.pickup_zone in capped and r.pickup_at >= dt.datetime(2025, 7, 1)) for r in rows]
    zone = np.array([r.pickup_zone for r in rows])
    x = np.column_stack([did, np.ones(len(rows)), dummies(zone.tolist()), dummies([r.pickup_at.month for r in rows])])
    beta, e, inverse = least_squares(x, np.array([r.fare_usd for r in rows]))
    u = np.array([(x[zone == z] * e[zone == z, None]).sum(0) for z in np.unique(zone)])
    (n, g), rank = (len(rows), len(u)), np.linalg.matrix_rank(x)
    se = np.sqrt(g / (g - 1) * (n - 1) / (n - rank) * (inverse @ u.T @ u @ inverse)[0, 0])
    got = audits.zone_did_clustered(spark, SMALL).first()
    assert (got.did_coef, got.se) == (pytest.approx(beta[0], rel=1e-6), pytest.approx(se, rel=1e-6))
    assert (got.n_obs, got.n_clusters) == (n, g)


def test_driver_and_city_dummies(spark):
    rows = with_standard_city(load_current_rides(spark, SMALL)).collect()
    x = np.column_stack([[r.distance_mi for r in rows], np.ones(len(rows)), dummies([r.driver_id for r in rows]),
                         dummies([r.city for r in rows])])
    beta, e, inverse = least_squares(x, np.array([r.fare_usd for r in rows]))
    se = np.sqrt(e @ e / (len(rows) - np.linalg.matrix_rank(x)) * inverse[0, 0])
    got = fare_models.fare_fixed_effects_dummies(spark, SMALL).first()
    assert (got.coef, got.se) == (pytest.approx(beta[0], rel=1e-7), pytest.approx(se, rel=1e-6))
    assert (got.n_obs, got.n_drivers) == (len(rows), len({r.driver_id for r in rows}))


def logit(x, y):
    """(coefficients, errors) by Newton's method"""
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        inverse = np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)
        beta = beta + inverse @ x.T @ (y - p)
    return beta, np.sqrt(np.diag(inverse))


def test_acceptance_and_long_trips(spark):
    rows = [r for r in load_requests(spark, SMALL).collect() if r.city is not None]
    x = np.column_stack([np.ones(len(rows)), [r.distance_mi for r in rows], dummies([r.city for r in rows])])
    rides = [r for r in with_standard_city(load_current_rides(spark, SMALL)).collect() if r.duration_min is not None]
    z = np.column_stack([np.ones(len(rides)), [r.duration_min for r in rides], [r.surge_mult for r in rides], dummies([r.city for r in rides])])
    for got, (beta, se) in (
        (binary_models.request_accept_logit(spark, SMALL).collect(), logit(x, np.array([r.accepted for r in rows]))),
        (binary_models.long_trip_logit(spark, SMALL).collect(), logit(z, np.array([r.distance_mi > 5 for r in rides]))),
    ):
        assert [r.coef for r in got] == pytest.approx(beta, rel=1e-6)
        assert [r.se for r in got] == pytest.approx(se, rel=1e-5)
        assert [r.odds_ratio for r in got] == pytest.approx(np.exp(beta), rel=1e-6)

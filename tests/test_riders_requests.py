import math

import numpy as np
import pytest

from conftest import data_dir
from oracle import assert_matches_sql
from hailstat.plans import audits, fare_models, riders_requests as rr
from hailstat.plans.common import load_current_rides
from hailstat.stats.distributions import chi2_sf, t_ppf


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funnel_and_retention_match_sql(spark, scale):
    assert_matches_sql(rr.ride_requests_funnel(spark, data_dir(scale)), rr.RIDE_REQUESTS_FUNNEL_SQL, data_dir(scale))
    assert_matches_sql(rr.rider_cohort_retention(spark, data_dir(scale)), rr.RIDER_COHORT_RETENTION_SQL,
                       data_dir(scale))


def _dummies(values):
    levels = sorted(set(values))
    return np.array([[v == w for w in levels] for v in values], float)


def _clustered(X, y, groups, j, small_sample=True):
    """Coefficient and clustered error of column j by dense least squares."""
    B = np.linalg.pinv(X.T @ X, hermitian=True, rcond=1e-10)
    beta = B @ X.T @ y
    scores = _dummies(groups).T @ (X * (y - X @ beta)[:, None])
    g, n = len(scores), len(y)
    c = g / (g - 1)
    if small_sample:
        c *= (n - 1) / (n - np.linalg.matrix_rank(X))
    V = c * B @ scores.T @ scores @ B
    return beta[j], np.sqrt(np.diag(V))[j], beta, V


def test_fixed_effects_match_dense(spark):
    got = fare_models.fare_fixed_effects_clustered(spark, data_dir("sf0.001")).first()
    rows = fare_models.fare_model_rows(spark, data_dir("sf0.001"), ("fare_usd", "distance_mi")).collect()
    y, d = (np.array([r[c] for r in rows]) for c in ("fare_usd", "distance_mi"))
    driver = [r["driver_id"] for r in rows]
    X = np.column_stack([d, _dummies(driver), _dummies([r["city"] for r in rows])])
    coef, se, *_ = _clustered(X, y, driver, 0)
    assert (got["coef"], got["se"]) == pytest.approx((coef, se), rel=1e-7)
    assert (got["n_obs"], got["n_clusters"]) == (len(y), len(set(driver)))


def test_panel_by_hour_matches_dense(spark):
    got = fare_models.panel_absorbed_period(spark, data_dir("sf0.001")).first()
    rows = load_current_rides(spark, data_dir("sf0.001")).collect()
    y, d = (np.array([r[c] for r in rows]) for c in ("fare_usd", "distance_mi"))
    driver = [r["driver_id"] for r in rows]
    hour = [r["pickup_at"].replace(minute=0, second=0, microsecond=0) for r in rows]
    X = np.column_stack([d, _dummies(driver), _dummies(hour)])
    coef, se, *_ = _clustered(X, y, driver, 0, small_sample=False)
    assert (got["coef"], got["se"]) == pytest.approx((coef, se), rel=1e-6)
    assert got["n_periods"] == len(set(hour))
    assert got["n_single_periods"] == sum(hour.count(h) == 1 for h in set(hour))


def test_event_study_matches_dense_over_rides(spark):
    got = audits.fare_cap_event_study(spark, data_dir("sf0.001")).collect()
    cells = {r["zone"]: r["treated"] for r in audits.zone_month_fares(spark, data_dir("sf0.001")).collect()}
    rows = [r for r in load_current_rides(spark, data_dir("sf0.001")).collect() if r["pickup_zone"] in cells]
    month = [r["pickup_at"].date().replace(day=1) for r in rows]
    zone = [r["pickup_zone"] for r in rows]
    effects = [r["month"] for r in got if r["se"] is not None]
    treated = np.array([[m == e and cells[z] for e in effects] for m, z in zip(month, zone)], float)
    X = np.column_stack([treated, _dummies(month), _dummies(zone)])
    _, _, beta, V = _clustered(X, np.array([r["fare_usd"] for r in rows]), zone, 0)
    base = next(r for r in got if r["se"] is None)
    assert str(base["month"]) == "2025-06-01" and base["coef"] == 0
    for i, r in enumerate(r for r in got if r["se"] is not None):
        assert (r["coef"], r["se"]) == pytest.approx((beta[i], math.sqrt(V[i, i])), rel=1e-6, abs=1e-8)
    early = [i for i, m in enumerate(effects) if m < base["month"]]
    chi2 = beta[early] @ np.linalg.solve(V[np.ix_(early, early)], beta[early])
    assert base["pretrend_chi2"] == pytest.approx(chi2, rel=1e-5)


def test_chi_square_tail():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-12)
    assert chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-12)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-12)
    assert chi2_sf(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-12)


def test_minority_logit_solves_the_score_equations(spark):
    got = rr.rider_minority_logit(spark, data_dir("sf0.01")).collect()
    rows = rr.rider_minority_rows(spark, data_dir("sf0.01")).collect()
    X = np.column_stack([np.ones(len(rows)), [r["tenure_days"] for r in rows], [r["log_rides"] for r in rows],
                         _dummies([r["city"] for r in rows])[:, 1:]])
    p = 1 / (1 + np.exp(-X @ np.array([r["coef"] for r in got])))
    y = np.array([r["is_minority"] for r in rows])
    assert np.abs(X.T @ (y - p) / np.abs(X).sum(axis=0)).max() < 1e-9
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))
    assert [r["se"] for r in got] == pytest.approx(se, rel=1e-6)
    assert got[0]["n_obs"] == len(rows)


def test_quotes_match_dense(spark):
    got = {r["request_id"]: r for r in rr.request_fare_quotes(spark, data_dir("sf0.01")).collect()}
    rides = fare_models.fare_model_rows(spark, data_dir("sf0.01"), ("fare_usd",)).collect()
    cities = sorted({r["city"] for r in rides})

    def row(r):
        d, s = r["distance_mi"], r["surge_mult"]
        return [1.0, d, s, d * s, *[float(r["city"] == c) for c in cities[1:]]]

    X, y = np.array([row(r) for r in rides]), np.array([r["fare_usd"] for r in rides])
    B = np.linalg.inv(X.T @ X)
    beta = B @ X.T @ y
    s2 = ((y - X @ beta) ** 2).sum() / (len(y) - X.shape[1])
    q = t_ppf(0.975, len(y) - X.shape[1])
    requests = spark.read.parquet(f"{data_dir('sf0.01')}/ride_requests.parquet").where(
        "city IN ('Austin', 'Boston', 'Seattle')").collect()
    assert requests
    for r in requests:
        x = np.array(row(r))
        mean, spread = x @ beta, s2 * (x @ B @ x)
        quote = got[r["request_id"]]
        assert (quote["mean"], quote["mean_se"]) == pytest.approx((mean, math.sqrt(spread)), rel=1e-6)
        assert quote["obs_ci_upper"] == pytest.approx(mean + q * math.sqrt(spread + s2), rel=1e-6)


def test_holdout_auc_counts_pairs(spark):
    from hailstat.plans.binary_models import accept_probability_scoring

    got = rr.accept_model_holdout(spark, data_dir("sf0.01")).orderBy("tenth").collect()
    taken = dict(spark.read.parquet(f"{data_dir('sf0.01')}/ride_requests.parquet").select(
        "request_id", "accepted").distinct().collect())
    scores = [(p, i, taken[i]) for i, p in accept_probability_scoring(spark, data_dir("sf0.01")).collect()
              if p is not None]
    p, y = np.array([s[0] for s in sorted(scores)]), np.array([s[2] for s in sorted(scores)])
    yes, no = p[y == 1][:, None], p[y == 0][None, :]
    assert got[0]["auc"] == pytest.approx(((yes > no) + 0.5 * (yes == no)).mean(), rel=1e-9)
    assert got[0]["log_loss"] == pytest.approx(-np.where(y == 1, np.log(p), np.log(1 - p)).mean(), rel=1e-9)
    tenth = np.arange(len(p)) * 10 // len(p)
    assert [r["mean_p"] for r in got] == pytest.approx([p[tenth == t].mean() for t in range(10)], rel=1e-9)
    assert sum(r["n_requests"] for r in got) == len(p)

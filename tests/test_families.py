"""Generalized linear models against dense NumPy, on made-up rows and on the small tables."""

import datetime as dt

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from hailstat.plans import demand_models as dm
from hailstat.plans.common import load_current_rides, load_requests, with_standard_city
from hailstat.stats import families as fam
from hailstat.stats.design import Factor, Term


def dense_fit(x, y, family, link, cluster=None):
    """(coefficients, errors, scale) by Newton-like steps on the whole matrix."""
    eta, beta = link.to_eta((y + y.mean()) / 2), None
    for _ in range(60):
        mu, slope = link.to_mean(eta), link.slope(eta)
        w = slope**2 / family.variance(mu)
        information = (x * w[:, None]).T @ x
        new = np.linalg.solve(information, x.T @ (w * (eta + (y - mu) / slope)))
        if beta is not None and np.abs(new - beta).max() < 1e-12:
            break
        beta, eta = new, x @ new
    inverse, (n, k) = np.linalg.inv(information), x.shape
    mu = link.to_mean(eta)
    scale = ((y - mu) ** 2 / family.variance(mu)).sum() / (n - k) if family.scaled else 1.0
    if cluster is None:
        return beta, np.sqrt(np.diag(scale * inverse)), scale
    score = x * ((y - mu) * link.slope(eta) / family.variance(mu))[:, None]
    u = np.array([score[cluster == g].sum(0) for g in np.unique(cluster)])
    c = len(u) / (len(u) - 1) * (n - 1) / (n - k)
    return beta, np.sqrt(np.diag(c * inverse @ (u.T @ u) @ inverse)), scale


def dummies(values):
    levels = sorted(set(values))
    return np.array([[float(v == level) for level in levels[1:]] for v in values]).reshape(len(values), -1)


@pytest.mark.parametrize(("family", "link"), [(fam.POISSON, fam.LOG), (fam.GAMMA, fam.LOG), (fam.GAMMA, fam.INVERSE),
                                              (fam.GAUSSIAN, fam.IDENTITY), (fam.BINOMIAL, fam.LOGIT)])
def test_every_family_equals_dense_numpy(spark, family, link):
    rng = np.random.default_rng(5)
    n = 900
    x, a, b = rng.uniform(1, 2, n), rng.choice(["u", "v", "w"], n), rng.integers(0, 20, n)
    mean = link.to_mean({"inverse": 1, "logit": 0}.get(link.name, 0.3) + 0.4 * x + 0.2 * (a == "v") + 0.01 * b)
    y = {"poisson": lambda: rng.poisson(mean), "gamma": lambda: rng.gamma(4, mean / 4), "gaussian": lambda: rng.normal(mean),
         "binomial": lambda: rng.random(n) < mean}[family.name]().astype(float)
    rows = [(float(v), str(c), int(d), float(t)) for v, c, d, t in zip(x, a, b, y, strict=True)]
    df = spark.createDataFrame([*rows, (None, "u", 1, 1.0), (1.0, None, 1, 1.0)], "x double, a string, b int, y double").repartition(3)
    matrix = np.column_stack([np.ones(n), x, dummies(a), dummies(b)])
    for cluster in (None, "b"):
        fit = fam.fit_generalized(df, "y", ["x", Factor("a"), Factor("b")], family, link, cluster=cluster)
        beta, se, scale = dense_fit(matrix, y, family, link, b if cluster else None)
        assert fit.n_obs == n and fit.coding.names[:4] == ["Intercept", "x", "C(a)[T.v]", "C(a)[T.w]"]
        assert fit.beta == pytest.approx(beta, rel=1e-7, abs=1e-9)
        assert np.sqrt(np.diag(fit.cov)) == pytest.approx(se, rel=1e-6)
        assert fit.scale == pytest.approx(scale, rel=1e-8)


def test_a_stored_model_scores_as_before(spark, tmp_path):
    df = spark.createDataFrame([(i % 3, i % 2 == 0, float(i % 7), float(i % 5)) for i in range(90)], "a int, b boolean, x double, y double")
    fit = fam.fit_generalized(df, "y", ["x", Factor("a"), Factor("b")], fam.POISSON, fam.LOG)
    fit.save(spark, f"{tmp_path}/model")
    odd = df.limit(5).union(spark.createDataFrame([(None, True, 1.0, 0.0), (9, True, 1.0, 0.0), (1, False, None, 0.0)], df.schema))
    before, after = (sorted(map(repr, f.predict(odd).collect())) for f in (fit, fam.load_fit(spark, f"{tmp_path}/model")))
    assert before == after
    assert sum("expected=None" in r for r in after) == 3


def test_estimates_that_do_not_exist(spark):
    rows = spark.createDataFrame([(float(i % 4 == 0), float(i % 4 == 0), float(i % 4 > 0) * (i % 3)) for i in range(80)],
                                 "x double, same double, y double")
    with pytest.raises(fam.NoEstimateError):  # no count is above 0 where x is 1
        fam.fit_generalized(rows, "y", ["x"], fam.POISSON, fam.LOG).rows(["x"])
    fit = fam.fit_generalized(rows.withColumn("y", F.col("y") + 1), "y", ["x", "same"], fam.POISSON, fam.LOG)
    with pytest.raises(fam.NoEstimateError, match="same"):
        fit.rows(["same"])


def test_fare_elasticities(spark):
    d = data_dir("sf0.01")
    rows = with_standard_city(load_current_rides(spark, d)).where("fare_usd > 0 AND distance_mi > 0 AND surge_mult > 0").select(
        "fare_usd", "distance_mi", "surge_mult", "city").collect()
    y, miles, surge = (np.array([r[i] for r in rows]) for i in range(3))
    x = np.column_stack([np.ones(len(y)), np.log(miles), np.log(surge), dummies([r.city for r in rows])])
    beta, se, scale = dense_fit(x, y, fam.GAMMA, fam.LOG)
    got = dm.fare_elasticities(spark, d).collect()
    assert [r.term for r in got] == ["Intercept", "log_distance", "log_surge",
                                     *[f"C(city)[T.{c}]" for c in ("Boston", "Chicago", "San Francisco", "Seattle")]]
    assert [r.coef for r in got] == pytest.approx(beta, rel=1e-7)
    assert [r.se for r in got] == pytest.approx(se, rel=1e-6)
    assert got[0].scale == pytest.approx(scale) and got[0].n_obs == len(y)


def test_program_effects(spark):
    d = data_dir("sf0.01")
    panel, names = dm.zone_month_counts(load_current_rides(spark, d), *[spark.read.parquet(f"{d}/{t}.parquet") for t in ("zones", "zone_programs")])
    assert names == ["driver_bonus", "fare_cap"]
    rows = panel.collect()
    zones, months = {r.zone_id for r in rows}, {r.month for r in rows}
    assert len(rows) == len(zones) * len(months)
    programs = {(r.zone_id, r.program): r.starts_on for r in spark.read.parquet(f"{d}/zone_programs.parquet").collect()}
    for r in rows:
        assert (r.active_0, r.active_1) == tuple(int(programs.get((r.zone_id, p), dt.date.max) <= r.month) for p in names)
    x = np.column_stack([np.ones(len(rows)), [r.active_0 for r in rows], [r.active_1 for r in rows],
                         dummies([r.zone_id for r in rows]), dummies([r.month for r in rows])])
    beta, se, _ = dense_fit(x, np.array([float(r.n) for r in rows]), fam.POISSON, fam.LOG, np.array([r.zone_id for r in rows]))
    got = dm.zone_program_ride_effects(spark, d).collect()
    assert [r.program for r in got] == names
    assert [r.coef for r in got] == pytest.approx(beta[1:3], rel=1e-6)
    assert [r.se for r in got] == pytest.approx(se[1:3], rel=1e-5)
    assert [r.pct_effect for r in got] == pytest.approx(100 * np.expm1(beta[1:3]), rel=1e-6)


def test_accept_disparity(spark):
    d = data_dir("sf0.001")
    share = {r.zone_id: r.pct_minority for r in spark.read.parquet(f"{d}/zones.parquet").collect()}
    rows = [r for r in load_requests(spark, d).collect() if r.pickup_zone in share]
    y, pct = np.array([float(r.accepted) for r in rows]), np.array([share[r.pickup_zone] for r in rows])
    x = np.column_stack([np.ones(len(y)), pct, [r.distance_mi for r in rows], [r.surge_mult for r in rows],
                         dummies([r.city for r in rows]), dummies([r.requested_at.hour for r in rows])])
    zone = np.array([r.pickup_zone for r in rows])
    beta, se, _ = dense_fit(x, y, fam.BINOMIAL, fam.LOGIT, zone)
    p = 1 / (1 + np.exp(-x @ beta))
    got = dm.zone_accept_disparity(spark, d).first()
    assert got.raw_gap == pytest.approx(y[pct >= 0.5].mean() - y[pct < 0.5].mean())
    assert (got.coef, got.se) == (pytest.approx(beta[1], rel=1e-6), pytest.approx(se[1], rel=1e-5))
    assert got.effect_per_10pts == pytest.approx(0.1 * beta[1] * (p * (1 - p)).mean(), rel=1e-6)
    assert (got.n_obs, got.n_zones) == (len(y), len(set(zone.tolist())))


def test_demand_forecast(spark, tmp_path):
    rng = np.random.default_rng(3)
    start = dt.datetime(2025, 3, 3)  # made-up demand of two zones over two weeks; the third zone has none
    rides = [(z, start + dt.timedelta(hours=h, minutes=int(m))) for z in (1, 2) for h in range(14 * 24)
             for m in rng.integers(0, 60, rng.poisson(z * (0.5 + (h % 24) / 12)))]
    rides += [(1, start), (1, start + dt.timedelta(days=13, hours=23))]
    rides = [r for r in rides if r[1].hour != 4 or r[1].weekday() != 2] + [(8, start)]  # never on Wednesdays at 4; zone 8 is unknown
    df = spark.createDataFrame(rides, "pickup_zone long, pickup_at timestamp_ntz")
    zones = spark.createDataFrame([(1,), (2,), (3,)], "zone_id long")
    dm.fit_demand(df, zones).save(spark, f"{tmp_path}/model")
    got = {(r.zone_id, r.hour): r for r in dm.forecast_demand(fam.load_fit(spark, f"{tmp_path}/model"), zones).collect()}
    assert len(got) == 3 * 168
    grid = [(z, start + dt.timedelta(hours=h)) for z in (1, 2) for h in range(14 * 24)]
    grid = [g for g in grid if not (g[1].hour == 4 and g[1].weekday() == 2)]
    counts = {}
    for z, at in rides:
        counts[z, at.replace(minute=0)] = counts.get((z, at.replace(minute=0)), 0) + 1
    y = np.array([float(counts.get(g, 0)) for g in grid])
    week_hours = sorted({(g[1].weekday(), g[1].hour) for g in grid})

    def design(rows):
        return np.array([[1.0, (at - start).days, z == 2, *[(at.weekday(), at.hour) == w for w in week_hours[1:]]] for z, at in rows], float)

    x = design(grid)
    beta = dense_fit(x, y, fam.POISSON, fam.LOG)[0]
    cov = np.linalg.inv((x * np.exp(x @ beta)[:, None]).T @ x)
    for (z, at), r in got.items():
        if z == 3 or (at.hour == 4 and at.weekday() == 2):
            assert (r.expected, r.ci_low, r.ci_high) == (0, 0, 0)
            continue
        v = design([(z, at)])[0]
        width = 1.959964 * np.sqrt(v @ cov @ v)
        assert (r.expected, r.ci_low) == (pytest.approx(np.exp(v @ beta), rel=1e-6), pytest.approx(np.exp(v @ beta - width), rel=1e-5))

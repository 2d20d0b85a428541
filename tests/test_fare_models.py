import math

import numpy as np
import pytest

from conftest import data_dir
from oracle import assert_matches_sql
from hailstat.plans import fare_models as fm
from hailstat.stats import distributions as dist

CITIES = ["Austin", "Boston", "Chicago", "San Francisco", "Seattle"]


@pytest.fixture(scope="module")
def dense(spark):
    rows = fm.fare_model_rows(spark, data_dir("sf0.01")).select(
        "ride_id", "driver_id", "pickup_at", "city", "fare_usd", "distance_mi", "duration_min").collect()
    y = np.array([r["fare_usd"] for r in rows])
    X = np.column_stack([np.ones(len(rows)), [r["distance_mi"] for r in rows], [r["duration_min"] for r in rows]]
                        + [[1.0 if r["city"] == c else 0.0 for r in rows] for c in CITIES[1:]])
    return rows, X, y


def _ols(X, y):
    B = np.linalg.inv(X.T @ X)
    b = B @ X.T @ y
    e = y - X @ b
    return B, b, e


def test_hc3_matches_dense(spark, dense):
    rows, X, y = dense
    B, b, e = _ols(X, y)
    h = np.einsum("ij,jk,ik->i", X, B, X)
    V = B @ (X.T * (e ** 2 / (1 - h) ** 2)) @ X @ B
    got = {r["term"]: r for r in fm.fare_ols_hc3(spark, data_dir("sf0.01")).collect()}
    names = ["Intercept", "distance_mi", "duration_min"] + [f"C(city)[T.{c}]" for c in CITIES[1:]]
    assert list(got) == names
    for i, n in enumerate(names):
        assert got[n]["coef"] == pytest.approx(b[i], rel=1e-8, abs=1e-10)
        assert got[n]["se"] == pytest.approx(math.sqrt(V[i, i]), rel=1e-8)
        assert got[n]["p"] == pytest.approx(math.erfc(abs(b[i] / math.sqrt(V[i, i])) / math.sqrt(2)), rel=1e-6, abs=1e-300)
        assert got[n]["n_obs"] == len(y)
    tss = ((y - y.mean()) ** 2).sum()
    assert got["Intercept"]["r_squared"] == pytest.approx(1 - (e ** 2).sum() / tss, rel=1e-10)


def test_classical_and_fit_statistics(spark, dense):
    rows, X, y = dense
    B, b, e = _ols(X, y)
    n, k = X.shape
    s2 = (e ** 2).sum() / (n - k)
    se = np.sqrt(np.diag(s2 * B))
    got = {r["term"]: r for r in fm.fare_ols_classical(spark, data_dir("sf0.01")).collect()}
    q = dist.t_ppf(0.975, n - k)
    for i, name in enumerate(got):
        assert got[name]["se"] == pytest.approx(se[i], rel=1e-8)
        assert got[name]["ci_low"] == pytest.approx(b[i] - q * se[i], rel=1e-8, abs=1e-9)
    st = fm.fare_fit_statistics(spark, data_dir("sf0.01")).first()
    r2 = 1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert st["r_squared"] == pytest.approx(r2, rel=1e-10)
    assert st["adj_r_squared"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - k), rel=1e-10)
    bb = b[1:]
    V = (s2 * B)[1:, 1:]
    assert st["f_stat"] == pytest.approx(bb @ np.linalg.inv(V) @ bb / (k - 1), rel=1e-7)
    assert st["df_model"] == k - 1 and st["df_resid"] == n - k


def test_cluster_by_driver(spark, dense):
    rows, X, y = dense
    B, b, e = _ols(X, y)
    n, k = X.shape
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(r["driver_id"], np.zeros(k))
        groups[r["driver_id"]] += X[i] * e[i]
    U = np.array(list(groups.values()))
    G = len(groups)
    V = G / (G - 1) * (n - 1) / (n - k) * B @ (U.T @ U) @ B
    got = fm.fare_ols_cluster_driver(spark, data_dir("sf0.01")).collect()
    for i, r in enumerate(got):
        assert r["se"] == pytest.approx(math.sqrt(V[i, i]), rel=1e-7)
        assert r["n_clusters"] == G


def test_residuals_and_diagnostics(spark, dense):
    rows, X, y = dense
    B, b, e = _ols(X, y)
    res = {r["ride_id"]: r["residual"] for r in fm.fare_fitted_residuals(spark, data_dir("sf0.01")).collect()}
    assert len(res) == len(rows)
    for i, r in enumerate(rows[:200]):
        assert res[r["ride_id"]] == pytest.approx(e[i], abs=1e-8)
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["pickup_at"], rows[i]["ride_id"]))
    eo = e[order]
    dw = ((eo[1:] - eo[:-1]) ** 2).sum() / (e ** 2).sum()
    m2 = ((e - e.mean()) ** 2).mean()
    skew = ((e - e.mean()) ** 3).mean() / m2 ** 1.5
    kurt = ((e - e.mean()) ** 4).mean() / m2 ** 2 - 3
    d = fm.fare_residual_diagnostics(spark, data_dir("sf0.01")).first()
    assert d["durbin_watson"] == pytest.approx(dw, rel=1e-8)
    assert d["skewness"] == pytest.approx(skew, rel=1e-6)
    assert d["kurtosis"] == pytest.approx(kurt, rel=1e-6)
    assert d["jarque_bera"] == pytest.approx(len(e) / 6 * (skew ** 2 + kurt ** 2 / 4), rel=1e-6)


def test_interaction_and_predict(spark):
    d = data_dir("sf0.01")
    rows = fm.fare_model_rows(spark, d, ("fare_usd", "distance_mi")).select("city", "fare_usd", "distance_mi").collect()
    y = np.array([r["fare_usd"] for r in rows])
    x = np.array([r["distance_mi"] for r in rows])
    D = [np.array([1.0 if r["city"] == c else 0.0 for r in rows]) for c in CITIES[1:]]
    X = np.column_stack([np.ones(len(y)), x] + D + [x * dd for dd in D])
    B, b, e = _ols(X, y)
    got = fm.fare_ols_interaction(spark, d).collect()
    assert [r["term"] for r in got][:4] == ["Intercept", "distance_mi", "C(city)[T.Boston]", "C(city)[T.Chicago]"]
    assert got[-1]["term"] == "distance_mi:C(city)[T.Seattle]"
    for i, r in enumerate(got):
        assert r["coef"] == pytest.approx(b[i], rel=1e-7, abs=1e-9)
    allr = fm.complete_cases(fm.load_current_rides(spark, d), ["fare_usd", "distance_mi"]).select(
        "fare_usd", "distance_mi").collect()
    y = np.array([r["fare_usd"] for r in allr])
    X2 = np.column_stack([np.ones(len(y)), [r["distance_mi"] for r in allr]])
    B2, b2, e2 = _ols(X2, y)
    s2 = (e2 ** 2).sum() / (len(y) - 2)
    pred = {r["distance_mi"]: r for r in fm.fare_predict_intervals(spark, d).collect()}
    q = dist.t_ppf(0.975, len(y) - 2)
    for x0 in (3.0, 5.0, 10.0):
        v = np.array([1.0, x0])
        se = math.sqrt(v @ (s2 * B2) @ v)
        assert pred[x0]["mean"] == pytest.approx(v @ b2, rel=1e-10)
        assert pred[x0]["obs_ci_upper"] == pytest.approx(v @ b2 + q * math.sqrt(se ** 2 + s2), rel=1e-9)


@pytest.mark.parametrize("fn,sql", [(fm.fare_ols_matrix, fm.FARE_OLS_MATRIX_SQL),
                                    (fm.per_city_fare_ols, fm.PER_CITY_FARE_OLS_SQL)])
def test_closed_form_sql(spark, fn, sql):
    assert_matches_sql(fn(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"), rel=1e-6)


def test_distributions_known_values():
    assert dist.t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347, rel=1e-7)
    assert dist.t_ppf(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert dist.t_ppf(0.975, 1e7) == pytest.approx(1.959964, rel=1e-5)
    assert dist.f_sf(3.0, 2, 20) == pytest.approx(0.0725, abs=5e-4)
    assert dist.norm_two_sided_p(1.959963984540054) == pytest.approx(0.05, rel=1e-12)


def test_normal_cdf_column(spark):
    from pyspark.sql import functions as F

    from hailstat.functions.normal import normal_cdf

    xs = [-30.0, -8.0, -3.3, -1.0, -0.1, 0.0, 0.5, 2.0, 6.9, 7.2, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["p"] for r in df.select(normal_cdf(F.col("x")).alias("p")).collect()]
    for x, p in zip(xs, got):
        want = 0.5 * math.erfc(-x / math.sqrt(2))
        assert p == pytest.approx(want, rel=1e-12, abs=1e-300)


def test_nearly_collinear_columns_keep_their_digits(spark):
    from hailstat.stats.ols import ols

    rng = np.random.default_rng(5)
    a, noise = rng.normal(size=3000), rng.normal(size=3000)
    b = a + 1e-7 * noise  # the cross products of a and b agree in all but their last digits
    y = 2 * a - b + rng.normal(size=3000)
    X = np.column_stack([np.ones(3000), a, b])
    want = np.linalg.lstsq(X, y, rcond=None)[0]
    rows = [tuple(map(float, r)) for r in zip(y, a, b, strict=True)]
    fit = ols(spark.createDataFrame(rows, "y double, a double, b double").repartition(7), "y", ["a", "b"])
    assert fit.rank == 3
    assert fit.beta == pytest.approx(want, rel=1e-5)
    e = y - X @ want
    assert fit.rss == pytest.approx(e @ e, rel=1e-10)
    assert fit.tss == pytest.approx(((y - y.mean()) ** 2).sum(), rel=1e-10)


@pytest.mark.parametrize("cov", ["classical", "HC1", "HC3", "cluster"])
def test_absorbed_factor_equals_dummy_columns(spark, cov):
    from hailstat.stats.design import factor
    from hailstat.stats.ols import ols

    rng = np.random.default_rng(9)
    level = np.concatenate([rng.integers(0, 40, 500), np.arange(40), np.arange(40)])
    x = rng.normal(size=len(level)) + level / 10
    y = 3 * x + np.sin(level) + rng.normal(size=len(level))
    rows = [(float(p), float(q), int(g), int(i % 23)) for i, (p, q, g) in enumerate(zip(y, x, level, strict=True))]
    df = spark.createDataFrame(rows, "y double, x double, g int, team int")
    cluster = "team" if cov == "cluster" else None
    dummies = ols(df, "y", ["x", factor("g")], cov=cov, cluster=cluster)
    absorbed = ols(df, "y", ["x"], cov=cov, cluster=cluster, absorb="g")
    assert (absorbed.rank, absorbed.n_obs) == (dummies.rank, dummies.n_obs)
    assert absorbed.coef("x") == pytest.approx(dummies.coef("x"), rel=1e-9)
    assert absorbed.stderr("x") == pytest.approx(dummies.stderr("x"), rel=1e-9)
    with pytest.raises(ValueError, match="absorbed"):
        absorbed.predictions(df)

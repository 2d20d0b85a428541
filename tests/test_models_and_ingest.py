import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hailstat.plans import binary_models as bm
from hailstat.plans import experiments as ex
from hailstat.plans.common import load_requests
from hailstat.stats.design import UnseenLevelError, factor
from hailstat.stats.glm import SeparationError, binary_model


def _newton_logit(X, y, probit=False):
    b = np.zeros(X.shape[1])
    for _ in range(50):
        eta = X @ b
        if probit:
            cdf = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in eta])
            pdf = np.exp(-eta ** 2 / 2) / math.sqrt(2 * math.pi)
            q = 2 * y - 1
            cq = np.where(q > 0, cdf, 1 - cdf)
            lam = q * pdf / cq
            g = X.T @ lam
            H = (X * (lam * (lam + eta))[:, None]).T @ X
        else:
            p = 1 / (1 + np.exp(-eta))
            g = X.T @ (y - p)
            H = (X * (p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(H, g)
        b = b + step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, np.linalg.inv(H)


def test_probit_and_glm_match_dense_newton(spark):
    d = data_dir("sf0.01")
    rows = load_requests(spark, d).where(F.col("accepted").isin(0, 1) & F.col("distance_mi").isNotNull()) \
        .select("accepted", "distance_mi").collect()
    y = np.array([float(r[0]) for r in rows])
    X = np.column_stack([np.ones(len(y)), [r[1] for r in rows]])
    b, V = _newton_logit(X, y)
    glm = {r["term"]: r for r in bm.request_accept_glm(spark, d).collect()}
    assert glm["distance_mi"]["coef"] == pytest.approx(b[1], rel=1e-8)
    assert glm["distance_mi"]["se"] == pytest.approx(math.sqrt(V[1, 1]), rel=1e-7)
    p = 1 / (1 + np.exp(-(X @ b)))
    ll = float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())
    assert glm["Intercept"]["deviance"] == pytest.approx(-2 * ll, rel=1e-9)
    bp, Vp = _newton_logit(X, y, probit=True)
    pr = {r["term"]: r for r in bm.request_accept_probit(spark, d).collect()}
    assert pr["distance_mi"]["coef"] == pytest.approx(bp[1], rel=1e-7)
    assert pr["distance_mi"]["se"] == pytest.approx(math.sqrt(Vp[1, 1]), rel=1e-6)


def test_separation_is_reported(spark):
    # made-up rows where x > 0 predicts the outcome perfectly
    df = spark.createDataFrame([(float(x), 1 if x > 0 else 0) for x in range(-20, 21) if x != 0], "x double, y int")
    with pytest.raises(SeparationError):
        binary_model(df, "y", ["x"], "logit")


def test_unseen_level_fails_scoring(spark):
    df = spark.createDataFrame([(float(i % 7), i % 2, "a" if i % 3 else "b") for i in range(60)],
                               "x double, y int, g string")
    fit = binary_model(df, "y", ["x", factor("g")], "logit")
    new = spark.createDataFrame([(1.0, "c")], "x double, g string")
    with pytest.raises(UnseenLevelError):
        fit.probability(new).collect()


def test_ab_effects_closed_form(spark):
    d = data_dir("sf0.01")
    rows = ex.experiment_rows(spark, d).select("treatment", "spend_usd").collect()
    a = np.array([r[1] for r in rows if r[0] == 1])
    b = np.array([r[1] for r in rows if r[0] == 0])
    ate = ex.ab_ate_hc3(spark, d).first()
    assert ate["ate"] == pytest.approx(a.mean() - b.mean(), rel=1e-10)
    X = np.column_stack([np.ones(len(rows)), [r[0] for r in rows]])
    y = np.array([r[1] for r in rows])
    B = np.linalg.inv(X.T @ X)
    e = y - X @ (B @ X.T @ y)
    h = np.einsum("ij,jk,ik->i", X, B, X)
    V = B @ (X.T * (e ** 2 / (1 - h) ** 2)) @ X @ B
    assert ate["se"] == pytest.approx(math.sqrt(V[1, 1]), rel=1e-9)
    w = ex.ab_welch_ttest(spark, d).first()
    se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert w["t_stat"] == pytest.approx((a.mean() - b.mean()) / se, rel=1e-10)

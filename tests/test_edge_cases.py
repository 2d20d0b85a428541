"""Statistics and ingest at their edges: large samples, far tails, missing and unseen values, late rows."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from hailstat.functions.normal import normal_hazard, normal_log_cdf
from hailstat.plans.ingest import run_rides_validation
from hailstat.stats.absorb import absorb_two_way
from hailstat.stats.design import UnseenLevelError, factor
from hailstat.stats.distributions import f_sf, t_ppf
from hailstat.stats.experiments import arm_moments, ate_hc3, welch
from hailstat.stats.glm import binary_model
from hailstat.stats.ols import ols
from hailstat.streaming.jobs import watermark_window_counts


def test_absorbed_residuals_match_dense_dummies(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 40, 500), rng.integers(0, 25, 500)
    a[:20], b[:20] = 100 + a[:20] % 3, 100 + b[:20] % 4  # a part that shares no level with the rest
    y = rng.normal(size=500) + a * 0.1 - b * 0.3
    df = spark.createDataFrame([(i, int(a[i]), int(b[i]), float(y[i])) for i in range(500)], "i int, a int, b int, y double")
    done = absorb_two_way(df, ["y"], "a", "b")
    dummies = np.concatenate([(a[:, None] == np.unique(a)), (b[:, None] == np.unique(b))], 1).astype(float)
    want = y - dummies @ np.linalg.lstsq(dummies, y, rcond=None)[0]
    got = np.array([r.y_r for r in done.rows.orderBy("i").select("y_r").collect()])
    assert np.allclose(got, want, atol=1e-9)
    assert done.n_a + done.n_b - done.components == np.linalg.matrix_rank(dummies)
    with pytest.raises(ArithmeticError):
        absorb_two_way(df, ["y"], "a", "b", max_steps=2)


def test_tails_of_very_large_samples():
    assert math.isclose(t_ppf(0.975, 1e12), 1.959963984540054, rel_tol=1e-9)
    assert math.isclose(t_ppf(0.975, 5), 2.570581835636314, rel_tol=1e-9)
    assert math.isclose(f_sf(3.0, 4, 1e12), 7 * math.exp(-6), rel_tol=1e-4)


def test_arms_without_variance(spark):
    rows = [(1, 3.0), (1, 3.0), (1, 3.0), (0, 1.0), (0, 2.0), (0, 3.0)]
    moments = arm_moments(spark.createDataFrame(rows, "arm int, spend double"), "spend", "arm")
    assert math.isclose(ate_hc3(moments)["se"], math.sqrt(1 / 2))
    assert math.isclose(welch(moments)["t_stat"], 1 / math.sqrt(1 / 3))
    assert math.isclose(welch(moments)["df"], 2)
    flat = arm_moments(spark.createDataFrame(rows[:3] + [(0, 1.0)] * 3, "arm int, spend double"), "spend", "arm")
    assert (ate_hc3(flat)["se"], ate_hc3(flat)["p_value"], welch(flat)["p_value"]) == (0, 0, 0)


def test_probit_terms_stay_finite_far_from_zero(spark):
    x = F.col("x")
    r = {v.x: v for v in spark.createDataFrame([(-40.0,), (-1.0,), (8.0,)], "x double").select(
        "x", normal_hazard(x).alias("h"), normal_log_cdf(x).alias("l")).collect()}
    assert math.isclose(r[-40.0].h, 40.02496, rel_tol=1e-6)
    assert math.isclose(r[-40.0].l, -804.608442, rel_tol=1e-8)
    assert math.isclose(r[-1.0].l, math.log(0.5 * math.erfc(1 / math.sqrt(2))), rel_tol=1e-12)
    assert abs(r[8.0].l) < 1e-14


def test_predictions_of_missing_and_unseen_levels(spark):
    rows = [(("u", "v")[i % 2], float(i % 7), float(i % 2) * 3 + i % 7, int(i % 3 == 0)) for i in range(60)]
    schema = "g string, x double, y double, hit int"
    df = spark.createDataFrame(rows, schema)
    line, model = ols(df, "y", ["x", factor("g")]), binary_model(df, "hit", [factor("g")])
    missing = spark.createDataFrame([(None, 1.0, 0.0, 0), ("v", 1.0, 0.0, 0)], schema)
    assert [r.fitted is None for r in line.predictions(missing).collect()] == [True, False]
    assert [r.p is None for r in model.probability(missing).collect()] == [True, False]
    unseen = spark.createDataFrame([("w", 1.0, 0.0, 0)], schema)
    for score in (line.predictions, model.probability):
        with pytest.raises(UnseenLevelError):
            score(unseen)


def test_validation_writes_three_tables(spark, tmp_path):
    out = str(tmp_path / "checked")
    counts = {r.bad_reason: r.n_rows for r in run_rides_validation(spark, data_dir("sf0.001"), out).collect()}
    rides = spark.read.parquet(os.path.join(data_dir("sf0.001"), "rides.parquet")).count()
    bad = spark.read.parquet(f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/validated").count() + bad.count() == rides
    assert counts == {r.bad_reason: r["count"] for r in bad.groupBy("bad_reason").count().collect()}


def test_watermark_counts_rides_once_and_drops_late_ones(spark, tmp_path):
    feed = str(tmp_path / "feed")
    at = lambda hour: dt.datetime(2025, 3, 1, hour, 5)
    batches = [[(1, "Austin", at(1)), (1, "Austin", at(1)), (2, "Austin", at(1))], [(3, "Austin", at(9))],
               [(8, "Austin", at(9))], [(4, "Austin", at(1)), (5, "Austin", at(9))], [(6, "Austin", at(20))], [(7, "Austin", at(21))]]
    schema = "ride_id long, city string, pickup_at timestamp_ntz"
    # ride 4 arrives long after its hour was closed; a closed hour still takes rows of the very next batch
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(feed)
    files = sorted((f for f in os.listdir(feed) if f.endswith(".parquet")), key=lambda f: os.stat(f"{feed}/{f}").st_mtime_ns)
    for n, name in enumerate(files):
        os.utime(f"{feed}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))
    kinds = spark.createDataFrame([], schema).schema
    got = watermark_window_counts(spark, feed, kinds, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert {r.window_start.hour: r.n_rides for r in got.collect()} == {1: 2, 9: 3}

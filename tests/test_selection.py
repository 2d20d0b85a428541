import numpy as np
import pytest
from pyspark.sql import functions as F

from hailstat.operators.ranking import with_previous
from hailstat.operators.selection import exact_quantiles

PROBS = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "hot": rng.lognormal(size=30_000),
        "ties": np.concatenate([np.full(9_000, 2.5), rng.normal(size=1_000)]),
        "two values": np.repeat([1.0, 7.0], 500),
        "small": rng.normal(size=4),
        "one": np.array([3.0]),
        None: rng.normal(size=700) * 1e9,
    }


@pytest.mark.parametrize("few", [50, 10_000])
def test_quantiles_equal_sorting(spark, groups, few):
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("hot", None), ("no value", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", PROBS, few).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        for name, q in PROBS.items():
            assert got[k][name] == pytest.approx(np.quantile(values, q), rel=1e-12), (k, name)


def test_quantiles_without_keys_and_without_rows(spark):
    df = spark.range(1, 1002).select(F.col("id").alias("v"))
    assert exact_quantiles(df, [], "v", {"median": 0.5}, few=10).collect() == [(501.0,)]
    assert exact_quantiles(df.limit(0).withColumn("k", F.lit(1)), ["k"], "v", PROBS).collect() == []


def test_previous_row_across_partitions(spark):
    values = [None if i % 7 == 3 else f"v{i}" for i in range(200)]
    df = spark.createDataFrame([(i // 3, i, v) for i, v in enumerate(values)], "t long, i long, v string")
    got = with_previous(df.orderBy(F.rand(1)), ["t", "i"], "v", num_partitions=6).collect()
    assert {r["i"]: r["previous"] for r in got} == dict(enumerate([None, *values[:-1]]))
    assert with_previous(df.limit(0), ["t", "i"], "v").collect() == []

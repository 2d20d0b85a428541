import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hailstat.plans import ride_rankings as rr


def test_spot_check_sample_laws(spark):
    d = data_dir("sf0.1")
    sample = rr.rides_spot_check_sample(spark, d)
    again = rr.rides_spot_check_sample(spark, d)
    rows = sorted(tuple(r) for r in sample.collect())
    assert rows == sorted(tuple(r) for r in again.collect())
    cur = rr.load_current_rides(spark, d).where(F.col("city").isNotNull())
    sizes = {r["city"]: r["count"] for r in cur.groupBy("city").count().collect()}
    got = {}
    for r in rows:
        got[r[1]] = got.get(r[1], 0) + 1
    for city, n in sizes.items():
        k = got.get(city, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (city, k, n)
    joined = sample.join(cur.select("ride_id", "city", "fare_usd", "distance_mi"),
                         ["ride_id", "city", "fare_usd", "distance_mi"], "left_anti")
    assert joined.count() == 0


def test_positions_survive_repartitioning(spark):
    from hailstat.operators.ranking import ranked_position

    rows = [("a" if i % 3 else "b", float(i % 7), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    a = {r["id"]: r["position"] for r in ranked_position(df, ["g"], ["v", "id"], num_partitions=7).collect()}
    b = {r["id"]: r["position"] for r in ranked_position(df.repartition(3), ["g"], ["v", "id"], num_partitions=2).collect()}
    assert a == b
    for g in ("a", "b"):
        members = sorted((v, i) for (gg, v, i) in rows if gg == g)
        assert [a[i] for _, i in members] == list(range(1, len(members) + 1))


def test_null_safe_filters(spark):
    from hailstat.functions.cleaning import indicator, not_in

    df = spark.createDataFrame([("x",), (None,), ("Boston",)], "c string")
    kept = [r["c"] for r in df.where(not_in("c", ["Boston"])).collect()]
    assert sorted(kept, key=str) == sorted(["x", None], key=str)
    flags = [r["f"] for r in df.select(indicator(F.col("c") == "x").alias("f")).collect()]
    assert flags == [1, 0, 0]

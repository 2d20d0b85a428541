"""Tables kept up to date in batches: the result must not depend on how the feed was cut, ordered or repeated."""

import json
import os
import random

import pytest
from conftest import data_dir
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from hailstat.plans import live_tables as live
from hailstat.sources.part_store import PartStore
from hailstat.streaming.jobs import driver_daily_earnings

RIDES = ("ride_id long, rider_id long, driver_id long, city string, pickup_zone long, pickup_at timestamp_ntz, distance_mi double, "
         "surge_mult double, rider_rating double, duration_min double, fare_usd double, ingested_at timestamp_ntz")
REQUESTS = "request_id long, city string, requested_at timestamp_ntz, accepted int"


def made_up_feed():
    """Rides with copies and corrections that also move them to another day, city or driver, and requests."""
    rng = random.Random(8)
    rides = []
    for i in range(60):
        for version in range(rng.choice([1, 1, 2, 3])):
            day = rng.randrange(1, 5)
            rides.append((i, rng.choice([None, 1, 2]), rng.randrange(4), rng.choice(["Boston", " boston", "SF", "Oslo", None]), 1,
                          f"2025-03-0{day} 08:00:00", 2.0, 1.0, None, float("nan"), rng.choice([5.1, 7.2, 9.35]),
                          f"2025-04-0{1 + version} 00:00:{i:02d}"))
    rides += rng.sample(rides, 20)
    requests = [(i, rng.choice(["Boston", "Austin", "Oslo"]), f"2025-03-0{rng.randrange(1, 7)} 09:00:00", i % 2) for i in range(50)]
    return rides, requests + requests[:9]


def frames(spark, rides, requests):
    def typed(rows, schema):
        text = spark.createDataFrame(rows, schema.replace("timestamp_ntz", "string"))
        return text.select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], schema).schema])

    return typed(rides, RIDES), typed(requests, REQUESTS)


def whole(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_city_days_equal_sql_however_the_feed_is_cut(spark, tmp_path):
    rides, requests = made_up_feed()
    for name, df in zip(("rides", "ride_requests"), frames(spark, rides, requests), strict=True):
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        file = next(f for f in os.listdir(f"{tmp_path}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{tmp_path}/tables", exist_ok=True)
        os.link(f"{tmp_path}/{name}/{file}", f"{tmp_path}/tables/{name}.parquet")
    rng = random.Random(2)
    rng.shuffle(rides)
    rng.shuffle(requests)
    target = f"{tmp_path}/days"
    for part in (rides[:40], rides[40:], rides[:40]):  # the last one again
        live.update_city_days(spark, target, frames(spark, part, [])[0])
    live.update_city_days(spark, target, *frames(spark, [], requests[:30]))
    live.update_city_days(spark, target, requests=frames(spark, [], requests)[1])
    found = live.read_city_days(spark, target)
    assert_matches_sql(found, live.CITY_DAY_METRICS_SQL, f"{tmp_path}/tables")
    assert live.update_city_days(spark, target, *frames(spark, rides, requests)) == []  # nothing new: no day changes


def test_stored_feed(spark):
    d = data_dir("sf0.001")
    assert_matches_sql(live.city_day_metrics_refresh(spark, d), live.CITY_DAY_METRICS_SQL, d)


def test_a_stopped_run_leaves_no_trace(spark, tmp_path, monkeypatch):
    rides = frames(spark, made_up_feed()[0], [])[0]
    late = F.col("ingested_at") >= F.lit("2025-04-02").cast("timestamp_ntz")
    target = f"{tmp_path}/days"
    live.update_city_days(spark, target, rides.where(~late))
    before = whole(live.read_city_days(spark, target))
    with monkeypatch.context() as broken:
        broken.setattr(PartStore, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            live.update_city_days(spark, target, rides.where(late))
    assert whole(live.read_city_days(spark, target)) == before
    live.update_city_days(spark, target, rides.where(late))
    live.update_city_days(spark, f"{tmp_path}/at-once", rides)
    assert whole(live.read_city_days(spark, target)) == whole(live.read_city_days(spark, f"{tmp_path}/at-once"))


def test_only_touched_buckets_get_new_files(spark, tmp_path):
    rides = frames(spark, made_up_feed()[0], [])[0]
    target = f"{tmp_path}/rides"
    live.upsert_current_rides(spark, rides, target)
    before = PartStore(spark, target).parts["rides"]
    late = F.col("ingested_at") >= F.lit("2025-04-02").cast("timestamp_ntz")
    again = live.upsert_current_rides(spark, rides.where(~late & (F.col("ride_id") == 7)), target)
    after = PartStore(spark, target).parts["rides"]
    assert len(before) > 20 and sum(before[p] != after[p] for p in before) == 1
    rows = rides.collect()
    assert {(r.ride_id, r.ingested_at) for r in again.collect()} == {
        (i, max(r.ingested_at for r in rows if r.ride_id == i)) for i in range(60)}


def test_two_runs_cannot_both_commit(spark, tmp_path):
    store, other = PartStore(spark, str(tmp_path)), PartStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "a")], "x long, part string")
    store.commit(store.stage("t", rows, ["a"]))
    with pytest.raises(RuntimeError, match="another run"):
        other.commit(other.stage("t", rows, ["a"]))
    assert list(json.load(open(f"{tmp_path}/manifests/000000001.json"))["t"]) == ["a"]


def test_driver_days_follow_a_stream_after_a_restart(spark, tmp_path):
    rides = frames(spark, made_up_feed()[0], [])[0]
    feed, target, progress = (f"{tmp_path}/{n}" for n in ("feed", "target", "progress"))
    for version in (1, 2, 3):  # the job stops after every file and goes on with the next
        rides.where(F.dayofmonth("ingested_at") == version).coalesce(1).write.mode("append").parquet(feed)
        found = driver_daily_earnings(spark, feed, rides.schema, target, progress)
    want = live.read_current_rides(spark, target).groupBy("driver_id", F.to_date("pickup_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rides"), F.sum(F.col("fare_usd").cast("decimal(9,2)")).cast("double").alias("total_fare"))
    assert whole(found) == whole(want)
    assert live.read_current_rides(spark, target).count() == 60


def test_a_merge_shuffles_the_rides_once(spark, tmp_path, monkeypatch, capsys):
    stage = PartStore.stage

    def shown(self, table, rows, touched, placed=False):
        (rows if placed else rows.repartition("part")).explain()
        return stage(self, table, rows, touched, placed)

    monkeypatch.setattr(PartStore, "stage", shown)
    rides, _ = frames(spark, *made_up_feed())
    live.upsert_current_rides(spark, rides, f"{tmp_path}/rides")
    assert capsys.readouterr().out.count("Exchange") == 1

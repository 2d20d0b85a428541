"""Driver effects against dense least squares, with drivers that no shared hour links."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir

from hailstat.plans.common import load_current_rides
from hailstat.plans.fare_models import driver_fixed_effect_ranking, rank_driver_premiums
from hailstat.stats.absorb import absorb_two_way

RIDES = "driver_id long, pickup_at timestamp_ntz, fare_usd double, distance_mi double"


def dense_premiums(rides, homes):
    """{driver: (home_city, n_rides, premium)} by one dense solution with all dummies."""
    drivers, hours = sorted({r[0] for r in rides}), sorted({r[1].replace(minute=0) for r in rides})
    d = [drivers.index(r[0]) for r in rides]
    h = [hours.index(r[1].replace(minute=0)) for r in rides]
    x = np.zeros((len(rides), 1 + len(drivers) + len(hours)))
    x[:, 0] = [r[3] for r in rides]
    x[np.arange(len(rides)), 1 + np.array(d)] = 1
    x[np.arange(len(rides)), 1 + len(drivers) + np.array(h)] = 1
    effect = np.linalg.lstsq(x, np.array([r[2] for r in rides]), rcond=1e-11)[0][1 : 1 + len(drivers)]
    near = defaultdict(set)
    for a, b in zip(d, h, strict=True):
        near["d", a].add(("h", b))
        near["h", b].add(("d", a))
    sets, seen = [], set()
    for a in range(len(drivers)):
        if ("d", a) in seen:
            continue
        found, todo = set(), [("d", a)]
        while todo:
            node = todo.pop()
            if node not in found:
                found.add(node)
                todo.extend(near[node])
        seen |= found
        sets.append([i for kind, i in found if kind == "d"])
    n = Counter(d)
    main = max(sets, key=lambda s: (sum(n[i] for i in s), -min(s)))
    out = {}
    for i, driver in enumerate(drivers):
        peers = [j for j in main if homes.get(drivers[j]) is not None and homes.get(drivers[j]) == homes.get(driver)]
        premium = effect[i] - sum(effect[j] * n[j] for j in peers) / sum(n[j] for j in peers) if i in main and peers else None
        out[driver] = (homes.get(driver), n[i], premium)
    return out


def check(got, want):
    assert {r.driver_id for r in got} == set(want) and len(got) == len(want)
    by_city = defaultdict(list)
    for r in got:
        home, n, premium = want[r.driver_id]
        assert (r.home_city, r.n_rides) == (home, n)
        assert r.premium == (None if premium is None else pytest.approx(premium, abs=1e-6))
        assert (r.city_rank is None) == (premium is None)
        if premium is not None:
            by_city[home].append((r.city_rank, premium))
    for ranked in by_city.values():
        ranked.sort()
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1))
        assert all(a >= b - 1e-6 for (_, a), (_, b) in zip(ranked, ranked[1:]))


def test_two_unlinked_sets_and_odd_drivers(spark):
    rng = random.Random(1)
    rides = []
    for i in range(300):  # drivers 1-12 work in the morning, 21-26 in the evening, and never meet
        late = i % 3 == 0
        driver = rng.randrange(21, 27) if late else rng.randrange(1, 13)
        at = dt.datetime(2025, 3, rng.randrange(1, 15), rng.randrange(18, 20) if late else rng.randrange(7, 9), rng.randrange(60))
        miles = round(rng.uniform(0.3, 20), 2)
        rides.append((driver, at, 3 + 2 * miles + driver % 5 + rng.gauss(0, 1), miles))
    rides.append((30, dt.datetime(2025, 6, 1, 3), 9.0, 2.0))  # one ride, linked with nobody
    rides.append((31, dt.datetime(2025, 3, 2, 7, 30), 9.0, 2.0))  # one ride, linked
    homes = {i: ("Boston", "Austin", None)[i % 3] for i in range(1, 32)}
    del homes[4]
    registry = [*homes.items(), *list(homes.items())[:5]]  # with repeated rows
    got = rank_driver_premiums(spark.createDataFrame(rides, RIDES), spark.createDataFrame(registry, "driver_id long, home_city string"))
    want = dense_premiums(rides, homes)
    assert want[21][2] is None and want[1][2] is not None
    check(got.collect(), want)


def test_stored_tables(spark):
    d = data_dir("sf0.001")
    rides = [tuple(r) for r in load_current_rides(spark, d).select("driver_id", "pickup_at", "fare_usd", "distance_mi").collect()]
    homes = {r.driver_id: r.city for r in spark.read.parquet(f"{d}/drivers.parquet").collect()}
    got = driver_fixed_effect_ranking(spark, d)
    assert got.columns == ["driver_id", "home_city", "n_rides", "premium", "city_rank"]
    check(got.collect(), dense_premiums(rides, homes))


def test_no_rides(spark):
    none = rank_driver_premiums(spark.createDataFrame([], RIDES), spark.createDataFrame([], "driver_id long, home_city string"))
    assert none.collect() == []


def test_long_chain_is_one_linked_set(spark):
    chain = [(i + k, i, float(i % 3), 1.0) for i in range(40) for k in (0, 1)]  # level i of B links levels i and i+1 of A
    fit = absorb_two_way(spark.createDataFrame([*chain, (99, 99, 1.0, 2.0)], "a long, b long, y double, x double"), ["y", "x"], "a", "b")
    assert {r.linked for r in fit.linked.collect()} == {0, 99}
    assert fit.components == 2

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_matches_sql
from hailstat.plans import ride_summaries as rs

CASES = [
    (rs.weekday_morning_mean, rs.WEEKDAY_MORNING_MEAN_SQL),
    (rs.peak_share, rs.PEAK_SHARE_SQL),
    (rs.five_star_share, rs.FIVE_STAR_SHARE_SQL),
    (rs.recent_top_cities, rs.RECENT_TOP_CITIES_SQL),
    (rs.hourly_pivot, rs.HOURLY_PIVOT_SQL),
    (rs.weekday_summary, rs.WEEKDAY_SUMMARY_SQL),
    (rs.fare_tier_counts, rs.FARE_TIER_COUNTS_SQL),
    (rs.city_fare_labels, rs.CITY_FARE_LABELS_SQL),
    (rs.city_trimmed_mean_fare, rs.CITY_TRIMMED_MEAN_FARE_SQL),
    (rs.city_fare_quantiles, rs.CITY_FARE_QUANTILES_SQL),
    (rs.fare_box_stats, rs.FARE_BOX_STATS_SQL),
    (rs.rides_value_counts, rs.RIDES_VALUE_COUNTS_SQL),
    (rs.rides_describe, rs.RIDES_DESCRIBE_SQL),
    (rs.missing_profile, rs.MISSING_PROFILE_SQL),
    (rs.table_shape, rs.TABLE_SHAPE_SQL),
    (rs.model_complete_cases, rs.MODEL_COMPLETE_CASES_SQL),
    (rs.select_like_columns, rs.SELECT_LIKE_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, scale):
    d = data_dir(scale)
    assert_matches_sql(fn(spark, d), sql, d)


def test_approx_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    approx = {r["city"]: r for r in rs.approx_city_fare_quantiles(spark, d).collect()}
    rides = rs.load_current_rides(spark, d).where(F.col("city").isNotNull())
    fares = {}
    for r in rides.select("city", "fare_usd").collect():
        fares.setdefault(r["city"], []).append(r["fare_usd"])
    assert set(approx) == set(fares)
    for city, values in fares.items():
        values.sort()
        n = len(values)
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = approx[city][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (city, name, v)
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (city, name)


def test_trimmed_mean_with_ties(spark):
    from hailstat.operators.grouping import trimmed_mean

    rows = [("a", float(x)) for x in [5, 1, 1, 1, 9, 9, 2, 3, 4, 100]] + [("b", 7.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: (r["trimmed_mean"], r["n_kept"]) for r in trimmed_mean(df, ["g"], "v", 0.1).collect()}
    kept = sorted([5, 1, 1, 1, 9, 9, 2, 3, 4, 100])[1:-1]
    assert out["a"] == (pytest.approx(sum(kept) / len(kept)), len(kept))
    assert out["b"] == (7.0, 1)

import datetime as dt

import pytest

from conftest import data_dir
from oracle import assert_matches_sql
from hailstat.plans import ledgers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledgers_match_sql(spark, scale, tmp_path):
    folder = data_dir(scale)
    matches = ledgers.request_ride_match(spark, folder, str(tmp_path / scale))
    assert_matches_sql(matches, ledgers.REQUEST_RIDE_MATCH_SQL, folder)
    assert_matches_sql(ledgers.fare_booking_ledger(spark, folder), ledgers.FARE_BOOKING_LEDGER_SQL, folder)
    bad = spark.read.parquet(str(tmp_path / scale / "quarantine"))
    assert {r.request_id for r in bad.collect()} >= {r.request_id for r in matches.where("status = 'breach'").collect()}


def test_a_correction_moves_a_fare_to_another_month(spark, tmp_path):
    """One made-up ride: booked in January, then moved to February and made cheaper."""
    day = dt.datetime
    rows = [(1, day(2025, 1, 31), day(2025, 1, 31), 20.0), (1, day(2025, 2, 2), day(2025, 2, 1), 15.0),
            (1, day(2025, 2, 2), day(2025, 2, 1), 15.0)]
    spark.createDataFrame(rows, "ride_id long, ingested_at timestamp_ntz, pickup_at timestamp_ntz, fare_usd double"
                          ).write.parquet(str(tmp_path / "rides.parquet"))
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert {tuple(r) for r in ledgers.fare_booking_ledger(spark, str(tmp_path)).collect()} == {
        (jan, jan, 1, 20.0, 0, 0.0, 20.0), (jan, feb, 0, 0.0, 0, -20.0, 0.0), (feb, feb, 0, 0.0, 1, 15.0, 15.0)}

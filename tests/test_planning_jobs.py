"""Laws of the forecast and of moving tables to another format, and small invented cases of the pairing jobs."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farebox.operators.fleet import shared_ride_potential
from farebox.operators.forecast import demand_forecast
from farebox.operators.near_matches import near_match_trips
from farebox.plans import jobs

NOON = datetime(2023, 5, 1, 12)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_forecast_beats_last_week(spark, data_dir, table_set):
    found = jobs.zone_demand_forecast(spark, f"{data_dir}/{table_set}").toPandas()
    assert len(found) == 168 * found.pickup_location_id.nunique()
    assert found.predicted_trips.ge(0).all()
    error = lambda column: ((found[column] - found.actual_trips) ** 2).sum()
    assert error("predicted_trips") < error("last_week_trips")
    assert abs(found.predicted_trips.sum() / found.actual_trips.sum() - 1) < 0.25


def test_forecast_sees_no_later_trip(spark):
    """Made-up demand: a zone with the same four trips every Monday at noon for ten weeks, and one that starts later."""
    days = [(1, NOON.date() + timedelta(days=7 * k), 12, 4) for k in range(12)]
    schema = "pickup_location_id int, pickup_date date, pickup_hour int, trip_count bigint"
    start = datetime(2023, 7, 10)
    later = [(1, start.date(), 5, 900), (2, start.date(), 5, 900)]
    found, same = (demand_forecast(spark.createDataFrame(rows, schema), start).collect() for rows in (days + later, days[:10]))
    assert {r.pickup_location_id for r in found} == {1}
    assert {r.hour_start: r.predicted_trips for r in found} == pytest.approx({r.hour_start: r.predicted_trips for r in same})
    by_hour = {r.hour_start: r for r in found}
    noon = by_hour[datetime(2023, 7, 10, 12)]
    assert noon.predicted_trips == pytest.approx(4) and (noon.actual_trips, noon.last_week_trips) == (4, 4)
    assert by_hour[datetime(2023, 7, 10, 5)].actual_trips == 900
    assert demand_forecast(spark.createDataFrame([], schema), start).isEmpty()


def test_copies_in_another_format_are_whole(spark, data_dir):
    found = jobs.layer_format_migration(spark, f"{data_dir}/sf0.001").collect()
    profile = {r.table_name: (r.row_count, r.column_count) for r in jobs.full_refresh(spark, f"{data_dir}/sf0.001").collect()}
    assert {r.table_name: (r.row_count, r.column_count) for r in found} == profile
    assert all((r.missing_rows, r.extra_rows, r.same_schema) == (0, 0, True) for r in found)


def trips(spark, rows):
    """Made-up trips: id, seconds after noon, duration, fare, distance, vendor, passengers."""
    full = [(i, v, NOON + timedelta(seconds=s), NOON + timedelta(seconds=s + d), 7, 8, p, x, fare, fare) for i, s, d, fare, x, v, p in rows]
    schema = "id long, vendor_id int, pickup_at timestamp, dropoff_at timestamp, pickup_location_id int, dropoff_location_id int"
    return spark.createDataFrame(full, f"{schema}, passenger_count int, trip_distance double, fare_amount double, total_amount double")


def test_matches_at_the_limits(spark):
    rows = [
        (1, 0, 600, 10.00, 2.0, None, 1),
        (2, 60, 600, 10.01, 2.01, None, 1),  # every difference equals its limit
        (3, 120, 600, 10.02, 2.02, None, 1),  # matches 2 but not 1
        (4, 0, 661, 10.00, 2.0, None, 1),  # ends a second too late for 1
        (5, 0, 600, 10.02, 2.0, None, 1),  # two cents from 1, one from 2
        (6, 0, 600, 10.00, 2.0, 1, 1),  # another vendor
        (7, -60, 600, 9.99, 1.99, None, 1),
    ]
    found = {r.id: r.match_id for r in near_match_trips(trips(spark, rows)).collect()}
    assert found == {2: 1, 3: 2, 4: 2, 5: 2, 7: 1}


def test_pairs_on_a_route(spark):
    at = lambda *minutes: trips(spark, [(k, 60 * m, 600, 9.0, 1.0, 1, 1) for k, m in enumerate(minutes)])
    pairs = lambda df: [(r.trip_count, r.shared_pairs) for r in shared_ride_potential(df).collect()]
    assert pairs(at(0, 4, 8)) == [(3, 1)]
    assert pairs(at(0, 4, 8, 12)) == [(4, 2)]
    assert pairs(at(0, 5, 11, 16, 30)) == [(5, 2)]
    assert pairs(at(-1, 0, 0)) == [(3, 1)]
    assert pairs(at(3).withColumn("passenger_count", F.lit(3))) == []

"""Silver and report rules on small made-up trips and zones."""

import datetime as dt
from decimal import Decimal

from farebox.operators import ranking, reports
from farebox.plans.silver import bronze_trips, silver_with_ids
from farebox.schemas import STAGED_TRIP_COLUMNS
from farebox.sources.zones import bronze_zones

AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STAGED_DDL = (
    "id bigint, vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance decimal(12,4), ratecodeid int, store_and_fwd_flag string, "
    "pulocationid int, dolocationid int, payment_type int, fare_amount decimal(12,2), extra decimal(12,2), "
    "mta_tax decimal(12,2), tip_amount decimal(12,2), tolls_amount decimal(12,2), "
    "improvement_surcharge decimal(12,2), total_amount decimal(12,2), congestion_surcharge decimal(12,2), "
    "airport_fee decimal(12,2), loaded_at timestamp"
)


def trip(id, vendor=1, minute=0, passengers=1, distance="2.5", pu=1, do=2, payment=1, fare="10.00", tip="1.00",
         total="12.00", seconds=600):
    # Made-up trip values for the test.
    start = dt.datetime(2023, 5, 1, 8, minute, 0)
    return (
        id, vendor, start, start + dt.timedelta(seconds=seconds), passengers, Decimal(distance), 1, "N", pu, do,
        payment, Decimal(fare), Decimal("0"), Decimal("0.5"), None if tip is None else Decimal(tip), Decimal("0"),
        Decimal("1"), Decimal(total), Decimal("0"), Decimal("0"), AS_OF,
    )


def zones(spark, rows):
    lines = [(i + 2, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(lines, "line_number bigint, location_id string, borough string, zone string, "
                                        "service_zone string")


def silver(spark, trips, zone_rows):
    staged = spark.createDataFrame(trips, STAGED_DDL).select(*STAGED_TRIP_COLUMNS)
    z = bronze_zones(zones(spark, zone_rows), AS_OF)
    return silver_with_ids(bronze_trips(staged, AS_OF), z, AS_OF)


BASIC_ZONES = [("1", "East", "A", "core"), ("2", "West", "B", "outer")]


def test_lowest_id_survives_and_null_vendors_match(spark):
    trips = [trip(5, vendor=None, tip="1.00"), trip(3, vendor=None, tip="2.00"), trip(4, vendor=2)]
    got = {r.id: r.tip_amount for r in silver(spark, trips, BASIC_ZONES).collect()}
    assert got == {3: 2.0, 4: 1.0}


def test_deduplication_precedes_the_rules(spark):
    trips = [trip(1, passengers=0), trip(2, passengers=1)]
    assert silver(spark, trips, BASIC_ZONES).count() == 0


def test_rule_bounds(spark):
    kept = [trip(1, passengers=8, distance="500", fare="0", total="0", seconds=1, minute=1)]
    dropped = [
        trip(2, passengers=9, minute=2), trip(3, passengers=None, minute=3), trip(4, distance="0", minute=4),
        trip(5, distance="500.01", minute=5), trip(6, total="-0.01", minute=6), trip(7, seconds=0, minute=7),
        trip(8, seconds=-60, minute=8),
    ]
    got = [r.id for r in silver(spark, kept + dropped, BASIC_ZONES).collect()]
    assert got == [1]


def test_zone_rows(spark):
    zone_rows = [
        ("1", "East", "A", "core"),
        ("1", "East", "A2", "core"),  # the same id listed twice
        ("2", "N/A", None, "outer"),
        ("3", "", "C", "core"),  # blank borough
        ("007", "North", "D", "core"),
    ]
    trips = [trip(1, pu=1, do=2), trip(2, pu=3, do=2, minute=1), trip(3, pu=7, do=99, minute=2),
             trip(4, pu=7, do=2, minute=3)]
    rows = silver(spark, trips, zone_rows).collect()
    assert sorted((r.id, r.pickup_zone) for r in rows) == [(1, "A"), (1, "A2"), (4, "D")]
    assert {r.dropoff_borough for r in rows} == {"N/A"}
    assert all(r.dropoff_zone is None for r in rows)


def test_tip_percentage_and_labels_in_silver(spark):
    trips = [trip(1, tip=None, payment=5), trip(2, fare="32.00", tip="1.00", total="34.00", minute=1, payment=2)]
    got = {r.id: (r.tip_percentage, r.payment_label) for r in silver(spark, trips, BASIC_ZONES).collect()}
    assert got == {1: (None, "Unknown"), 2: (3.13, "Cash")}


def test_top_zones_break_ties_by_names(spark):
    zone_rows = [(str(i), "B" if i % 2 else "A", f"Z{i:02d}", "core") for i in range(1, 12)] + [("99", "X", "Y", "c")]
    trips = [trip(i, pu=i, do=99, minute=i) for i in range(1, 12)]
    s = silver(spark, trips, zone_rows)
    top = ranking.top_pickup_zones(reports.zone_performance(s, AS_OF)).orderBy("ranking_volume").collect()
    assert [r.ranking_volume for r in top] == list(range(1, 11))
    expected = sorted((("B" if i % 2 else "A"), f"Z{i:02d}") for i in range(1, 12))[:10]
    assert [(r.pickup_borough, r.pickup_zone) for r in top] == expected
    everyone = ranking.zone_volume_rank(reports.zone_performance(s, AS_OF)).orderBy("ranking_volume").collect()
    assert [r.ranking_volume for r in everyone] == list(range(1, 12))
    assert [(r.pickup_borough, r.pickup_zone) for r in everyone][:10] == expected


def test_reports_on_no_trips(spark):
    empty = silver(spark, [trip(1, passengers=0)], BASIC_ZONES)
    assert reports.revenue_by_borough_hour(empty, AS_OF).count() == 0
    staged = spark.createDataFrame([], STAGED_DDL)
    dq = {r.metric: r.value for r in reports.data_quality_summary(staged, empty, AS_OF).collect()}
    assert dq == {"raw_mysql_rows": 0, "valid_silver_rows": 0, "removed_by_quality_rules": 0}


def test_exact_means_round_half_away_from_zero(spark):
    trips = [trip(1, total="1.00", fare="1.00", tip="0"), trip(2, total="1.01", fare="1.00", tip="0", minute=1)]
    row = reports.revenue_by_borough_hour(silver(spark, trips, BASIC_ZONES), AS_OF).first()
    assert row.avg_total_amount == 1.01 and row.total_revenue == 2.01

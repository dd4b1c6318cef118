"""Streams over small tables."""

import shutil

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.plans import jobs
from farebox.schemas import STAGED_TRIP_SCHEMA


def test_stream_without_a_valid_trip_finishes(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/trip_records.parquet").where("passenger_count = 0").write.parquet(f"{scratch}/trip_records.parquet")
    shutil.copy(f"{source}/zone_lookup.parquet", scratch)
    assert jobs.streaming_hourly_revenue(spark, scratch).count() == 0
    assert jobs.streaming_silver(spark, scratch).count() == 0


def test_hourly_stream_counts_every_silver_trip(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    hours = jobs.streaming_hourly_revenue(spark, source).selectExpr("sum(trip_count)").first()[0]
    assert hours == jobs.silver_trips_enriched(spark, source).count()


def trips_of_days(spark, first, end):
    """One staged trip a day, made up for the tests; its id is the number of the day."""
    days = F.expr("timestamp_ntz'2023-01-01 08:00:00' + make_dt_interval(cast(id as int))")
    given = {
        "tpep_pickup_datetime": days,
        "tpep_dropoff_datetime": days + F.expr("interval 10 minutes"),
        "pulocationid": F.lit(1),
        "dolocationid": F.lit(1),
        "loaded_at": F.current_timestamp(),
    }
    fields = [f for f in StructType.fromDDL(STAGED_TRIP_SCHEMA) if f.name != "id"]
    columns = [given.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in fields]
    return spark.range(first, end).select("id", *columns)


def one_zone(spark):
    return spark.createDataFrame([(1, "Queens", "Astoria", "Boro Zone")], "location_id int, borough string, zone string, service_zone string")

"""Forecast hourly pickups per zone from the weeks before."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 168
# A week counts half as much as one that is this many weeks later.
HALF_LIFE = 6
# A zone's own hours of the week outweigh those of all zones once it has had this many trips.
PRIOR_TRIPS = 500


def demand_forecast(demand: DataFrame, start: datetime, half_life: float = HALF_LIFE, prior_trips: float = PRIOR_TRIPS) -> DataFrame:
    """Hourly pickups expected in the 168 hours from `start`, for every zone with earlier trips.

    `demand` has pickup_location_id, pickup_date, pickup_hour and trip_count.  A
    zone's level is its mean number of trips a week, recent weeks weighing
    more.  It is spread over the week like the zone's own earlier trips, drawn
    towards the pattern of all zones as far as the zone has few.  Beside each
    forecast stand the actual count and that of a week earlier, 0 if none.
    Only trips before `start` enter a forecast.
    """
    at = F.unix_timestamp(F.col("pickup_date").cast("timestamp")) + 3600 * F.col("pickup_hour")
    offset = F.floor((at - F.unix_timestamp(F.lit(start))) / 3600)
    hourly = demand.select("pickup_location_id", "trip_count", offset.alias("offset"))

    past = hourly.where("offset < 0").withColumns({"week": F.floor(F.col("offset") / HOURS), "hour": F.pmod("offset", F.lit(HOURS))})
    weight = F.pow(F.lit(0.5), -F.col("week") / half_life)
    # Weeks without any trip at all, as before the first one, do not lower the level.
    weeks = past.select("week").distinct().agg(F.sum(weight).alias("weeks"))
    hours = past.groupBy("pickup_location_id", "hour").agg(F.sum(F.col("trip_count") * weight).alias("weighted"), F.sum("trip_count").alias("trips"))
    zones = hours.groupBy("pickup_location_id").agg(F.sum("weighted").alias("zone_weighted"), F.sum("trips").alias("zone_trips"))
    pattern = hours.groupBy("hour").agg(F.sum("weighted").alias("hour_weighted"))
    total = pattern.agg(F.sum("hour_weighted").alias("all_weighted"))

    every_hour = demand.sparkSession.range(HOURS).select(F.col("id").alias("hour"))
    shape = every_hour.join(pattern, "hour", "left").crossJoin(total.crossJoin(weeks))  # 168 rows with one
    # At most one row per zone and hour of the week.
    grid = zones.crossJoin(F.broadcast(shape)).join(hours, ["pickup_location_id", "hour"], "left")
    usual = F.coalesce(F.col("hour_weighted"), F.lit(0)) / F.col("all_weighted")
    own = F.coalesce(F.col("weighted"), F.lit(0)) / F.col("zone_weighted")
    trust = F.col("zone_trips") / (F.col("zone_trips") + prior_trips)
    expected = F.col("zone_weighted") / F.col("weeks") * (trust * own + (1 - trust) * usual)

    nearby = hourly.where(f"offset >= -{HOURS} and offset < {HOURS}").groupBy("pickup_location_id", F.pmod("offset", F.lit(HOURS)).alias("hour")).agg(
        F.sum(F.when(F.col("offset") >= 0, F.col("trip_count"))).alias("actual"), F.sum(F.when(F.col("offset") < 0, F.col("trip_count"))).alias("last")
    )
    return grid.join(nearby, ["pickup_location_id", "hour"], "left").select(
        "pickup_location_id",
        F.timestamp_seconds(F.unix_timestamp(F.lit(start)) + 3600 * F.col("hour")).alias("hour_start"),
        expected.alias("predicted_trips"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_trips"),
        F.coalesce("last", F.lit(0)).cast("bigint").alias("last_week_trips"),
    )

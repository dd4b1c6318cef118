"""How many trips are under way at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trips_in_progress(silver: DataFrame) -> DataFrame:
    """Trips under way per pickup borough and clock hour, and the most at any one instant of it.

    A trip is under way from its pickup until just before its drop-off.  Starts
    and ends are added up per second before the running count, so its groups
    hold at most an hour's seconds however many trips there are.
    """
    hour = F.expr("interval 1 hour")
    last = F.date_trunc("hour", F.col("dropoff_at") - F.expr("interval 1 microsecond"))
    touched = silver.where("dropoff_at > pickup_at").select(
        "pickup_borough",
        F.col("pickup_at").cast("timestamp").alias("start"),
        F.col("dropoff_at").cast("timestamp").alias("end"),
        F.explode(F.sequence(F.date_trunc("hour", "pickup_at"), last, hour)).alias("hour_start"),
    )
    came = F.struct(F.greatest("start", "hour_start").alias("at"), F.lit(1).alias("change"))
    left = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = touched.select("pickup_borough", "hour_start", F.explode(F.array(came, left)).alias("event")).where(
        F.col("event.at") < F.col("hour_start") + hour
    )
    seconds = changes.groupBy("pickup_borough", "hour_start", F.col("event.at").alias("at")).agg(
        F.sum("event.change").alias("change"), F.count_if(F.col("event.change") > 0).alias("came")
    )
    so_far = Window.partitionBy("pickup_borough", "hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        seconds.withColumn("under_way", F.sum("change").over(so_far))
        .groupBy("pickup_borough", "hour_start")
        .agg(F.sum("came").alias("trips_under_way"), F.max("under_way").alias("peak_trips"))
    )


def shared_ride_potential(trips: DataFrame, minutes: int = 5, most_passengers: int = 2) -> DataFrame:
    """Per route, its trips with few passengers and the most pairs of them that could share one cab.

    Two trips can share if they start within `minutes` of each other.  In a run
    of trips with no longer gap, each second trip pairs with the one before it,
    and no other choice gives more pairs.  Trips are first counted in cells of
    that length, which a run never splits, so a busy route is a few rows a day.
    """
    limit = minutes * 60 * 1_000_000
    route = ["pickup_location_id", "dropoff_location_id"]
    start = F.unix_micros("pickup_at")
    cells = (
        trips.where(F.col("passenger_count") <= most_passengers)
        .groupBy(*route, F.floor(start / limit).alias("cell"))
        .agg(F.count(F.lit(1)).alias("trips"), F.min(start).alias("first"), F.max(start).alias("last"))
    )
    in_order = Window.partitionBy(*route).orderBy("cell")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > limit, F.lit(True))
    runs = cells.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
    sizes = runs.groupBy(*route, "run").agg(F.sum("trips").alias("trips"))
    return sizes.groupBy(*route).agg(F.sum("trips").alias("trip_count"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))

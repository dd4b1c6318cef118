"""Counts that can be published without showing a group so small that a rider could be recognised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.measures import to_money
from farebox.sources.layers import scratch_table


def public_release(trips: DataFrame, smallest: int = 10) -> DataFrame:
    """Trip counts in groups of `smallest` trips or more, each trip at the finest level that allows it.

    The levels are zones and hour, boroughs and hour, boroughs and day, and
    boroughs and month.  What is too small at one level is added up at the
    next, and what is left after the last is withheld.  Trips are read once;
    all further levels add up groups of the first.
    """
    pickup, dropoff = F.col("pickup_borough"), F.col("dropoff_borough")
    finest = trips.groupBy(
        "pickup_location_id", "dropoff_location_id", "pickup_borough", "dropoff_borough", F.date_trunc("hour", "pickup_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(to_money(F.col("total_amount"))).cast("decimal(28,2)").alias("revenue"))
    left = scratch_table(finest, "release-groups")
    places = [(F.col("pickup_location_id").cast("string"), F.col("dropoff_location_id").cast("string"))] + [(pickup, dropoff)] * 3
    published = []
    for level, ((start, end), unit) in enumerate(zip(places, ("hour", "hour", "day", "month")), 1):
        group = {"pickup_place": start, "dropoff_place": end, "period_start": F.date_trunc(unit, "hour")}
        sizes = left.groupBy(*[column.alias(name) for name, column in group.items()]).agg(
            F.sum("trips").alias("trip_count"), F.round(F.sum("revenue"), 2).cast("double").alias("total_revenue")
        )
        large = scratch_table(sizes.where(F.col("trip_count") >= smallest), "release-level")
        published.append(large.select(F.lit(level).alias("level"), *large.columns))
        matched = reduce(lambda a, b: a & b, [column.eqNullSafe(large[name]) for name, column in group.items()])
        left = left.join(large, matched, "left_anti")
    return reduce(DataFrame.unionAll, published)

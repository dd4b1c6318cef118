"""Pairs of trips that agree within a tolerance, found through a grid instead of comparing all trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.measures import to_distance, to_money

SECOND = 1_000_000


def touched_cells(value: Column, tolerance: int) -> Column:
    """Numbers of the cells, twice as wide as the tolerance, that values within it can lie in: two at most."""
    width = 2 * tolerance
    return F.sequence(F.floor((value - tolerance) / width), F.floor((value + tolerance) / width))


def near_match_trips(trips: DataFrame, seconds: int = 60, cents: int = 1, hundredths: int = 1) -> DataFrame:
    """Trips that match one with a lower id: id, match_id (the lowest such id) and total_amount.

    Two trips match if vendor (nulls equal) and both zones are the same, both
    times differ by at most `seconds`, the fare by `cents` and the distance by
    `hundredths` of a mile.  Times and fares are put on a grid.  Every trip
    lies in one cell and looks into up to four, so trips meet only if they are
    close on both, and a busy route does not bring all its trips together.
    """
    exact = trips.select(
        "id",
        "vendor_id",
        "pickup_location_id",
        "dropoff_location_id",
        F.unix_micros("pickup_at").alias("start"),
        F.unix_micros("dropoff_at").alias("end"),
        (to_money(F.col("fare_amount")) * 100).cast("long").alias("fare"),
        (to_distance(F.col("trip_distance")) * 10_000).cast("long").alias("distance"),
        to_money(F.col("total_amount")).cast("decimal(12,2)").alias("total_amount"),
    )
    limits = {"start": seconds * SECOND, "end": seconds * SECOND, "fare": cents, "distance": 100 * hundredths}
    gridded = {name: limits[name] for name in ("start", "fare")}
    here = exact.drop("total_amount")
    looking = exact
    for name, limit in gridded.items():
        here = here.withColumn(f"{name}_cell", F.floor(F.col(name) / (2 * limit)))
        looking = looking.withColumn(f"{name}_cell", F.explode(touched_cells(F.col(name), limit)))
    a, b = looking.alias("a"), here.alias("b")
    same = F.col("a.vendor_id").eqNullSafe(F.col("b.vendor_id"))
    for name in ("pickup_location_id", "dropoff_location_id", *[f"{name}_cell" for name in gridded]):
        same &= F.col(f"a.{name}") == F.col(f"b.{name}")
    for name, limit in limits.items():
        same &= F.abs(F.col(f"a.{name}") - F.col(f"b.{name}")) <= limit
    found = a.join(b, same & (F.col("b.id") < F.col("a.id")))
    return found.groupBy(F.col("a.id").alias("id")).agg(
        F.min("b.id").alias("match_id"), F.first("a.total_amount").alias("total_amount")
    )

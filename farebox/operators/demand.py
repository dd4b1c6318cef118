"""Where the demand for trips departs from what is usual: surges of hours, and lasting changes of level."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An hour is busy with so many trips at least, and so many times the zone's mean at that hour of the day.
LEAST_TRIPS = 3
LEAST_TIMES_USUAL = 3
# Busy hours belong to one surge while each starts at most this many hours after the one before.
HOURS_APART = 3

# A level lasts this many days at least, so that every weekday has its part in it.
LEAST_DAYS = 14
# How much better, in twice the log-likelihood, a further change must explain the counts.  Chance alone gets a level
# series of a year past this about once in a thousand zones.
LEAST_GAIN = 25.0


def demand_surges(demand: DataFrame, least_trips: int = LEAST_TRIPS, times_usual: int = LEAST_TIMES_USUAL, hours_apart: int = HOURS_APART) -> DataFrame:
    """Runs of busy hours per pickup zone, short lulls included: one row per surge.

    `demand` has one row per pickup_location_id, pickup_date and pickup_hour
    with its trip_count.  What is usual for a zone at an hour of the day is its
    mean over all days on which any zone had a trip.  surge_end is the end of
    the last busy hour; trips of lulls do not count.
    """
    days = demand.agg(F.count_distinct("pickup_date").alias("days"))  # one row
    usual = demand.groupBy("pickup_location_id", "pickup_hour").agg(F.sum("trip_count").alias("usual_trips"))
    hour_start = F.timestamp_seconds(F.unix_timestamp(F.col("pickup_date").cast("timestamp")) + 3600 * F.col("pickup_hour"))
    busy = (
        demand.where(F.col("trip_count") >= least_trips)
        .join(usual, ["pickup_location_id", "pickup_hour"])
        .crossJoin(F.broadcast(days))
        .where(F.col("trip_count") * F.col("days") >= times_usual * F.col("usual_trips"))
        .withColumn("hour_start", hour_start)
    )
    return (
        busy.groupBy("pickup_location_id", F.session_window("hour_start", f"{hours_apart} hours"))
        .agg(
            F.min("hour_start").alias("surge_start"),
            (F.max("hour_start") + F.expr("interval 1 hour")).alias("surge_end"),
            F.count(F.lit(1)).alias("busy_hours"),
            F.sum("trip_count").alias("trip_count"),
            F.max("trip_count").alias("peak_trips"),
            (F.sum("usual_trips") / F.max("days")).alias("usual_trips"),
        )
        .drop("session_window")
    )


def level_starts(counts: np.ndarray, least_days: int = LEAST_DAYS, least_gain: float = LEAST_GAIN) -> list[int]:
    """Days on which a new level of daily counts begins, day 0 first.

    Of all ways to cut the series, the one whose Poisson likelihood, less a
    price for each cut, is highest.  The price rises with the scatter between
    equal weekdays, which a change of level hardly touches.
    """
    n = len(counts)
    mean = counts.mean() if n else 0
    if n < 2 * least_days or mean == 0:
        return [0]
    scatter = ((counts[7:] - counts[:-7]) ** 2).mean() / (2 * mean) if n > 7 else 1.0
    price = least_gain * max(1.0, scatter) / 2
    sums = np.append(0, np.cumsum(counts)).astype(float)
    best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price
    for end in range(least_days, n + 1):
        starts = np.arange(end - least_days + 1)
        trips = sums[end] - sums[starts]
        cost = best[starts] + price - trips * np.log(np.maximum(trips, 1) / (end - starts))
        cut[end] = cost.argmin()
        best[end] = cost[cut[end]]
    found = [cut[n]]
    while found[-1]:
        found.append(cut[found[-1]])
    return [int(k) for k in found[::-1]]


def demand_change_points(demand: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Days from which a pickup zone has lastingly more or fewer trips, with the mean per day before and after.

    `demand` is as for demand_surges; trips outside the given days are left
    out, and days without a trip count as 0.  Zones whose level never changes
    have no row.  A zone's series has one number per day, however many trips.
    """
    n = (last_day - first_day).days + 1
    daily = (
        demand.where(F.col("pickup_date").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("pickup_location_id", F.date_diff("pickup_date", F.lit(first_day)).alias("day"))
        .agg(F.sum("trip_count").alias("trips"))
    )

    def changes(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(zone["day"], weights=zone["trips"], minlength=n)
        starts = level_starts(counts)
        levels = [part.mean() for part in np.split(counts, starts[1:])]
        found = {"pickup_location_id": zone["pickup_location_id"].iloc[0], "day": starts[1:], "before": levels[:-1], "after": levels[1:]}
        return pd.DataFrame(found, columns=list(found))

    found = daily.groupBy("pickup_location_id").applyInPandas(changes, "pickup_location_id int, day int, before double, after double")
    return found.select(
        "pickup_location_id",
        F.date_add(F.lit(first_day), F.col("day")).alias("change_date"),
        F.col("before").alias("daily_trips_before"),
        F.col("after").alias("daily_trips_after"),
    )

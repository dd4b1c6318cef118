"""Report aggregations over silver trips.

Every report is one grouped aggregate (partial aggregation before the
shuffle, so hot groups such as a busy pickup zone cost one row per task).
Amounts are summed exactly at their source decimal scale and means rounded
half away from zero to two places (see farebox.functions.measures).
A trip repeated by a repeated zone id counts once per silver row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.measures import exact_sum, rounded_mean, to_distance, to_money
from farebox.functions.trips import duration_seconds
from farebox.operators.lineage import processing_lineage
from farebox.schemas import GOLD_LAYER


def trip_count() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("trip_count")


def total_revenue(name: str = "total_revenue") -> Column:
    return exact_sum(to_money(F.col("total_amount"))).alias(name)


def mean_money(column: str, name: str) -> Column:
    return rounded_mean(to_money(F.col(column))).alias(name)


def mean_distance(name: str = "avg_trip_distance") -> Column:
    return rounded_mean(to_distance(F.col("trip_distance"))).alias(name)


def mean_duration(name: str = "avg_duration_minutes") -> Column:
    seconds = duration_seconds(F.col("pickup_at"), F.col("dropoff_at")).cast("decimal(20,0)")
    return rounded_mean(seconds, divisor=60).alias(name)


def mean_tip_percentage(name: str = "avg_tip_percentage") -> Column:
    """Mean of the per-row rounded tip percentages."""
    return rounded_mean(F.col("tip_percentage").cast("decimal(24,2)")).alias(name)


def _gold(df: DataFrame, as_of: datetime) -> DataFrame:
    return processing_lineage(df, as_of, GOLD_LAYER)


def revenue_by_borough_hour(silver: DataFrame, as_of: datetime) -> DataFrame:
    agg = silver.groupBy("pickup_borough", "pickup_hour").agg(
        trip_count(),
        total_revenue(),
        mean_money("total_amount", "avg_total_amount"),
        mean_tip_percentage(),
        mean_distance(),
    )
    return _gold(agg, as_of)


def zone_performance(silver: DataFrame, as_of: datetime) -> DataFrame:
    agg = silver.groupBy("pickup_borough", "pickup_zone").agg(
        trip_count(),
        total_revenue(),
        mean_duration(),
        mean_distance(),
    )
    return _gold(agg, as_of)


def payment_summary(silver: DataFrame, as_of: datetime) -> DataFrame:
    agg = silver.groupBy("payment_label").agg(
        trip_count(),
        total_revenue(),
        mean_tip_percentage(),
        mean_money("fare_amount", "avg_fare_amount"),
    )
    return _gold(agg, as_of)


def revenue_by_date(silver: DataFrame, as_of: datetime) -> DataFrame:
    agg = silver.groupBy("pickup_date").agg(
        trip_count(),
        total_revenue(),
        mean_money("total_amount", "avg_total_amount"),
        mean_money("fare_amount", "avg_fare_amount"),
        mean_distance(),
    )
    return _gold(agg, as_of)


def data_quality_summary(staged: DataFrame, silver: DataFrame, as_of: datetime) -> DataFrame:
    """raw_mysql_rows, valid_silver_rows and their difference; zeros on empty input."""
    raw = staged.agg(F.count(F.lit(1)).cast("bigint").alias("raw"))
    valid = silver.agg(F.count(F.lit(1)).cast("bigint").alias("valid"))
    both = raw.crossJoin(valid)  # one row on each side
    metrics = both.select(
        F.inline(
            F.array(
                F.struct(F.lit("raw_mysql_rows").alias("metric"), F.col("raw").alias("value")),
                F.struct(F.lit("valid_silver_rows").alias("metric"), F.col("valid").alias("value")),
                F.struct(
                    F.lit("removed_by_quality_rules").alias("metric"), (F.col("raw") - F.col("valid")).alias("value")
                ),
            )
        )
    )
    return processing_lineage(metrics, as_of)


def rows_by_source(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("source_system").agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def revenue_by_borough(silver: DataFrame) -> DataFrame:
    """The validation check: trips, revenue and mean distance per pickup borough."""
    return silver.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_corridas"),
        total_revenue("receita_total"),
        mean_distance("distancia_media"),
    )


def od_borough_flows(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pickup_borough", "dropoff_borough").agg(trip_count(), total_revenue(), mean_distance())


def zone_hourly_demand(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pickup_location_id", "pickup_date", "pickup_hour").agg(trip_count(), total_revenue())


def service_zone_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pickup_service_zone").agg(
        trip_count(), total_revenue(), mean_money("total_amount", "avg_total_amount")
    )


def vendor_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("vendor_id").agg(trip_count(), total_revenue(), mean_distance(), mean_duration())


def rate_code_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("rate_code_id").agg(
        trip_count(), total_revenue(), mean_money("fare_amount", "avg_fare_amount")
    )


def revenue_by_month(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.trunc("pickup_date", "month").alias("month")).agg(trip_count(), total_revenue())


def weekday_hour_profile(silver: DataFrame) -> DataFrame:
    """weekday is 1 Monday to 7 Sunday."""
    weekday = ((F.dayofweek("pickup_date") + F.lit(5)) % 7 + F.lit(1)).alias("weekday")
    return silver.groupBy(weekday, "pickup_hour").agg(trip_count(), mean_money("total_amount", "avg_total_amount"))


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Zone (level 2), borough (level 1) and grand total (level 0) rows in one rollup.

    The grand total is there even without trips, with a count of 0 and no revenue.
    """
    agg = silver.rollup("pickup_borough", "pickup_zone").agg(
        F.grouping_id().alias("_gid"),
        trip_count(),
        F.sum(to_money(F.col("total_amount"))).alias("_revenue"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    levels = agg.select(level.alias("level"), "pickup_borough", "pickup_zone", "trip_count", "_revenue")
    nothing = silver.sparkSession.range(1).select(
        F.lit(0).alias("level"),
        *[F.lit(None).cast("string").alias(c) for c in ("pickup_borough", "pickup_zone")],
        F.lit(0).cast("bigint").alias("trip_count"),
        F.lit(None).cast(agg.schema["_revenue"].dataType).alias("_revenue"),
    )
    return levels.unionByName(nothing).groupBy("level", "pickup_borough", "pickup_zone").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.round(F.sum("_revenue"), 2).cast("double").alias("total_revenue"),
    )


def borough_daily_rolling_revenue(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per borough and the trailing window of `days` calendar days ending that day.

    Days are aggregated first, so the window runs over one row per borough and day.
    """
    daily = silver.groupBy("pickup_borough", "pickup_date").agg(
        F.sum(to_money(F.col("total_amount"))).alias("_day_revenue"),
        F.count(F.lit(1)).alias("_day_trips"),
    )
    day_number = F.unix_date(F.col("pickup_date"))
    trailing = Window.partitionBy("pickup_borough").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "pickup_borough",
        "pickup_date",
        F.round(F.col("_day_revenue"), 2).cast("double").alias("daily_revenue"),
        F.round(F.sum("_day_revenue").over(trailing), 2).cast("double").alias("revenue_7d"),
        F.sum("_day_trips").over(trailing).cast("bigint").alias("trips_7d"),
    )

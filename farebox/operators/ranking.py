"""Rankings and report order.

Top-k reports sort with a limit first (a per-task top-k, then a merge of k
rows per task), and number only the k survivors.  Report positions over a
whole table are used only on report tables whose size is bounded by the zone
dimension, never on trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ZONE_PERFORMANCE_COLUMNS: tuple[str, ...] = (
    "pickup_borough",
    "pickup_zone",
    "trip_count",
    "total_revenue",
    "avg_duration_minutes",
    "avg_trip_distance",
    "processed_at",
    "layer",
)


def volume_order() -> list[Column]:
    """Most trips first, then most revenue, then borough and zone names (nulls last)."""
    return [
        F.col("trip_count").desc(),
        F.round(F.col("total_revenue"), 2).desc(),
        F.col("pickup_borough").asc_nulls_last(),
        F.col("pickup_zone").asc_nulls_last(),
    ]


def revenue_order() -> list[Column]:
    return [
        F.col("total_revenue").desc(),
        F.col("pickup_borough").asc_nulls_last(),
        F.col("pickup_zone").asc_nulls_last(),
    ]


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str) -> DataFrame:
    """The first k rows in order, numbered 1..k in a leading column."""
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *df.columns)


def zone_volume_rank(zone_performance: DataFrame) -> DataFrame:
    """Every zone_performance row numbered as ranking_volume in volume order.

    zone_performance has one row per borough and zone name, so its size is
    bounded by the zone dimension and one ordered pass suffices.
    """
    return with_position(zone_performance.select(*ZONE_PERFORMANCE_COLUMNS), volume_order(), "ranking_volume")


def top_pickup_zones(zone_performance: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones with most trips, ranked as ranking_volume."""
    return top_k(zone_performance.select(*ZONE_PERFORMANCE_COLUMNS), volume_order(), k, "ranking_volume")


def with_position(report: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small report table in presentation order."""
    positioned = report.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return positioned.select(name, *report.columns)


def report_order(zone_performance: DataFrame) -> DataFrame:
    """zone_performance by revenue descending with its position."""
    return with_position(zone_performance.select(*ZONE_PERFORMANCE_COLUMNS), revenue_order())


def report_order_of(table: str) -> list[Column]:
    """Presentation order of each gold table when shown or exported."""
    orders = {
        "revenue_by_borough_hour": [F.col("pickup_borough").asc_nulls_last(), F.col("pickup_hour").asc_nulls_last()],
        "zone_performance": revenue_order(),
        "payment_summary": [F.col("trip_count").desc(), F.col("payment_label").asc_nulls_last()],
        "revenue_by_date": [F.col("pickup_date").asc_nulls_last()],
        "top_pickup_zones": [F.col("ranking_volume").asc()],
        "data_quality_summary": [F.col("metric").asc()],
    }
    return orders[table]


def top_routes(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (pickup, drop-off) zone id pairs."""
    from farebox.operators.reports import total_revenue, trip_count

    pairs = silver.groupBy("pickup_location_id", "dropoff_location_id").agg(trip_count(), total_revenue())
    order = [
        F.col("trip_count").desc(),
        F.col("pickup_location_id").asc_nulls_last(),
        F.col("dropoff_location_id").asc_nulls_last(),
    ]
    return top_k(pairs, order, k, "route_rank")


def zone_rank_within_borough(zone_performance: DataFrame) -> DataFrame:
    """Zones numbered within their borough by trip count, then zone name."""
    w = Window.partitionBy("pickup_borough").orderBy(
        F.col("trip_count").desc(), F.col("pickup_zone").asc_nulls_last()
    )
    return zone_performance.select(
        "pickup_borough", "pickup_zone", "trip_count", F.row_number().over(w).alias("zone_rank")
    )

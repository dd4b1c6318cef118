"""Match refunds with the charges they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REFUND_KEY = ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid")
# Ids are ranked in blocks of this many, so that no trip repeated very often has to pass through one task.
ID_BLOCK = 1_000_000


def ranked_by_id(trips: DataFrame) -> DataFrame:
    """Add `rank`: the place of each id, from 1, among the rows with its key."""
    blocks = trips.withColumn("block", F.floor(F.col("id") / ID_BLOCK))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("key", "block").count().select("key", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("key", "block").orderBy("id"))
    return blocks.withColumn("place", place).join(earlier, ["key", "block"]).withColumn("rank", F.col("place") + F.col("earlier")).drop("block", "place", "earlier")


def refund_reconciliation(staged: DataFrame, counted_ids: DataFrame) -> DataFrame:
    """One row per refund with the charge it reverses, and whether that charge is among `counted_ids` (column id).

    Both rows agree on vendor, times and zones, missing values included, and
    their totals cancel out.  The k-th refund of a trip takes its k-th charge.
    """
    # Inside a struct, missing values equal each other.
    key = F.struct(*REFUND_KEY, F.abs("total_amount").alias("amount"))
    trips = staged.select("id", "total_amount", key.alias("key"))
    refunds = trips.where("total_amount < 0")
    charges = trips.where("total_amount > 0").join(refunds.select("key"), "key", "left_semi")
    taken = ranked_by_id(charges).select("key", "rank", F.col("id").alias("charge_id"))
    counted = counted_ids.select(F.col("id").alias("charge_id"), F.lit(True).alias("counted")).distinct()
    return (
        ranked_by_id(refunds)
        .join(taken, ["key", "rank"], "left")
        .join(counted, "charge_id", "left")
        .select(F.col("id").alias("refund_id"), "total_amount", "charge_id", F.coalesce("counted", F.lit(False)).alias("still_counted"))
    )

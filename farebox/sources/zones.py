"""The zone lookup file: bronze zones, staged zones and conflict report.

The file is read by header without type inference, so every field is text:
(line_number, location_id, borough, zone, service_zone).  read_zone_csv reads
a real file into that shape; the other functions take that DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parsing import blank_to_null, zone_default, zone_id
from farebox.operators.lineage import ingest_lineage
from farebox.schemas import ZONE_ATTRIBUTES, ZONE_DEFAULT, ZONE_SOURCE_SYSTEM

# Header names of the zone CSV file, mapped to snake-case columns.
ZONE_CSV_HEADERS = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone",
    "service_zone": "service_zone",
}


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV file by header, all fields as text, numbering data lines from 2."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    ordered = raw.withColumn("_row", F.monotonically_increasing_id())
    numbered = ordered.withColumn(
        "line_number", F.row_number().over(_file_order()) + F.lit(1)
    )
    return numbered.select(
        F.col("line_number").cast("bigint"),
        *[F.col(src).alias(dst) for src, dst in ZONE_CSV_HEADERS.items()],
    )


def _file_order():
    from pyspark.sql import Window

    # The zone file is a small, fixed-size dimension; one ordered pass numbers its lines.
    return Window.orderBy("_row")


def bronze_zones(zone_lines: DataFrame, as_of: datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Zones with an integer id (null when the text is not one), empty attributes as null, lineage."""
    zones = zone_lines.select(
        zone_id(F.col("location_id")).alias("location_id"),
        *[blank_to_null(F.col(a)).alias(a) for a in ZONE_ATTRIBUTES],
        *keep,
    )
    return ingest_lineage(zones, ZONE_SOURCE_SYSTEM, as_of)


def staged_zones(zone_lines: DataFrame) -> DataFrame:
    """One row per integer id, the greatest line number winning; blank attributes become 'Unknown'."""
    valid = zone_lines.where(zone_id(F.col("location_id")).isNotNull())
    latest = valid.groupBy(zone_id(F.col("location_id")).alias("location_id")).agg(
        F.max_by(F.struct(*ZONE_ATTRIBUTES), F.col("line_number")).alias("z")
    )
    return latest.select(
        "location_id", *[zone_default(F.col(f"z.{a}"), ZONE_DEFAULT).alias(a) for a in ZONE_ATTRIBUTES]
    )


def zone_rejects(zone_lines: DataFrame) -> DataFrame:
    """Zone rows whose id is not an integer, set aside from staging."""
    return zone_lines.where(zone_id(F.col("location_id")).isNull())


def zone_conflicts(zone_lines: DataFrame) -> DataFrame:
    """Ids given more than once: record count, distinct attribute versions and the winning line."""
    keyed = zone_lines.select(
        zone_id(F.col("location_id")).alias("location_id"),
        "line_number",
        F.struct(*ZONE_ATTRIBUTES).alias("_attrs"),
    ).where(F.col("location_id").isNotNull())
    grouped = keyed.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("records"),
        # A struct is never null, so a null attribute counts as a value of its own.
        F.count_distinct(F.col("_attrs")).alias("versions"),
        F.max("line_number").alias("winning_line"),
    )
    return grouped.where(F.col("records") >= 2).select(
        "location_id",
        F.col("records").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.col("winning_line").cast("bigint"),
    )

"""Read the landed input tables of a source folder.

A source folder holds one Parquet table per input: trip_records (staged
trips), trip_file_lines (landed trip CSV text, one row per physical line),
zone_lookup (the zone file read by header as text) and load_audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_FILE_LINES = "trip_file_lines"
ZONE_LOOKUP = "zone_lookup"
LOAD_AUDIT = "load_audit"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TRIP_RECORDS)


def trip_file_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TRIP_FILE_LINES)


def zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ZONE_LOOKUP)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LOAD_AUDIT)


def require_sources(spark: SparkSession, source_dir: str, names: list[str]) -> None:
    """Fail before loading anything when an input table is missing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        if not path.getFileSystem(conf).exists(path):
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"missing input tables in {source_dir}: {', '.join(missing)}")

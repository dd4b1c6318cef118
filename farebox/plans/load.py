"""Loading landed files into staging: parse, number, replace or append, audit.

Staging tables live under <root>/staging.  The audit table is only ever
appended to.  A full load replaces the staged trips and zones; an
incremental load adds only files the audit does not know.  It first notes
which files it is about to load, under a token that is also the partition of
their trips.  A load stopped before its audit rows were appended is repeated
with the same files and replaces its partition, whatever landed meanwhile.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.ids import sequential_ids
from farebox.operators.joins import join_dimension
from farebox.schemas import TRIP_FIELD_NAMES, TRIP_FIELDS
from farebox.session import reliable_checkpoint
from farebox.sources import landing
from farebox.sources.audit import AUDIT_COLUMNS, file_line_counts, new_audit_rows, zone_file_count
from farebox.sources.layers import layer_path, read_layer, write_layer
from farebox.sources.trip_csv import parse_lines, parsed_records, quarantine
from farebox.sources.zones import staged_zones, zone_rejects

STAGING = "staging"
STAGED_TRIPS = "yellow_taxi_trips_raw"
STAGED_ZONES = "taxi_zones"
ZONE_REJECTS = "taxi_zone_rejects"
TRIP_QUARANTINE = "trip_line_quarantine"
PARSED_LINES = "parsed_trip_lines"
LOAD_PLANS = "load_plans"
AUDIT = "load_audit"
FULL_LOAD = "full"

LOADED_TRIP_COLUMNS: tuple[str, ...] = ("file_name", "line_number", *TRIP_FIELD_NAMES, "id", "loaded_at")
LOADED_TRIP_DDL = ", ".join(
    ["file_name string", "line_number bigint"]
    + [f"{f.source} {f.staging_type}" for f in TRIP_FIELDS]
    + ["id bigint", "loaded_at timestamp"]
)


def number_lines(records: DataFrame, start: int | object = 1) -> DataFrame:
    """Staging ids: 1-based position (from start) in file_name, then line_number order."""
    return sequential_ids(records, ["file_name", "line_number"], "id", start)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored_table(spark: SparkSession, root: str, table: str, ddl: str) -> DataFrame:
    """A staging table with a known schema; empty where it does not exist or holds no file yet."""
    path = layer_path(root, STAGING, table)
    return spark.read.schema(ddl).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], ddl)


def staged_trips(spark: SparkSession, root: str) -> DataFrame:
    """All staged trips with the token of the load that staged them."""
    return stored_table(spark, root, STAGED_TRIPS, f"{LOADED_TRIP_DDL}, load_token string")


def append_audit(spark: SparkSession, root: str, loads: DataFrame, as_of: datetime) -> DataFrame:
    """Append one audit row per (source_name, rows_loaded) load; earlier rows stay."""
    audit = read_layer(spark, root, STAGING, AUDIT)
    rows = new_audit_rows(audit, loads, as_of)
    # Materialise before writing: the new ids depend on the table being appended to.
    rows = reliable_checkpoint(rows)
    write_layer(rows, root, STAGING, AUDIT, mode="append")
    return rows


def seed_audit(spark: SparkSession, root: str, audit: DataFrame) -> None:
    """Create the audit table from existing audit rows when it does not exist yet."""
    if not table_exists(spark, layer_path(root, STAGING, AUDIT)):
        write_layer(audit.select(*AUDIT_COLUMNS), root, STAGING, AUDIT, mode="append")


def full_load(
    spark: SparkSession, lines: DataFrame, zone_lines: DataFrame, root: str, as_of: datetime
) -> DataFrame:
    """Replace staged trips and zones from landed files, quarantine bad lines, append audit rows.

    Returns the staged trips as stored.
    """
    write_layer(parse_lines(lines), root, STAGING, PARSED_LINES)
    parsed = read_layer(spark, root, STAGING, PARSED_LINES)

    staged = number_lines(parsed_records(parsed)).withColumns(
        {"loaded_at": F.lit(as_of).cast("timestamp"), "load_token": F.lit(FULL_LOAD)}
    )
    write_layer(staged.select(*LOADED_TRIP_COLUMNS, "load_token"), root, STAGING, STAGED_TRIPS, partition_by=["load_token"])
    write_layer(quarantine(parsed), root, STAGING, TRIP_QUARANTINE)
    write_layer(staged_zones(zone_lines), root, STAGING, STAGED_ZONES)
    write_layer(zone_rejects(zone_lines), root, STAGING, ZONE_REJECTS)

    loads = file_line_counts(lines).unionByName(zone_file_count(zone_lines))
    append_audit(spark, root, loads, as_of)
    return staged_trips(spark, root).select(*LOADED_TRIP_COLUMNS)


def source_load(spark: SparkSession, source_dir: str, root: str, audit: DataFrame, as_of: datetime) -> DataFrame:
    """Check the landed inputs exist, then run a full load into staging under root."""
    landing.require_sources(spark, source_dir, [landing.TRIP_FILE_LINES, landing.ZONE_LOOKUP])
    seed_audit(spark, root, audit)
    lines = landing.trip_file_lines(spark, source_dir)
    zone_lines = landing.zone_lookup(spark, source_dir)
    return full_load(spark, lines, zone_lines, root, as_of)


def new_files(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Landed file names that no audit row names (exact, case-sensitive)."""
    files = lines.select("file_name").distinct()
    known = audit.select(F.col("source_name").alias("file_name")).distinct()
    return files.join(known, "file_name", "left_anti")


def load_token(files: DataFrame) -> str | None:
    """A name for a set of files that does not depend on row order; None for an empty set."""
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h"),
    ).first()
    if not row or row["n"] == 0:
        return None
    return f"{row['n']}-{int(row['h']) & ((1 << 63) - 1):x}"


def incremental_load(
    spark: SparkSession, lines: DataFrame, staged_ids: DataFrame, root: str, as_of: datetime
) -> DataFrame:
    """Load only files the audit at root does not know; returns the rows this load added.

    staged_ids: the id column of trips staged elsewhere, so new ids start above them.
    """
    files = reliable_checkpoint(new_files(lines, read_layer(spark, root, STAGING, AUDIT)))
    plans = stored_table(spark, root, LOAD_PLANS, "load_token string, file_name string")
    stopped = reliable_checkpoint(join_dimension(plans, files, "file_name", "left_semi"))
    fresh = reliable_checkpoint(files.join(stopped, "file_name", "left_anti"))
    tokens = [r[0] for r in stopped.select("load_token").distinct().orderBy("load_token").collect()]  # one per stopped load
    for token in tokens:
        load_files(spark, lines, stopped.where(F.col("load_token") == token).select("file_name"), token, staged_ids, root, as_of)
    if token := load_token(fresh):
        write_layer(fresh.select(F.lit(token).alias("load_token"), "file_name"), root, STAGING, LOAD_PLANS, mode="append")
        load_files(spark, lines, fresh, token, staged_ids, root, as_of)
        tokens.append(token)
    return staged_trips(spark, root).where(F.col("load_token").isin(tokens)).select(*LOADED_TRIP_COLUMNS)


def load_files(
    spark: SparkSession, lines: DataFrame, files: DataFrame, token: str, staged_ids: DataFrame, root: str, as_of: datetime
) -> None:
    """Stage the trips of some files as the partition `token`, quarantine their bad lines and audit them."""
    new_lines = join_dimension(lines, files, "file_name", "left_semi")
    parsed_table = f"{PARSED_LINES}_{token}"
    parsed_lines = parse_lines(new_lines)
    write_layer(parsed_lines, root, STAGING, parsed_table)
    parsed = spark.read.schema(parsed_lines.schema).parquet(layer_path(root, STAGING, parsed_table))

    earlier = staged_trips(spark, root).where(F.col("load_token") != token)
    known_ids = staged_ids.select("id").unionByName(earlier.select("id"))
    start = known_ids.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    added = number_lines(parsed_records(parsed), int(start)).withColumns(
        {"loaded_at": F.lit(as_of).cast("timestamp"), "load_token": F.lit(token)}
    )
    (
        added.select(*LOADED_TRIP_COLUMNS, "load_token")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_token")
        .parquet(layer_path(root, STAGING, STAGED_TRIPS))
    )
    write_layer(quarantine(parsed), root, STAGING, f"{TRIP_QUARANTINE}_{token}")
    append_audit(spark, root, file_line_counts(new_lines), as_of)

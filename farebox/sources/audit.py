"""The load audit: one row per file per load, appended and never truncated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.ids import sequential_ids
from farebox.schemas import ZONE_FILE_SOURCE

AUDIT_COLUMNS = ("id", "source_name", "rows_loaded", "loaded_at")


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per landed file: (source_name, rows_loaded) counting every data line, repeats and malformed included.

    A file with only a header counts 0 lines.
    """
    return lines.groupBy(F.col("file_name").alias("source_name")).agg(
        F.count(F.when(F.col("line_number") > 1, 1)).cast("bigint").alias("rows_loaded")
    )


def zone_file_count(zone_lines: DataFrame, source_name: str = ZONE_FILE_SOURCE) -> DataFrame:
    return zone_lines.agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded")).select(
        F.lit(source_name).alias("source_name"), "rows_loaded"
    )


def new_audit_rows(audit: DataFrame, loads: DataFrame, as_of: datetime) -> DataFrame:
    """Audit rows for (source_name, rows_loaded) loads, ids continuing after the existing maximum."""
    next_id = audit.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = sequential_ids(loads, ["source_name"], "_seq")
    return numbered.crossJoin(F.broadcast(next_id)).select(
        (F.col("_max") + F.col("_seq")).cast("bigint").alias("id"),
        "source_name",
        F.col("rows_loaded").cast("bigint"),
        F.lit(as_of).cast("timestamp").alias("loaded_at"),
    )


def appended_audit(audit: DataFrame, loads: DataFrame, as_of: datetime) -> DataFrame:
    """The audit after appending one row per load."""
    return audit.select(*AUDIT_COLUMNS).unionByName(new_audit_rows(audit, loads, as_of))

"""Bronze and silver builds.

silver_with_ids is the whole silver chain as one plan: type, drop rows
missing required fields, deduplicate (one shuffle on the duplicate key), add
derived fields, apply the rules, then join the small zone dimension in both
roles by broadcast.  It keeps the staging id for diagnostics;
trips_enriched drops it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from farebox.operators.enrich import ENRICHED_COLUMNS, ROLES, known_zone_trips
from farebox.operators.lineage import ingest_lineage, processing_lineage
from farebox.operators.quality import (
    DERIVED_COLUMNS,
    TYPED_COLUMNS,
    dedup_trips,
    required_fields,
    typed_trips,
    valid_trips,
    with_derived_fields,
)
from farebox.schemas import SILVER_LAYER, STAGED_TRIP_COLUMNS, TRIP_FIELDS, TRIP_SOURCE_SYSTEM

SILVER_COLUMNS: tuple[str, ...] = (
    *TYPED_COLUMNS[1:],
    *DERIVED_COLUMNS,
    "processed_at",
    "layer",
    *ENRICHED_COLUMNS,
)

SILVER_SCHEMA = ", ".join(
    [f"{f.silver} {f.silver_type}" for f in TRIP_FIELDS]
    + ["bronze_ingested_at timestamp", "source_system string", "trip_duration_minutes double", "pickup_date date"]
    + ["pickup_hour int", "payment_label string", "tip_percentage double", "processed_at timestamp", "layer string"]
    + [f"{c} string" for c in ENRICHED_COLUMNS]
)


def bronze_trips(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Staged trips unchanged, plus ingested_at, source_system and layer."""
    return ingest_lineage(staged.select(*STAGED_TRIP_COLUMNS), TRIP_SOURCE_SYSTEM, as_of)


def silver_with_ids(
    bronze: DataFrame, zones: DataFrame, as_of: datetime, keep: tuple[str, ...] = (), keep_zone: tuple[str, ...] = ()
) -> DataFrame:
    """Silver rows with the staging id in front, and any bronze and zone columns named in keep and keep_zone."""
    typed = typed_trips(bronze, keep)
    survivors = dedup_trips(required_fields(typed))
    valid = valid_trips(with_derived_fields(survivors))
    stamped = processing_lineage(valid, as_of, SILVER_LAYER)
    enriched = known_zone_trips(stamped, zones, keep_zone)
    zone_columns = [f"{role}_{c}" for role in ROLES for c in keep_zone]
    return enriched.select("id", *SILVER_COLUMNS, *keep, *zone_columns)


def trips_enriched(bronze: DataFrame, zones: DataFrame, as_of: datetime) -> DataFrame:
    """The silver table: cleaned, deduplicated, validated trips with pickup and drop-off zones."""
    return silver_with_ids(bronze, zones, as_of).select(*SILVER_COLUMNS)


def silver_ids(silver: DataFrame) -> DataFrame:
    """Distinct staging ids present in silver."""
    return silver.select("id").distinct()


def drop_id(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c != "id"])


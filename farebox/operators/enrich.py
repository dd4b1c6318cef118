"""Zone enrichment: the zone dimension joined in its pickup and drop-off roles.

Each role joins every zone row with the trip's id, so an id listed twice in
the zone file gives two rows per trip.  Trips keep only when both boroughs are
known; filtering the dimension to rows with a borough first makes both joins
inner joins against a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import fits_broadcast, join_dimension
from farebox.schemas import ZONE_ATTRIBUTES

ROLES = {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"}
ENRICHED_COLUMNS: tuple[str, ...] = tuple(f"{role}_{a}" for role in ROLES for a in ZONE_ATTRIBUTES)


def role_dimension(zones: DataFrame, role: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Zone rows with a borough, columns prefixed for one role."""
    return zones.where(F.col("borough").isNotNull()).select(
        F.col("location_id").alias(f"_{role}_zone_id"),
        *[F.col(a).alias(f"{role}_{a}") for a in (*ZONE_ATTRIBUTES, *keep)],
    )


def zone_lookup(
    trips: DataFrame, zones: DataFrame, role: str, small: bool | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Attach one role's zone attributes; trips without a zone row having a borough drop out."""
    dim = role_dimension(zones, role, keep)
    key = ROLES[role]
    joined = join_dimension(trips, dim, F.col(key) == F.col(f"_{role}_zone_id"), "inner", small=small)
    return joined.drop(f"_{role}_zone_id")


def known_zone_trips(trips: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pickup and drop-off attributes for trips whose two boroughs are known.

    The zone table's size is checked once and the result used for both roles.
    Zone columns named in keep come along under each role's prefix.
    """
    zone_cols = zones.select("location_id", *ZONE_ATTRIBUTES, *keep)
    small = fits_broadcast(zone_cols)
    return zone_lookup(zone_lookup(trips, zone_cols, "pickup", small, keep), zone_cols, "dropoff", small, keep)

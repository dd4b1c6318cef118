"""Field specifications, rule limits and names shared by every layer."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TripField:
    """One of the 19 trip fields: its staging name, silver name and kind.

    kind is one of "int", "timestamp", "flag", "distance", "money".
    """

    source: str
    silver: str
    kind: str

    @property
    def staging_type(self) -> str:
        return {
            "int": "int",
            "timestamp": "timestamp_ntz",
            "flag": "string",
            "distance": "decimal(12,4)",
            "money": "decimal(12,2)",
        }[self.kind]

    @property
    def silver_type(self) -> str:
        return {
            "int": "int",
            "timestamp": "timestamp",
            "flag": "string",
            "distance": "double",
            "money": "double",
        }[self.kind]


# The 19 trip fields in staging order: (staging name, silver name, kind).
TRIP_FIELDS: tuple[TripField, ...] = (
    TripField("vendorid", "vendor_id", "int"),
    TripField("tpep_pickup_datetime", "pickup_at", "timestamp"),
    TripField("tpep_dropoff_datetime", "dropoff_at", "timestamp"),
    TripField("passenger_count", "passenger_count", "int"),
    TripField("trip_distance", "trip_distance", "distance"),
    TripField("ratecodeid", "rate_code_id", "int"),
    TripField("store_and_fwd_flag", "store_and_fwd_flag", "flag"),
    TripField("pulocationid", "pickup_location_id", "int"),
    TripField("dolocationid", "dropoff_location_id", "int"),
    TripField("payment_type", "payment_type", "int"),
    TripField("fare_amount", "fare_amount", "money"),
    TripField("extra", "extra", "money"),
    TripField("mta_tax", "mta_tax", "money"),
    TripField("tip_amount", "tip_amount", "money"),
    TripField("tolls_amount", "tolls_amount", "money"),
    TripField("improvement_surcharge", "improvement_surcharge", "money"),
    TripField("total_amount", "total_amount", "money"),
    TripField("congestion_surcharge", "congestion_surcharge", "money"),
    TripField("airport_fee", "airport_fee", "money"),
)

TRIP_FIELD_NAMES: tuple[str, ...] = tuple(f.source for f in TRIP_FIELDS)

# Longest store_and_fwd_flag text the staging column holds.
FLAG_MAX_LENGTH = 10

# Staged trip table: surrogate id, the 19 fields, load time.
STAGED_TRIP_COLUMNS: tuple[str, ...] = ("id", *TRIP_FIELD_NAMES, "loaded_at")

STAGED_TRIP_SCHEMA = ", ".join(["id bigint", *[f"{f.source} {f.staging_type}" for f in TRIP_FIELDS], "loaded_at timestamp"])

# Silver fields that must be present for a trip to be kept.
REQUIRED_FIELDS: tuple[str, ...] = (
    "pickup_at",
    "dropoff_at",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "pickup_location_id",
    "dropoff_location_id",
)

# Columns that identify one trip; repeats of a key are duplicates.
DUPLICATE_KEY: tuple[str, ...] = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
)

# Typed columns outside the duplicate key and id, compared inside a duplicate group.
DUPLICATE_COMPARED: tuple[str, ...] = (
    "passenger_count",
    "rate_code_id",
    "store_and_fwd_flag",
    "payment_type",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)


@dataclass(frozen=True)
class TripRules:
    """Silver business rules (inclusive bounds unless stated)."""

    min_passengers: int = 1
    max_passengers: int = 8
    max_distance: float = 500.0  # 0 < distance <= max_distance
    min_fare: float = 0.0
    min_total: float = 0.0


DEFAULT_RULES = TripRules()

# Payment type codes and their report labels; every other code is UNKNOWN_PAYMENT.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    6: "Voided trip",
}
UNKNOWN_PAYMENT = "Unknown"

# Zone attributes carried by the zone dimension.
ZONE_ATTRIBUTES: tuple[str, ...] = ("borough", "zone", "service_zone")
ZONE_DEFAULT = "Unknown"
ZONE_FILE_SOURCE = "zone_lookup.csv"

# Lineage labels written into the layer tables.
TRIP_SOURCE_SYSTEM = "mysql.yellow_taxi_trips_raw"
ZONE_SOURCE_SYSTEM = "csv.taxi_zone_lookup"
BRONZE_LAYER = "bronze"
SILVER_LAYER = "prata"
GOLD_LAYER = "ouro"

# Table names, by layer folder.
BRONZE_TRIPS = "yellow_trips_mysql"
BRONZE_TRIPS_ALIAS = "yellow_trips"
BRONZE_ZONES = "taxi_zones_csv"
BRONZE_ZONES_ALIAS = "taxi_zones"
SILVER_TRIPS = "trips_enriched"
GOLD_TABLES: tuple[str, ...] = (
    "revenue_by_borough_hour",
    "zone_performance",
    "payment_summary",
    "revenue_by_date",
    "top_pickup_zones",
    "data_quality_summary",
)

# Removal reasons, in the order rules are applied.
REMOVAL_REASONS: tuple[str, ...] = (
    "required_field_missing",
    "duplicate",
    "passengers",
    "distance",
    "negative_fare_or_total",
    "duration",
    "no_borough",
)

# The calendar range the trip data set covers (inclusive, wall clock).
COVERED_START = "2023-01-01 00:00:00"
COVERED_END = "2023-12-31 23:59:59"

# The amounts that make up total_amount.
TOTAL_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

"""Data-quality diagnostics over staged trips, zones and the load audit.

trip_outcomes gives every staged trip the first silver rule that removes it
(null when it reaches silver).  Duplicates are told by id, so a trip repeated
very often makes no hot key; zone ids are looked up in a small broadcast set.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.trips import duration_seconds, wall_clock
from farebox.operators.joins import fits_broadcast, join_dimension
from farebox.operators.quality import first_ids, has_required_fields, key_equals, rule_checks, typed_trips
from farebox.schemas import (
    COVERED_END,
    COVERED_START,
    DEFAULT_RULES,
    DUPLICATE_COMPARED,
    DUPLICATE_KEY,
    REMOVAL_REASONS,
    TOTAL_PARTS,
    TripRules,
)


def usable_zone_ids(zones: DataFrame) -> DataFrame:
    """Zone ids with at least one row carrying a borough."""
    return zones.where(F.col("borough").isNotNull()).select("location_id").distinct()


def trip_outcomes(
    bronze: DataFrame,
    zones: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    keep: tuple[str, ...] = (),
    kept_ids: bool = False,
) -> DataFrame:
    """Per staged trip: id and reason (first failed rule or null); with kept_ids, also kept_id for duplicates."""
    typed = typed_trips(bronze, keep).withColumn("_required", has_required_fields())
    # Lowest id per duplicate key among rows with every required field.
    firsts = first_ids(typed.where("_required"))
    if kept_ids:
        # Naming the surviving trip takes the key; adaptive execution splits a hot one on the trip side.
        joined = typed.join(firsts, F.col("_required") & key_equals(typed, firsts), "left")
    else:
        survivors = firsts.select("_first_id")
        joined = typed.join(survivors, typed["id"] == survivors["_first_id"], "left")
    ranked = joined.select(
        *typed.columns,
        F.col("_first_id"),
        F.when(F.col("id") == F.col("_first_id"), 1).otherwise(2).alias("_copy"),
    )

    known = usable_zone_ids(zones)
    small = fits_broadcast(zones)
    pickup_known = known.select(F.col("location_id").alias("_pu_known"))
    dropoff_known = known.select(F.col("location_id").alias("_do_known"))
    looked_up = join_dimension(
        ranked, pickup_known, F.col("pickup_location_id") == F.col("_pu_known"), "left", small=small
    )
    looked_up = join_dimension(
        looked_up, dropoff_known, F.col("dropoff_location_id") == F.col("_do_known"), "left", small=small
    )

    reason = F.when(~F.col("_required"), F.lit("required_field_missing")).when(
        F.col("_copy") > 1, F.lit("duplicate")
    )
    for name, check in rule_checks(rules):
        reason = reason.when(~F.coalesce(check, F.lit(False)), F.lit(name))
    reason = reason.when(F.col("_pu_known").isNull() | F.col("_do_known").isNull(), F.lit("no_borough"))

    kept_id = F.when(F.col("_required") & (F.col("_copy") > 1), F.col("_first_id")).alias("kept_id")
    return looked_up.select("id", reason.alias("reason"), *([kept_id] if kept_ids else []), *keep)


def removal_reason_counts(outcomes: DataFrame) -> DataFrame:
    """Trips per first failed rule, plus raw and valid totals; reasons without trips show 0."""
    counts = [F.count(F.lit(1)).alias("raw"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid")]
    counts += [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REMOVAL_REASONS]
    one_row = outcomes.agg(*counts)
    names = ["raw", "valid", *REMOVAL_REASONS]
    return one_row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).cast("bigint").alias("trips")) for n in names]))
    )


def trip_rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNotNull()).select("id", "reason", "kept_id")


def quality_by_load(outcomes: DataFrame) -> DataFrame:
    """Per load time: staged rows, ids reaching silver and the difference."""
    agg = outcomes.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(F.col("reason").isNull(), 1)).alias("silver_trips")
    )
    return agg.select(
        "loaded_at",
        F.col("raw_rows").cast("bigint"),
        F.col("silver_trips").cast("bigint"),
        (F.col("raw_rows") - F.col("silver_trips")).cast("bigint").alias("removed"),
    )


def _differs(c: str) -> Column:
    """True when a group holds two different values of c, null counting as a value."""
    two_values = F.coalesce(F.min(c) != F.max(c), F.lit(False))
    some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return two_values | some_null


def duplicate_trip_groups(required: DataFrame) -> DataFrame:
    """Groups of two or more rows sharing the duplicate key and the columns that disagree inside them."""
    compared = sorted(DUPLICATE_COMPARED)
    agg = required.groupBy(*DUPLICATE_KEY).agg(
        F.min("id").alias("kept_id"),
        F.max("id").alias("max_id"),
        F.count(F.lit(1)).alias("row_count"),
        *[_differs(c).alias(f"_d_{c}") for c in compared],
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in compared]))
    return agg.where(F.col("row_count") >= 2).select(
        "kept_id", "max_id", F.col("row_count").cast("bigint"), differing.alias("differing_columns")
    )


def unknown_zone_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per role and referenced zone id without a usable zone row: trip count and issue."""
    roles = staged.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pulocationid").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dolocationid").alias("location_id")),
            )
        )
    ).where(F.col("location_id").isNotNull())
    per_id = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    status = zones.where(F.col("location_id").isNotNull()).groupBy(F.col("location_id").alias("_zone_id")).agg(
        (F.count("borough") > 0).alias("_has_borough")
    )
    joined = join_dimension(per_id, status, F.col("location_id") == F.col("_zone_id"), "left")
    unusable = joined.where(~F.coalesce(F.col("_has_borough"), F.lit(False)))
    issue = F.when(F.col("_zone_id").isNull(), F.lit("missing")).otherwise(F.lit("no_borough"))
    return unusable.select("role", "location_id", issue.alias("issue"), "trips")


def late_arrivals_by_load(staged: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Per load time: rows, rows loaded more than threshold_hours after pickup, worst lag in hours."""
    lag = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(wall_clock(F.col("tpep_pickup_datetime")))) / F.lit(
        3_600_000_000.0
    )
    agg = staged.withColumn("_lag", lag).groupBy("loaded_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("_lag") > threshold_hours, 1)).cast("bigint").alias("late_rows"),
        F.max("_lag").alias("max_lag_hours"),
    )
    return agg


def out_of_range_pickups(staged: DataFrame, start: str = COVERED_START, end: str = COVERED_END) -> DataFrame:
    """Trips whose pickup lies before start or after end (inclusive range, wall clock)."""
    pickup = F.col("tpep_pickup_datetime")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    side = F.when(pickup < lo, F.lit("before")).otherwise("after")
    return staged.where((pickup < lo) | (pickup > hi)).select("id", "tpep_pickup_datetime", side.alias("side"))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, in one pass."""
    one_row = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"_n{i}")).cast("bigint").alias("null_count"),
            F.col("_rows").cast("bigint").alias("row_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def latest_audit(audit: DataFrame) -> DataFrame:
    """Per source name: rows_loaded of its latest audit row (greatest loaded_at, then id)."""
    return audit.groupBy("source_name").agg(
        F.max_by("rows_loaded", F.struct("loaded_at", "id")).alias("last_rows_loaded")
    )


def load_history_summary(audit: DataFrame) -> DataFrame:
    return audit.groupBy("source_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("loads"),
        F.sum("rows_loaded").cast("bigint").alias("total_rows_loaded"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("rows_loaded", F.struct("loaded_at", "id")).cast("bigint").alias("last_rows_loaded"),
    )


def file_data_lines(lines: DataFrame) -> DataFrame:
    """Per landed file: its number of data lines (line_number > 1)."""
    return lines.groupBy("file_name").agg(
        F.count(F.when(F.col("line_number") > 1, 1)).cast("bigint").alias("file_rows")
    )


def audit_file_reconcile(audit: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed files that the audit knows: audited rows of the latest load versus data lines present."""
    latest = latest_audit(audit).select(F.col("source_name").alias("file_name"), F.col("last_rows_loaded"))
    joined = file_data_lines(lines).join(latest, "file_name", "inner")
    return joined.select(
        "file_name",
        F.col("last_rows_loaded").cast("bigint").alias("audited_rows"),
        "file_rows",
        (F.col("last_rows_loaded") == F.col("file_rows")).alias("matches"),
    )


def implausible_speed_trips(valid: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Valid trips whose mean speed (distance over duration) exceeds max_mph.

    The rules bound distance and require a positive duration, but a 400-mile
    trip that lasts five minutes passes them; this lists such trips for review.
    """
    hours = duration_seconds(F.col("pickup_at"), F.col("dropoff_at")) / F.lit(3600.0)
    speed = F.col("trip_distance") / hours
    return valid.select(
        "id", "pickup_at", "trip_distance", "trip_duration_minutes", speed.alias("speed_mph")
    ).where(F.col("speed_mph") > max_mph)


def total_amount_mismatches(staged: DataFrame) -> DataFrame:
    """Staged trips whose total differs from the sum of its parts, and how many parts are missing."""
    parts = [F.coalesce(c, F.lit(0)) for c in TOTAL_PARTS]
    missing = [F.col(c).isNull().cast("int") for c in TOTAL_PARTS]
    total = reduce(add, parts).cast("decimal(14,2)")
    return staged.select(
        "id",
        "total_amount",
        total.alias("parts_total"),
        (F.col("total_amount") - total).cast("decimal(14,2)").alias("difference"),
        reduce(add, missing).alias("missing_parts"),
    ).where("difference <> 0")

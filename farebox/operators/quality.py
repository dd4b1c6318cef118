"""Silver quality steps: typing, required fields, duplicate removal, derived fields, rules.

Deduplication runs before the business rules, so a trip whose surviving copy
fails a rule is lost even when a later copy would pass.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.trips import (
    duration_seconds,
    payment_label,
    pickup_date,
    pickup_hour,
    tip_percentage,
    trip_duration_minutes,
    wall_clock,
)
from farebox.schemas import (
    DEFAULT_RULES,
    DUPLICATE_KEY,
    REQUIRED_FIELDS,
    TRIP_FIELDS,
    TripRules,
)

TYPED_COLUMNS: tuple[str, ...] = (
    "id",
    *[f.silver for f in TRIP_FIELDS],
    "bronze_ingested_at",
    "source_system",
)
DERIVED_COLUMNS: tuple[str, ...] = (
    "trip_duration_minutes",
    "pickup_date",
    "pickup_hour",
    "payment_label",
    "tip_percentage",
)


def typed_trips(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and cast bronze trip fields to silver names and types.

    Distances and amounts become doubles, trip times timestamps of the same
    wall-clock value.  Keeps id and lineage; extra bronze columns in keep are
    carried along (for example loaded_at).
    """
    cols = [F.col("id")]
    for f in TRIP_FIELDS:
        c = F.col(f.source)
        if f.kind == "timestamp":
            c = wall_clock(c)
        elif f.kind in ("distance", "money"):
            c = c.cast("double")
        cols.append(c.alias(f.silver))
    cols.append(F.col("ingested_at").alias("bronze_ingested_at"))
    cols.append(F.col("source_system"))
    cols.extend(F.col(k) for k in keep)
    return bronze.select(*cols)


def has_required_fields(columns: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def required_fields(typed: DataFrame, columns: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows missing any required field; other nulls are allowed."""
    return typed.where(has_required_fields(columns))


def first_ids(df: DataFrame, key: tuple[str, ...] = DUPLICATE_KEY) -> DataFrame:
    """Lowest id per duplicate key, key columns renamed _k0, _k1, ...

    A grouped aggregate, combined per task before the shuffle, so even a
    duplicate group holding a large share of all rows costs one partial row
    per task.
    """
    return df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(
        F.min("id").alias("_first_id")
    )


def key_equals(df: DataFrame, firsts: DataFrame, key: tuple[str, ...] = DUPLICATE_KEY) -> Column:
    """Null-safe equality of df's key columns with first_ids' renamed ones."""
    cond = None
    for i, k in enumerate(key):
        term = df[k].eqNullSafe(firsts[f"_k{i}"])
        cond = term if cond is None else cond & term
    return cond


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality on every duplicate-key column."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in DUPLICATE_KEY])


def dedup_trips(df: DataFrame, key: tuple[str, ...] = DUPLICATE_KEY) -> DataFrame:
    """One row per duplicate key, the lowest id surviving (ids are unique).

    The lowest id per key comes from a pre-aggregated grouping; since ids are
    unique, a row survives exactly when its id is one of those minimums, so
    rows are kept by a semi-join on id alone, which has no hot key even when
    one trip is repeated very many times.
    """
    firsts = first_ids(df, key).select("_first_id")
    return df.join(firsts, df["id"] == firsts["_first_id"], "left_semi")


def with_derived_fields(df: DataFrame) -> DataFrame:
    """Duration in minutes, pickup day and hour, payment label and tip percentage."""
    return df.withColumns(
        {
            "trip_duration_minutes": trip_duration_minutes(F.col("pickup_at"), F.col("dropoff_at")),
            "pickup_date": pickup_date(F.col("pickup_at")),
            "pickup_hour": pickup_hour(F.col("pickup_at")),
            "payment_label": payment_label(F.col("payment_type")),
            "tip_percentage": tip_percentage(F.col("tip_amount"), F.col("fare_amount")),
        }
    )


def rule_checks(rules: TripRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """Named silver rules in application order; a null input fails its rule."""
    return [
        ("passengers", F.col("passenger_count").between(rules.min_passengers, rules.max_passengers)),
        ("distance", (F.col("trip_distance") > 0) & (F.col("trip_distance") <= rules.max_distance)),
        (
            "negative_fare_or_total",
            (F.col("fare_amount") >= rules.min_fare) & (F.col("total_amount") >= rules.min_total),
        ),
        ("duration", duration_seconds(F.col("pickup_at"), F.col("dropoff_at")) > 0),
    ]


def valid_trips(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows passing every silver business rule; plain comparisons, so that they reach the scan."""
    for _, check in rule_checks(rules):
        df = df.where(check)
    return df

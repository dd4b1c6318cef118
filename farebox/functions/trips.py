"""Derived trip fields and trip-level predicates, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import DEFAULT_RULES, PAYMENT_LABELS, UNKNOWN_PAYMENT, TripRules


def wall_clock(ts: Column) -> Column:
    """A zone-less trip time as a timestamp with the same wall-clock value.

    Requires the session time zone to be UTC (see farebox.session.use_wall_clock).
    """
    return ts.cast("timestamp")


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end; negative when end precedes start."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def trip_duration_minutes(start: Column, end: Column) -> Column:
    """Minutes from start to end, unrounded; null if either time is null."""
    return duration_seconds(start, end) / F.lit(60.0)


def pickup_date(ts: Column) -> Column:
    return F.to_date(ts)


def pickup_hour(ts: Column) -> Column:
    return F.hour(ts)


def payment_label(code: Column) -> Column:
    """Report label of a payment code; unlisted codes and null are 'Unknown'.

    Codes match on their text, so an integer 2 and the text '2' are both 'Cash'.
    """
    text_code = code.cast("string")
    label = None
    for value, text in PAYMENT_LABELS.items():
        label = (F.when if label is None else label.when)(text_code == F.lit(str(value)), F.lit(text))
    return label.otherwise(F.lit(UNKNOWN_PAYMENT))


def tip_percentage(tip: Column, fare: Column) -> Column:
    """tip / fare * 100 rounded half up to two places when fare > 0, else 0.

    A null tip with a positive fare gives null; a null fare gives 0.
    """
    return F.when(fare > 0, F.round(tip / fare * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def basic_validity_flag(
    passengers: Column,
    distance: Column,
    fare: Column,
    total: Column,
    rules: TripRules = DEFAULT_RULES,
) -> Column:
    """Plausible passengers, positive distance, non-negative fare and total; no distance cap.

    False, never null, when any input is null.
    """
    predicate = (
        passengers.between(rules.min_passengers, rules.max_passengers)
        & (distance > 0)
        & (fare >= rules.min_fare)
        & (total >= rules.min_total)
    )
    return F.coalesce(predicate, F.lit(False))

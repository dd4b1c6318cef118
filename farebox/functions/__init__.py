"""Column expressions: parsing of landed text, derived trip fields, exact measures."""

from farebox.functions.measures import exact_sum, rounded_mean, to_money, to_distance
from farebox.functions.parsing import (
    FieldParse,
    blank_to_null,
    lenient_decimal,
    lenient_int,
    lenient_timestamp,
    parse_flag,
    zone_default,
    zone_id,
)
from farebox.functions.trips import (
    basic_validity_flag,
    duration_seconds,
    payment_label,
    pickup_date,
    pickup_hour,
    tip_percentage,
    trip_duration_minutes,
    wall_clock,
)

__all__ = [
    "FieldParse",
    "basic_validity_flag",
    "blank_to_null",
    "duration_seconds",
    "exact_sum",
    "lenient_decimal",
    "lenient_int",
    "lenient_timestamp",
    "parse_flag",
    "payment_label",
    "pickup_date",
    "pickup_hour",
    "rounded_mean",
    "tip_percentage",
    "to_distance",
    "to_money",
    "trip_duration_minutes",
    "wall_clock",
    "zone_default",
    "zone_id",
]

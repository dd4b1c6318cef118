"""Lenient parsing of landed CSV text into staging types.

Every parser returns a FieldParse: the typed value and a flag that is true
when the text is present but cannot be read as the staging type.  Empty text
and missing fields are null and never malformed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import FLAG_MAX_LENGTH

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Date and time after 'T' became a space and the fraction was cut.
DATETIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"

_INT_LOW = -2147483649.0  # exclusive bounds of a value that truncates into int range
_INT_HIGH = 2147483648.0


@dataclass(frozen=True)
class FieldParse:
    value: Column
    malformed: Column


def blank_to_null(text: Column) -> Column:
    """Empty text becomes null; null stays null."""
    return F.nullif(text, F.lit(""))


def lenient_int(text: Column) -> FieldParse:
    """Read a number and truncate it toward zero: '2.0' is 2, '-1.9' is -1, '1e2' is 100."""
    s = blank_to_null(text)
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    in_range = (number > F.lit(_INT_LOW)) & (number < F.lit(_INT_HIGH))
    value = F.when(in_range, number.cast("int"))
    return FieldParse(value, s.isNotNull() & value.isNull())


def lenient_decimal(text: Column, precision: int, scale: int) -> FieldParse:
    """Store a number at the column's scale, rounding half away from zero ('2.675' is 2.68)."""
    s = blank_to_null(text)
    value = text.try_cast(f"decimal({precision},{scale})")
    return FieldParse(value, s.isNotNull() & value.isNull())


def lenient_timestamp(text: Column) -> FieldParse:
    """'T' becomes a space and everything from the first '.' is cut; the rest is a wall-clock time."""
    s = blank_to_null(text)
    cleaned = F.substring_index(F.replace(s, F.lit("T"), F.lit(" ")), ".", 1)
    value = F.when(cleaned.rlike(DATETIME_PATTERN), cleaned.try_cast("timestamp_ntz"))
    return FieldParse(value, s.isNotNull() & value.isNull())


def parse_flag(text: Column) -> FieldParse:
    """The store-and-forward flag keeps its text; longer than the column allows is malformed."""
    s = blank_to_null(text)
    return FieldParse(s, s.isNotNull() & (F.length(s) > F.lit(FLAG_MAX_LENGTH)))


def zone_id(text: Column) -> Column:
    """Integer value of a zone id text with surrounding blanks ignored ('007' is 7), else null."""
    return F.trim(text).try_cast("int")


def zone_default(text: Column, default: str) -> Column:
    """Null or empty attribute text becomes the default; other text is kept exactly."""
    return F.coalesce(blank_to_null(text), F.lit(default))

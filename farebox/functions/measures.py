"""Exact report measures.

Silver stores amounts as doubles.  Reports cast them back to their source
decimal scale, sum exactly, divide at high precision and round half away from
zero to two places, so results do not depend on summation order or on how
rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(c: Column) -> Column:
    """A double amount back at cent scale."""
    return c.cast("decimal(18,2)")


def to_distance(c: Column) -> Column:
    return c.cast("decimal(18,4)")


def exact_sum(value: Column) -> Column:
    """Exact sum of a decimal column, rounded to two places, as double."""
    return F.round(F.sum(value), 2).cast("double")


def rounded_quotient(total: Column, count: Column) -> Column:
    """A decimal total (up to four places) over a whole number, rounded to two places; null if that is 0.

    Rounds once, half away from zero, in whole numbers.
    """
    count = F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    units = (F.abs(total) * F.lit(10_000)).cast("decimal(38,0)")  # hundredths of a hundredth
    hundredths = F.call_function("div", units + 50 * count, 100 * count)
    return F.signum(total) * hundredths / F.lit(100.0)


def rounded_mean(value: Column, divisor: int = 1) -> Column:
    """Mean of a decimal column over its non-null rows, divided by divisor, rounded to two places; null if all are null."""
    return rounded_quotient(F.sum(value), F.count(value) * F.lit(divisor))

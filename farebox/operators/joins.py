"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the dimension has at most max_rows rows.  Reads at most max_rows + 1 rows."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    small: bool | None = None,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when it is small.

    small, when known already (for example from an earlier check of the same
    table), skips the size check.  Larger dimensions fall back to a shuffle
    join, where adaptive execution splits skewed keys.
    """
    if small is None:
        small = fits_broadcast(dim, max_rows)
    side = F.broadcast(dim) if small else dim
    return fact.join(side, on, how)

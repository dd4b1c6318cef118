"""Extracting the earliest trips of a time range, as a source download does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_range_extract(df: DataFrame, time_col: str, start: str, end: str, n: int, tie: str = "id") -> DataFrame:
    """The first n rows by time_col (ties by `tie`) with start <= time_col <= end; not a sample.

    The range filter reaches the scan; the limit runs as a per-task top-n and one merge.
    """
    t = F.col(time_col)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return df.where(t.between(lo, hi)).orderBy(t.asc(), F.col(tie).asc()).limit(n)

"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("trip_records", "next_year_trips", "trip_file_lines", "zone_lookup", "load_audit")
CLOCK_COLUMNS = {"processed_at", "ingested_at", "bronze_ingested_at"}


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_as_multiset(columns: list[str], rows, keep: list[str]) -> Counter:
    idx = [columns.index(c) for c in keep]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same_rows(df, source_dir: str, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows on their shared non-clock columns."""
    d_cols, d_rows = duck_rows(source_dir, sql)
    s_cols = df.columns
    shared = [c for c in s_cols if c in d_cols and c not in CLOCK_COLUMNS]
    assert shared, "no shared columns"
    s_rows = [tuple(r) for r in df.collect()]
    left = rows_as_multiset(s_cols, s_rows, shared)
    right = rows_as_multiset(d_cols, d_rows, shared)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_sql = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} vs {sum(right.values())} rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
        )

"""Table profiles and previews."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count) for named tables; the count jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        counts = {name: pool.submit(df.count) for name, df in tables.items()}
        rows = [(name, counts[name].result(), len(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def table_preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """n rows of a table with all columns; the first n in order when an order is given."""
    if order:
        return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
    return df.limit(n)

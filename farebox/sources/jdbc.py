"""Relational staging tables over JDBC: parallel snapshot reads and truncating reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per insert batch when reloading a staging table.
INSERT_BATCH_SIZE = 5000


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split_column: str = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table with its source types, split into num_partitions range reads on split_column.

    The bounds come from one min/max query; every row is read exactly once
    whatever the split, because the first and last ranges are open-ended.
    """
    bounds_query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


def jdbc_reload(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = INSERT_BATCH_SIZE,
    writers: int | None = None,
) -> None:
    """Create the table if missing, empty it, and insert the rows in batches.

    Overwrite with truncate keeps the table's definition and removes its rows
    before inserting, so loading twice leaves the same rows.
    """
    out = df if writers is None else df.repartition(writers)
    (
        out.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


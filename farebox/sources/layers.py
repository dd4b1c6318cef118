"""Path-addressed layer tables: <root>/<layer>/<table>.

An overwrite replaces the rows and the schema of a table.  The format is a
parameter (Parquet by default); Delta can be passed where its jars are present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.session import new_run_folder


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_layer(
    df: DataFrame,
    root: str,
    layer: str,
    table: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> str:
    """Write a layer table, replacing rows and schema unless mode says otherwise."""
    path = layer_path(root, layer, table)
    writer = df.write.format(fmt).mode(mode)
    if fmt == "delta" and mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_layer(spark: SparkSession, root: str, layer: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a layer table."""
    return spark.read.format(fmt).load(layer_path(root, layer, table))


def scratch_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write an intermediate table to a fresh run folder and read it back, so that what it came from may change."""
    path = new_run_folder(df.sparkSession, name)
    df.write.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def publish_alias(
    spark: SparkSession, root: str, layer: str, table: str, alias: str, fmt: str = "parquet"
) -> str:
    """Copy the stored snapshot of a table under a second name."""
    return write_layer(read_layer(spark, root, layer, table, fmt), root, layer, alias, fmt)


def layer_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run ad-hoc SQL over named views.  SQL may also read a path, as FROM parquet.`<path>`."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

"""Helpers shared by the corpus operators: stored intermediate tables, word patterns, ranks in groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import new_run_folder

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# Makes Spark delete the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Lets Spark filter tables from this size on before a shuffle join.
EARLY_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1m"}


def stored(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write a table to a fresh folder in the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a read and no recomputation,
    and everything that reads the table sees the same rows.  The shuffle files
    behind it are of no more use then and go at once, not when memory runs short.
    `settings` are Spark options for this one query.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    settings = {SHUFFLE_CLEANUP: "true", **(settings or {})}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> Iterator[DataFrame]:
    """A stored table that goes again when it is no longer read, to make room for those built from it."""
    table = stored(df, name, settings)
    yield table
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table.inputFiles()[0]).getParent()
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bound(value: Column, use) -> Column:
    """Evaluate `value` once per row and hand it to `use`, which may refer to it many times."""
    return F.transform(F.array(value), use)[0]


def ranked_in_groups(df: DataFrame, group: str, order: list[str], name: str = "rank") -> DataFrame:
    """Add the 0-based position of each row inside its group, in the given order.

    `group` must hold no null.  A group may be of any size: rows are dealt by
    range over group and order, so a large group spreads over many tasks.  The
    dealt rows are stored once; each stretch of a group inside a partition is
    then shifted by the rows that the group has in earlier partitions.  The
    table of stretches has at most one row per partition and group.
    Rows that tie on all order columns get distinct positions.  `df` is read
    twice, since range boundaries come from a sample: store it first if it is dear.
    """
    dealt = stored(
        df.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()),  # partition in the upper bits, row below
        "ranked",
    )
    part = F.shiftright("_at", 33)
    stretches = dealt.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stretches.select(
        F.col(group).alias("_group"), "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        dealt.withColumn("_part_of", part)
        .join(shifts, (F.col(group) == F.col("_group")) & (F.col("_part_of") == F.col("_part")))
        .withColumn(name, F.col("_at") + F.col("_shift"))
        .drop("_at", "_part_of", "_group", "_part", "_shift")
    )

"""Compare two tables: rows that one has and the other lacks, and report rows that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups into which rows fall by hash; two tables are compared in full only in those where they differ.
HASH_GROUPS = 1 << 14


def _both(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of both tables with _n, 1 for `old` and -1 for `new`, and two hashes of the row."""
    both = old.select(*columns, F.lit(1).alias("_n")).unionAll(new.select(*columns, F.lit(-1).alias("_n")))
    # Spark's hash passes over nulls, so which columns are null is hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return both.withColumns({"_a": F.xxhash64(nulls, *columns), "_b": F.xxhash64(*columns[::-1], nulls)})


def uneven_groups(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Hash groups (_group) in which the rows of two tables differ.

    Hashes are added up per group, those of `new` taken away: rows that both
    have cancel out, in any order and as often as they stand there.  A task
    sends one row per group, however many rows it reads.  With two hashes of
    64 bits, different rows do not come to the same sums.
    """
    # Added in halves of 32 bits, no sum grows too large for a long.
    halves = [half * F.col("_n") for h in ("_a", "_b") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(0xFFFFFFFF))]
    sums = _both(old, new, columns).groupBy(F.pmod("_a", F.lit(HASH_GROUPS)).alias("_group")).agg(
        *[F.sum(half).alias(f"_{k}") for k, half in enumerate(halves)]
    )
    return sums.where("_0 <> 0 or _1 <> 0 or _2 <> 0 or _3 <> 0").select("_group")


def row_differences(old: DataFrame, new: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row with missing_rows, which only `old` has, and extra_rows, which only `new` has.

    A row is all of `columns` (those of `old`, unless named); nulls are equal,
    and a row that stands n times in a table counts n times.  Only rows of hash
    groups that differ are shuffled.
    """
    columns = columns or old.columns
    groups = [row[0] for row in uneven_groups(old, new, columns).collect()]  # at most HASH_GROUPS small numbers
    uneven = _both(old, new, columns).where(F.pmod("_a", F.lit(HASH_GROUPS)).isin(groups))
    surplus = uneven.groupBy(*columns).agg(F.sum("_n").alias("_n"))
    count = lambda value: F.coalesce(F.sum(F.greatest(value, F.lit(0))), F.lit(0)).cast("bigint")
    return surplus.agg(count(F.col("_n")).alias("missing_rows"), count(-F.col("_n")).alias("extra_rows"))


def same_rows(old: DataFrame, new: DataFrame, columns: list[str] | None = None) -> bool:
    """Whether two tables hold the same rows equally often."""
    return uneven_groups(old, new, columns or old.columns).isEmpty()


def changed_groups(before: DataFrame, after: DataFrame, groups: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a report that were added, removed or changed: its groups, change, and the rows as structs before and after.

    A report has one row per combination of its groups, where nulls are equal.
    """
    row = F.struct(*[c for c in before.columns if c not in (*groups, *ignored)])
    sides = [df.select(*groups, F.lit(n).alias("_side"), row.alias("_row")) for n, df in enumerate((before, after))]
    held = [F.max(F.when(F.col("_side") == n, F.col("_row"))).alias(name) for n, name in enumerate(("before", "after"))]
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    found = sides[0].unionByName(sides[1]).groupBy(*groups).agg(*held)
    return found.where(~F.col("before").eqNullSafe(F.col("after"))).withColumn("change", change)

"""Keep staged trips, silver and gold in step when a load arrives, is taken back, or zones are corrected.

A store is a root folder with these tables:

* staging/trip_records: staged trips by pickup month
* bronze/taxi_zones_csv: the zones that silver was enriched with
* silver/trips_enriched: silver by pickup month
* gold/daily_totals: sums per day and smallest report group, from which the reports are added up
* gold/...: the six report tables

Copies of one trip have the same pickup time, so a load can only change
silver in the months of its own pickups.  Only those are read again, and only
if silver loses rows are they written again.  Every step can be repeated:
a job that stopped halfway is run again and ends as if it had never stopped.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.measures import rounded_quotient, to_distance, to_money
from farebox.functions.trips import duration_seconds
from farebox.operators.compare import changed_groups, same_rows
from farebox.operators.enrich import known_zone_trips
from farebox.operators.joins import fits_broadcast, join_dimension
from farebox.operators.lineage import processing_lineage
from farebox.operators.quality import key_match, required_fields, typed_trips, valid_trips, with_derived_fields
from farebox.operators.ranking import top_pickup_zones
from farebox.operators.reports import data_quality_summary
from farebox.plans.refresh import BRONZE, GOLD, SILVER, run_together
from farebox.plans.silver import SILVER_COLUMNS, SILVER_SCHEMA, bronze_trips, trips_enriched
from farebox.schemas import (
    BRONZE_ZONES,
    DUPLICATE_KEY,
    GOLD_LAYER,
    SILVER_LAYER,
    SILVER_TRIPS,
    STAGED_TRIP_COLUMNS,
    STAGED_TRIP_SCHEMA,
    ZONE_ATTRIBUTES,
)
from farebox.sources.layers import layer_path, read_layer, scratch_table, write_layer

STAGING = "staging"
STAGED_TRIPS = "trip_records"
DAILY_TOTALS = "daily_totals"
# Calendar unit by which a store's tables are divided.  Days suit a store whose months are too large to write again.
UNIT = "month"
# Lets a task write this many periods side by side, for which Spark would otherwise sort its rows.
SIDE_BY_SIDE = ("spark.sql.maxConcurrentOutputFileWriters", "16")

TOTALS_SCHEMA = (
    "pickup_date date, pickup_hour int, pickup_borough string, pickup_zone string, payment_label string, trips bigint, "
    "revenue decimal(28,2), fares decimal(28,2), distance decimal(28,4), seconds decimal(28,0), "
    "tip_percent decimal(34,2), tip_percents bigint"
)
TOTALS_GROUPS = ["pickup_date", "pickup_hour", "pickup_borough", "pickup_zone", "payment_label"]

# Report tables that are sums over groups: their groups and measures in column order.
SUMMED_REPORTS: dict[str, tuple[list[str], list[str]]] = {
    "revenue_by_borough_hour": (
        ["pickup_borough", "pickup_hour"],
        ["trip_count", "total_revenue", "avg_total_amount", "avg_tip_percentage", "avg_trip_distance"],
    ),
    "zone_performance": (
        ["pickup_borough", "pickup_zone"],
        ["trip_count", "total_revenue", "avg_duration_minutes", "avg_trip_distance"],
    ),
    "payment_summary": (["payment_label"], ["trip_count", "total_revenue", "avg_tip_percentage", "avg_fare_amount"]),
    "revenue_by_date": (
        ["pickup_date"],
        ["trip_count", "total_revenue", "avg_total_amount", "avg_fare_amount", "avg_trip_distance"],
    ),
}
CLOCK = ("processed_at", "bronze_ingested_at")


# Tables by period --------------------------------------------------------------------------


def with_period(df: DataFrame, time: str) -> DataFrame:
    return df.withColumn("period", F.date_trunc(UNIT, time).cast("date"))


def in_periods(df: DataFrame, periods: list[date | None]) -> DataFrame:
    """Rows of some periods; only their files are read."""
    known = F.col("period").isin([p for p in periods if p is not None])
    return df.where(known | F.col("period").isNull() if None in periods else known)


def periods_of(df: DataFrame) -> list[date | None]:
    """The different periods of a table: small values, and no more than the calendar has."""
    return [row[0] for row in df.select("period").distinct().collect()]


def write_periods(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    """Write rows by period.  Small periods share a task and large ones are split.  With `overwrite`, others stay."""
    writer = df.hint("rebalance", "period").write.format(fmt).mode(mode).partitionBy("period")
    writer.option("partitionOverwriteMode", "dynamic").save(path)


def copy_periods(stored: DataFrame, path: str, fmt: str) -> None:
    """Write the rows of a stored table by period, each task those that it reads.

    Spark reads a stored table in large pieces, so there are few files for a period without moving any row.
    """
    conf, (option, writers) = stored.sparkSession.conf, SIDE_BY_SIDE
    before = conf.get(option)
    conf.set(option, writers)
    try:
        writer = stored.write.format(fmt).mode("overwrite").partitionBy("period")
        writer.option("partitionOverwriteMode", "dynamic").save(path)
    finally:
        conf.set(option, before)


def replace_periods(df: DataFrame, path: str, periods: list[date | None], fmt: str) -> None:
    """Make `df` all that a table holds for `periods`.  `df` may come from the same table."""
    kept = scratch_table(df, "periods", fmt)
    copy_periods(kept, path, fmt)
    for period in set(periods) - set(periods_of(kept)):
        # An emptied period keeps its folder, with no rows in it.
        kept.where("false").drop("period").write.format(fmt).mode("overwrite").save(
            f"{path}/period={period or '__HIVE_DEFAULT_PARTITION__'}"
        )


def read_periods(spark: SparkSession, root: str, layer: str, table: str, schema: str, fmt: str) -> DataFrame:
    return spark.read.schema(f"{schema}, period date").format(fmt).load(layer_path(root, layer, table))


def staged_table(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Staged trips and their period."""
    return read_periods(spark, root, STAGING, STAGED_TRIPS, STAGED_TRIP_SCHEMA, fmt)


def silver_table(spark: SparkSession, root: str, fmt: str = "parquet", periods: list[date | None] | None = None) -> DataFrame:
    """Silver, or its rows of some periods."""
    whole = read_periods(spark, root, SILVER, SILVER_TRIPS, SILVER_SCHEMA, fmt)
    return (whole if periods is None else in_periods(whole, periods)).select(*SILVER_COLUMNS)


def totals_table(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_periods(spark, root, GOLD, DAILY_TOTALS, TOTALS_SCHEMA, fmt)


# Gold ---------------------------------------------------------------------------------------


def daily_totals(silver: DataFrame) -> DataFrame:
    """Exact sums of silver rows per day, hour, pickup zone and payment label."""
    seconds = duration_seconds(F.col("pickup_at"), F.col("dropoff_at")).cast("decimal(18,0)")
    sums = {
        "revenue": to_money(F.col("total_amount")),
        "fares": to_money(F.col("fare_amount")),
        "distance": to_distance(F.col("trip_distance")),
        "seconds": seconds,
        "tip_percent": F.col("tip_percentage").cast("decimal(24,2)"),
    }
    return silver.groupBy(*TOTALS_GROUPS).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(value).alias(name) for name, value in sums.items()],
        F.count("tip_percentage").alias("tip_percents"),
    )


def summed_reports(totals: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """The four report tables that daily totals add up to, equal to those made from silver."""
    trips = F.sum("trips")
    measures = {
        "trip_count": trips.cast("bigint"),
        "total_revenue": F.round(F.sum("revenue"), 2).cast("double"),
        "avg_total_amount": rounded_quotient(F.sum("revenue"), trips),
        "avg_fare_amount": rounded_quotient(F.sum("fares"), trips),
        "avg_trip_distance": rounded_quotient(F.sum("distance"), trips),
        "avg_duration_minutes": rounded_quotient(F.sum("seconds"), 60 * trips),
        "avg_tip_percentage": rounded_quotient(F.sum("tip_percent"), F.sum("tip_percents")),
    }
    return {
        name: processing_lineage(totals.groupBy(*groups).agg(*[measures[m].alias(m) for m in columns]), as_of, GOLD_LAYER)
        for name, (groups, columns) in SUMMED_REPORTS.items()
    }


def six_reports(spark: SparkSession, root: str, staged: DataFrame, as_of: datetime, fmt: str) -> dict[str, DataFrame]:
    """All gold tables of a store from its daily totals, silver and staged trips."""
    found = summed_reports(totals_table(spark, root, fmt), as_of)
    found["top_pickup_zones"] = top_pickup_zones(found["zone_performance"])
    found["data_quality_summary"] = data_quality_summary(staged, silver_table(spark, root, fmt), as_of)
    return found


def refresh_gold(
    spark: SparkSession, root: str, periods: list[date | None], staged: DataFrame, as_of: datetime, fmt: str = "parquet"
) -> DataFrame:
    """Bring the daily totals of some periods and with them all six reports up to date; returns the report rows that changed.

    table_name, group_1 and group_2 (as text), change (added, removed or
    changed), and the row's trip_count and total_revenue before and after.
    Tables without any change are left as they are.
    """
    if periods:
        totals = with_period(daily_totals(silver_table(spark, root, fmt, periods)), "pickup_date")
        replace_periods(totals, layer_path(root, GOLD, DAILY_TOTALS), periods, fmt)
    new = six_reports(spark, root, staged, as_of, fmt)
    changes = []
    for name, (groups, _) in SUMMED_REPORTS.items():
        found = changed_groups(read_layer(spark, root, GOLD, name, fmt), new[name], groups, ignored=("processed_at",))
        texts = [F.col(c).cast("string") for c in groups] + [F.lit(None).cast("string")]
        changes.append(
            found.select(
                F.lit(name).alias("table_name"),
                texts[0].alias("group_1"),
                texts[1].alias("group_2"),
                "change",
                F.col("before.trip_count").alias("trip_count_before"),
                F.col("after.trip_count").alias("trip_count_after"),
                F.col("before.total_revenue").alias("revenue_before"),
                F.col("after.total_revenue").alias("revenue_after"),
            )
        )
    report = scratch_table(reduce(DataFrame.unionAll, changes), "report-changes", fmt)

    def update(name: str, df: DataFrame) -> None:
        stored = read_layer(spark, root, GOLD, name, fmt)
        if not same_rows(stored, df, [c for c in df.columns if c not in CLOCK]):
            write_layer(df, root, GOLD, name, fmt)

    run_together(*[lambda name=name, df=df: update(name, df) for name, df in new.items()])
    return report


# The store ----------------------------------------------------------------------------------


def build_trips(staged: DataFrame, zones: DataFrame, root: str, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Build staging, zones and silver of a store; no trips at all are fine.  Returns silver."""
    spark = staged.sparkSession
    write_layer(zones, root, BRONZE, BRONZE_ZONES, fmt)
    dated = with_period(staged.select(*STAGED_TRIP_COLUMNS), "tpep_pickup_datetime")
    copy_periods(dated, layer_path(root, STAGING, STAGED_TRIPS), fmt)
    bronze = bronze_trips(staged_table(spark, root, fmt), as_of)
    enriched = trips_enriched(bronze, read_layer(spark, root, BRONZE, BRONZE_ZONES, fmt), as_of)
    write_periods(with_period(enriched, "pickup_at"), layer_path(root, SILVER, SILVER_TRIPS), fmt)
    return silver_table(spark, root, fmt)


def build_store(staged: DataFrame, zones: DataFrame, root: str, as_of: datetime, fmt: str = "parquet") -> None:
    """Build all tables of a store from staged trips and bronze zones."""
    spark = staged.sparkSession
    silver = build_trips(staged, zones, root, as_of, fmt)
    write_periods(with_period(daily_totals(silver), "pickup_date"), layer_path(root, GOLD, DAILY_TOTALS), fmt)
    reports = six_reports(spark, root, staged_table(spark, root, fmt), as_of, fmt)
    run_together(*[lambda name=name, df=df: write_layer(df, root, GOLD, name, fmt) for name, df in reports.items()])


def survivors_of_load(staged: DataFrame, loaded_at: datetime, zones: DataFrame, as_of: datetime) -> DataFrame:
    """Silver rows that depend on a load being there: id, of_load, the silver columns and period.

    `staged` holds the load and all other trips of its periods.  Rows with of_load
    are silver's with the load, the others are those that they displace.
    """
    bronze = bronze_trips(staged, as_of).withColumn("of_load", F.col("loaded_at") == F.lit(loaded_at))
    typed = required_fields(typed_trips(bronze, keep=("of_load",)))
    firsts = typed.groupBy(*DUPLICATE_KEY).agg(
        F.min("id").alias("with_load"), F.min(F.when(~F.col("of_load"), F.col("id"))).alias("without_load")
    )
    moved = firsts.where(~F.col("with_load").eqNullSafe(F.col("without_load")))
    ids = moved.select(F.explode(F.array("with_load", "without_load")).alias("_id")).where("_id is not null")
    survivors = typed.join(ids, F.col("id") == F.col("_id"), "left_semi")
    valid = processing_lineage(valid_trips(with_derived_fields(survivors)), as_of, SILVER_LAYER)
    return with_period(known_zone_trips(valid, zones).select("id", "of_load", *SILVER_COLUMNS), "pickup_at")


def revise_silver(
    spark: SparkSession, root: str, loaded_at: datetime, periods: list[date | None], with_load: bool, as_of: datetime, fmt: str
) -> DataFrame:
    """Bring silver to what it is with or without a load of some periods; returns survivors_of_load."""
    staged = in_periods(staged_table(spark, root, fmt), periods)
    zones = read_layer(spark, root, BRONZE, BRONZE_ZONES, fmt)
    survivors = scratch_table(survivors_of_load(staged, loaded_at, zones, as_of), "survivors", fmt)

    periods = periods_of(survivors)
    current = silver_table(spark, root, fmt, periods)
    coming = survivors.where(F.col("of_load") == with_load).select(*SILVER_COLUMNS)
    keys = survivors.select(*DUPLICATE_KEY).distinct()
    replaced = current.join(keys, key_match(current, keys), "left_semi")
    path = layer_path(root, SILVER, SILVER_TRIPS)
    if replaced.isEmpty():
        write_periods(with_period(coming, "pickup_at"), path, fmt, mode="append")
    elif not same_rows(replaced, coming, [c for c in SILVER_COLUMNS if c not in CLOCK]):
        others = current.join(keys, key_match(current, keys), "left_anti")
        replace_periods(with_period(others.unionByName(coming), "pickup_at"), path, periods, fmt)
    return survivors


def merge_load(spark: SparkSession, root: str, staged: DataFrame, loaded_at: datetime, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Add the trips that `staged` has from one load to staging and silver; returns survivors_of_load.

    Of equal trips the lowest id survives, whichever load it came with.
    Merging a load again changes nothing.
    """
    load = staged.where(F.col("loaded_at") == F.lit(loaded_at)).select(*STAGED_TRIP_COLUMNS)
    load = with_period(load, "tpep_pickup_datetime")
    periods = periods_of(load)
    there = in_periods(staged_table(spark, root, fmt), periods).select(F.col("id").alias("_id"))
    fresh = scratch_table(load.join(there, F.col("id") == F.col("_id"), "left_anti"), "load", fmt)
    write_periods(fresh, layer_path(root, STAGING, STAGED_TRIPS), fmt, mode="append")
    return revise_silver(spark, root, loaded_at, periods, True, as_of, fmt)


def add_load(spark: SparkSession, root: str, staged: DataFrame, loaded_at: datetime, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Merge a load and bring gold up to date; returns the report rows that changed (see refresh_gold)."""
    survivors = merge_load(spark, root, staged, loaded_at, as_of, fmt)
    return refresh_gold(spark, root, periods_of(survivors), staged_table(spark, root, fmt), as_of, fmt)


def remove_load(spark: SparkSession, root: str, loaded_at: datetime, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Take a load back, as if it had never come; returns id and change of the trips that left or entered silver.

    A trip of another load is restored if its surviving copy belonged to this
    one and it passes the rules itself.  Removing a load that is not there
    changes nothing.
    """
    staged = staged_table(spark, root, fmt)
    of_load = F.col("loaded_at") == F.lit(loaded_at)
    periods = periods_of(staged.where(of_load))
    survivors = revise_silver(spark, root, loaded_at, periods, False, as_of, fmt)
    refresh_gold(spark, root, periods_of(survivors), staged.where(~of_load), as_of, fmt)
    # Staging goes last: until then, a run that stopped can be repeated.
    rest = in_periods(staged, periods).where(~of_load)
    replace_periods(rest, layer_path(root, STAGING, STAGED_TRIPS), periods, fmt)
    return survivors.select("id", F.when(F.col("of_load"), "removed").otherwise("restored").alias("change")).distinct()


def changed_zone_ids(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids whose zone rows are not the same in two zone tables."""
    row = ["location_id", *ZONE_ATTRIBUTES]
    both = old.select(*row, F.lit(1).alias("_n")).unionAll(new.select(*row, F.lit(-1).alias("_n")))
    uneven = both.groupBy(*row).agg(F.sum("_n").alias("_n")).where("_n <> 0 and location_id is not null")
    return uneven.select("location_id").distinct()


def rows_by_pickup(silver: DataFrame, name: str) -> DataFrame:
    revenue = F.round(F.sum(to_money(F.col("total_amount"))), 2).cast("double")
    return silver.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias(f"rows_{name}"), revenue.alias(f"revenue_{name}"))


def correct_zones(spark: SparkSession, root: str, zones: DataFrame, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Enrich silver with other zones and bring gold up to date; returns rows and revenue per pickup zone id before and after.

    Only trips from or to a zone whose rows differ are worked out again, from
    staging, since silver lacks those that had no borough.  Location ids are
    part of the duplicate key, so these trips hold all their own copies.
    """
    before = scratch_table(rows_by_pickup(silver_table(spark, root, fmt), "before"), "pickups", fmt)
    ids = scratch_table(changed_zone_ids(read_layer(spark, root, BRONZE, BRONZE_ZONES, fmt), zones), "zone-ids", fmt)
    small = fits_broadcast(ids)

    def marked(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
        """Trips with _changed: whether one of their zones is among the ids."""
        for name, column in (("_p", pickup), ("_d", dropoff)):
            side = ids.select(F.col("location_id").alias(name))
            trips = join_dimension(trips, side, F.col(column) == F.col(name), "left", small=small)
        return trips.withColumn("_changed", F.col("_p").isNotNull() | F.col("_d").isNotNull()).drop("_p", "_d")

    staged = staged_table(spark, root, fmt)
    affected = marked(staged, "pulocationid", "dolocationid").where("_changed")
    silver = marked(silver_table(spark, root, fmt), "pickup_location_id", "dropoff_location_id")
    corrected = scratch_table(trips_enriched(bronze_trips(affected, as_of), zones, as_of), "corrected", fmt)
    times = corrected.select("pickup_at").union(silver.where("_changed").select("pickup_at"))
    periods = periods_of(with_period(times, "pickup_at"))
    if periods:
        others = in_periods(with_period(silver, "pickup_at"), periods).where("not _changed").select(*SILVER_COLUMNS)
        replaced = with_period(others.unionByName(corrected), "pickup_at")
        replace_periods(replaced, layer_path(root, SILVER, SILVER_TRIPS), periods, fmt)
        refresh_gold(spark, root, periods, staged, as_of, fmt)
        write_layer(scratch_table(zones, "zones", fmt), root, BRONZE, BRONZE_ZONES, fmt)
    after = rows_by_pickup(silver_table(spark, root, fmt), "after")
    report = before.join(after, "pickup_location_id", "full")
    columns = ["rows_before", "rows_after", "revenue_before", "revenue_after"]
    return report.select("pickup_location_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in columns])

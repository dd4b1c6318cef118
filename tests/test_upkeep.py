"""Stored tables after loads come, go or zones are corrected equal a build from scratch."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.plans import jobs, refresh, upkeep
from farebox.plans.silver import trips_enriched
from farebox.schemas import GOLD_TABLES
from farebox.session import new_run_folder
from farebox.sources import landing
from farebox.sources.layers import read_layer
from farebox.sources.zones import staged_zones

CLOCK = {"processed_at", "bronze_ingested_at"}


def rows(df):
    return Counter(map(tuple, df.select(*[c for c in df.columns if c not in CLOCK]).collect()))


def assert_store_equals_build(spark, root, staged, zones, as_of):
    """Silver and all six reports against the plain definitions over the same trips."""
    bronze = upkeep.bronze_trips(staged, as_of)
    silver = trips_enriched(bronze, zones, as_of)
    assert rows(upkeep.silver_table(spark, root)) == rows(silver)
    expected = refresh.gold_reports(bronze, silver, as_of)
    for name in GOLD_TABLES:
        assert rows(read_layer(spark, root, refresh.GOLD, name)) == rows(expected[name]), name


def contents(spark, root):
    """Every stored row, run times included."""
    gold = [read_layer(spark, root, refresh.GOLD, name) for name in GOLD_TABLES]
    tables = [upkeep.staged_table(spark, root), upkeep.silver_table(spark, root), *gold]
    return [Counter(map(tuple, table.collect())) for table in tables]


@pytest.fixture(scope="module")
def source(spark, data_dir):
    return jobs.TripSources.open(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def loads(source):
    return sorted(row[0] for row in source.staged.select("loaded_at").distinct().collect())


def test_adding_a_load(spark, source, loads):
    root = new_run_folder(spark, "test-add")
    latest = F.lit(loads[-1])
    upkeep.build_store(source.staged.where(F.col("loaded_at") < latest), source.zones, root, source.as_of)
    before = {name: read_layer(spark, root, refresh.GOLD, name).collect() for name in upkeep.SUMMED_REPORTS}
    changes = upkeep.add_load(spark, root, source.staged, loads[-1], source.as_of).collect()
    assert_store_equals_build(spark, root, source.staged, source.zones, source.as_of)

    expected = set()
    for name, (groups, measures) in upkeep.SUMMED_REPORTS.items():
        old, new = (
            {tuple(r[g] for g in groups): r for r in side} for side in (before[name], read_layer(spark, root, refresh.GOLD, name).collect())
        )
        for key in old.keys() | new.keys():
            a, b = ([side[key][m] for m in measures] if key in side else None for side in (old, new))
            if a != b:
                texts = [None if k is None else str(k) for k in key] + [None]
                expected.add((name, *texts[:2], "added" if not a else "removed" if not b else "changed", a and a[0], b and b[0], a and a[1], b and b[1]))
    assert {(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7]) for r in changes} == expected
    assert len(changes) == len(expected) > 0

    stored = contents(spark, root)
    assert upkeep.add_load(spark, root, source.staged, loads[-1], source.as_of.replace(year=2001)).isEmpty()
    assert contents(spark, root) == stored


def test_adding_to_an_empty_store(spark, source, loads):
    root = new_run_folder(spark, "test-empty")
    upkeep.build_store(source.staged.where("false"), source.zones, root, source.as_of)
    # The later load first, so that its copies give way to the lower ids of the earlier one.
    upkeep.add_load(spark, root, source.staged, loads[1], source.as_of)
    upkeep.add_load(spark, root, source.staged, loads[0], source.as_of)
    assert_store_equals_build(spark, root, source.staged.where(F.col("loaded_at") <= F.lit(loads[1])), source.zones, source.as_of)


def test_taking_a_load_back(spark, source, loads):
    root = new_run_folder(spark, "test-remove")
    upkeep.build_store(source.staged, source.zones, root, source.as_of)
    rest = source.staged.where(F.col("loaded_at") != F.lit(loads[0]))
    changes = Counter(map(tuple, upkeep.remove_load(spark, root, loads[0], source.as_of).collect()))
    assert_store_equals_build(spark, root, rest, source.zones, source.as_of)
    assert rows(upkeep.staged_table(spark, root).drop("period")) == rows(rest)

    ids = lambda staged: {r.id for r in upkeep_ids(staged, source).collect()}
    before, after = ids(source.staged), ids(rest)
    assert changes == Counter([(i, "removed") for i in before - after] + [(i, "restored") for i in after - before])
    assert {change for _, change in changes} == {"removed", "restored"}

    stored = contents(spark, root)
    assert upkeep.remove_load(spark, root, loads[0], source.as_of.replace(year=2001)).isEmpty()
    assert contents(spark, root) == stored


def upkeep_ids(staged, source):
    from farebox.plans.silver import silver_with_ids

    return silver_with_ids(upkeep.bronze_trips(staged, source.as_of), source.zones, source.as_of).select("id").distinct()


def test_correcting_zones(spark, source, data_dir):
    root = new_run_folder(spark, "test-zones")
    zones = staged_zones(landing.zone_lookup(spark, f"{data_dir}/sf0.001"))
    upkeep.build_store(source.staged, source.zones, root, source.as_of)
    old = Counter(r[0] for r in upkeep.silver_table(spark, root).select("pickup_location_id").collect())
    found = {r[0]: r for r in upkeep.correct_zones(spark, root, zones, source.as_of).collect()}
    assert_store_equals_build(spark, root, source.staged, zones, source.as_of)
    new = Counter(r[0] for r in upkeep.silver_table(spark, root).select("pickup_location_id").collect())
    assert {i: (r.rows_before, r.rows_after) for i, r in found.items()} == {i: (old[i], new[i]) for i in old.keys() | new.keys()}
    assert any(r.rows_before > r.rows_after for r in found.values()) and any(r.rows_before < r.rows_after for r in found.values())

    stored = contents(spark, root)
    again = upkeep.correct_zones(spark, root, zones, source.as_of.replace(year=2001)).collect()
    assert all(r.rows_before == r.rows_after == new[r[0]] and r.revenue_before == r.revenue_after for r in again)
    assert contents(spark, root) == stored


def test_only_the_months_of_a_load_are_read(spark, source):
    root = new_run_folder(spark, "test-months")
    upkeep.build_trips(source.staged, source.zones, root, source.as_of)
    one = upkeep.periods_of(upkeep.staged_table(spark, root))[:1]
    for table in (upkeep.in_periods(upkeep.staged_table(spark, root), one), upkeep.silver_table(spark, root, periods=one)):
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        filters = [line for line in table._jdf.queryExecution().explainString(mode).splitlines() if "PartitionFilters" in line]
        assert filters and all("period" in line for line in filters)


def test_stored_rows_are_copied_by_period_where_they_are_read(spark, scratch):
    option = upkeep.SIDE_BY_SIDE[0]
    before = spark.conf.get(option)
    days = spark.range(400).selectExpr("id", "date_add(date'2023-01-01', cast(id as int)) as day").withColumn("day", F.expr("if(id = 3, null, day)"))
    days.coalesce(1).write.parquet(f"{scratch}/days")
    table = upkeep.with_period(spark.read.parquet(f"{scratch}/days"), "day")
    upkeep.copy_periods(table, f"{scratch}/table", "parquet")
    upkeep.copy_periods(table.where("id < 10 and id <> 3"), f"{scratch}/table", "parquet")
    found = spark.read.parquet(f"{scratch}/table")
    assert found.count() == 400 - 31 + 1 + 9
    assert found.where("not period <=> cast(date_trunc('month', day) as date)").isEmpty()
    assert len(found.inputFiles()) == 15  # fourteen months and the rows without a day
    assert spark.conf.get(option) == before

"""Loads that stop midway, odd landed files, exact means and plans.  All lines are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.measures import rounded_mean, to_money
from farebox.operators.diagnostics import out_of_range_pickups
from farebox.operators.graph import pagerank
from farebox.plans import jobs, load
from farebox.schemas import TRIP_FIELD_NAMES
from farebox.session import new_run_folder

AS_OF = dt.datetime(2023, 5, 1)
GOOD = {"vendorid": "1", "tpep_pickup_datetime": "2023-01-05 08:12:33", "store_and_fwd_flag": "N", "fare_amount": "8.50"}


def landed(spark, files):
    """Lines of files given as lists of field dicts."""
    rows = []
    for name, records in files.items():
        texts = [",".join(TRIP_FIELD_NAMES), *[",".join(r.get(f, "") for f in TRIP_FIELD_NAMES) for r in records]]
        rows += [(name, k, text) for k, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


@pytest.fixture
def root(spark):
    folder = new_run_folder(spark, "test-loads")
    load.seed_audit(spark, folder, spark.createDataFrame([], "id bigint, source_name string, rows_loaded bigint, loaded_at timestamp"))
    return folder


def test_stopped_load_is_repeated_once_although_a_file_landed_meanwhile(spark, root, monkeypatch):
    ids = spark.range(10)
    first = {"a.csv": [GOOD, GOOD], "b.csv": [GOOD]}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(load, "append_audit", stop)
        with pytest.raises(KeyboardInterrupt):
            load.incremental_load(spark, landed(spark, first), ids, root, AS_OF)
    load.incremental_load(spark, landed(spark, first | {"c.csv": [GOOD]}), ids, root, AS_OF)
    staged = load.staged_trips(spark, root).orderBy("id").collect()
    assert sorted((r.file_name, r.line_number) for r in staged) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("c.csv", 2)]
    assert len({r.id for r in staged}) == 4 and staged[0].id == 10
    audit = load.read_layer(spark, root, load.STAGING, load.AUDIT).collect()
    assert sorted((r.source_name, r.rows_loaded) for r in audit) == [("a.csv", 2), ("b.csv", 1), ("c.csv", 1)]


def test_files_without_good_lines_load_once(spark, root):
    lines = landed(spark, {"header.csv": [], "bad.csv": [GOOD | {"store_and_fwd_flag": "Y" * 11}]})
    assert load.incremental_load(spark, lines, spark.range(0), root, AS_OF).count() == 0
    assert load.incremental_load(spark, lines, spark.range(0), root, AS_OF).count() == 0
    audit = load.read_layer(spark, root, load.STAGING, load.AUDIT).collect()
    assert sorted((r.source_name, r.rows_loaded) for r in audit) == [("bad.csv", 1), ("header.csv", 0)]


def test_means_round_once(spark):
    tips = spark.range(50_000).select(F.when(F.col("id") < 24_999, 0.01).otherwise(0.0).alias("tip"))
    assert tips.agg(rounded_mean(to_money(F.col("tip")))).first()[0] == 0.0
    halves = spark.createDataFrame([(-0.01,), (0.0,)], "tip double")
    assert halves.agg(rounded_mean(to_money(F.col("tip")))).first()[0] == -0.01
    assert halves.where("false").agg(rounded_mean(to_money(F.col("tip")))).first()[0] is None


def test_ranks_converge_at_high_damping(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 2.0)], "src int, dst int, weight double")
    ranks = {r.location_id: r["rank"] for r in pagerank(edges, damping=0.98).collect()}
    for node, inflow in ((1, ranks[3] / 3), (2, ranks[1] + 2 * ranks[3] / 3), (3, ranks[2])):
        assert ranks[node] == pytest.approx(0.02 / 3 + 0.98 * inflow, abs=1e-9)


def test_rules_reach_the_scan(spark, data_dir):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # plans cut long filter lists otherwise
    silver = plan(jobs.TripSources.open(spark, f"{data_dir}/sf0.001").silver)
    assert "GreaterThanOrEqual(passenger_count" in silver
    outside = plan(out_of_range_pickups(spark.read.parquet(f"{data_dir}/sf0.001/trip_records.parquet")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(tpep_pickup_datetime" in outside

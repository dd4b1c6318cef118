"""Stored layer tables, validation results and repeatable samples."""

from collections import Counter

from pyspark.sql import functions as F

from farebox.operators.analytics import stratified_sample
from farebox.operators.reports import revenue_rollup
from farebox.plans import jobs, refresh
from farebox.sources import landing
from farebox.sources.layers import read_layer


def test_refresh_and_validation_in_another_format(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    src = jobs.TripSources.open(spark, source)
    report = refresh.full_refresh(src.staged, landing.zone_lookup(spark, source), scratch, src.as_of, fmt="orc")
    counts = {r.table_name: r.row_count for r in report.profile.collect()}
    staged = src.staged.count()
    assert counts["yellow_trips_mysql"] == staged and len(counts) == 9
    assert [r.total for r in read_layer(spark, scratch, "validation", "rows_by_source", "orc").collect()] == [staged]
    assert sum(r.total_corridas for r in report.revenue_by_borough.collect()) == counts["trips_enriched"]
    for name, preview in report.previews.items():
        assert preview.count() == min(10, counts[name])


def test_rollup_without_trips_has_a_grand_total(spark):
    nothing = spark.createDataFrame([], "pickup_borough string, pickup_zone string, total_amount double")
    assert [tuple(r) for r in revenue_rollup(nothing).collect()] == [(0, None, None, 0, None)]


def test_equal_rows_are_drawn_one_by_one(spark):
    # Each made-up trip stands twice, as after a lookup in a zone file that repeats a record.
    rows = spark.range(20_000).select(F.col("id"), F.lit("a").alias("part"), F.explode(F.array(F.lit(3), F.lit(9))).alias("line"))
    drawn = stratified_sample(rows, "part", 0.1, identity=["id", "line"])
    times = Counter(Counter(r.id for r in drawn.collect()).values())
    assert 3_300 < times[1] < 3_900 and 130 < times[2] < 270


def test_sample_is_the_same_on_every_run(spark, data_dir):
    first, second = [
        Counter(tuple(r) for r in jobs.stratified_trip_sample(spark, f"{data_dir}/sf0.001")
                .drop("processed_at", "bronze_ingested_at").collect())
        for _ in range(2)
    ]
    assert first and first == second

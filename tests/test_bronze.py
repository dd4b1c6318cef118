"""Bronze tables hold the staged trips unchanged, and their aliases hold the same rows."""

from farebox.operators.compare import same_rows
from farebox.plans import jobs, refresh
from farebox.schemas import BRONZE_TRIPS, BRONZE_TRIPS_ALIAS, BRONZE_ZONES, BRONZE_ZONES_ALIAS, TRIP_SOURCE_SYSTEM
from farebox.session import new_run_folder
from farebox.sources import landing
from farebox.sources.layers import layer_path, layer_sql, read_layer


def test_bronze_and_aliases(spark, data_dir):
    source = f"{data_dir}/odd"
    src = jobs.TripSources.open(spark, source)
    root = new_run_folder(spark, "test-bronze")
    trips = refresh.bronze_ingest(src.staged, landing.zone_lookup(spark, source), root, src.as_of)
    assert same_rows(src.staged, trips, src.staged.columns)
    assert {tuple(r) for r in trips.select("source_system", "layer").distinct().collect()} == {(TRIP_SOURCE_SYSTEM, "bronze")}
    for name, alias in ((BRONZE_TRIPS, BRONZE_TRIPS_ALIAS), (BRONZE_ZONES, BRONZE_ZONES_ALIAS)):
        first, second = (read_layer(spark, root, refresh.BRONZE, n) for n in (name, alias))
        assert first.schema == second.schema and same_rows(first, second)

    path = layer_path(root, refresh.BRONZE, BRONZE_TRIPS)
    found = layer_sql(spark, {"staged": src.staged}, f"SELECT (SELECT count(*) FROM staged) AS a, (SELECT count(*) FROM parquet.`{path}`) AS b")
    assert tuple(found.first()) == (src.staged.count(),) * 2


def test_a_repeated_row_counts_twice(spark):
    one, two = (spark.createDataFrame([(1, None)] * n + [(2, "x")], "a int, b string") for n in (1, 2))
    assert same_rows(one, one) and not same_rows(one, two) and not same_rows(two, one)

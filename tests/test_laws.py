"""Laws of the writing jobs: merges equal rebuilds, reruns add nothing, streams resume exactly."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.plans.load import AUDIT, STAGING, incremental_load, seed_audit
from farebox.session import new_run_folder
from farebox.sources import landing
from farebox.sources.layers import read_layer

CLOCK = {"processed_at", "bronze_ingested_at", "ingested_at"}


def rows_without_clock(df):
    cols = [c for c in df.columns if c not in CLOCK]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_incremental_silver_merge_equals_rebuild(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    merged = jobs.silver_incremental_merge(spark, source)
    rebuilt = jobs.silver_trips_enriched(spark, source)
    assert rows_without_clock(merged) == rows_without_clock(rebuilt)


def split_trip_records(spark, source, folder, parts=4):
    """Write the staged trips as several files in id order, to stream them in several batches."""
    table = pq.read_table(landing.table_path(source, landing.TRIP_RECORDS)).sort_by("id")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return spark.read.parquet(folder).schema


def test_incremental_load_resumes_without_loading_twice(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    lines = landing.trip_file_lines(spark, source)
    staged_ids = landing.trip_records(spark, source).select("id")
    root = new_run_folder(spark, "test-incremental")
    seed_audit(spark, root, landing.load_audit(spark, source))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = incremental_load(spark, lines.where(F.col("file_name") == files[0]), staged_ids, root, jobs.run_time())
    rest = incremental_load(spark, lines, staged_ids, root, jobs.run_time())
    again = incremental_load(spark, lines, staged_ids, root, jobs.run_time())
    assert again.count() == 0
    loaded = {(r.file_name, r.line_number) for r in first.unionByName(rest).collect()}
    one_run_root = new_run_folder(spark, "test-incremental")
    seed_audit(spark, one_run_root, landing.load_audit(spark, source))
    whole = incremental_load(spark, lines, staged_ids, one_run_root, jobs.run_time())
    assert loaded == {(r.file_name, r.line_number) for r in whole.collect()}
    max_staged = staged_ids.agg(F.max("id")).first()[0]
    assert whole.agg(F.min("id")).first()[0] > max_staged
    audit = read_layer(spark, root, STAGING, AUDIT)
    assert audit.where(F.col("source_name").isin(files)).count() == len(files)


def test_source_load_appends_audit_and_numbers_lines(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    staged = jobs.source_load(spark, source)
    ids = staged.select("id").collect()
    assert len({r.id for r in ids}) == len(ids)
    parsed = jobs.trip_csv_parse(spark, source).count()
    assert staged.count() == parsed
    ordered = staged.orderBy("file_name", "line_number").select("id").collect()
    assert [r.id for r in ordered] == sorted(r.id for r in ordered)


def test_audit_append_keeps_earlier_rows(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    audit = landing.load_audit(spark, source)
    after = jobs.load_audit_append(spark, source)
    files = landing.trip_file_lines(spark, source).select("file_name").distinct().count()
    assert after.count() == audit.count() + files + 1
    assert after.select("id").distinct().count() == after.count()
    old = {tuple(r) for r in audit.collect()}
    assert old <= {tuple(r) for r in after.collect()}


def test_overwrite_replaces_schema(spark, data_dir):
    out = jobs.layer_overwrite_roundtrip(spark, f"{data_dir}/sf0.01")
    assert out.columns == ["id", "source_name", "rows_loaded", "loaded_at"]
    assert out.count() == landing.load_audit(spark, f"{data_dir}/sf0.01").count()


def test_gold_checks_pass_and_export_writes_one_file_per_table(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    assert all(r.passed for r in jobs.gold_consistency_checks(spark, source).collect())
    written = {r.table_name: r.rows_written for r in jobs.gold_csv_export(spark, source).collect()}
    built = {r.table_name: r.row_count for r in jobs.gold_build(spark, source).collect()}
    assert written == built


def test_rerun_gives_identical_tables(spark, data_dir):
    from farebox.plans import refresh

    src = jobs.TripSources.open(spark, f"{data_dir}/sf0.001")
    root = new_run_folder(spark, "test-rerun")
    zones = landing.zone_lookup(spark, f"{data_dir}/sf0.001")
    refresh.full_refresh(src.staged, zones, root, src.as_of)
    first = {n: Counter(map(tuple, refresh.read_layer(spark, root, layer, n).collect()))
             for layer, n in refresh.LAYER_TABLES}
    refresh.full_refresh(src.staged, zones, root, src.as_of)
    second = {n: Counter(map(tuple, refresh.read_layer(spark, root, layer, n).collect()))
              for layer, n in refresh.LAYER_TABLES}
    assert first == second


def test_export_reads_back_as_the_gold_table(spark, data_dir):
    from farebox.plans import refresh

    src = jobs.TripSources.open(spark, f"{data_dir}/sf0.001")
    root = new_run_folder(spark, "test-export")
    refresh.full_refresh(src.staged, landing.zone_lookup(spark, f"{data_dir}/sf0.001"), root, src.as_of)
    refresh.export_gold_csv(spark, root, f"{root}/export")
    stored = refresh.read_layer(spark, root, refresh.GOLD, "zone_performance")
    exported = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(stored.schema)
        .csv(f"{root}/export/zone_performance")
    )
    assert Counter(map(tuple, exported.collect())) == Counter(map(tuple, stored.collect()))
    files = [f for f in (spark.sparkContext._jvm.java.io.File(f"{root.removeprefix('file:')}/export/zone_performance")
                         .list()) if f.endswith(".csv")]
    assert len(files) == 1

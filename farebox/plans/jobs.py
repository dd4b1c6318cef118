"""Jobs over a source folder: each takes (spark, source_dir) and returns a DataFrame.

A source folder holds the landed tables described in farebox.sources.landing.
Jobs pin the session to UTC wall-clock time and take one as-of instant for
all lineage columns of the run.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import ranking, reports
from farebox.plans.silver import bronze_trips, drop_id, silver_with_ids
from farebox.schemas import COVERED_END, COVERED_START, SILVER_TRIPS
from farebox.session import new_run_folder, run_time, use_wall_clock
from farebox.sources import landing
from farebox.sources.layers import read_layer, scratch_table, write_layer
from farebox.sources.zones import bronze_zones


@dataclass
class TripSources:
    """Bronze trips and zones of one source folder, with one as-of time."""

    spark: SparkSession
    source_dir: str
    as_of: datetime
    _silver: dict = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> "TripSources":
        use_wall_clock(spark)
        return cls(spark, source_dir, as_of or run_time())

    @cached_property
    def staged(self) -> DataFrame:
        return landing.trip_records(self.spark, self.source_dir)

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_trips(self.staged, self.as_of)

    @cached_property
    def zones(self) -> DataFrame:
        return bronze_zones(landing.zone_lookup(self.spark, self.source_dir), self.as_of)

    def silver_with_ids(self, keep: tuple[str, ...] = ()) -> DataFrame:
        if keep not in self._silver:
            self._silver[keep] = silver_with_ids(self.bronze, self.zones, self.as_of, keep)
        return self._silver[keep]

    @cached_property
    def trips_once(self) -> DataFrame:
        """Silver trips with their staging id, each once even if the zone file repeats its zones."""
        known = self.zones.where("borough is not null").dropDuplicates(["location_id"])
        return silver_with_ids(self.bronze, known, self.as_of)

    @cached_property
    def silver(self) -> DataFrame:
        return drop_id(self.silver_with_ids())


# Silver and gold reports ------------------------------------------------------------


def written(df: DataFrame, layer: str, table: str) -> DataFrame:
    """Write a layer table into a fresh run folder and return what it then holds."""
    root = new_run_folder(df.sparkSession, table)
    write_layer(df, root, layer, table)
    return read_layer(df.sparkSession, root, layer, table)


def silver_trips_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return written(TripSources.open(spark, source_dir).silver, "silver", SILVER_TRIPS)


def revenue_by_borough_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return written(reports.revenue_by_borough_hour(src.silver, src.as_of), "gold", "revenue_by_borough_hour")


def zone_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return written(reports.zone_performance(src.silver, src.as_of), "gold", "zone_performance")


def payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return written(reports.payment_summary(src.silver, src.as_of), "gold", "payment_summary")


def revenue_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return written(reports.revenue_by_date(src.silver, src.as_of), "gold", "revenue_by_date")


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return written(ranking.top_pickup_zones(reports.zone_performance(src.silver, src.as_of)), "gold", "top_pickup_zones")


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return written(reports.data_quality_summary(src.staged, src.silver, src.as_of), "gold", "data_quality_summary")


def rows_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rows_by_source(TripSources.open(spark, source_dir).bronze)


def revenue_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_borough(TripSources.open(spark, source_dir).silver)


def report_order(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return ranking.report_order(reports.zone_performance(src.silver, src.as_of))


# Silver steps ------------------------------------------------------------------------


def typed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.quality import typed_trips as typed

    return typed(TripSources.open(spark, source_dir).bronze)


def required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.quality import required_fields as required, typed_trips as typed

    return required(typed(TripSources.open(spark, source_dir).bronze))


def dedup_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.quality import dedup_trips as dedup, required_fields as required, typed_trips as typed

    return dedup(required(typed(TripSources.open(spark, source_dir).bronze)))


def trip_derived_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.quality import DERIVED_COLUMNS, typed_trips as typed, with_derived_fields

    derived = with_derived_fields(typed(TripSources.open(spark, source_dir).bronze))
    return derived.select("id", *DERIVED_COLUMNS)


def valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators import quality

    bronze = TripSources.open(spark, source_dir).bronze
    survivors = quality.dedup_trips(quality.required_fields(quality.typed_trips(bronze)))
    return quality.valid_trips(quality.with_derived_fields(survivors))


def basic_validity_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from farebox.functions.trips import basic_validity_flag as flag

    staged = TripSources.open(spark, source_dir).staged
    return staged.select(
        "id",
        flag(
            F.col("passenger_count"), F.col("trip_distance"), F.col("fare_amount"), F.col("total_amount")
        ).alias("is_valid"),
    )


def zone_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.enrich import ENRICHED_COLUMNS

    return TripSources.open(spark, source_dir).silver_with_ids().select("id", *ENRICHED_COLUMNS)


# Diagnostics ---------------------------------------------------------------------------


def _outcomes(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = (), kept_ids: bool = False) -> DataFrame:
    from farebox.operators.diagnostics import trip_outcomes

    src = TripSources.open(spark, source_dir)
    return trip_outcomes(src.bronze, src.zones, keep=keep, kept_ids=kept_ids)


def removal_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import removal_reason_counts as counts

    return counts(_outcomes(spark, source_dir))


def trip_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import trip_rejects as rejects

    return rejects(_outcomes(spark, source_dir, kept_ids=True))


def quality_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import quality_by_load as by_load

    return by_load(_outcomes(spark, source_dir, keep=("loaded_at",)))


def duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import duplicate_trip_groups as groups
    from farebox.operators.quality import required_fields as required, typed_trips as typed

    return groups(required(typed(TripSources.open(spark, source_dir).bronze)))


def unknown_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import unknown_zone_trips as unknown

    src = TripSources.open(spark, source_dir)
    return unknown(src.staged, src.zones)


def late_arrivals_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import late_arrivals_by_load as late

    return late(TripSources.open(spark, source_dir).staged)


def out_of_range_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import out_of_range_pickups as out_of_range

    return out_of_range(TripSources.open(spark, source_dir).staged)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import column_null_profile as nulls

    return nulls(TripSources.open(spark, source_dir).staged)


def load_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import load_history_summary as history

    return history(landing.load_audit(spark, source_dir))


def audit_file_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.diagnostics import audit_file_reconcile as reconcile

    return reconcile(landing.load_audit(spark, source_dir), landing.trip_file_lines(spark, source_dir))


def zone_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.zones import zone_conflicts as conflicts

    return conflicts(landing.zone_lookup(spark, source_dir))


def staging_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.zones import staged_zones

    return staged_zones(landing.zone_lookup(spark, source_dir))


def zone_csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return TripSources.open(spark, source_dir).zones


# More reports ----------------------------------------------------------------------------


def od_borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.od_borough_flows(TripSources.open(spark, source_dir).silver)


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranking.top_routes(TripSources.open(spark, source_dir).silver)


def zone_hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.zone_hourly_demand(TripSources.open(spark, source_dir).silver)


def service_zone_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.service_zone_summary(TripSources.open(spark, source_dir).silver)


def vendor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vendor_summary(TripSources.open(spark, source_dir).silver)


def rate_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rate_code_summary(TripSources.open(spark, source_dir).silver)


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_month(TripSources.open(spark, source_dir).silver)


def borough_daily_rolling_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.borough_daily_rolling_revenue(TripSources.open(spark, source_dir).silver)


def zone_rank_within_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources.open(spark, source_dir)
    return ranking.zone_rank_within_borough(reports.zone_performance(src.silver, src.as_of))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup(TripSources.open(spark, source_dir).silver)


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(TripSources.open(spark, source_dir).silver)


# Statistics, graph and models ------------------------------------------------------------


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.analytics import approx_fare_quantiles as quantiles

    return quantiles(TripSources.open(spark, source_dir).silver)


def approx_distinct_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.analytics import approx_distinct_routes as routes

    return routes(TripSources.open(spark, source_dir).silver)


def stratified_trip_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.analytics import stratified_sample
    from farebox.plans.silver import SILVER_COLUMNS

    src = TripSources.open(spark, source_dir)
    # A repeated zone record gives a trip several equal rows; the lines of the zone file tell them apart.
    zones = bronze_zones(landing.zone_lookup(spark, source_dir), src.as_of, keep=("line_number",))
    rows = silver_with_ids(src.bronze, zones, src.as_of, keep_zone=("line_number",))
    identity = ["id", "pickup_line_number", "dropoff_line_number"]
    return stratified_sample(rows, "pickup_borough", 0.01, identity=identity).select(*SILVER_COLUMNS)


def trip_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.analytics import trip_duration_percentiles as percentiles

    return percentiles(TripSources.open(spark, source_dir).silver)


def fare_distance_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.analytics import fare_distance_fit as fit

    return fit(TripSources.open(spark, source_dir).silver)


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.graph import zone_flow_rank as flow_rank

    return flow_rank(TripSources.open(spark, source_dir).silver)


def trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.models import trip_duration_model as model

    return model(TripSources.open(spark, source_dir).silver_with_ids())


def tip_given_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.models import tip_given_model as model

    return model(TripSources.open(spark, source_dir).silver_with_ids())


# Landed files ------------------------------------------------------------------------------


def trip_csv_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.trip_csv import parse_trip_lines

    use_wall_clock(spark)
    return parse_trip_lines(landing.trip_file_lines(spark, source_dir))


def trip_csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.trip_csv import trip_csv_quarantine as quarantine

    use_wall_clock(spark)
    return quarantine(landing.trip_file_lines(spark, source_dir))


def trip_file_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.trip_csv import file_schema_report

    return file_schema_report(landing.trip_file_lines(spark, source_dir))


def load_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans.load import number_lines
    from farebox.sources.trip_csv import parse_trip_lines

    use_wall_clock(spark)
    parsed = parse_trip_lines(landing.trip_file_lines(spark, source_dir))
    return number_lines(parsed).select("file_name", "line_number", "id")


def trip_time_range_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.extract import time_range_extract
    from farebox.schemas import COVERED_END, COVERED_START

    staged = TripSources.open(spark, source_dir).staged
    return time_range_extract(staged, "tpep_pickup_datetime", COVERED_START, COVERED_END, 75_000)


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.operators.profile import table_preview as preview

    return preview(TripSources.open(spark, source_dir).staged, 10, order=["id"])


# Jobs that write layer tables ----------------------------------------------------------------
#
# Each run writes under a fresh folder inside the session's shared checkpoint
# folder and returns what it reads back.


def _refresh_inputs(spark: SparkSession, source_dir: str) -> tuple[TripSources, str]:
    from farebox.session import new_run_folder

    src = TripSources.open(spark, source_dir)
    return src, new_run_folder(spark, "layers")


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans import refresh

    src, root = _refresh_inputs(spark, source_dir)
    return refresh.bronze_ingest(src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of)


def layer_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans import refresh
    from farebox.schemas import BRONZE_TRIPS, BRONZE_TRIPS_ALIAS, BRONZE_ZONES, BRONZE_ZONES_ALIAS

    src, root = _refresh_inputs(spark, source_dir)
    refresh.bronze_ingest(src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of)
    names = [BRONZE_TRIPS, BRONZE_TRIPS_ALIAS, BRONZE_ZONES, BRONZE_ZONES_ALIAS]
    return refresh.stored_counts(spark, root, [(refresh.BRONZE, n) for n in names]).select("table_name", "row_count")


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans import refresh

    src, root = _refresh_inputs(spark, source_dir)
    refresh.bronze_ingest(src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of)
    refresh.silver_build(spark, root, src.as_of)
    return refresh.gold_build(spark, root, src.as_of)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans import refresh

    src, root = _refresh_inputs(spark, source_dir)
    return refresh.full_refresh(src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of).profile


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans import refresh

    src, root = _refresh_inputs(spark, source_dir)
    report = refresh.full_refresh(
        src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of, export_dir=f"{root}/export"
    )
    return report.profile


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation_report(spark, source_dir)


def gold_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans import refresh

    src, root = _refresh_inputs(spark, source_dir)
    refresh.full_refresh(src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of)
    return refresh.export_gold_csv(spark, root, f"{root}/export")


def layer_overwrite_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.layers import read_layer, write_layer

    src, root = _refresh_inputs(spark, source_dir)
    write_layer(src.staged, root, "staging", "roundtrip")
    write_layer(landing.load_audit(spark, source_dir), root, "staging", "roundtrip")
    return read_layer(spark, root, "staging", "roundtrip")


def layer_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad-hoc SQL over the bronze and silver views and over the silver table's path."""
    from farebox.plans import refresh
    from farebox.schemas import SILVER_TRIPS
    from farebox.sources.layers import layer_path, layer_sql as run_sql, read_layer

    src, root = _refresh_inputs(spark, source_dir)
    refresh.bronze_ingest(src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of)
    refresh.silver_build(spark, root, src.as_of)
    views = {
        "bronze_trips": read_layer(spark, root, refresh.BRONZE, "yellow_trips_mysql"),
        "bronze_zones": read_layer(spark, root, refresh.BRONZE, "taxi_zones_csv"),
        "silver_trips": read_layer(spark, root, refresh.SILVER, SILVER_TRIPS),
    }
    silver_path = layer_path(root, refresh.SILVER, SILVER_TRIPS)
    sql = f"""
        WITH staged AS (
            SELECT z.borough AS pickup_borough, count(*) AS bronze_trips
            FROM bronze_trips b
            JOIN (SELECT DISTINCT location_id, borough FROM bronze_zones WHERE borough IS NOT NULL) z
              ON b.pulocationid = z.location_id
            GROUP BY z.borough
        ), cleaned AS (
            SELECT pickup_borough, count(*) AS silver_rows
            FROM parquet.`{silver_path}`
            GROUP BY pickup_borough
        )
        SELECT s.pickup_borough, s.bronze_trips, coalesce(c.silver_rows, 0) AS silver_rows
        FROM staged s LEFT JOIN cleaned c ON s.pickup_borough = c.pickup_borough
    """
    return run_sql(spark, views, sql)


# Loads -----------------------------------------------------------------------------------------


def _load_root(spark: SparkSession, source_dir: str):
    from farebox.plans.load import seed_audit
    from farebox.session import new_run_folder

    use_wall_clock(spark)
    root = new_run_folder(spark, "loads")
    seed_audit(spark, root, landing.load_audit(spark, source_dir))
    return root


def source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans.load import source_load as load

    root = _load_root(spark, source_dir)
    return load(spark, source_dir, root, landing.load_audit(spark, source_dir), run_time())


def load_audit_append(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans.load import AUDIT, STAGING, append_audit
    from farebox.sources.audit import file_line_counts, zone_file_count
    from farebox.sources.layers import read_layer

    root = _load_root(spark, source_dir)
    loads = file_line_counts(landing.trip_file_lines(spark, source_dir)).unionByName(
        zone_file_count(landing.zone_lookup(spark, source_dir))
    )
    append_audit(spark, root, loads, run_time())
    return read_layer(spark, root, STAGING, AUDIT)


def incremental_trip_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans.load import incremental_load

    root = _load_root(spark, source_dir)
    lines = landing.trip_file_lines(spark, source_dir)
    staged_ids = landing.trip_records(spark, source_dir).select("id")
    return incremental_load(spark, lines, staged_ids, root, run_time())


# Incremental silver and streams ----------------------------------------------------------------


def silver_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver over every load but the latest, then merge the latest load into it."""
    from pyspark.sql import functions as F

    from farebox.plans.upkeep import build_trips, merge_load, silver_table

    src, root = _refresh_inputs(spark, source_dir)
    latest = src.staged.agg(F.max("loaded_at")).first()[0]
    build_trips(src.staged.where(F.col("loaded_at") < F.lit(latest)), src.zones, root, src.as_of)
    merge_load(spark, root, src.staged, latest, src.as_of)
    return silver_table(spark, root)


def gold_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the latest load to stored silver and gold and list the report rows that it changed."""
    from pyspark.sql import functions as F

    from farebox.plans.upkeep import add_load, build_store

    src, root = _refresh_inputs(spark, source_dir)
    latest = src.staged.agg(F.max("loaded_at")).first()[0]
    build_store(src.staged.where(F.col("loaded_at") < F.lit(latest)), src.zones, root, src.as_of)
    return add_load(spark, root, src.staged, latest, src.as_of)


def load_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the earliest load back out of staging, silver and gold and list the trips that left or entered silver."""
    from pyspark.sql import functions as F

    from farebox.plans.upkeep import build_store, remove_load

    src, root = _refresh_inputs(spark, source_dir)
    build_store(src.staged, src.zones, root, src.as_of)
    return remove_load(spark, root, src.staged.agg(F.min("loaded_at")).first()[0], src.as_of)


def zone_correction_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put the cleaned zones, one row per id, in place of the raw ones in stored silver and gold."""
    from farebox.plans.upkeep import build_store, correct_zones
    from farebox.sources.zones import staged_zones

    src, root = _refresh_inputs(spark, source_dir)
    build_store(src.staged, src.zones, root, src.as_of)
    return correct_zones(spark, root, staged_zones(landing.zone_lookup(spark, source_dir)), src.as_of)


def streaming_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.streaming.trips import bronze_stream, staged_stream

    src, root = _refresh_inputs(spark, source_dir)
    path = landing.table_path(source_dir, landing.TRIP_RECORDS)
    stream = staged_stream(spark, path, src.staged.schema)
    table = f"{root}/bronze/yellow_trips_mysql"
    bronze_stream(stream, table, f"{root}/_checkpoints/bronze")
    return spark.read.parquet(table)


def _silver_stream_run(spark: SparkSession, source_dir: str, hourly: bool):
    from farebox.streaming.trips import SilverBatches, silver_stream, staged_stream

    src, root = _refresh_inputs(spark, source_dir)
    path = landing.table_path(source_dir, landing.TRIP_RECORDS)
    handler = SilverBatches(
        src.zones,
        f"{root}/silver/trips_enriched",
        f"{root}/_state/silver_keys",
        f"{root}/gold/hourly_revenue_parts" if hourly else None,
    )
    silver_stream(staged_stream(spark, path, src.staged.schema), handler, f"{root}/_checkpoints/silver")
    return handler


def streaming_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.streaming.trips import read_silver

    handler = _silver_stream_run(spark, source_dir, hourly=False)
    return read_silver(spark, handler.silver_path, handler.silver_schema)


def streaming_hourly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.streaming.trips import hourly_totals

    handler = _silver_stream_run(spark, source_dir, hourly=True)
    return hourly_totals(spark, handler.hourly_path, schema=handler.hourly_schema)


def gold_consistency_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans import refresh

    src, root = _refresh_inputs(spark, source_dir)
    refresh.bronze_ingest(src.staged, landing.zone_lookup(spark, source_dir), root, src.as_of)
    refresh.silver_build(spark, root, src.as_of)
    refresh.gold_build(spark, root, src.as_of)
    return refresh.gold_consistency_checks(spark, root)


def implausible_speed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated trips that pass the silver rules but imply a mean speed above 80 mph."""
    from farebox.operators import quality
    from farebox.operators.diagnostics import implausible_speed_trips as fast_trips

    bronze = TripSources.open(spark, source_dir).bronze
    survivors = quality.dedup_trips(quality.required_fields(quality.typed_trips(bronze)))
    return fast_trips(quality.valid_trips(quality.with_derived_fields(survivors)))


def total_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips whose total is not the sum of its parts, for every revenue report adds up that total."""
    from farebox.operators.diagnostics import total_amount_mismatches as mismatches

    return mismatches(TripSources.open(spark, source_dir).staged)


def trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips under way per pickup borough and hour, and at its peak, to size the fleet."""
    from farebox.operators.fleet import trips_in_progress as under_way

    return under_way(TripSources.open(spark, source_dir).silver)


def refund_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds of the following year's trips with the charges they reverse, and which of those silver still counts."""
    from farebox.operators.refunds import refund_reconciliation as reconciled

    sources = TripSources.open(spark, source_dir)
    staged = landing.read_table(spark, source_dir, "next_year_trips")
    silver = silver_with_ids(bronze_trips(staged, sources.as_of), sources.zones, sources.as_of)
    return reconciled(staged, silver.select("id"))


def near_match_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips that are an earlier trip again, a cent or a minute apart, so that revenue counts twice."""
    from farebox.operators.near_matches import near_match_trips as matches

    return matches(TripSources.open(spark, source_dir).trips_once)


def route_time_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel times between zones that no trip has linked yet."""
    from farebox.operators.graph import route_time_estimates as estimates

    return estimates(TripSources.open(spark, source_dir).trips_once)


def shared_ride_potential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of trips per route that could have shared one cab, to judge where pooled rides pay off."""
    from farebox.operators.fleet import shared_ride_potential as potential

    return potential(TripSources.open(spark, source_dir).trips_once)


def public_trip_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip counts for publication, as detailed as groups of at least ten trips allow."""
    from farebox.operators.release import public_release
    from farebox.sources.zones import staged_zones

    src = TripSources.open(spark, source_dir)
    zones = staged_zones(landing.zone_lookup(spark, source_dir))
    return public_release(silver_with_ids(src.bronze, zones, src.as_of))


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly pickups of every zone in the last week of the covered year, forecast from the trips before it."""
    from farebox.operators.forecast import demand_forecast

    demand = reports.zone_hourly_demand(TripSources.open(spark, source_dir).silver)
    return demand_forecast(scratch_table(demand, "hourly-demand"), datetime(2023, 12, 25))


def demand_surges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of hours in which a pickup zone had far more trips than usual, to learn when cabs were short."""
    from farebox.operators.demand import demand_surges as surges

    demand = reports.zone_hourly_demand(TripSources.open(spark, source_dir).trips_once)
    return surges(scratch_table(demand, "hourly-demand"))


def demand_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of the covered year from which a pickup zone lastingly had more or fewer trips."""
    from farebox.operators.demand import demand_change_points as changes

    demand = reports.zone_hourly_demand(TripSources.open(spark, source_dir).trips_once)
    return changes(demand, *(datetime.fromisoformat(at).date() for at in (COVERED_START, COVERED_END)))


def layer_format_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move the layer tables from Parquet to ORC, compare every copy, and go on refreshing them as ORC."""
    from farebox.plans import refresh

    src, root = _refresh_inputs(spark, source_dir)
    zone_lines, new_root = landing.zone_lookup(spark, source_dir), new_run_folder(spark, "orc-layers")
    refresh.full_refresh(src.staged, zone_lines, root, src.as_of)
    report = refresh.migrate_format(spark, root, new_root, "parquet", "orc")
    refresh.full_refresh(src.staged, zone_lines, new_root, src.as_of, fmt="orc")
    return report

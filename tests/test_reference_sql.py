"""Each query equals its plain-SQL statement, run by DuckDB over the same tables."""

import pytest

from farebox.plans import jobs
from farebox.plans import reference_sql as ref

from helpers import assert_same_rows

CASES = {
    "silver_trips_enriched": (jobs.silver_trips_enriched, ref.SILVER_TRIPS_ENRICHED_SQL),
    "revenue_by_borough_hour": (jobs.revenue_by_borough_hour, ref.REVENUE_BY_BOROUGH_HOUR_SQL),
    "zone_performance": (jobs.zone_performance, ref.ZONE_PERFORMANCE_SQL),
    "payment_summary": (jobs.payment_summary, ref.PAYMENT_SUMMARY_SQL),
    "revenue_by_date": (jobs.revenue_by_date, ref.REVENUE_BY_DATE_SQL),
    "top_pickup_zones": (jobs.top_pickup_zones, ref.TOP_PICKUP_ZONES_SQL),
    "revenue_by_borough": (jobs.revenue_by_borough, ref.REVENUE_BY_BOROUGH_SQL),
    "od_borough_flows": (jobs.od_borough_flows, ref.OD_BOROUGH_FLOWS_SQL),
    "top_routes": (jobs.top_routes, ref.TOP_ROUTES_SQL),
    "zone_hourly_demand": (jobs.zone_hourly_demand, ref.ZONE_HOURLY_DEMAND_SQL),
    "service_zone_summary": (jobs.service_zone_summary, ref.SERVICE_ZONE_SUMMARY_SQL),
    "vendor_summary": (jobs.vendor_summary, ref.VENDOR_SUMMARY_SQL),
    "rate_code_summary": (jobs.rate_code_summary, ref.RATE_CODE_SUMMARY_SQL),
    "revenue_by_month": (jobs.revenue_by_month, ref.REVENUE_BY_MONTH_SQL),
    "weekday_hour_profile": (jobs.weekday_hour_profile, ref.WEEKDAY_HOUR_PROFILE_SQL),
    "revenue_rollup": (jobs.revenue_rollup, ref.REVENUE_ROLLUP_SQL),
    "borough_daily_rolling_revenue": (jobs.borough_daily_rolling_revenue, ref.BOROUGH_DAILY_ROLLING_REVENUE_SQL),
    "zone_rank_within_borough": (jobs.zone_rank_within_borough, ref.ZONE_RANK_WITHIN_BOROUGH_SQL),
    "trip_duration_percentiles": (jobs.trip_duration_percentiles, ref.TRIP_DURATION_PERCENTILES_SQL),
    "removal_reason_counts": (jobs.removal_reason_counts, ref.REMOVAL_REASON_COUNTS_SQL),
    "basic_validity_flag": (jobs.basic_validity_flag, ref.BASIC_VALIDITY_FLAG_SQL),
    "staging_zones": (jobs.staging_zones, ref.STAGING_ZONES_SQL),
    "zone_conflicts": (jobs.zone_conflicts, ref.ZONE_CONFLICTS_SQL),
    "column_null_profile": (jobs.column_null_profile, ref.COLUMN_NULL_PROFILE_SQL),
    "load_history_summary": (jobs.load_history_summary, ref.LOAD_HISTORY_SUMMARY_SQL),
    "out_of_range_pickups": (jobs.out_of_range_pickups, ref.OUT_OF_RANGE_PICKUPS_SQL),
    "trip_time_range_extract": (jobs.trip_time_range_extract, ref.TRIP_TIME_RANGE_EXTRACT_SQL),
    "unknown_zone_trips": (jobs.unknown_zone_trips, ref.UNKNOWN_ZONE_TRIPS_SQL),
    "audit_file_reconcile": (jobs.audit_file_reconcile, ref.AUDIT_FILE_RECONCILE_SQL),
    "late_arrivals_by_load": (jobs.late_arrivals_by_load, ref.LATE_ARRIVALS_BY_LOAD_SQL),
    "report_order": (jobs.report_order, ref.REPORT_ORDER_SQL),
    "trip_rejects": (jobs.trip_rejects, ref.TRIP_REJECTS_SQL),
    "quality_by_load": (jobs.quality_by_load, ref.QUALITY_BY_LOAD_SQL),
    "implausible_speed_trips": (jobs.implausible_speed_trips, ref.IMPLAUSIBLE_SPEED_TRIPS_SQL),
    "trip_file_schema_check": (jobs.trip_file_schema_check, ref.TRIP_FILE_SCHEMA_CHECK_SQL),
    "trip_derived_fields": (jobs.trip_derived_fields, ref.TRIP_DERIVED_FIELDS_SQL),
    "total_amount_mismatches": (jobs.total_amount_mismatches, ref.TOTAL_AMOUNT_MISMATCHES_SQL),
    "trips_in_progress": (jobs.trips_in_progress, ref.TRIPS_IN_PROGRESS_SQL),
    "refund_reconciliation": (jobs.refund_reconciliation, ref.REFUND_RECONCILIATION_SQL),
    "near_match_trips": (jobs.near_match_trips, ref.NEAR_MATCH_TRIPS_SQL),
    "shared_ride_potential": (jobs.shared_ride_potential, ref.SHARED_RIDE_POTENTIAL_SQL),
    "demand_surges": (jobs.demand_surges, ref.DEMAND_SURGES_SQL),
    "route_time_estimates": (jobs.route_time_estimates, ref.ROUTE_TIME_ESTIMATES_SQL),
    "public_trip_release": (jobs.public_trip_release, ref.PUBLIC_TRIP_RELEASE_SQL),
    "zone_enrichment": (jobs.zone_enrichment, ref.ZONE_ENRICHMENT_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, table_set, name):
    job, sql = CASES[name]
    source = f"{data_dir}/{table_set}"
    assert_same_rows(job(spark, source), source, sql)

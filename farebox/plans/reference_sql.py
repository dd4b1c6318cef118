"""The same queries stated in plain SQL over the landed tables, for checking with DuckDB.

Each constant is one query over the views trip_records, zone_lookup,
load_audit and trip_file_lines.  Measures use integer arithmetic in the
smallest unit and round half away from zero, which is what the Spark jobs
compute with exact decimals.  Columns holding the run time are left out.
"""

from __future__ import annotations

from farebox.schemas import STAGED_TRIP_COLUMNS


def _mean(numerator: str, unit: int) -> str:
    """Mean of integer numerator over count * unit, rounded half away from zero to 2 places."""
    n = f"sum({numerator})"
    d = f"(count({numerator}) * {unit})"
    return f"CAST(sign({n}) * ((200 * abs({n}) + {d}) // (2 * nullif({d}, 0))) AS DOUBLE) / 100"


def _money_mean(col: str) -> str:
    return _mean(f"CAST({col}_dec * 100 AS BIGINT)", 100)


DISTANCE_MEAN = _mean("CAST(distance_dec * 10000 AS BIGINT)", 10000)
DURATION_MEAN = _mean("duration_s", 60)
TIP_MEAN = _mean("CAST(round(tip_percentage * 100) AS BIGINT)", 100)
REVENUE = "CAST(sum(total_dec) AS DOUBLE)"

# Silver rows with the staging id and exact decimal copies of the measures.
SILVER_CTE = """
WITH typed AS (
  SELECT id, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
         passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance, ratecodeid AS rate_code_id,
         store_and_fwd_flag, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         payment_type, CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra,
         CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount, CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
         CAST(total_amount AS DOUBLE) AS total_amount, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
         CAST(airport_fee AS DOUBLE) AS airport_fee, 'mysql.yellow_taxi_trips_raw' AS source_system,
         total_amount AS total_dec, fare_amount AS fare_dec, trip_distance AS distance_dec, loaded_at
  FROM trip_records
), required AS (
  SELECT * FROM typed
  WHERE pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND trip_distance IS NOT NULL
    AND fare_amount IS NOT NULL AND total_amount IS NOT NULL
    AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, trip_distance, fare_amount
      ORDER BY id) AS copy_no
  FROM required
), derived AS (
  SELECT *, CAST(epoch(dropoff_at) - epoch(pickup_at) AS BIGINT) AS duration_s,
         (epoch(dropoff_at) - epoch(pickup_at)) / 60.0 AS trip_duration_minutes,
         CAST(pickup_at AS DATE) AS pickup_date, CAST(hour(pickup_at) AS INTEGER) AS pickup_hour,
         CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
              WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_label,
         CASE WHEN fare_amount > 0
              THEN CAST(round(CAST(CAST(tip_amount / fare_amount * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
              ELSE 0.0 END AS tip_percentage
  FROM ranked WHERE copy_no = 1
), valid AS (
  SELECT * FROM derived
  WHERE passenger_count BETWEEN 1 AND 8 AND trip_distance > 0 AND trip_distance <= 500
    AND fare_amount >= 0 AND total_amount >= 0 AND duration_s > 0
), zones AS (
  SELECT TRY_CAST(trim(location_id) AS INTEGER) AS location_id,
         nullif(borough, '') AS borough, nullif(zone, '') AS zone, nullif(service_zone, '') AS service_zone
  FROM zone_lookup
  WHERE regexp_full_match(trim(location_id), '[+-]?[0-9]+')
), silver AS (
  SELECT v.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
         dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
  FROM valid v
  JOIN zones pz ON pz.location_id = v.pickup_location_id AND pz.borough IS NOT NULL
  JOIN zones dz ON dz.location_id = v.dropoff_location_id AND dz.borough IS NOT NULL
)
"""

SILVER_TRIPS_ENRICHED_SQL = SILVER_CTE + """
SELECT vendor_id, pickup_at, dropoff_at, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
       pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_system,
       trip_duration_minutes, pickup_date, pickup_hour, payment_label, tip_percentage, 'prata' AS layer,
       pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM silver
"""

REVENUE_BY_BOROUGH_HOUR_SQL = SILVER_CTE + f"""
SELECT pickup_borough, pickup_hour, count(*) AS trip_count, {REVENUE} AS total_revenue,
       {_money_mean("total")} AS avg_total_amount, {TIP_MEAN} AS avg_tip_percentage,
       {DISTANCE_MEAN} AS avg_trip_distance, 'ouro' AS layer
FROM silver GROUP BY pickup_borough, pickup_hour
"""

ZONE_PERFORMANCE_SQL = SILVER_CTE + f"""
SELECT pickup_borough, pickup_zone, count(*) AS trip_count, {REVENUE} AS total_revenue,
       {DURATION_MEAN} AS avg_duration_minutes, {DISTANCE_MEAN} AS avg_trip_distance, 'ouro' AS layer
FROM silver GROUP BY pickup_borough, pickup_zone
"""

PAYMENT_SUMMARY_SQL = SILVER_CTE + f"""
SELECT payment_label, count(*) AS trip_count, {REVENUE} AS total_revenue,
       {TIP_MEAN} AS avg_tip_percentage, {_money_mean("fare")} AS avg_fare_amount, 'ouro' AS layer
FROM silver GROUP BY payment_label
"""

REVENUE_BY_DATE_SQL = SILVER_CTE + f"""
SELECT pickup_date, count(*) AS trip_count, {REVENUE} AS total_revenue,
       {_money_mean("total")} AS avg_total_amount, {_money_mean("fare")} AS avg_fare_amount,
       {DISTANCE_MEAN} AS avg_trip_distance, 'ouro' AS layer
FROM silver GROUP BY pickup_date
"""

TOP_PICKUP_ZONES_SQL = SILVER_CTE + f"""
, perf AS (
  SELECT pickup_borough, pickup_zone, count(*) AS trip_count, {REVENUE} AS total_revenue,
         {DURATION_MEAN} AS avg_duration_minutes, {DISTANCE_MEAN} AS avg_trip_distance
  FROM silver GROUP BY pickup_borough, pickup_zone
), by_volume AS (
  SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, total_revenue DESC,
                                 pickup_borough ASC NULLS LAST, pickup_zone ASC NULLS LAST) AS INTEGER)
             AS ranking_volume, *
  FROM perf
)
SELECT ranking_volume, pickup_borough, pickup_zone, trip_count, total_revenue, avg_duration_minutes,
       avg_trip_distance, 'ouro' AS layer
FROM by_volume WHERE ranking_volume <= 10
"""

REVENUE_BY_BOROUGH_SQL = SILVER_CTE + f"""
SELECT pickup_borough, count(*) AS total_corridas, {REVENUE} AS receita_total, {DISTANCE_MEAN} AS distancia_media
FROM silver GROUP BY pickup_borough
"""

OD_BOROUGH_FLOWS_SQL = SILVER_CTE + f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count, {REVENUE} AS total_revenue,
       {DISTANCE_MEAN} AS avg_trip_distance
FROM silver GROUP BY pickup_borough, dropoff_borough
"""

TOP_ROUTES_SQL = SILVER_CTE + f"""
, pairs AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count, {REVENUE} AS total_revenue
  FROM silver GROUP BY pickup_location_id, dropoff_location_id
), by_count AS (
  SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id) AS INTEGER)
             AS route_rank, *
  FROM pairs
)
SELECT * FROM by_count WHERE route_rank <= 20
"""

ZONE_HOURLY_DEMAND_SQL = SILVER_CTE + f"""
SELECT pickup_location_id, pickup_date, pickup_hour, count(*) AS trip_count, {REVENUE} AS total_revenue
FROM silver GROUP BY pickup_location_id, pickup_date, pickup_hour
"""

SERVICE_ZONE_SUMMARY_SQL = SILVER_CTE + f"""
SELECT pickup_service_zone, count(*) AS trip_count, {REVENUE} AS total_revenue,
       {_money_mean("total")} AS avg_total_amount
FROM silver GROUP BY pickup_service_zone
"""

VENDOR_SUMMARY_SQL = SILVER_CTE + f"""
SELECT vendor_id, count(*) AS trip_count, {REVENUE} AS total_revenue, {DISTANCE_MEAN} AS avg_trip_distance,
       {DURATION_MEAN} AS avg_duration_minutes
FROM silver GROUP BY vendor_id
"""

RATE_CODE_SUMMARY_SQL = SILVER_CTE + f"""
SELECT rate_code_id, count(*) AS trip_count, {REVENUE} AS total_revenue, {_money_mean("fare")} AS avg_fare_amount
FROM silver GROUP BY rate_code_id
"""

REVENUE_BY_MONTH_SQL = SILVER_CTE + f"""
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, count(*) AS trip_count, {REVENUE} AS total_revenue
FROM silver GROUP BY 1
"""

WEEKDAY_HOUR_PROFILE_SQL = SILVER_CTE + f"""
SELECT CAST(isodow(pickup_date) AS INTEGER) AS weekday, pickup_hour, count(*) AS trip_count,
       {_money_mean("total")} AS avg_total_amount
FROM silver GROUP BY 1, 2
"""

REVENUE_ROLLUP_SQL = SILVER_CTE + f"""
SELECT 2 AS level, pickup_borough, pickup_zone, count(*) AS trip_count, {REVENUE} AS total_revenue
FROM silver GROUP BY pickup_borough, pickup_zone
UNION ALL
SELECT 1, pickup_borough, NULL, count(*), {REVENUE} FROM silver GROUP BY pickup_borough
UNION ALL
SELECT 0, NULL, NULL, count(*), {REVENUE} FROM silver
"""

BOROUGH_DAILY_ROLLING_REVENUE_SQL = SILVER_CTE + """
, daily AS (
  SELECT pickup_borough, pickup_date, sum(total_dec) AS revenue, count(*) AS trips
  FROM silver GROUP BY pickup_borough, pickup_date
)
SELECT d.pickup_borough, d.pickup_date, CAST(d.revenue AS DOUBLE) AS daily_revenue,
       CAST(sum(w.revenue) AS DOUBLE) AS revenue_7d, CAST(sum(w.trips) AS BIGINT) AS trips_7d
FROM daily d JOIN daily w
  ON w.pickup_borough = d.pickup_borough AND w.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date
GROUP BY d.pickup_borough, d.pickup_date, d.revenue
"""

ZONE_RANK_WITHIN_BOROUGH_SQL = SILVER_CTE + """
, perf AS (SELECT pickup_borough, pickup_zone, count(*) AS trip_count FROM silver GROUP BY 1, 2)
SELECT pickup_borough, pickup_zone, trip_count,
       CAST(row_number() OVER (PARTITION BY pickup_borough
                               ORDER BY trip_count DESC, pickup_zone ASC NULLS LAST) AS INTEGER) AS zone_rank
FROM perf
"""

TRIP_DURATION_PERCENTILES_SQL = SILVER_CTE + """
, ordered AS (
  SELECT pickup_borough, trip_duration_minutes AS v,
         row_number() OVER (PARTITION BY pickup_borough ORDER BY trip_duration_minutes) AS rn,
         count(*) OVER (PARTITION BY pickup_borough) AS n
  FROM silver
)
SELECT pickup_borough, max(n) AS trip_count,
       min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50, min(v) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90
FROM ordered GROUP BY pickup_borough
"""

REMOVAL_REASON_COUNTS_SQL = SILVER_CTE + """
, usable AS (SELECT DISTINCT location_id FROM zones WHERE borough IS NOT NULL)
, outcome AS (
  SELECT t.id,
         CASE WHEN r.id IS NULL THEN 'required_field_missing'
              WHEN r.copy_no > 1 THEN 'duplicate'
              WHEN NOT coalesce(r.passenger_count BETWEEN 1 AND 8, false) THEN 'passengers'
              WHEN NOT (r.trip_distance > 0 AND r.trip_distance <= 500) THEN 'distance'
              WHEN NOT (r.fare_amount >= 0 AND r.total_amount >= 0) THEN 'negative_fare_or_total'
              WHEN NOT (epoch(r.dropoff_at) - epoch(r.pickup_at) > 0) THEN 'duration'
              WHEN pu.location_id IS NULL OR du.location_id IS NULL THEN 'no_borough'
         END AS reason
  FROM typed t
  LEFT JOIN ranked r ON r.id = t.id
  LEFT JOIN usable pu ON pu.location_id = r.pickup_location_id
  LEFT JOIN usable du ON du.location_id = r.dropoff_location_id
), names AS (
  SELECT * FROM (VALUES ('required_field_missing'), ('duplicate'), ('passengers'), ('distance'),
                        ('negative_fare_or_total'), ('duration'), ('no_borough')) AS v(reason)
)
SELECT 'raw' AS reason, count(*) AS trips FROM outcome
UNION ALL SELECT 'valid', count(*) FROM outcome WHERE reason IS NULL
UNION ALL SELECT n.reason, count(o.id) FROM names n LEFT JOIN outcome o ON o.reason = n.reason GROUP BY n.reason
"""

BASIC_VALIDITY_FLAG_SQL = """
SELECT id, coalesce(passenger_count BETWEEN 1 AND 8 AND trip_distance > 0 AND fare_amount >= 0
                    AND total_amount >= 0, false) AS is_valid
FROM trip_records
"""

STAGING_ZONES_SQL = """
WITH keyed AS (
  SELECT TRY_CAST(trim(location_id) AS INTEGER) AS location_id, line_number, borough, zone, service_zone
  FROM zone_lookup WHERE regexp_full_match(trim(location_id), '[+-]?[0-9]+')
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY line_number DESC) AS rn FROM keyed
)
SELECT location_id, coalesce(nullif(borough, ''), 'Unknown') AS borough, coalesce(nullif(zone, ''), 'Unknown') AS zone,
       coalesce(nullif(service_zone, ''), 'Unknown') AS service_zone
FROM latest WHERE rn = 1
"""

ZONE_CONFLICTS_SQL = """
WITH keyed AS (
  SELECT TRY_CAST(trim(location_id) AS INTEGER) AS location_id, line_number, borough, zone, service_zone
  FROM zone_lookup WHERE regexp_full_match(trim(location_id), '[+-]?[0-9]+')
)
SELECT location_id, count(*) AS records,
       count(DISTINCT struct_pack(b := borough, z := zone, s := service_zone)) AS versions,
       max(line_number) AS winning_line
FROM keyed GROUP BY location_id HAVING count(*) >= 2
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS row_count FROM trip_records"
    for c in STAGED_TRIP_COLUMNS
)

LOAD_HISTORY_SUMMARY_SQL = """
SELECT source_name, count(*) AS loads, CAST(sum(rows_loaded) AS BIGINT) AS total_rows_loaded,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_max(rows_loaded, (loaded_at, id)) AS last_rows_loaded
FROM load_audit GROUP BY source_name
"""

OUT_OF_RANGE_PICKUPS_SQL = """
SELECT id, tpep_pickup_datetime,
       CASE WHEN tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' THEN 'before' ELSE 'after' END AS side
FROM trip_records
WHERE tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
   OR tpep_pickup_datetime > TIMESTAMP '2023-12-31 23:59:59'
"""

TRIP_TIME_RANGE_EXTRACT_SQL = """
SELECT * FROM trip_records
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'
ORDER BY tpep_pickup_datetime, id
LIMIT 75000
"""

UNKNOWN_ZONE_TRIPS_SQL = """
WITH zones AS (
  SELECT TRY_CAST(trim(location_id) AS INTEGER) AS location_id, nullif(borough, '') AS borough
  FROM zone_lookup WHERE regexp_full_match(trim(location_id), '[+-]?[0-9]+')
), status AS (
  SELECT location_id, count(borough) > 0 AS has_borough FROM zones GROUP BY location_id
), roles AS (
  SELECT 'pickup' AS role, pulocationid AS location_id FROM trip_records WHERE pulocationid IS NOT NULL
  UNION ALL
  SELECT 'dropoff', dolocationid FROM trip_records WHERE dolocationid IS NOT NULL
)
SELECT r.role, r.location_id, CASE WHEN s.location_id IS NULL THEN 'missing' ELSE 'no_borough' END AS issue,
       count(*) AS trips
FROM roles r LEFT JOIN status s ON s.location_id = r.location_id
WHERE NOT coalesce(s.has_borough, false)
GROUP BY 1, 2, 3
"""

AUDIT_FILE_RECONCILE_SQL = """
WITH latest AS (
  SELECT source_name, arg_max(rows_loaded, (loaded_at, id)) AS audited_rows FROM load_audit GROUP BY source_name
), files AS (
  SELECT file_name, count(*) FILTER (WHERE line_number > 1) AS file_rows FROM trip_file_lines GROUP BY file_name
)
SELECT f.file_name, l.audited_rows, f.file_rows, l.audited_rows = f.file_rows AS matches
FROM files f JOIN latest l ON l.source_name = f.file_name
"""

LATE_ARRIVALS_BY_LOAD_SQL = """
WITH lagged AS (
  SELECT loaded_at,
         (epoch_us(loaded_at) - epoch_us(CAST(tpep_pickup_datetime AS TIMESTAMPTZ))) / 3600000000.0 AS lag_hours
  FROM trip_records
)
SELECT loaded_at, count(*) AS rows, count(*) FILTER (WHERE lag_hours > 48) AS late_rows,
       max(lag_hours) AS max_lag_hours
FROM lagged GROUP BY loaded_at
"""

REPORT_ORDER_SQL = SILVER_CTE + f"""
, perf AS (
  SELECT pickup_borough, pickup_zone, count(*) AS trip_count, {REVENUE} AS total_revenue,
         {DURATION_MEAN} AS avg_duration_minutes, {DISTANCE_MEAN} AS avg_trip_distance
  FROM silver GROUP BY pickup_borough, pickup_zone
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pickup_borough ASC NULLS LAST,
                               pickup_zone ASC NULLS LAST) AS INTEGER) AS position,
       pickup_borough, pickup_zone, trip_count, total_revenue, avg_duration_minutes, avg_trip_distance, 'ouro' AS layer
FROM perf
"""

_OUTCOME_CTE = REMOVAL_REASON_COUNTS_SQL[: REMOVAL_REASON_COUNTS_SQL.index(", names AS (")]

TRIP_REJECTS_SQL = _OUTCOME_CTE + """
SELECT o.id, o.reason, CASE WHEN o.reason = 'duplicate' THEN k.kept_id END AS kept_id
FROM outcome o
LEFT JOIN (SELECT id, min(id) OVER (PARTITION BY vendor_id, pickup_at, dropoff_at, pickup_location_id,
                                    dropoff_location_id, trip_distance, fare_amount) AS kept_id FROM required) k
  ON k.id = o.id
WHERE o.reason IS NOT NULL
"""

QUALITY_BY_LOAD_SQL = _OUTCOME_CTE + """
SELECT t.loaded_at, count(*) AS raw_rows, count(*) FILTER (WHERE o.reason IS NULL) AS silver_trips,
       count(*) - count(*) FILTER (WHERE o.reason IS NULL) AS removed
FROM trip_records t JOIN outcome o ON o.id = t.id
GROUP BY t.loaded_at
"""

IMPLAUSIBLE_SPEED_TRIPS_SQL = SILVER_CTE + """
SELECT id, pickup_at, trip_distance, trip_duration_minutes, trip_distance / (duration_s / 3600.0) AS speed_mph
FROM valid
WHERE trip_distance / (duration_s / 3600.0) > 80
"""

_CANONICAL_LIST = "[" + ", ".join(f"'{c}'" for c in STAGED_TRIP_COLUMNS[1:-1]) + "]"

TRIP_FILE_SCHEMA_CHECK_SQL = f"""
WITH files AS (
  SELECT file_name, count(*) FILTER (WHERE line_number > 1) AS data_lines FROM trip_file_lines GROUP BY file_name
), headers AS (
  SELECT file_name, string_split(line, ',') AS header FROM trip_file_lines WHERE line_number = 1
), joined AS (
  SELECT f.file_name, f.data_lines, coalesce(h.header, CAST([] AS VARCHAR[])) AS header, {_CANONICAL_LIST} AS canon
  FROM files f LEFT JOIN headers h ON h.file_name = f.file_name
)
SELECT file_name, data_lines,
       list_filter(canon, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_filter(header, lambda x: NOT list_contains(canon, x)) AS extra_columns,
       list_filter(header, lambda x: list_contains(canon, x)) <> list_filter(canon, lambda x: list_contains(header, x))
           AS reordered
FROM joined
"""

TRIP_DERIVED_FIELDS_SQL = """
SELECT id,
       (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS trip_duration_minutes,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_label,
       CASE WHEN fare_amount > 0
            THEN CAST(round(CAST(CAST(CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) * 100 AS VARCHAR)
                                 AS DECIMAL(38,20)), 2) AS DOUBLE)
            ELSE 0.0 END AS tip_percentage
FROM trip_records
"""

ZONE_ENRICHMENT_SQL = SILVER_CTE + """
SELECT id, pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM silver
"""

TOTAL_AMOUNT_MISMATCHES_SQL = """
WITH parts AS (
  SELECT id, total_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
         + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
         + coalesce(airport_fee, 0) AS parts_total,
         8 - len(list_filter([fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                              congestion_surcharge, airport_fee], lambda x: x IS NOT NULL)) AS missing_parts
  FROM trip_records)
SELECT id, total_amount, parts_total, total_amount - parts_total AS difference, missing_parts
FROM parts WHERE total_amount <> parts_total
"""

TRIPS_IN_PROGRESS_SQL = SILVER_CTE + """
, hours AS (
  SELECT pickup_borough, pickup_at, dropoff_at,
         unnest(generate_series(date_trunc('hour', pickup_at), dropoff_at - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM silver),
moments AS (SELECT DISTINCT pickup_borough, hour_start, greatest(pickup_at, hour_start) AS moment FROM hours),
under_way AS (
  SELECT m.pickup_borough, m.hour_start, m.moment, count(*) AS trips
  FROM moments m JOIN hours h ON h.pickup_borough = m.pickup_borough AND h.hour_start = m.hour_start
   AND h.pickup_at <= m.moment AND h.dropoff_at > m.moment
  GROUP BY ALL),
peaks AS (SELECT pickup_borough, hour_start, max(trips) AS peak_trips FROM under_way GROUP BY ALL),
touched AS (SELECT pickup_borough, hour_start, count(*) AS trips_under_way FROM hours GROUP BY ALL)
SELECT pickup_borough, hour_start, trips_under_way, peak_trips FROM touched JOIN peaks USING (pickup_borough, hour_start)
"""

REFUND_RECONCILIATION_SQL = SILVER_CTE.replace("trip_records", "next_year_trips") + """
, reversals AS (
  SELECT *, row_number() OVER (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                                            dolocationid, total_amount ORDER BY id) AS k
  FROM next_year_trips)
SELECT r.id AS refund_id, r.total_amount, c.id AS charge_id, coalesce(c.id IN (SELECT id FROM silver), false) AS still_counted
FROM reversals r LEFT JOIN reversals c
  ON c.total_amount > 0 AND c.total_amount = -r.total_amount AND c.k = r.k
 AND c.vendorid IS NOT DISTINCT FROM r.vendorid
 AND c.tpep_pickup_datetime IS NOT DISTINCT FROM r.tpep_pickup_datetime
 AND c.tpep_dropoff_datetime IS NOT DISTINCT FROM r.tpep_dropoff_datetime
 AND c.pulocationid IS NOT DISTINCT FROM r.pulocationid
 AND c.dolocationid IS NOT DISTINCT FROM r.dolocationid
WHERE r.total_amount < 0
"""

_ONCE_CTE = SILVER_CTE.rstrip() + """, once AS (
  SELECT DISTINCT id, vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, passenger_count,
         distance_dec, fare_dec, total_dec, duration_s
  FROM silver
)
"""

NEAR_MATCH_TRIPS_SQL = _ONCE_CTE + """
SELECT a.id, min(b.id) AS match_id, any_value(a.total_dec) AS total_amount
FROM once a JOIN once b
  ON a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id
 AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND b.id < a.id
 AND abs(epoch(a.pickup_at) - epoch(b.pickup_at)) <= 60 AND abs(epoch(a.dropoff_at) - epoch(b.dropoff_at)) <= 60
 AND abs(a.distance_dec - b.distance_dec) <= 0.01 AND abs(a.fare_dec - b.fare_dec) <= 0.01
GROUP BY a.id
"""

SHARED_RIDE_POTENTIAL_SQL = _ONCE_CTE + """
, gaps AS (
  SELECT pickup_location_id, dropoff_location_id, pickup_at, id,
         coalesce(epoch(pickup_at) - epoch(lag(pickup_at) OVER w) > 300, true) AS apart
  FROM once WHERE passenger_count <= 2
  WINDOW w AS (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_at, id)
), runs AS (
  SELECT *, count(*) FILTER (apart) OVER (
      PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_at, id) AS run
  FROM gaps
), sizes AS (
  SELECT pickup_location_id, dropoff_location_id, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, CAST(sum(n) AS BIGINT) AS trip_count,
       CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY ALL
"""

DEMAND_SURGES_SQL = _ONCE_CTE + """
, hourly AS (
  SELECT pickup_location_id, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips FROM once GROUP BY ALL
), compared AS (
  SELECT *, sum(trips) OVER (PARTITION BY pickup_location_id, hour(hour_start))
            / (SELECT count(DISTINCT hour_start::DATE) FROM hourly) AS usual
  FROM hourly
), busy AS (
  SELECT *, coalesce(hour_start - lag(hour_start) OVER w > INTERVAL 3 HOURS, true) AS apart
  FROM compared WHERE trips >= 3 AND trips >= 3 * usual
  WINDOW w AS (PARTITION BY pickup_location_id ORDER BY hour_start)
), surges AS (
  SELECT *, count(*) FILTER (apart) OVER (PARTITION BY pickup_location_id ORDER BY hour_start) AS surge FROM busy
)
SELECT pickup_location_id, min(hour_start) AS surge_start, max(hour_start) + INTERVAL 1 HOUR AS surge_end,
       count(*) AS busy_hours, CAST(sum(trips) AS BIGINT) AS trip_count, max(trips) AS peak_trips,
       sum(usual) AS usual_trips
FROM surges GROUP BY pickup_location_id, surge
"""

ROUTE_TIME_ESTIMATES_SQL = _ONCE_CTE.replace("WITH typed", "WITH RECURSIVE typed", 1) + """
, routes AS (
  SELECT pickup_location_id AS a, dropoff_location_id AS b, quantile_disc(duration_s, 0.5) AS seconds
  FROM once WHERE pickup_location_id <> dropoff_location_id GROUP BY ALL
), chains(a, b, seconds) USING KEY (a, b) AS (
  SELECT a, b, seconds FROM routes
  UNION
  SELECT c.a, r.b, min(c.seconds + r.seconds)
  FROM chains c JOIN routes r ON c.b = r.a LEFT JOIN recurring.chains k ON k.a = c.a AND k.b = r.b
  WHERE c.a <> r.b AND (k.seconds IS NULL OR c.seconds + r.seconds < k.seconds)
  GROUP BY c.a, r.b
)
SELECT c.a AS pickup_location_id, c.b AS dropoff_location_id, c.seconds / 60.0 AS estimated_minutes
FROM chains c ANTI JOIN routes r ON r.a = c.a AND r.b = c.b
"""

PUBLIC_TRIP_RELEASE_SQL = SILVER_CTE.replace("), silver AS (", "), unused AS (", 1) + """
, staged AS (
""" + STAGING_ZONES_SQL + """
), t AS (
  SELECT v.id, v.total_dec, CAST(pickup_location_id AS VARCHAR) AS pu, CAST(dropoff_location_id AS VARCHAR) AS dz,
         p.borough AS pb, d.borough AS db, date_trunc('hour', pickup_at) AS h
  FROM valid v JOIN staged p ON p.location_id = pickup_location_id JOIN staged d ON d.location_id = dropoff_location_id
), l1 AS (SELECT *, count(*) OVER (PARTITION BY pu, dz, h) AS n1 FROM t
), l2 AS (SELECT *, count(*) OVER (PARTITION BY pb, db, h) AS n2 FROM l1 WHERE n1 < 10
), l3 AS (SELECT *, count(*) OVER (PARTITION BY pb, db, date_trunc('day', h)) AS n3 FROM l2 WHERE n2 < 10
), l4 AS (SELECT *, count(*) OVER (PARTITION BY pb, db, date_trunc('month', h)) AS n4 FROM l3 WHERE n3 < 10
), published AS (
  SELECT 1 AS level, pu AS pickup_place, dz AS dropoff_place, h AS period_start, total_dec FROM l1 WHERE n1 >= 10
  UNION ALL SELECT 2, pb, db, h, total_dec FROM l2 WHERE n2 >= 10
  UNION ALL SELECT 3, pb, db, date_trunc('day', h), total_dec FROM l3 WHERE n3 >= 10
  UNION ALL SELECT 4, pb, db, date_trunc('month', h), total_dec FROM l4 WHERE n4 >= 10
)
SELECT level, pickup_place, dropoff_place, CAST(period_start AS TIMESTAMP) AS period_start, count(*) AS trip_count,
       CAST(sum(total_dec) AS DOUBLE) AS total_revenue
FROM published GROUP BY ALL
"""

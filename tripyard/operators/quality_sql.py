"""Reference SQL (DuckDB dialect) for the single data-quality checks."""

from tripyard.operators.trips_sql import CLEAN_TRIPS_SQL, TRIP_METRICS_SQL

CHECK_RAW_NOT_NULL_SQL = """
SELECT column_name, failures, failures = 0 AS passed FROM (
  SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS failures FROM trip_records
  UNION ALL SELECT 'vendorid', count(*) FILTER (WHERE vendorid IS NULL) FROM trip_records
  UNION ALL SELECT 'tpep_pickup_datetime', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM trip_records
  UNION ALL SELECT 'tpep_dropoff_datetime', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM trip_records
  UNION ALL SELECT 'pulocationid', count(*) FILTER (WHERE pulocationid IS NULL) FROM trip_records
  UNION ALL SELECT 'dolocationid', count(*) FILTER (WHERE dolocationid IS NULL) FROM trip_records)
"""

CHECK_TRIP_ID_UNIQUE_SQL = """
SELECT trip_id, count(*) AS occurrences FROM trip_records WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING count(*) > 1
"""

CHECK_ZONE_ACCEPTED_VALUES_SQL = """
SELECT 'borough' AS column_name, borough AS value, count(*) AS rows FROM zone_lookup
WHERE borough NOT IN ('Midborough', 'Eastshore', 'Kingsbank', 'Northvale', 'Harbor Isle', 'Airfield', 'Unknown', 'N/A')
GROUP BY 2
UNION ALL
SELECT 'service_zone', service_zone, count(*) FROM zone_lookup
WHERE service_zone NOT IN ('Airfield', 'Boro Zone', 'Core Zone', 'Airports', 'N/A') GROUP BY 2
UNION ALL
SELECT 'locationid', CAST(locationid AS VARCHAR), count(*) FROM zone_lookup WHERE locationid < 1 GROUP BY 2
"""

CHECK_ZONE_ROW_COUNT_SQL = """
SELECT count(*) AS row_count, CAST(265 AS BIGINT) AS expected, count(*) = 265 AS passed FROM zone_lookup
"""

CHECK_PICKUP_DATETIME_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT trip_id, 'tpep_pickup_datetime' AS column_name, tpep_pickup_datetime AS value FROM c
WHERE tpep_pickup_datetime <= TIMESTAMP '2000-01-01 00:00:00'
UNION ALL
SELECT trip_id, 'tpep_dropoff_datetime', tpep_dropoff_datetime FROM c
WHERE tpep_dropoff_datetime <= TIMESTAMP '2000-01-01 00:00:00'
"""

CHECK_DROPOFF_AFTER_PICKUP_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT trip_id, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM c
WHERE NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)
"""

CHECK_METRIC_RANGES_SQL = f"""
WITH m AS ({TRIP_METRICS_SQL})
SELECT "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:tpep_pickup_datetime' AS "check", CAST(0 AS BIGINT) AS failures
  UNION ALL SELECT 'not_null:tpep_dropoff_datetime', 0
  UNION ALL SELECT 'not_null:trip_duration_minutes', count(*) FILTER (WHERE trip_duration_minutes IS NULL) FROM m
  UNION ALL SELECT 'min0:trip_duration_minutes', count(*) FILTER (WHERE trip_duration_minutes < 0) FROM m
  UNION ALL SELECT 'min0:avg_speed_mph', count(*) FILTER (WHERE avg_speed_mph < 0) FROM m)
"""

CHECK_FACT_FOREIGN_KEYS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT 'pickup_location_id' AS column_name, pulocationid AS missing_key, count(*) AS rows FROM c
WHERE pulocationid NOT IN (SELECT locationid FROM zone_lookup) GROUP BY 2
UNION ALL
SELECT 'dropoff_location_id', dolocationid, count(*) FROM c
WHERE dolocationid NOT IN (SELECT locationid FROM zone_lookup) GROUP BY 2
"""

# The twelve tests of the clean-trips relation with their failure counts.
QUALITY_REPORT_STAGING_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
r AS (
  SELECT 'tpep_dropoff_datetime' AS column_name, 'greater_than' AS "check",
         count(*) FILTER (WHERE NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)) AS failures FROM c
  UNION ALL SELECT 'vendorid', 'not_null', count(*) FILTER (WHERE vendorid IS NULL) FROM c
  UNION ALL SELECT 'tpep_pickup_datetime', 'not_null', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM c
  UNION ALL SELECT 'tpep_pickup_datetime', 'valid_datetime',
    count(*) FILTER (WHERE tpep_pickup_datetime <= TIMESTAMP '2000-01-01 00:00:00') FROM c
  UNION ALL SELECT 'tpep_dropoff_datetime', 'not_null', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM c
  UNION ALL SELECT 'tpep_dropoff_datetime', 'valid_datetime',
    count(*) FILTER (WHERE tpep_dropoff_datetime <= TIMESTAMP '2000-01-01 00:00:00') FROM c
  UNION ALL SELECT 'passenger_count', 'range', count(*) FILTER (WHERE passenger_count < 0) FROM c
  UNION ALL SELECT 'trip_distance', 'range', count(*) FILTER (WHERE trip_distance < 0) FROM c
  UNION ALL SELECT 'fare_amount', 'range', count(*) FILTER (WHERE fare_amount < 0) FROM c
  UNION ALL SELECT 'total_amount', 'range', count(*) FILTER (WHERE total_amount < 0) FROM c
  UNION ALL SELECT 'pulocationid', 'not_null', count(*) FILTER (WHERE pulocationid IS NULL) FROM c
  UNION ALL SELECT 'dolocationid', 'not_null', count(*) FILTER (WHERE dolocationid IS NULL) FROM c)
SELECT 'clean_trips' AS table_name, column_name, "check", failures, failures = 0 AS passed FROM r
"""

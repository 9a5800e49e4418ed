"""Reference SQL (DuckDB dialect) for the staging, star-schema and mart queries.

Each constant states, independently of the DataFrame code, what one query
returns over the input tables registered as views under their own names
(``trip_records``, ``zone_lookup``).  Tests run both and compare.

Money is carried as integer cents and every rounding is done in integer
arithmetic (half away from zero), so the SQL does not inherit DuckDB's
double-valued decimal division.
"""

from __future__ import annotations


def _money(col: str) -> str:
    # Decimal text of the double, rounded half away from zero to cents.
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(10,2))"


def _cents(col: str) -> str:
    return f"CAST({_money(col)} * 100 AS BIGINT)"


def _half_away(num: str, den: str, scale: int) -> str:
    """round(num * 10^scale / den) half away from zero, as an integer; den > 0."""
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs({num}) * {10 ** scale} + ({den}))"
            f" // (2 * ({den}))) END)")


def _as_decimal(units: str, scale: int, precision: int = 38) -> str:
    return f"CAST(({units}) / {10 ** scale}.0 AS DECIMAL({precision},{scale}))"


def mean_cents_2(col: str) -> str:
    """a2 of a cents column (money, speed)."""
    return _as_decimal(_half_away(f"sum({col})", f"count({col})", 0), 2)


def mean_units_2(col: str) -> str:
    """a2 of a whole-number column (durations)."""
    return _as_decimal(_half_away(f"sum({col})", f"count({col})", 2), 2)


def mean_hundredths_4(col: str) -> str:
    """a4 of a column held in hundredths (tip ratio)."""
    return _as_decimal(_half_away(f"sum({col})", f"count({col})", 2), 4)


def revenue(col: str = "total_c") -> str:
    return f"CAST(sum({col}) / 100.0 AS DECIMAL(38,2))"


# NaN is tested through its text: DuckDB's isnan misses some NaN bit patterns
# that Parquet files can hold.
VALID_TRIP_RULES = """
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    AND trip_distance IS NOT NULL AND CAST(trip_distance AS VARCHAR) NOT LIKE '%nan%' AND trip_distance >= 0
    AND fare_amount IS NOT NULL AND CAST(fare_amount AS VARCHAR) NOT LIKE '%nan%' AND fare_amount > 0
    AND total_amount IS NOT NULL AND CAST(total_amount AS VARCHAR) NOT LIKE '%nan%' AND total_amount > 0
    AND tpep_pickup_datetime < tpep_dropoff_datetime
"""

AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]

VALID_TRIPS_SQL = f"SELECT * FROM trip_records WHERE {VALID_TRIP_RULES}"

CLEAN_TRIPS_SQL = f"""
SELECT trip_id,
  CAST(round(vendorid) AS BIGINT) AS vendorid,
  make_timestamp(tpep_pickup_datetime // 1000000 * 1000000) AS tpep_pickup_datetime,
  make_timestamp(tpep_dropoff_datetime // 1000000 * 1000000) AS tpep_dropoff_datetime,
  CAST(round(passenger_count) AS BIGINT) AS passenger_count,
  {_money('trip_distance')} AS trip_distance,
  CAST(round(ratecodeid) AS BIGINT) AS ratecodeid,
  CASE store_and_fwd_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS store_and_fwd_flag,
  pulocationid, dolocationid, payment_type,
  {', '.join(f'{_money(a)} AS {a}' for a in AMOUNTS)}
FROM trip_records WHERE {VALID_TRIP_RULES}
"""

# Trip metrics with money in cents, speed and tip ratio in hundredths, and
# whole seconds of both timestamps.
_METRICS_CTE = f"""
WITH base AS (
  SELECT trip_id, pulocationid, dolocationid,
    CAST(round(passenger_count) AS BIGINT) AS passenger_count,
    tpep_pickup_datetime // 1000000 AS p_s, tpep_dropoff_datetime // 1000000 AS d_s,
    {_cents('trip_distance')} AS dist_c, {_cents('fare_amount')} AS fare_c,
    {_cents('tip_amount')} AS tip_c, {_cents('total_amount')} AS total_c
  FROM trip_records WHERE {VALID_TRIP_RULES}
), m AS (
  SELECT *,
    make_timestamp(p_s * 1000000) AS pickup,
    make_timestamp(d_s * 1000000) AS dropoff,
    CAST(make_timestamp(p_s * 1000000) AS DATE) AS pickup_date,
    CAST(hour(make_timestamp(p_s * 1000000)) AS INTEGER) AS pickup_hour,
    (d_s // 60 - p_s // 60) AS dur,
    {_half_away('dist_c * 3600', 'd_s - p_s', 0)} AS speed_c,
    {_half_away('tip_c', 'fare_c', 2)} AS tip_pct_c
  FROM base
)
"""

_ZONES_CTE = """, z AS (SELECT locationid, borough, zone FROM zone_lookup)
, mz AS (SELECT m.*, zp.borough AS pickup_borough, zp.zone AS pickup_zone, zd.borough AS dropoff_borough
         FROM m LEFT JOIN z zp ON m.pulocationid = zp.locationid
                LEFT JOIN z zd ON m.dolocationid = zd.locationid)
"""

TRIP_METRICS_SQL = _METRICS_CTE + f"""
SELECT trip_id, dur AS trip_duration_minutes, pickup_hour,
  CAST(day(pickup) AS INTEGER) AS pickup_day, CAST(month(pickup) AS INTEGER) AS pickup_month, pickup_date,
  {_as_decimal('speed_c', 2, 10)} AS avg_speed_mph, {_as_decimal('tip_pct_c', 2, 10)} AS tip_pct
FROM m
"""

DAILY_SUMMARY_SQL = _METRICS_CTE + f"""
SELECT pickup_date, count(*) AS trip_count, {mean_cents_2('dist_c')} AS avg_distance,
  {revenue()} AS total_revenue, {mean_cents_2('total_c')} AS avg_revenue_per_trip,
  {mean_cents_2('tip_c')} AS avg_tip_amount, CAST(sum(passenger_count) AS BIGINT) AS total_passengers
FROM m GROUP BY pickup_date ORDER BY pickup_date
"""

HOURLY_PATTERNS_SQL = _METRICS_CTE + f"""
SELECT pickup_hour, count(*) AS trip_count, {revenue()} AS total_revenue,
  {mean_cents_2('speed_c')} AS avg_speed, {mean_units_2('dur')} AS avg_duration_minutes,
  {mean_cents_2('fare_c')} AS avg_fare
FROM m GROUP BY pickup_hour ORDER BY pickup_hour
"""

WEEKLY_ANALYSIS_SQL = _METRICS_CTE + f"""
SELECT CAST(date_trunc('week', pickup_date) AS DATE) AS week_start, count(*) AS trip_count,
  {revenue()} AS total_revenue, {mean_cents_2('total_c')} AS avg_revenue,
  {mean_cents_2('dist_c')} AS avg_distance, {mean_units_2('dur')} AS avg_duration,
  {mean_cents_2('tip_c')} AS avg_tip, {mean_hundredths_4('tip_pct_c')} AS avg_tip_pct
FROM m GROUP BY 1 ORDER BY 1
"""

MONTHLY_ANALYSIS_SQL = _METRICS_CTE + f"""
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, count(*) AS trip_count,
  {mean_cents_2('dist_c')} AS avg_distance, {revenue()} AS total_revenue,
  {mean_cents_2('total_c')} AS avg_revenue_per_trip, {mean_cents_2('tip_c')} AS avg_tip_amount,
  CAST(sum(passenger_count) AS BIGINT) AS total_passengers, {mean_units_2('dur')} AS avg_duration,
  count(DISTINCT pulocationid) AS unique_pickup_locations,
  {mean_hundredths_4('tip_pct_c')} AS avg_tip_percentage
FROM m GROUP BY 1 ORDER BY 1
"""

YEARLY_TOTALS_SQL = _METRICS_CTE + f"""
SELECT CAST(year(pickup_date) AS INTEGER) AS year, count(*) AS trip_count, {revenue()} AS total_revenue
FROM m GROUP BY 1 ORDER BY 1
"""

YEARLY_ANALYSIS_SQL = _METRICS_CTE + f"""
, y AS (SELECT CAST(year(pickup_date) AS INTEGER) AS year, count(*) AS trip_count,
               sum(total_c) AS rev_c FROM m GROUP BY 1)
, g AS (SELECT *, lag(rev_c) OVER (ORDER BY year) AS prev_c FROM y)
SELECT year, trip_count, CAST(rev_c / 100.0 AS DECIMAL(38,2)) AS total_revenue,
  CASE WHEN prev_c IS NOT NULL AND prev_c <> 0 THEN
    {_as_decimal(_half_away('(rev_c - prev_c) * sign(prev_c)', 'abs(prev_c)', 4), 4)} END AS yoy_growth
FROM g ORDER BY year
"""

_WEEKDAY_MEASURES = f"""count(*) AS trip_count, {revenue()} AS total_revenue,
  {mean_cents_2('total_c')} AS avg_revenue, {mean_units_2('dur')} AS avg_duration,
  {mean_cents_2('dist_c')} AS avg_distance, {mean_cents_2('speed_c')} AS avg_speed,
  {mean_cents_2('tip_c')} AS avg_tip_amount, {mean_hundredths_4('tip_pct_c')} AS avg_tip_pct"""

DAY_OF_WEEK_ANALYSIS_SQL = _METRICS_CTE + f"""
SELECT left(dayname(pickup_date), 3) AS day_name, CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS day_of_week,
  dayofweek(pickup_date) IN (0, 6) AS is_weekend, {_WEEKDAY_MEASURES}
FROM m GROUP BY 1, 2, 3 ORDER BY 2
"""

TIME_PERIOD_ANALYSIS_SQL = _METRICS_CTE + f"""
SELECT CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS day_of_week,
  dayofweek(pickup_date) IN (0, 6) AS is_weekend, {_WEEKDAY_MEASURES}
FROM m GROUP BY 1, 2 ORDER BY 1
"""

TIME_OF_DAY_ANALYSIS_SQL = _METRICS_CTE + f"""
SELECT CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN pickup_hour BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS time_of_day,
  count(*) AS trip_count, {mean_cents_2('total_c')} AS avg_revenue, {mean_units_2('dur')} AS avg_duration,
  {mean_cents_2('tip_c')} AS avg_tip
FROM m GROUP BY 1 ORDER BY trip_count DESC, time_of_day
"""

BOROUGH_ANALYSIS_SQL = _METRICS_CTE + _ZONES_CTE + f"""
SELECT pickup_borough AS borough, count(*) AS trip_count, {mean_cents_2('total_c')} AS avg_revenue,
  {revenue()} AS total_revenue, {mean_units_2('dur')} AS avg_duration, {mean_cents_2('dist_c')} AS avg_distance,
  {mean_cents_2('tip_c')} AS avg_tip_amount, {mean_hundredths_4('tip_pct_c')} AS avg_tip_percentage
FROM mz GROUP BY 1 ORDER BY trip_count DESC, borough NULLS FIRST
"""

ZONE_ANALYSIS_SQL = _METRICS_CTE + _ZONES_CTE + f"""
SELECT pickup_zone AS zone_name, pickup_borough AS borough, count(*) AS trip_count,
  {mean_cents_2('total_c')} AS avg_revenue, {revenue()} AS total_revenue,
  {mean_units_2('dur')} AS avg_duration, {mean_cents_2('dist_c')} AS avg_distance
FROM mz GROUP BY 1, 2 ORDER BY trip_count DESC, zone_name NULLS FIRST, borough NULLS FIRST
"""

REVENUE_ANALYSIS_SQL = _METRICS_CTE + _ZONES_CTE + f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count, {revenue()} AS total_revenue,
  {mean_cents_2('total_c')} AS avg_revenue, {mean_hundredths_4('tip_pct_c')} AS avg_tip_percentage
FROM mz GROUP BY 1, 2 ORDER BY total_revenue DESC, pickup_borough NULLS FIRST, dropoff_borough NULLS FIRST
"""

ZONE_PAIR_FLOWS_SQL = _METRICS_CTE + f"""
SELECT pulocationid, dolocationid, count(*) AS trip_count, {revenue()} AS total_revenue,
  {mean_units_2('dur')} AS avg_duration, {mean_cents_2('dist_c')} AS avg_distance
FROM m GROUP BY 1, 2
"""

BOROUGH_HOURLY_DEMAND_SQL = _METRICS_CTE + _ZONES_CTE + f"""
SELECT pickup_borough AS borough, pickup_hour, count(*) AS trip_count, {revenue()} AS total_revenue,
  {mean_cents_2('speed_c')} AS avg_speed, {mean_units_2('dur')} AS avg_duration
FROM mz GROUP BY 1, 2
"""

MONTHLY_BOROUGH_REVENUE_SQL = _METRICS_CTE + _ZONES_CTE + f"""
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, pickup_borough AS borough,
  count(*) AS trip_count, {revenue()} AS total_revenue, {mean_cents_2('total_c')} AS avg_revenue,
  {mean_hundredths_4('tip_pct_c')} AS avg_tip_percentage
FROM mz GROUP BY 1, 2
"""

WITH_PICKUP_ZONE_SQL = _METRICS_CTE + _ZONES_CTE + """
SELECT trip_id, pulocationid, pickup_zone, pickup_borough FROM mz
"""

WITH_ROUTE_BOROUGHS_SQL = _METRICS_CTE + _ZONES_CTE + """
SELECT trip_id, pickup_borough, dropoff_borough FROM mz
"""

UNKNOWN_ZONE_TRIPS_SQL = _METRICS_CTE + """
, sides AS (SELECT 'pickup' AS side, pulocationid AS location_id FROM m
            UNION ALL SELECT 'dropoff', dolocationid FROM m)
SELECT side, location_id, count(*) AS trip_count FROM sides
WHERE location_id NOT IN (SELECT locationid FROM zone_lookup)
GROUP BY 1, 2
"""

DIM_DATE_SQL = _METRICS_CTE + """
, d AS (SELECT DISTINCT CAST(pickup AS DATE) AS trip_date FROM m
        UNION SELECT DISTINCT CAST(dropoff AS DATE) FROM m)
SELECT CAST(year(trip_date) * 10000 + month(trip_date) * 100 + day(trip_date) AS INTEGER) AS date_key,
  trip_date, CAST(year(trip_date) AS INTEGER) AS year, CAST(month(trip_date) AS INTEGER) AS month,
  CAST(day(trip_date) AS INTEGER) AS day, CAST(quarter(trip_date) AS INTEGER) AS quarter,
  CAST(dayofweek(trip_date) AS INTEGER) AS day_of_week,
  CASE WHEN dayofweek(trip_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  left(monthname(trip_date), 3) AS month_name, left(dayname(trip_date), 3) AS day_name
FROM d
"""

DIM_TIME_SQL = _METRICS_CTE + """
, t AS (SELECT DISTINCT p_s % 86400 AS s FROM m UNION SELECT DISTINCT d_s % 86400 FROM m)
SELECT CAST((s // 3600) * 10000 + (s % 3600 // 60) * 100 + s % 60 AS INTEGER) AS time_key,
  lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST(s % 3600 // 60 AS VARCHAR), 2, '0') || ':'
    || lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS trip_time,
  CAST(s // 3600 AS INTEGER) AS hour, CAST(s % 3600 // 60 AS INTEGER) AS minute, CAST(s % 60 AS INTEGER) AS second
FROM t
"""

FACT_TRIPS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT trip_id,
  CAST(strftime(tpep_pickup_datetime, '%Y%m%d') AS INTEGER) AS pickup_date_key,
  CAST(strftime(tpep_pickup_datetime, '%H%M%S') AS INTEGER) AS pickup_time_key,
  CAST(strftime(tpep_dropoff_datetime, '%Y%m%d') AS INTEGER) AS dropoff_date_key,
  CAST(strftime(tpep_dropoff_datetime, '%H%M%S') AS INTEGER) AS dropoff_time_key,
  pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
  trip_distance, fare_amount, tip_amount, total_amount, passenger_count
FROM c
"""

REJECTED_TRIPS_SQL = """
SELECT trip_id, filename, CASE
  WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
  WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
  WHEN pulocationid IS NULL THEN 'missing_pickup_zone'
  WHEN dolocationid IS NULL THEN 'missing_dropoff_zone'
  WHEN trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) LIKE '%nan%' OR trip_distance < 0 THEN 'bad_distance'
  WHEN fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) LIKE '%nan%' OR fare_amount <= 0 THEN 'bad_fare'
  WHEN total_amount IS NULL OR CAST(total_amount AS VARCHAR) LIKE '%nan%' OR total_amount <= 0 THEN 'bad_total'
  WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'bad_times' END AS reason
FROM trip_records WHERE NOT coalesce(""" + VALID_TRIP_RULES + """, false)
"""

REJECTION_SUMMARY_BY_FILE_SQL = """
SELECT filename, count(*) AS raw_rows,
  CAST(count(*) FILTER (WHERE """ + VALID_TRIP_RULES + """) AS BIGINT) AS kept_rows,
  count(*) - count(*) FILTER (WHERE """ + VALID_TRIP_RULES + """) AS dropped_rows,
  CAST(count(*) - count(*) FILTER (WHERE """ + VALID_TRIP_RULES + """) AS DOUBLE) / count(*) AS dropped_share
FROM trip_records GROUP BY filename
"""

DUPLICATE_TRIP_CONTENT_SQL = """
SELECT min(trip_id) AS first_trip_id, count(*) AS copies, filename
FROM trip_records
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
  store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, filename
HAVING count(*) > 1
"""

OUT_OF_MONTH_TRIPS_SQL = """
WITH r AS (
  SELECT filename,
    CAST(date_trunc('month', make_timestamp(tpep_pickup_datetime // 1000000 * 1000000)) AS DATE) AS pickup_month,
    TRY_CAST(regexp_extract(filename, '(\\d{4})-(\\d{2})', 0) || '-01' AS DATE) AS file_month
  FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL)
SELECT filename, pickup_month, count(*) AS trip_count FROM r
WHERE file_month IS NULL OR pickup_month <> file_month
GROUP BY 1, 2
"""

MART_RECONCILIATION_SQL = _METRICS_CTE + f"""
, t AS (SELECT count(*) AS n, {revenue()} AS rev FROM m)
SELECT relation, n AS trip_count, CASE WHEN relation = 'time_of_day_analysis' THEN NULL ELSE rev END AS total_revenue,
  true AS balanced
FROM t, (VALUES ('clean_trips'), ('daily_summary'), ('hourly_patterns'), ('weekly_analysis'), ('monthly_analysis'),
  ('yearly_analysis'), ('day_of_week_analysis'), ('time_period_analysis'), ('time_of_day_analysis'),
  ('borough_analysis'), ('zone_analysis'), ('revenue_analysis')) AS r(relation)
"""

DIM_LOCATIONS_SQL = """
SELECT CAST(locationid AS BIGINT) AS location_id, borough, zone AS zone_name, service_zone FROM zone_lookup
"""

PAYMENT_MIX_BY_BOROUGH_SQL = _METRICS_CTE + _ZONES_CTE.replace(
    "SELECT m.*,", "SELECT m.*, t.payment_type,").replace(
    "FROM m LEFT JOIN", "FROM m JOIN (SELECT trip_id, payment_type FROM trip_records) t USING (trip_id) LEFT JOIN") + f"""
, g AS (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, pickup_borough AS borough, payment_type,
               count(*) AS trip_count, {revenue()} AS total_revenue
        FROM mz GROUP BY 1, 2, 3)
SELECT month, borough, payment_type,
  CASE payment_type WHEN 0 THEN 'unknown' WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no charge'
    WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided' ELSE 'other' END AS payment_label,
  trip_count, total_revenue,
  CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY month, borough) AS trip_share
FROM g
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', make_timestamp(tpep_pickup_datetime // 1000000 * 1000000)) AS DATE) AS pickup_month,
         TRY_CAST(regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE) AS file_month
  FROM trip_records WHERE {VALID_TRIP_RULES})
SELECT pickup_month, count(*) AS trip_count, count(*) FILTER (WHERE file_month > pickup_month) AS late_trips,
  max(file_month) FILTER (WHERE file_month > pickup_month) AS latest_file_month,
  CAST(count(*) FILTER (WHERE file_month > pickup_month) AS DOUBLE) / count(*) AS late_share
FROM r GROUP BY 1 ORDER BY 1
"""

# Rows each published mart holds.
BUILD_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [("daily_summary", DAILY_SUMMARY_SQL), ("hourly_patterns", HOURLY_PATTERNS_SQL),
                      ("weekly_analysis", WEEKLY_ANALYSIS_SQL), ("monthly_analysis", MONTHLY_ANALYSIS_SQL),
                      ("yearly_analysis", YEARLY_ANALYSIS_SQL), ("day_of_week_analysis", DAY_OF_WEEK_ANALYSIS_SQL),
                      ("time_period_analysis", TIME_PERIOD_ANALYSIS_SQL),
                      ("time_of_day_analysis", TIME_OF_DAY_ANALYSIS_SQL), ("borough_analysis", BOROUGH_ANALYSIS_SQL),
                      ("zone_analysis", ZONE_ANALYSIS_SQL), ("revenue_analysis", REVENUE_ANALYSIS_SQL)])

# Rows copied per scope and table on 2026-03-01, with each scope's retention.
SNAPSHOT_TABLES_SQL = f"""
WITH n AS (
  SELECT 'raw_trips' AS table_name, (SELECT count(*) FROM trip_records) AS rows_copied
  UNION ALL SELECT 'file_ledger', (SELECT count(*) FROM file_ledger)
  UNION ALL SELECT 'zone_seed', (SELECT count(*) FROM zone_lookup)
  UNION ALL SELECT 'clean_trips', (SELECT count(*) FROM ({CLEAN_TRIPS_SQL}))
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM ({DIM_DATE_SQL}))
  UNION ALL SELECT 'dim_time', (SELECT count(*) FROM ({DIM_TIME_SQL}))
  UNION ALL SELECT 'dim_locations', (SELECT count(*) FROM zone_lookup)
  UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM ({CLEAN_TRIPS_SQL}))),
s AS (SELECT * FROM (VALUES
  ('full', 'raw_trips', 180), ('full', 'file_ledger', 180), ('full', 'zone_seed', 180),
  ('full', 'clean_trips', 180), ('full', 'dim_date', 180), ('full', 'dim_time', 180),
  ('full', 'dim_locations', 180), ('full', 'fact_trips', 180), ('raw', 'raw_trips', 730),
  ('final', 'dim_date', 90), ('final', 'dim_time', 90), ('final', 'dim_locations', 90),
  ('final', 'fact_trips', 90)) AS t(scope, table_name, days))
SELECT scope, s.table_name, DATE '2026-03-01' AS snapshot_date,
  CAST(DATE '2026-03-01' + CAST(days AS INTEGER) AS DATE) AS expires_on, rows_copied, false AS expired
FROM s JOIN n USING (table_name)
"""

# Clean trips whose total differs from the sum of its parts, per pickup month.
FARE_CONSISTENCY_AUDIT_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
d AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
        total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
          + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
          + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(cbd_congestion_fee, 0)) AS diff
      FROM c)
SELECT month, count(*) AS trip_count, count(*) FILTER (WHERE diff <> 0) AS mismatched_trips,
  CAST(sum(diff) AS DECIMAL(38,2)) AS total_difference,
  CAST(count(*) FILTER (WHERE diff <> 0) AS DOUBLE) / count(*) AS mismatch_share
FROM d GROUP BY 1 ORDER BY 1
"""

# Pickups and dropoffs per zone and day over the months that the files name.
ZONE_DAILY_DEMAND_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
f AS (SELECT min(regexp_extract(filename, '\\d{{4}}-\\d{{2}}') || '-01') AS a,
             max(regexp_extract(filename, '\\d{{4}}-\\d{{2}}') || '-01') AS b FROM trip_records),
days AS (SELECT CAST(unnest(generate_series(CAST(a AS TIMESTAMP), last_day(CAST(b AS DATE)), INTERVAL 1 DAY)) AS DATE)
         AS day FROM f),
p AS (SELECT pulocationid AS z, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS n FROM c GROUP BY ALL),
d AS (SELECT dolocationid AS z, CAST(tpep_dropoff_datetime AS DATE) AS day, count(*) AS n FROM c GROUP BY ALL),
g AS (SELECT CAST(locationid AS BIGINT) AS location_id, days.day, coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs
      FROM zone_lookup CROSS JOIN days LEFT JOIN p ON p.z = locationid AND p.day = days.day
      LEFT JOIN d ON d.z = locationid AND d.day = days.day)
SELECT g.location_id, g.day, g.pickups, g.dropoffs, w.pickups,
  CASE WHEN g.day - 28 >= (SELECT min(day) FROM days)
       THEN avg(g.pickups) OVER (PARTITION BY g.location_id ORDER BY g.day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END
FROM g LEFT JOIN g w ON w.location_id = g.location_id AND w.day = g.day - 7
"""

# Trips over three times as fast as the median of their zone pair.
ZONE_SPEED_OUTLIERS_SQL = _METRICS_CTE + f"""
, t AS (SELECT pulocationid, dolocationid, median(CAST(speed_c AS DOUBLE)) AS typical_c
        FROM m WHERE speed_c IS NOT NULL GROUP BY ALL)
SELECT trip_id, pulocationid, dolocationid, {_as_decimal('dist_c', 2, 10)}, dur, {_as_decimal('speed_c', 2, 10)},
  CAST(typical_c / 100 AS DECIMAL(11,3))
FROM m JOIN t USING (pulocationid, dolocationid) WHERE speed_c > 3 * typical_c
"""


TRIPS_UNDER_WAY_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
days AS (SELECT CAST(min(m) || '-01' AS TIMESTAMP) AS opening, CAST(max(m) || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS closing
         FROM (SELECT nullif(regexp_extract(filename, '\\d{{4}}-\\d{{2}}'), '') AS m FROM trip_records)),
spans AS (SELECT greatest(date_trunc('minute', tpep_pickup_datetime), opening) AS a,
                 least(date_trunc('minute', tpep_dropoff_datetime), closing - INTERVAL 1 MINUTE) AS b FROM c, days)
SELECT minute, count(*) AS trips_under_way
FROM (SELECT unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute FROM spans WHERE a <= b) GROUP BY minute
"""

"""Reference SQL (DuckDB dialect) for the ledger and schema queries.

Views are the input tables under their own names (``file_ledger``,
``inferred_columns``).
"""

LEDGER_BACKLOG_SQL = """
SELECT count(*) FILTER (WHERE load_status = 'SCRAPED') AS new_files FROM file_ledger
"""

PENDING_FILES_TO_LOAD_SQL = """
SELECT file_name FROM file_ledger WHERE load_status IN ('STAGED', 'FAILED_LOAD')
"""

LEDGER_STATUS_SUMMARY_SQL = """
SELECT load_status, count(*) AS files, CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded
FROM file_ledger GROUP BY load_status
"""

GOVERNANCE_KPIS_SQL = """
WITH k AS (
  SELECT CAST(count(*) FILTER (WHERE load_status = 'SUCCESS') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE load_status IN ('SUCCESS', 'FAILED_LOAD')), 0) AS load_success_rate,
         max(make_date(year, month, 1)) FILTER (WHERE load_status = 'SUCCESS' AND month BETWEEN 1 AND 12)
           AS latest_month
  FROM file_ledger)
SELECT load_success_rate, latest_month,
  CAST(DATE '2026-03-01' - CAST(latest_month + INTERVAL 1 MONTH AS DATE) AS INTEGER) AS freshness_days,
  coalesce(load_success_rate = 1.0 AND DATE '2026-03-01' - CAST(latest_month + INTERVAL 1 MONTH AS DATE) < 30,
           false) AS meets_targets
FROM k
"""

UNION_SCHEMA_SQL = """
WITH ranked AS (
  SELECT lower(column_name) AS k, column_name, type, file_name, order_id,
         row_number() OVER (PARTITION BY lower(column_name) ORDER BY file_name, order_id) AS rn
  FROM inferred_columns)
SELECT column_name, type, CAST(row_number() OVER (ORDER BY file_name, order_id) AS INTEGER) AS ordinal
FROM ranked WHERE rn = 1
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH u AS (
  SELECT k, column_name AS u_name, type AS u_type FROM (
    SELECT lower(column_name) AS k, column_name, type,
           row_number() OVER (PARTITION BY lower(column_name) ORDER BY file_name, order_id) AS rn
    FROM inferred_columns) WHERE rn = 1),
f AS (SELECT DISTINCT file_name FROM inferred_columns),
c AS (
  SELECT file_name, k, column_name, type FROM (
    SELECT file_name, lower(column_name) AS k, column_name, type,
           row_number() OVER (PARTITION BY file_name, lower(column_name) ORDER BY order_id) AS rn
    FROM inferred_columns) WHERE rn = 1)
SELECT f.file_name, u.u_name AS column_name, 'missing' AS kind, CAST(NULL AS VARCHAR) AS found
FROM f CROSS JOIN u WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.file_name = f.file_name AND c.k = u.k)
UNION ALL
SELECT c.file_name, u.u_name, 'spelling', c.column_name FROM c JOIN u USING (k) WHERE c.column_name <> u.u_name
UNION ALL
SELECT c.file_name, u.u_name, 'type', c.type FROM c JOIN u USING (k) WHERE c.type IS DISTINCT FROM u.u_type
"""

# Months due 30 days after their end, in UTC, whose first registration isn't earlier.
MISSING_FILE_ALERTS_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-02-01', INTERVAL 1 MONTH)) AS DATE) AS month),
d AS (SELECT month, timezone('UTC', CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP)) AS due_at FROM m),
a AS (SELECT year, month, min(load_timestamp) AS arrived_at FROM file_ledger
      WHERE load_timestamp <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY ALL)
SELECT d.month, due_at, arrived_at FROM d LEFT JOIN a ON a.year = year(d.month) AND a.month = month(d.month)
WHERE due_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND (arrived_at IS NULL OR arrived_at >= due_at)
"""

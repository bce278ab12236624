-- Counts and shares of present values of two text columns.
WITH d AS (SELECT DISTINCT row_index, piezo_measure_nature_code, piezo_producer_name FROM well_readings),
v AS (
  SELECT 'piezo_measure_nature_code' AS column_name, piezo_measure_nature_code AS value FROM d
  UNION ALL SELECT 'piezo_producer_name', piezo_producer_name FROM d
),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, n::BIGINT AS n_rows, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c

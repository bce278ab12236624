-- Distinct station codes, coordinate pairs and date texts; missing counts as one value.
WITH d AS (
  SELECT DISTINCT row_index, piezo_station_bss_code AS code, piezo_station_longitude AS lon,
         piezo_station_latitude AS lat, piezo_measurement_date AS dt, piezo_continuity_code AS cc
  FROM well_readings
)
SELECT 'station_codes' AS measure, (SELECT count(*) FROM (SELECT DISTINCT code FROM d))::BIGINT AS n_distinct
UNION ALL SELECT 'station_coordinates', (SELECT count(*) FROM (SELECT DISTINCT lon, lat FROM d))::BIGINT
UNION ALL SELECT 'measurement_dates', (SELECT count(*) FROM (SELECT DISTINCT dt FROM d))::BIGINT
UNION ALL SELECT 'measurement_dates_continuity_1', (SELECT count(*) FROM (SELECT DISTINCT dt FROM d WHERE cc = 1))::BIGINT

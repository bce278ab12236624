-- Rows and distinct station codes per exact coordinate pair.
WITH d AS (
  SELECT DISTINCT row_index, piezo_station_longitude AS lon, piezo_station_latitude AS lat, piezo_station_bss_code AS code
  FROM well_readings
)
SELECT lon AS station_longitude, lat AS station_latitude, count(*)::BIGINT AS n_rows, count(DISTINCT code)::BIGINT AS n_codes
FROM d WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) GROUP BY lon, lat

-- Well depth gaps filled with the mean of the same station code and calendar month.
WITH d AS (
  SELECT DISTINCT row_index, piezo_station_bss_code AS code,
    month(CASE WHEN regexp_full_match(piezo_measurement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               THEN CAST(try_strptime(piezo_measurement_date, '%Y-%m-%d') AS DATE) END) AS m,
    CASE WHEN isnan(piezo_station_investigation_depth) THEN NULL ELSE piezo_station_investigation_depth END AS depth
  FROM well_readings
)
SELECT row_index,
  CASE WHEN code IS NULL OR m IS NULL THEN depth
       ELSE coalesce(depth, avg(depth) OVER (PARTITION BY code, m)) END AS piezo_station_investigation_depth
FROM d

-- The two given distances, NaN as NULL.
SELECT DISTINCT row_index,
  CASE WHEN isnan(distance_piezo_hydro) THEN NULL ELSE distance_piezo_hydro END AS distance_piezo_hydro,
  CASE WHEN isnan(distance_piezo_meteo) THEN NULL ELSE distance_piezo_meteo END AS distance_piezo_meteo
FROM well_readings

-- Station block as read, NaN as NULL.
SELECT DISTINCT row_index,
  CASE WHEN isnan(piezo_station_investigation_depth) THEN NULL ELSE piezo_station_investigation_depth END AS piezo_station_investigation_depth,
  CASE WHEN isnan(piezo_station_altitude) THEN NULL ELSE piezo_station_altitude END AS piezo_station_altitude,
  CASE WHEN isnan(piezo_station_longitude) THEN NULL ELSE piezo_station_longitude END AS piezo_station_longitude,
  CASE WHEN isnan(piezo_station_latitude) THEN NULL ELSE piezo_station_latitude END AS piezo_station_latitude,
  piezo_obtention_mode
FROM well_readings

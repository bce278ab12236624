-- Planar mean position of the three withdrawal sites.
SELECT DISTINCT row_index,
  (prelev_longitude_0 + prelev_longitude_1 + prelev_longitude_2) / 3 AS mean_longitude,
  (prelev_latitude_0 + prelev_latitude_1 + prelev_latitude_2) / 3 AS mean_latitude
FROM well_readings

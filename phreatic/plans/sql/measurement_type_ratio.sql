-- Share of the three volume obtention modes labelled 'Specific Type'.
SELECT DISTINCT row_index,
  (coalesce(prelev_volume_obtention_mode_label_0 = 'Specific Type', false)::INT
   + coalesce(prelev_volume_obtention_mode_label_1 = 'Specific Type', false)::INT
   + coalesce(prelev_volume_obtention_mode_label_2 = 'Specific Type', false)::INT) / 3.0 AS measurement_type_ratio
FROM well_readings

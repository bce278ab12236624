-- Number of the three usage slots exactly equal to each named label.
WITH d AS (
  SELECT DISTINCT row_index, prelev_usage_label_0 AS a, prelev_usage_label_1 AS b, prelev_usage_label_2 AS c
  FROM well_readings
)
SELECT row_index,
  (coalesce(a = 'Eau potable', false)::BIGINT + coalesce(b = 'Eau potable', false)::BIGINT + coalesce(c = 'Eau potable', false)::BIGINT) AS drinking_water_count,
  (coalesce(a = 'Irrigation', false)::BIGINT + coalesce(b = 'Irrigation', false)::BIGINT + coalesce(c = 'Irrigation', false)::BIGINT) AS irrigation_count,
  (coalesce(a = 'Industrie et activités économiques', false)::BIGINT + coalesce(b = 'Industrie et activités économiques', false)::BIGINT + coalesce(c = 'Industrie et activités économiques', false)::BIGINT) AS industry_count,
  (coalesce(a = 'Energie', false)::BIGINT + coalesce(b = 'Energie', false)::BIGINT + coalesce(c = 'Energie', false)::BIGINT) AS energy_count,
  (coalesce(a = 'Canaux', false)::BIGINT + coalesce(b = 'Canaux', false)::BIGINT + coalesce(c = 'Canaux', false)::BIGINT) AS channels_count,
  (coalesce(a = 'Eau turbinée (barrage)', false)::BIGINT + coalesce(b = 'Eau turbinée (barrage)', false)::BIGINT + coalesce(c = 'Eau turbinée (barrage)', false)::BIGINT) AS turbined_water_count
FROM d

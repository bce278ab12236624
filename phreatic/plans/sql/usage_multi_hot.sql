-- Slot count of every distinct present usage label per reading.
WITH d AS (
  SELECT DISTINCT row_index, prelev_usage_label_0 AS a, prelev_usage_label_1 AS b, prelev_usage_label_2 AS c
  FROM well_readings
),
s AS (
  SELECT row_index, a AS usage_label FROM d UNION ALL
  SELECT row_index, b FROM d UNION ALL
  SELECT row_index, c FROM d
)
SELECT row_index, usage_label, count(*)::BIGINT AS slot_count
FROM s WHERE usage_label IS NOT NULL GROUP BY row_index, usage_label

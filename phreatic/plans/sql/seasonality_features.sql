-- Month of the measurement date and its cosine.
WITH d AS (
  SELECT DISTINCT row_index,
    CASE WHEN regexp_full_match(piezo_measurement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(piezo_measurement_date, '%Y-%m-%d') AS DATE) END AS dt
  FROM well_readings
)
SELECT row_index, month(dt)::INT AS month, cos(2 * pi() * (month(dt) - 1) / 12) AS month_cosine FROM d

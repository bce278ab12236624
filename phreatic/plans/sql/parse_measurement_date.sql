-- Measurement date text read strictly as yyyy-M-d.
SELECT DISTINCT row_index,
  CASE WHEN regexp_full_match(piezo_measurement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN CAST(try_strptime(piezo_measurement_date, '%Y-%m-%d') AS DATE) END AS measurement_date
FROM well_readings

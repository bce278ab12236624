-- Weekday, month position, day of year and ISO week of the measurement date.
WITH d AS (
  SELECT DISTINCT row_index,
    CASE WHEN regexp_full_match(piezo_measurement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(piezo_measurement_date, '%Y-%m-%d') AS DATE) END AS dt
  FROM well_readings
)
SELECT row_index,
  isodow(dt)::INT AS day,
  day(dt)::INT AS day_of_month,
  (day(dt) = 1)::INT AS start_of_month,
  day(last_day(dt))::INT AS days_in_month,
  (dt = last_day(dt))::INT AS end_of_month,
  dayofyear(dt)::INT AS day_of_year,
  weekofyear(dt)::INT AS week_of_year,
  isoyear(dt)::INT AS iso_year
FROM d

-- amplitude = max - min, then min = max - amplitude, then max = min + amplitude, gaps only.
WITH d AS (
  SELECT DISTINCT row_index,
    CASE WHEN isnan(meteo_temperature_min) THEN NULL ELSE meteo_temperature_min END AS tmin,
    CASE WHEN isnan(meteo_temperature_max) THEN NULL ELSE meteo_temperature_max END AS tmax,
    CASE WHEN isnan(meteo_amplitude_tn_tx) THEN NULL ELSE meteo_amplitude_tn_tx END AS amp
  FROM well_readings
),
a AS (SELECT row_index, tmin, tmax, coalesce(amp, tmax - tmin) AS amp FROM d),
b AS (SELECT row_index, coalesce(tmin, tmax - amp) AS tmin, tmax, amp FROM a)
SELECT row_index, tmin AS meteo_temperature_min, coalesce(tmax, tmin + amp) AS meteo_temperature_max,
       amp AS meteo_amplitude_tn_tx
FROM b

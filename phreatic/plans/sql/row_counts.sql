-- Rows as read, distinct rows, and distinct rows meeting each condition.
WITH d AS (
  SELECT DISTINCT row_index, piezo_groundwater_level_category AS t, piezo_continuity_code AS cc,
    CASE WHEN isnan(meteo_rain_height) THEN NULL ELSE meteo_rain_height END AS rain,
    CASE WHEN isnan(meteo_frost_duration) THEN NULL ELSE meteo_frost_duration END AS frost,
    CASE WHEN isnan(meteo_evapotranspiration_grid) THEN NULL ELSE meteo_evapotranspiration_grid END AS evap,
    CASE WHEN isnan(meteo_temperature_min) THEN NULL ELSE meteo_temperature_min END AS tmin,
    CASE WHEN isnan(meteo_temperature_max) THEN NULL ELSE meteo_temperature_max END AS tmax,
    CASE WHEN isnan(meteo_amplitude_tn_tx) THEN NULL ELSE meteo_amplitude_tn_tx END AS amp
  FROM well_readings
),
f AS (
  SELECT *, coalesce(tmin, tmax - coalesce(amp, tmax - tmin)) AS ftmin FROM d
),
g AS (SELECT *, coalesce(tmax, ftmin + coalesce(amp, tmax - tmin)) AS ftmax FROM f)
SELECT 'rows' AS measure, (SELECT count(*) FROM well_readings)::BIGINT AS n_rows
UNION ALL SELECT 'distinct_rows', count(*)::BIGINT FROM g
UNION ALL SELECT 'labelled_rows', count(*) FILTER (WHERE t IS NOT NULL)::BIGINT FROM g
UNION ALL SELECT 'continuity_1_rows', count(*) FILTER (WHERE cc = 1)::BIGINT FROM g
UNION ALL SELECT 'weather_driver_rows', count(*) FILTER (WHERE rain IS NOT NULL AND frost IS NOT NULL AND evap IS NOT NULL AND ftmin IS NOT NULL AND ftmax IS NOT NULL)::BIGINT FROM g

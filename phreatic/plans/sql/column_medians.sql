-- Interpolated median of present values per numeric column; columns with none are left out.
WITH d AS (SELECT DISTINCT * FROM well_readings),
m AS (
SELECT 'piezo_station_investigation_depth' AS column_name, quantile_cont(CASE WHEN isnan("piezo_station_investigation_depth") THEN NULL ELSE "piezo_station_investigation_depth" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'piezo_station_altitude' AS column_name, quantile_cont(CASE WHEN isnan("piezo_station_altitude") THEN NULL ELSE "piezo_station_altitude" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'piezo_station_longitude' AS column_name, quantile_cont(CASE WHEN isnan("piezo_station_longitude") THEN NULL ELSE "piezo_station_longitude" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'piezo_station_latitude' AS column_name, quantile_cont(CASE WHEN isnan("piezo_station_latitude") THEN NULL ELSE "piezo_station_latitude" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'piezo_continuity_code' AS column_name, quantile_cont("piezo_continuity_code", 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_rain_height' AS column_name, quantile_cont(CASE WHEN isnan("meteo_rain_height") THEN NULL ELSE "meteo_rain_height" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_evapotranspiration_grid' AS column_name, quantile_cont(CASE WHEN isnan("meteo_evapotranspiration_grid") THEN NULL ELSE "meteo_evapotranspiration_grid" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_sunshine_pct' AS column_name, quantile_cont(CASE WHEN isnan("meteo_sunshine_pct") THEN NULL ELSE "meteo_sunshine_pct" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_temperature_avg' AS column_name, quantile_cont(CASE WHEN isnan("meteo_temperature_avg") THEN NULL ELSE "meteo_temperature_avg" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_temperature_min' AS column_name, quantile_cont(CASE WHEN isnan("meteo_temperature_min") THEN NULL ELSE "meteo_temperature_min" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_temperature_max' AS column_name, quantile_cont(CASE WHEN isnan("meteo_temperature_max") THEN NULL ELSE "meteo_temperature_max" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_amplitude_tn_tx' AS column_name, quantile_cont(CASE WHEN isnan("meteo_amplitude_tn_tx") THEN NULL ELSE "meteo_amplitude_tn_tx" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_humidity_avg' AS column_name, quantile_cont(CASE WHEN isnan("meteo_humidity_avg") THEN NULL ELSE "meteo_humidity_avg" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_humidity_min' AS column_name, quantile_cont(CASE WHEN isnan("meteo_humidity_min") THEN NULL ELSE "meteo_humidity_min" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_pressure_avg' AS column_name, quantile_cont(CASE WHEN isnan("meteo_pressure_avg") THEN NULL ELSE "meteo_pressure_avg" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_cloudiness' AS column_name, quantile_cont(CASE WHEN isnan("meteo_cloudiness") THEN NULL ELSE "meteo_cloudiness" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_frost_duration' AS column_name, quantile_cont(CASE WHEN isnan("meteo_frost_duration") THEN NULL ELSE "meteo_frost_duration" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_wetting_duration' AS column_name, quantile_cont(CASE WHEN isnan("meteo_wetting_duration") THEN NULL ELSE "meteo_wetting_duration" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_humidity_duration_below_40_pct' AS column_name, quantile_cont(CASE WHEN isnan("meteo_humidity_duration_below_40_pct") THEN NULL ELSE "meteo_humidity_duration_below_40_pct" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_humidity_duration_above_80_pct' AS column_name, quantile_cont(CASE WHEN isnan("meteo_humidity_duration_above_80_pct") THEN NULL ELSE "meteo_humidity_duration_above_80_pct" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_radiation_direct' AS column_name, quantile_cont(CASE WHEN isnan("meteo_radiation_direct") THEN NULL ELSE "meteo_radiation_direct" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_radiation' AS column_name, quantile_cont(CASE WHEN isnan("meteo_radiation") THEN NULL ELSE "meteo_radiation" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_radiation_ir' AS column_name, quantile_cont(CASE WHEN isnan("meteo_radiation_ir") THEN NULL ELSE "meteo_radiation_ir" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_if_snow' AS column_name, quantile_cont(CASE WHEN isnan("meteo_if_snow") THEN NULL ELSE "meteo_if_snow" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_snow_height' AS column_name, quantile_cont(CASE WHEN isnan("meteo_snow_height") THEN NULL ELSE "meteo_snow_height" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_snow_thickness_6h' AS column_name, quantile_cont(CASE WHEN isnan("meteo_snow_thickness_6h") THEN NULL ELSE "meteo_snow_thickness_6h" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'meteo_snow_thickness_max' AS column_name, quantile_cont(CASE WHEN isnan("meteo_snow_thickness_max") THEN NULL ELSE "meteo_snow_thickness_max" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_volume_0' AS column_name, quantile_cont(CASE WHEN isnan("prelev_volume_0") THEN NULL ELSE "prelev_volume_0" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_volume_1' AS column_name, quantile_cont(CASE WHEN isnan("prelev_volume_1") THEN NULL ELSE "prelev_volume_1" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_volume_2' AS column_name, quantile_cont(CASE WHEN isnan("prelev_volume_2") THEN NULL ELSE "prelev_volume_2" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_other_volume_sum' AS column_name, quantile_cont(CASE WHEN isnan("prelev_other_volume_sum") THEN NULL ELSE "prelev_other_volume_sum" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_longitude_0' AS column_name, quantile_cont(CASE WHEN isnan("prelev_longitude_0") THEN NULL ELSE "prelev_longitude_0" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_latitude_0' AS column_name, quantile_cont(CASE WHEN isnan("prelev_latitude_0") THEN NULL ELSE "prelev_latitude_0" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_longitude_1' AS column_name, quantile_cont(CASE WHEN isnan("prelev_longitude_1") THEN NULL ELSE "prelev_longitude_1" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_latitude_1' AS column_name, quantile_cont(CASE WHEN isnan("prelev_latitude_1") THEN NULL ELSE "prelev_latitude_1" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_longitude_2' AS column_name, quantile_cont(CASE WHEN isnan("prelev_longitude_2") THEN NULL ELSE "prelev_longitude_2" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'prelev_latitude_2' AS column_name, quantile_cont(CASE WHEN isnan("prelev_latitude_2") THEN NULL ELSE "prelev_latitude_2" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'insee_pop_commune' AS column_name, quantile_cont(CASE WHEN isnan("insee_pop_commune") THEN NULL ELSE "insee_pop_commune" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'distance_piezo_hydro' AS column_name, quantile_cont(CASE WHEN isnan("distance_piezo_hydro") THEN NULL ELSE "distance_piezo_hydro" END, 0.5)::DOUBLE AS median FROM d
UNION ALL
SELECT 'distance_piezo_meteo' AS column_name, quantile_cont(CASE WHEN isnan("distance_piezo_meteo") THEN NULL ELSE "distance_piezo_meteo" END, 0.5)::DOUBLE AS median FROM d
)
SELECT column_name, median FROM m WHERE median IS NOT NULL

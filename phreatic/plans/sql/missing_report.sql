-- Missing count and share per column over distinct readings; NaN counts as missing.
WITH d AS (SELECT DISTINCT * FROM well_readings),
c AS (
SELECT 'row_index' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "row_index" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_groundwater_level_category' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_groundwater_level_category" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_station_bss_code' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_station_bss_code" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_station_investigation_depth' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_station_investigation_depth" IS NULL OR isnan("piezo_station_investigation_depth"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_station_altitude' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_station_altitude" IS NULL OR isnan("piezo_station_altitude"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_station_longitude' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_station_longitude" IS NULL OR isnan("piezo_station_longitude"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_station_latitude' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_station_latitude" IS NULL OR isnan("piezo_station_latitude"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_station_update_date' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_station_update_date" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_measurement_date' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_measurement_date" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_obtention_mode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_obtention_mode" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_status' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_status" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_qualification' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_qualification" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_continuity_code' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_continuity_code" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_producer_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_producer_name" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_measure_nature_code' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_measure_nature_code" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'piezo_measure_nature_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "piezo_measure_nature_name" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_rain_height' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_rain_height" IS NULL OR isnan("meteo_rain_height"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_evapotranspiration_grid' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_evapotranspiration_grid" IS NULL OR isnan("meteo_evapotranspiration_grid"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_sunshine_pct' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_sunshine_pct" IS NULL OR isnan("meteo_sunshine_pct"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_temperature_avg' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_temperature_avg" IS NULL OR isnan("meteo_temperature_avg"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_temperature_min' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_temperature_min" IS NULL OR isnan("meteo_temperature_min"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_temperature_max' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_temperature_max" IS NULL OR isnan("meteo_temperature_max"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_amplitude_tn_tx' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_amplitude_tn_tx" IS NULL OR isnan("meteo_amplitude_tn_tx"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_humidity_avg' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_humidity_avg" IS NULL OR isnan("meteo_humidity_avg"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_humidity_min' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_humidity_min" IS NULL OR isnan("meteo_humidity_min"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_pressure_avg' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_pressure_avg" IS NULL OR isnan("meteo_pressure_avg"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_cloudiness' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_cloudiness" IS NULL OR isnan("meteo_cloudiness"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_frost_duration' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_frost_duration" IS NULL OR isnan("meteo_frost_duration"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_wetting_duration' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_wetting_duration" IS NULL OR isnan("meteo_wetting_duration"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_humidity_duration_below_40_pct' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_humidity_duration_below_40_pct" IS NULL OR isnan("meteo_humidity_duration_below_40_pct"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_humidity_duration_above_80_pct' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_humidity_duration_above_80_pct" IS NULL OR isnan("meteo_humidity_duration_above_80_pct"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_radiation_direct' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_radiation_direct" IS NULL OR isnan("meteo_radiation_direct"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_radiation' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_radiation" IS NULL OR isnan("meteo_radiation"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_radiation_ir' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_radiation_ir" IS NULL OR isnan("meteo_radiation_ir"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_if_snow' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_if_snow" IS NULL OR isnan("meteo_if_snow"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_snow_height' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_snow_height" IS NULL OR isnan("meteo_snow_height"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_snow_thickness_6h' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_snow_thickness_6h" IS NULL OR isnan("meteo_snow_thickness_6h"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'meteo_snow_thickness_max' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "meteo_snow_thickness_max" IS NULL OR isnan("meteo_snow_thickness_max"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_volume_0' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_volume_0" IS NULL OR isnan("prelev_volume_0"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_volume_1' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_volume_1" IS NULL OR isnan("prelev_volume_1"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_volume_2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_volume_2" IS NULL OR isnan("prelev_volume_2"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_other_volume_sum' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_other_volume_sum" IS NULL OR isnan("prelev_other_volume_sum"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_usage_label_0' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_usage_label_0" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_usage_label_1' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_usage_label_1" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_usage_label_2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_usage_label_2" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_longitude_0' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_longitude_0" IS NULL OR isnan("prelev_longitude_0"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_latitude_0' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_latitude_0" IS NULL OR isnan("prelev_latitude_0"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_longitude_1' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_longitude_1" IS NULL OR isnan("prelev_longitude_1"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_latitude_1' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_latitude_1" IS NULL OR isnan("prelev_latitude_1"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_longitude_2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_longitude_2" IS NULL OR isnan("prelev_longitude_2"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_latitude_2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_latitude_2" IS NULL OR isnan("prelev_latitude_2"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_volume_obtention_mode_label_0' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_volume_obtention_mode_label_0" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_volume_obtention_mode_label_1' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_volume_obtention_mode_label_1" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_volume_obtention_mode_label_2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_volume_obtention_mode_label_2" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_commune_code_insee_0' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_commune_code_insee_0" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_commune_code_insee_1' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_commune_code_insee_1" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'prelev_commune_code_insee_2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "prelev_commune_code_insee_2" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'insee_pct_agri' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "insee_pct_agri" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'insee_pop_commune' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "insee_pop_commune" IS NULL OR isnan("insee_pop_commune"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'insee_med_living_level' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "insee_med_living_level" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'insee_pct_ind' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "insee_pct_ind" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'insee_pct_const' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "insee_pct_const" IS NULL)::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'distance_piezo_hydro' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "distance_piezo_hydro" IS NULL OR isnan("distance_piezo_hydro"))::BIGINT AS n_missing FROM d
UNION ALL
SELECT 'distance_piezo_meteo' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "distance_piezo_meteo" IS NULL OR isnan("distance_piezo_meteo"))::BIGINT AS n_missing FROM d
)
SELECT column_name, n_rows, n_missing, 100.0 * n_missing / n_rows AS pct_missing, n_missing > 0 AS has_missing FROM c

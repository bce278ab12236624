-- Pearson correlation of every ordered pair of numeric station columns, pairwise over rows where both are present.
WITH d AS (SELECT DISTINCT * FROM well_readings)
SELECT 'piezo_station_investigation_depth' AS column_a, 'piezo_station_investigation_depth' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_investigation_depth' AS column_a, 'piezo_station_altitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_investigation_depth' AS column_a, 'piezo_station_longitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_investigation_depth' AS column_a, 'piezo_station_latitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_investigation_depth' AS column_a, 'piezo_continuity_code' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_altitude' AS column_a, 'piezo_station_investigation_depth' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_altitude' AS column_a, 'piezo_station_altitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_altitude' AS column_a, 'piezo_station_longitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_altitude' AS column_a, 'piezo_station_latitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_altitude' AS column_a, 'piezo_continuity_code' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_longitude' AS column_a, 'piezo_station_investigation_depth' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_longitude' AS column_a, 'piezo_station_altitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_longitude' AS column_a, 'piezo_station_longitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_longitude' AS column_a, 'piezo_station_latitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_longitude' AS column_a, 'piezo_continuity_code' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_latitude' AS column_a, 'piezo_station_investigation_depth' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_latitude' AS column_a, 'piezo_station_altitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_latitude' AS column_a, 'piezo_station_longitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_latitude' AS column_a, 'piezo_station_latitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_station_latitude' AS column_a, 'piezo_continuity_code' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_continuity_code' AS column_a, 'piezo_station_investigation_depth' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_investigation_depth" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_investigation_depth" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_continuity_code' AS column_a, 'piezo_station_altitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_altitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_altitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_continuity_code' AS column_a, 'piezo_station_longitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_longitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_longitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_continuity_code' AS column_a, 'piezo_station_latitude' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_station_latitude" AS DOUBLE)) THEN NULL ELSE CAST("piezo_station_latitude" AS DOUBLE) END) END AS r FROM d
UNION ALL
SELECT 'piezo_continuity_code' AS column_a, 'piezo_continuity_code' AS column_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL AND CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 AND var_pop(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) FILTER (WHERE CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END IS NOT NULL) > 0 THEN corr(CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END, CASE WHEN isnan(CAST("piezo_continuity_code" AS DOUBLE)) THEN NULL ELSE CAST("piezo_continuity_code" AS DOUBLE) END) END AS r FROM d

-- Most frequent present value per text column; ties go to the smallest value.
WITH d AS (SELECT DISTINCT * FROM well_readings),
v AS (
SELECT 'piezo_station_bss_code' AS column_name, "piezo_station_bss_code" AS v FROM d
UNION ALL SELECT 'piezo_station_update_date' AS column_name, "piezo_station_update_date" AS v FROM d
UNION ALL SELECT 'piezo_measurement_date' AS column_name, "piezo_measurement_date" AS v FROM d
UNION ALL SELECT 'piezo_obtention_mode' AS column_name, "piezo_obtention_mode" AS v FROM d
UNION ALL SELECT 'piezo_status' AS column_name, "piezo_status" AS v FROM d
UNION ALL SELECT 'piezo_qualification' AS column_name, "piezo_qualification" AS v FROM d
UNION ALL SELECT 'piezo_producer_name' AS column_name, "piezo_producer_name" AS v FROM d
UNION ALL SELECT 'piezo_measure_nature_code' AS column_name, "piezo_measure_nature_code" AS v FROM d
UNION ALL SELECT 'piezo_measure_nature_name' AS column_name, "piezo_measure_nature_name" AS v FROM d
UNION ALL SELECT 'prelev_usage_label_0' AS column_name, "prelev_usage_label_0" AS v FROM d
UNION ALL SELECT 'prelev_usage_label_1' AS column_name, "prelev_usage_label_1" AS v FROM d
UNION ALL SELECT 'prelev_usage_label_2' AS column_name, "prelev_usage_label_2" AS v FROM d
UNION ALL SELECT 'prelev_volume_obtention_mode_label_0' AS column_name, "prelev_volume_obtention_mode_label_0" AS v FROM d
UNION ALL SELECT 'prelev_volume_obtention_mode_label_1' AS column_name, "prelev_volume_obtention_mode_label_1" AS v FROM d
UNION ALL SELECT 'prelev_volume_obtention_mode_label_2' AS column_name, "prelev_volume_obtention_mode_label_2" AS v FROM d
UNION ALL SELECT 'prelev_commune_code_insee_0' AS column_name, "prelev_commune_code_insee_0" AS v FROM d
UNION ALL SELECT 'prelev_commune_code_insee_1' AS column_name, "prelev_commune_code_insee_1" AS v FROM d
UNION ALL SELECT 'prelev_commune_code_insee_2' AS column_name, "prelev_commune_code_insee_2" AS v FROM d
UNION ALL SELECT 'insee_pct_agri' AS column_name, "insee_pct_agri" AS v FROM d
UNION ALL SELECT 'insee_med_living_level' AS column_name, "insee_med_living_level" AS v FROM d
UNION ALL SELECT 'insee_pct_ind' AS column_name, "insee_pct_ind" AS v FROM d
UNION ALL SELECT 'insee_pct_const' AS column_name, "insee_pct_const" AS v FROM d
),
c AS (SELECT column_name, v, count(*) AS n FROM v WHERE v IS NOT NULL GROUP BY column_name, v),
r AS (SELECT column_name, v, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS k FROM c)
SELECT column_name, v AS mode_value, n::BIGINT AS mode_count FROM r WHERE k = 1

-- Codes of the target categories in code-point order; -1 when missing.
WITH d AS (SELECT DISTINCT row_index, piezo_groundwater_level_category AS c FROM well_readings),
l AS (SELECT c, (row_number() OVER (ORDER BY c) - 1)::INT AS code FROM (SELECT DISTINCT c FROM d WHERE c IS NOT NULL))
SELECT d.row_index, coalesce(l.code, -1)::INT AS label_code FROM d LEFT JOIN l ON d.c = l.c

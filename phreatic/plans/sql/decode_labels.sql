-- Code-to-label mapping of the target categories.
SELECT (row_number() OVER (ORDER BY c) - 1)::INT AS label_code, c AS label
FROM (SELECT DISTINCT piezo_groundwater_level_category AS c FROM well_readings WHERE piezo_groundwater_level_category IS NOT NULL)
